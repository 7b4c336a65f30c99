WITH used AS (
  SELECT g.id, g.userId, g.retrainRunId,
         CASE WHEN NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = g.userId) THEN 'unknown_user'
              WHEN (SELECT any_value(mlTrainingOptIn) FROM app_users u WHERE u.id = g.userId) IS NULL THEN 'consent_unknown'
              WHEN NOT (SELECT any_value(mlTrainingOptIn) FROM app_users u WHERE u.id = g.userId) THEN 'opted_out' END AS reason
  FROM generations g WHERE g.usedForTraining)
SELECT id AS generationId, userId, retrainRunId, reason, run_rows, run_withdrawn
FROM (SELECT *, count(*) OVER run AS run_rows, count(reason) OVER run AS run_withdrawn
      FROM used WINDOW run AS (PARTITION BY retrainRunId))
WHERE reason IS NOT NULL
