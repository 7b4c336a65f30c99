SELECT
  (SELECT count(*) FROM generations g
     JOIN app_users u ON g.userId = u.id AND u.mlTrainingOptIn = TRUE
     JOIN assets a ON g.assetId = a.id
   WHERE g.saved = TRUE AND g.usedForTraining = FALSE AND g.qualityStatus = 'pass') AS ready_count,
  (SELECT count(*) FROM generations WHERE usedForTraining = TRUE) AS used_count,
  (SELECT count(*) FROM generations g
     JOIN app_users u ON g.userId = u.id AND u.mlTrainingOptIn = TRUE
     JOIN assets a ON g.assetId = a.id
   WHERE g.saved = TRUE AND g.usedForTraining = FALSE AND g.qualityStatus = 'pass') >= 5000 AS "trigger"
