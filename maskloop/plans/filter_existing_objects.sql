WITH batch AS (
  SELECT g.id AS generationId, a.originalPath
  FROM generations g
  JOIN app_users u ON g.userId = u.id AND u.mlTrainingOptIn = TRUE
  JOIN assets a ON g.assetId = a.id
  WHERE g.saved = TRUE AND g.usedForTraining = FALSE AND g.qualityStatus = 'pass'
  ORDER BY g.createdAt, g.id
  LIMIT 5000
)
SELECT generationId, originalPath, coalesce(originalPath IN (SELECT path FROM objects), FALSE) AS "exists" FROM batch
