WITH pending AS (
  SELECT g.id AS generationId, g.userId, g.assetId, g.createdAt
  FROM generations g JOIN app_users u ON g.userId = u.id
  WHERE g.saved = TRUE AND g.usedForTraining = FALSE AND u.mlTrainingOptIn = TRUE
    AND (g.qualityStatus IS NULL OR g.qualityStatus = 'pending')
  ORDER BY g.createdAt, g.id
  LIMIT 20000
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY userId ORDER BY createdAt, generationId, assetId) AS INTEGER) AS rank
  FROM pending
)
SELECT generationId, userId, timezone('UTC', createdAt) AS createdAt, rank FROM ranked WHERE rank <= 10
