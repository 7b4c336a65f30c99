SELECT g.id AS generationId, g.userId, g.assetId, timezone('UTC', g.createdAt) AS createdAt, g.bbox, g.pointCoords,
       g.userSavedMask, g.editedPixels, g.numTries, g.processingTimeMs
FROM generations g JOIN app_users u ON g.userId = u.id
WHERE g.saved = TRUE AND g.usedForTraining = FALSE AND u.mlTrainingOptIn = TRUE
  AND (g.qualityStatus IS NULL OR g.qualityStatus = 'pending')
ORDER BY g.createdAt, g.id
LIMIT 20000
