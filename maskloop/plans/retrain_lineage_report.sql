SELECT retrainRunId, count(*) AS rows, count(DISTINCT userId) AS users,
       timezone('UTC', min(usedForTrainingAt)) AS first_used, timezone('UTC', max(usedForTrainingAt)) AS last_used,
       timezone('UTC', min(createdAt)) AS first_created, timezone('UTC', max(createdAt)) AS last_created
FROM generations
WHERE usedForTraining = TRUE
GROUP BY retrainRunId
