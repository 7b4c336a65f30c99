WITH hot AS (
  SELECT userId FROM generations GROUP BY userId ORDER BY count(*) DESC, userId LIMIT 1
)
SELECT CAST(timezone('UTC', createdAt) AS DATE) AS day,
       count(*) AS created,
       count(*) FILTER (WHERE saved = TRUE) AS saved,
       count(*) FILTER (WHERE saved = FALSE) AS unsaved,
       count(*) FILTER (WHERE saved IS NULL) AS saved_unknown,
       count(*) FILTER (WHERE qualityStatus = 'pending') AS pending,
       count(*) FILTER (WHERE qualityStatus = 'pass') AS passed,
       count(*) FILTER (WHERE qualityStatus = 'fail') AS failed,
       count(*) FILTER (WHERE usedForTraining = TRUE) AS used,
       count(*) FILTER (WHERE userId = (SELECT userId FROM hot)) / count(*) AS hot_user_share
FROM generations
GROUP BY 1
