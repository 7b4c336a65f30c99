SELECT g.userId,
       count(*) AS generations,
       count(*) FILTER (WHERE g.saved = TRUE) AS saved,
       avg(g.editedPixels) FILTER (WHERE g.editedPixels >= 0) AS mean_edited_pixels,
       quantile_cont(CAST(g.numTries AS DOUBLE), 0.9) AS p90_tries,
       count(*) FILTER (WHERE g.editedPixels > 1500) / count(*) AS heavy_edit_share,
       coalesce(bool_or(u.mlTrainingOptIn = TRUE), FALSE) AS opted_in
FROM generations g JOIN app_users u ON g.userId = u.id
GROUP BY g.userId
