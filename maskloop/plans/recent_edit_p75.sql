WITH newest AS (
  SELECT editedPixels FROM generations
  WHERE saved = TRUE AND editedPixels IS NOT NULL
  ORDER BY createdAt DESC, id DESC
  LIMIT 200
)
SELECT quantile_cont(CAST(editedPixels AS DOUBLE), 0.75) AS p75, count(*) AS rows_used FROM newest
