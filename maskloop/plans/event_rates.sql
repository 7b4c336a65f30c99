WITH e AS (SELECT DISTINCT * FROM interactions)
SELECT timezone('UTC', to_timestamp(floor(epoch(ts) / 300) * 300)) AS window_start, kind,
  count(*) AS events, count(*) / 5.0 AS per_minute
FROM e GROUP BY 1, 2
