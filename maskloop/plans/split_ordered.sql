WITH rows AS (SELECT id AS generationId FROM generations WHERE qualityStatus = 'pass'),
n AS (SELECT count(*) AS n FROM rows),
v AS (SELECT n, least(n - 1, greatest(1, CAST(round_even(0.1 * n, 0) AS BIGINT))) AS val FROM n),
ranked AS (SELECT generationId, row_number() OVER (ORDER BY generationId) AS r FROM rows)
SELECT generationId, CASE WHEN r > n - val THEN 'val' ELSE 'train' END AS split
FROM ranked, v
