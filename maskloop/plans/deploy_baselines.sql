WITH r AS (SELECT DISTINCT * FROM serving_requests WHERE status = 'ok' AND iou_score IS NOT NULL),
g AS (SELECT id, createdAt, editedPixels FROM generations WHERE saved = TRUE AND editedPixels IS NOT NULL),
ranked AS (
  SELECT d.deployed_at, g.editedPixels,
         row_number() OVER (PARTITION BY d.deployed_at ORDER BY g.createdAt DESC, g.id DESC) AS k
  FROM deployments d JOIN g ON g.createdAt <= d.deployed_at
), p75 AS (
  SELECT deployed_at, quantile_cont(editedPixels::DOUBLE, 0.75) AS edit_p75 FROM ranked WHERE k <= 200 GROUP BY 1
), iou AS (
  SELECT d.deployed_at, median(r.iou_score) AS iou_median
  FROM deployments d JOIN r ON r.ts > d.deployed_at - INTERVAL 10 MINUTE AND r.ts <= d.deployed_at
  GROUP BY 1
)
SELECT timezone('UTC', d.deployed_at) AS deployed_at, iou.iou_median, p75.edit_p75
FROM deployments d LEFT JOIN iou USING (deployed_at) LEFT JOIN p75 USING (deployed_at)
