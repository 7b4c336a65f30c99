WITH r AS (SELECT DISTINCT * FROM serving_requests),
days AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS requests,
    (count(*) FILTER (WHERE status <> 'ok'))::DOUBLE / count(*) AS error_rate
  FROM r GROUP BY 1
),
vals AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, 'inference_ms' AS metric, inference_ms AS v
  FROM r WHERE status = 'ok' AND inference_ms IS NOT NULL
  UNION ALL
  SELECT CAST(timezone('UTC', ts) AS DATE), 'encoder_ms', encoder_ms
  FROM r WHERE status = 'ok' AND encoder_ms IS NOT NULL
  UNION ALL
  SELECT CAST(timezone('UTC', ts) AS DATE), 'decoder_ms', decoder_ms
  FROM r WHERE status = 'ok' AND decoder_ms IS NOT NULL
),
ranked AS (
  SELECT day, metric, v, row_number() OVER (PARTITION BY day, metric ORDER BY v) - 1 AS k,
         count(*) OVER (PARTITION BY day, metric) AS n
  FROM vals
),
qs AS (SELECT * FROM (VALUES ('p50', 0.5::DOUBLE), ('p95', 0.95::DOUBLE), ('p99', 0.99::DOUBLE)) AS q(name, q)),
pos AS (
  SELECT DISTINCT r.day, r.metric, qs.name, (r.n - 1)::DOUBLE * qs.q AS p FROM ranked r, qs
),
pct AS (
  SELECT p.day, p.metric, p.name,
    CASE WHEN ceil(p.p) = floor(p.p) THEN max(r.v) FILTER (WHERE r.k = floor(p.p))
         ELSE (ceil(p.p) - p.p) * max(r.v) FILTER (WHERE r.k = floor(p.p))
              + (p.p - floor(p.p)) * max(r.v) FILTER (WHERE r.k = ceil(p.p)) END AS value
  FROM pos p JOIN ranked r ON r.day = p.day AND r.metric = p.metric
  GROUP BY p.day, p.metric, p.name, p.p
)
SELECT d.day, d.requests, d.error_rate,
  max(value) FILTER (WHERE metric = 'inference_ms' AND name = 'p50') AS p50,
  max(value) FILTER (WHERE metric = 'inference_ms' AND name = 'p95') AS p95,
  max(value) FILTER (WHERE metric = 'inference_ms' AND name = 'p99') AS p99,
  max(value) FILTER (WHERE metric = 'encoder_ms' AND name = 'p50') AS encoder_p50,
  max(value) FILTER (WHERE metric = 'decoder_ms' AND name = 'p50') AS decoder_p50,
  d.requests / 86400.0 AS requests_per_s,
  1000.0 / max(value) FILTER (WHERE metric = 'inference_ms' AND name = 'p50') AS fps
FROM days d LEFT JOIN pct USING (day)
GROUP BY d.day, d.requests, d.error_rate
