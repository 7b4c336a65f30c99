WITH r AS (SELECT DISTINCT * FROM serving_requests),
b AS (SELECT date_trunc('minute', min(ts)) + INTERVAL 1 MINUTE AS lo,
             date_trunc('minute', max(ts)) + INTERVAL 1 MINUTE AS hi FROM r),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS t FROM b)
SELECT timezone('UTC', g.t) AS t, count(r.event_id) AS requests,
  count(r.event_id) FILTER (WHERE r.status = 'error') AS errors,
  CASE WHEN count(r.event_id) > 0
       THEN (count(r.event_id) FILTER (WHERE r.status = 'error'))::DOUBLE / count(r.event_id) END AS rate
FROM grid g LEFT JOIN r ON r.ts > g.t - INTERVAL 10 MINUTE AND r.ts <= g.t
GROUP BY g.t
