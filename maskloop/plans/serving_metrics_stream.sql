WITH r AS (SELECT DISTINCT * FROM serving_requests)
SELECT timezone('UTC', to_timestamp(floor(epoch(ts) / 60) * 60)) AS minute, status, count(*) AS requests,
  [count(*) FILTER (WHERE inference_ms <= 10), count(*) FILTER (WHERE inference_ms <= 25), count(*) FILTER (WHERE inference_ms <= 50), count(*) FILTER (WHERE inference_ms <= 100), count(*) FILTER (WHERE inference_ms <= 200), count(*) FILTER (WHERE inference_ms <= 500), count(*) FILTER (WHERE inference_ms <= 1000), count(*) FILTER (WHERE inference_ms <= 2000), count(*) FILTER (WHERE inference_ms <= 5000), count(inference_ms)] AS inference_le
FROM r GROUP BY 1, 2
