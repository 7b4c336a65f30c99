WITH r AS (SELECT DISTINCT * FROM serving_requests)
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, 'inference_ms' AS metric,
  [count(*) FILTER (WHERE inference_ms <= 10), count(*) FILTER (WHERE inference_ms <= 25), count(*) FILTER (WHERE inference_ms <= 50), count(*) FILTER (WHERE inference_ms <= 100), count(*) FILTER (WHERE inference_ms <= 200), count(*) FILTER (WHERE inference_ms <= 500), count(*) FILTER (WHERE inference_ms <= 1000), count(*) FILTER (WHERE inference_ms <= 2000), count(*) FILTER (WHERE inference_ms <= 5000), count(inference_ms)] AS le_counts,
  count(inference_ms) AS count, CAST(sum(CAST(inference_ms AS DECIMAL(38,6))) AS DOUBLE) AS sum
FROM r GROUP BY 1 HAVING count(inference_ms) > 0
UNION ALL
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, 'encoder_ms' AS metric,
  [count(*) FILTER (WHERE encoder_ms <= 5), count(*) FILTER (WHERE encoder_ms <= 10), count(*) FILTER (WHERE encoder_ms <= 25), count(*) FILTER (WHERE encoder_ms <= 50), count(*) FILTER (WHERE encoder_ms <= 100), count(*) FILTER (WHERE encoder_ms <= 250), count(*) FILTER (WHERE encoder_ms <= 500), count(*) FILTER (WHERE encoder_ms <= 1000), count(encoder_ms)] AS le_counts,
  count(encoder_ms) AS count, CAST(sum(CAST(encoder_ms AS DECIMAL(38,6))) AS DOUBLE) AS sum
FROM r GROUP BY 1 HAVING count(encoder_ms) > 0
UNION ALL
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, 'decoder_ms' AS metric,
  [count(*) FILTER (WHERE decoder_ms <= 1), count(*) FILTER (WHERE decoder_ms <= 5), count(*) FILTER (WHERE decoder_ms <= 10), count(*) FILTER (WHERE decoder_ms <= 25), count(*) FILTER (WHERE decoder_ms <= 50), count(*) FILTER (WHERE decoder_ms <= 100), count(*) FILTER (WHERE decoder_ms <= 250), count(decoder_ms)] AS le_counts,
  count(decoder_ms) AS count, CAST(sum(CAST(decoder_ms AS DECIMAL(38,6))) AS DOUBLE) AS sum
FROM r GROUP BY 1 HAVING count(decoder_ms) > 0
UNION ALL
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, 'iou_score' AS metric,
  [count(*) FILTER (WHERE iou_score <= 0.1), count(*) FILTER (WHERE iou_score <= 0.2), count(*) FILTER (WHERE iou_score <= 0.3), count(*) FILTER (WHERE iou_score <= 0.4), count(*) FILTER (WHERE iou_score <= 0.5), count(*) FILTER (WHERE iou_score <= 0.6), count(*) FILTER (WHERE iou_score <= 0.7), count(*) FILTER (WHERE iou_score <= 0.8), count(*) FILTER (WHERE iou_score <= 0.9), count(*) FILTER (WHERE iou_score <= 0.95), count(*) FILTER (WHERE iou_score <= 1.0), count(iou_score)] AS le_counts,
  count(iou_score) AS count, CAST(sum(CAST(iou_score AS DECIMAL(38,6))) AS DOUBLE) AS sum
FROM r GROUP BY 1 HAVING count(iou_score) > 0
