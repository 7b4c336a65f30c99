WITH t AS (
  SELECT DISTINCT ON (sample_id) sample_id, "values" AS v FROM encoder_maps WHERE producer = 'teacher'
), u AS (
  SELECT sample_id,
    list_sum(list_transform(generate_series(0, 63),
      lambda i: CASE WHEN v[i + 1] > 0 THEN (1::HUGEINT << (63 - i)) ELSE 0::HUGEINT END)) AS u
  FROM t
), h AS (
  SELECT sample_id, CAST(CASE WHEN u >= (1::HUGEINT << 63) THEN u - (1::HUGEINT << 64) ELSE u END AS BIGINT) AS hash
  FROM u
)
SELECT a.sample_id, a.hash,
  min(b.sample_id) IS NOT NULL AS flagged,
  min(b.sample_id) AS nearest_earlier
FROM h a LEFT JOIN h b ON b.sample_id < a.sample_id AND bit_count(xor(a.hash, b.hash)) <= 3
GROUP BY a.sample_id, a.hash
