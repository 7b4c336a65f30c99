WITH files AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS name, content FROM objects
), json_files AS (
  SELECT path, CASE WHEN name LIKE '%.%' THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) ELSE name END AS stem,
    decode(content) AS doc
  FROM files WHERE name LIKE '%.%' AND lower(regexp_extract(name, '(\.[^.]*)$', 1)) = '.json'
), winners AS (
  SELECT stem, min(path) AS path FROM json_files GROUP BY stem
), docs AS (
  SELECT w.stem, f.doc FROM winners w JOIN json_files f ON f.path = w.path
  WHERE json_valid(f.doc) AND json_type(f.doc, '$.annotations') = 'ARRAY'
), anns AS (
  SELECT stem, json_extract(doc, '$.annotations[*]') AS items,
    TRY_CAST(json_extract_string(doc, '$.image.width') AS DOUBLE) AS W,
    TRY_CAST(json_extract_string(doc, '$.image.height') AS DOUBLE) AS H
  FROM docs
), boxes AS (
  SELECT stem, len(items) AS n_items, W, H,
    list_filter(list_transform(items, lambda a:
      CASE WHEN json_type(a) = 'OBJECT' AND json_type(a, '$.bbox') = 'ARRAY' AND json_array_length(a, '$.bbox') = 4 THEN
        [TRY_CAST(json_extract_string(a, '$.bbox[0]') AS DOUBLE), TRY_CAST(json_extract_string(a, '$.bbox[1]') AS DOUBLE),
         TRY_CAST(json_extract_string(a, '$.bbox[2]') AS DOUBLE), TRY_CAST(json_extract_string(a, '$.bbox[3]') AS DOUBLE)]
      END),
      lambda b: b IS NOT NULL AND list_count(b) = 4 AND b[3] > 0 AND b[4] > 0) AS valid
  FROM anns
), ratios AS (
  SELECT *, list_transform(valid, lambda b: CASE WHEN W * H <> 0 THEN b[3] * b[4] / (W * H) END) AS r FROM boxes
)
SELECT stem, CAST(n_items AS INTEGER) AS annotation_count, CAST(len(valid) AS INTEGER) AS valid_bbox_count,
  CASE WHEN len(valid) > 0 THEN list_min(r) END AS ratio_min,
  CASE WHEN len(valid) > 0 THEN list_max(r) END AS ratio_max,
  CASE WHEN len(valid) > 0 THEN list_reduce(r, lambda acc, x: acc + x, 0.0::DOUBLE) / len(valid) END AS ratio_mean,
  coalesce(list_bool_or(list_transform(valid, lambda b: b[1] + b[3] < 0 OR b[2] + b[4] < 0 OR b[1] > W OR b[2] > H)), FALSE) AS outside
FROM ratios
