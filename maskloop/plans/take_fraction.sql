WITH lines AS (
  SELECT manifest,
    CASE WHEN trim(image_uri) LIKE 's3://%' THEN '/data/' || regexp_extract(trim(image_uri), '^s3://[^/]*/?(.*)$', 1)
         WHEN trim(image_uri) LIKE '/%' THEN trim(image_uri)
         ELSE '/data/' || trim(image_uri) END AS image_path,
    CASE WHEN annotation_uri IS NULL THEN NULL
         WHEN trim(annotation_uri) LIKE 's3://%' THEN '/data/' || regexp_extract(trim(annotation_uri), '^s3://[^/]*/?(.*)$', 1)
         WHEN trim(annotation_uri) LIKE '/%' THEN trim(annotation_uri)
         ELSE '/data/' || trim(annotation_uri) END AS annotation_path,
    coalesce(ann_idx, 0) AS ann_idx
  FROM manifests
  WHERE image_uri IS NOT NULL AND NOT regexp_matches(image_uri, '^\s*$')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY manifest ORDER BY image_path NULLS FIRST, annotation_path NULLS FIRST, ann_idx) AS position,
         count(*) OVER (PARTITION BY manifest) AS n
  FROM lines
)
SELECT manifest, image_path, annotation_path, CAST(position AS INTEGER) AS position
FROM ranked WHERE position <= greatest(1, floor(0.05 * n))
