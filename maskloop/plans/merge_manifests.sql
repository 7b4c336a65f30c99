WITH lines AS (
  SELECT manifest,
    CASE WHEN trim(image_uri) LIKE 's3://%' THEN '/data/' || regexp_extract(trim(image_uri), '^s3://[^/]*/?(.*)$', 1)
         WHEN trim(image_uri) LIKE '/%' THEN trim(image_uri)
         ELSE '/data/' || trim(image_uri) END AS image_path,
    CASE WHEN annotation_uri IS NULL THEN NULL
         WHEN trim(annotation_uri) LIKE 's3://%' THEN '/data/' || regexp_extract(trim(annotation_uri), '^s3://[^/]*/?(.*)$', 1)
         WHEN trim(annotation_uri) LIKE '/%' THEN trim(annotation_uri)
         ELSE '/data/' || trim(annotation_uri) END AS annotation_path
  FROM manifests
  WHERE manifest IN ('train', 'val', 'test') AND image_uri IS NOT NULL AND NOT regexp_matches(image_uri, '^\s*$')
)
SELECT image_path, annotation_path, list_sort(list(DISTINCT manifest)) AS splits
FROM lines GROUP BY image_path, annotation_path
