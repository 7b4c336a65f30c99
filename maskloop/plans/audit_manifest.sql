WITH lines AS (
  SELECT manifest,
    CASE WHEN trim(image_uri) LIKE 's3://%' THEN regexp_extract(trim(image_uri), '^s3://[^/]*/?(.*)$', 1)
         ELSE trim(image_uri) END AS image_path,
    CASE WHEN trim(annotation_uri) LIKE 's3://%' THEN regexp_extract(trim(annotation_uri), '^s3://[^/]*/?(.*)$', 1)
         ELSE trim(annotation_uri) END AS annotation_path
  FROM manifests
  WHERE image_uri IS NOT NULL AND NOT regexp_matches(image_uri, '^\s*$')
), named AS (
  SELECT *, regexp_extract(image_path, '[^/]*$') AS name FROM lines
), stemmed AS (
  SELECT *, CASE WHEN name LIKE '%.%' THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) ELSE name END AS stem FROM named
), teacher AS (
  SELECT DISTINCT sample_id FROM encoder_maps WHERE producer = 'teacher'
), marked AS (
  SELECT manifest,
    image_path IN (SELECT path FROM objects) AS has_image,
    annotation_path IS NOT NULL AND annotation_path IN (SELECT path FROM objects) AS has_annotation,
    stem IN (SELECT sample_id FROM teacher) AS has_embedding
  FROM stemmed
)
SELECT manifest, count(*) AS lines,
  count(*) FILTER (WHERE NOT has_image) AS missing_images,
  count(*) FILTER (WHERE NOT has_annotation) AS missing_annotations,
  count(*) FILTER (WHERE NOT has_embedding) AS missing_embeddings,
  count(*) FILTER (WHERE NOT has_image) = 0 AND count(*) FILTER (WHERE NOT has_annotation) = 0
    AND count(*) FILTER (WHERE NOT has_embedding) = 0 AS ok
FROM marked
GROUP BY manifest
