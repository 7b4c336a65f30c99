WITH files AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS name FROM objects
), typed AS (
  SELECT path,
    CASE WHEN name LIKE '%.%' THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) ELSE name END AS stem,
    lower(path) LIKE '%.jpg' AS is_image,
    name LIKE '%.%' AND lower(regexp_extract(name, '(\.[^.]*)$', 1)) = '.json' AS is_annotation
  FROM files
), images AS (
  SELECT stem, min(path) AS image_path FROM typed WHERE is_image GROUP BY stem
), annotations AS (
  SELECT stem, min(path) AS annotation_path FROM typed WHERE is_annotation GROUP BY stem
)
SELECT coalesce(i.stem, a.stem) AS sample_id, i.image_path, a.annotation_path,
  CASE WHEN a.annotation_path IS NULL THEN 'missing_annotation_for_image'
       WHEN i.image_path IS NULL THEN 'missing_image_for_annotation' END AS orphan_reason
FROM images i FULL OUTER JOIN annotations a ON i.stem = a.stem
