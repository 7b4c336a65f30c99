WITH files AS (
  SELECT path, content, regexp_extract(path, '[^/]*$') AS name FROM objects WHERE lower(path) LIKE '%.jpg'
), stemmed AS (
  SELECT *, CASE WHEN name LIKE '%.%' THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) ELSE name END AS stem FROM files
), winners AS (
  SELECT stem, min(path) AS path FROM stemmed GROUP BY stem
), hashed AS (
  SELECT w.stem AS sample_id, sha256(o.content) AS sha256
  FROM winners w JOIN objects o ON o.path = w.path
  WHERE octet_length(o.content) > 0
)
SELECT sample_id, sha256,
  CASE WHEN min(sample_id) OVER (PARTITION BY sha256) <> sample_id THEN min(sample_id) OVER (PARTITION BY sha256) END AS duplicate_of
FROM hashed
