WITH files AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS name FROM objects WHERE lower(path) LIKE '%.jpg'
), stemmed AS (
  SELECT path, CASE WHEN name LIKE '%.%' THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) ELSE name END AS stem FROM files
), images AS (
  SELECT stem AS sample_id, min(path) AS image_path FROM stemmed GROUP BY stem
), teacher AS (
  SELECT DISTINCT ON (sample_id) sample_id, shape FROM encoder_maps WHERE producer = 'teacher'
), folders AS (
  SELECT i.sample_id, i.image_path, t.shape, regexp_extract(i.image_path, '^(.*)/[^/]*$', 1) AS folder
  FROM images i JOIN teacher t ON t.sample_id = i.sample_id
), anns AS (SELECT path FROM objects WHERE ext = '.json')
SELECT f.sample_id, f.image_path, f.shape,
  coalesce(a1.path, a2.path) AS annotation_path
FROM folders f
LEFT JOIN anns a1 ON a1.path = CASE WHEN f.folder = '' THEN '' ELSE f.folder || '/' END || f.sample_id || '.json'
LEFT JOIN anns a2 ON f.folder <> '' AND a2.path =
  CASE WHEN regexp_extract(f.folder, '^(.*)/[^/]*$', 1) = '' THEN ''
       ELSE regexp_extract(f.folder, '^(.*)/[^/]*$', 1) || '/' END || f.sample_id || '.json'
