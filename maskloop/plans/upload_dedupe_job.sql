WITH u AS (
  SELECT *, sha1(content) AS sha, userId IN (SELECT id FROM app_users) AS known FROM uploads
), a AS (
  SELECT ownerId, lower(hex(checksum)) AS sha, min(id) AS asset FROM assets GROUP BY 1, 2
), firsts AS (
  SELECT userId, sha, arg_min(upload_id, (ts, upload_id)) AS first_upload FROM u GROUP BY 1, 2
)
SELECT u.upload_id,
  CASE WHEN NOT u.known THEN 'unknown_user'
       WHEN octet_length(u.content) = 0 THEN 'empty_file'
       WHEN a.asset IS NOT NULL THEN 'existing_asset'
       WHEN f.first_upload <> u.upload_id THEN 'repeat_upload'
       ELSE 'new_asset' END AS outcome,
  CASE WHEN NOT u.known OR octet_length(u.content) = 0 THEN NULL
       WHEN a.asset IS NOT NULL THEN a.asset
       WHEN f.first_upload <> u.upload_id THEN CAST(f.first_upload AS VARCHAR) END AS asset_id
FROM u LEFT JOIN a ON a.ownerId = u.userId AND a.sha = u.sha
LEFT JOIN firsts f ON f.userId = u.userId AND f.sha = u.sha
