WITH e AS (SELECT DISTINCT * FROM interactions),
gen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY generationId ORDER BY ts, event_id) AS k
    FROM e WHERE kind = 'generate') WHERE k = 1
), res AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY generationId ORDER BY ts DESC, event_id DESC) AS k
    FROM e WHERE kind = 'resolve') WHERE k = 1
), edits AS (
  SELECT generationId, count(*) AS n, sum(coalesce(editedPixels, 0)) AS px, sum(coalesce(elapsedMs, 0)) AS ms
  FROM e WHERE kind = 'edit' GROUP BY generationId
),
state AS (
SELECT g.generationId, g.userId, g.assetId, g.bbox, g.pointCoords, g.ts AS createdAt,
  CAST(1 + coalesce(x.n, 0) AS INTEGER) AS numTries,
  CAST(coalesce(x.px, 0) AS BIGINT) AS editedPixels,
  CAST(coalesce(g.elapsedMs, 0) + coalesce(x.ms, 0) AS BIGINT) AS processingTimeMs,
  CASE WHEN r.generationId IS NULL THEN FALSE ELSE r.saved END AS saved,
  r.mask AS userSavedMask,
  (SELECT max(x.ts) FROM e x WHERE x.generationId = g.generationId) AS lastEventAt
FROM gen g LEFT JOIN res r USING (generationId) LEFT JOIN edits x USING (generationId)
)
SELECT coalesce(t.id, s.generationId) AS id,
  CASE WHEN s.generationId IS NOT NULL THEN s.userId ELSE t.userId END AS userId,
  CASE WHEN s.generationId IS NOT NULL THEN CAST(s.numTries AS INTEGER) ELSE t.numTries END AS numTries,
  CASE WHEN s.generationId IS NOT NULL THEN CAST(s.editedPixels AS INTEGER) ELSE t.editedPixels END AS editedPixels,
  CASE WHEN s.generationId IS NOT NULL THEN s.saved ELSE t.saved END AS saved,
  CASE WHEN t.id IS NOT NULL THEN t.qualityStatus ELSE 'pending' END AS qualityStatus,
  timezone('UTC', CASE WHEN t.id IS NOT NULL THEN t.createdAt ELSE s.createdAt END) AS createdAt,
  timezone('UTC', CASE WHEN s.generationId IS NOT NULL THEN s.lastEventAt ELSE t.updatedAt END) AS updatedAt
FROM generations t FULL OUTER JOIN state s ON t.id = s.generationId
