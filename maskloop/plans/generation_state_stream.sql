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
)
SELECT g.generationId, g.userId, g.assetId, g.bbox, g.pointCoords, timezone('UTC', g.ts) AS createdAt,
  CAST(1 + coalesce(x.n, 0) AS INTEGER) AS numTries,
  CAST(coalesce(x.px, 0) AS BIGINT) AS editedPixels,
  CAST(coalesce(g.elapsedMs, 0) + coalesce(x.ms, 0) AS BIGINT) AS processingTimeMs,
  CASE WHEN r.generationId IS NULL THEN FALSE ELSE r.saved END AS saved,
  r.mask AS userSavedMask
FROM gen g LEFT JOIN res r USING (generationId) LEFT JOIN edits x USING (generationId)
