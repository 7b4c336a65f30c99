WITH inst AS (
  SELECT DISTINCT ON (sample_id, ann_idx) sample_id, ann_idx, bbox, mask FROM instances
), runs AS (
  SELECT sample_id, ann_idx, i, c, sum(c) OVER (PARTITION BY sample_id, ann_idx ORDER BY i) AS e, mask.height AS h
  FROM (SELECT sample_id, ann_idx, mask, unnest(mask.counts) AS c, generate_subscripts(mask.counts, 1) AS i
        FROM inst WHERE bbox IS NULL)
), fg AS (
  SELECT sample_id, ann_idx, h, e - c AS s, e - 1 AS l FROM runs WHERE i % 2 = 0 AND c > 0
), tight AS (
  SELECT sample_id, ann_idx,
    min(s // h) AS x0, max(l // h) AS x1,
    min(CASE WHEN l // h > s // h THEN 0 ELSE s % h END) AS y0,
    max(CASE WHEN l // h > s // h THEN h - 1 ELSE l % h END) AS y1
  FROM fg GROUP BY sample_id, ann_idx
), sized AS (
  SELECT i.sample_id, i.ann_idx, i.bbox, t.x0 AS tx0, t.y0 AS ty0, t.x1 AS tx1, t.y1 AS ty1,
    i.mask.height::DOUBLE AS H, i.mask.width::DOUBLE AS W,
    round_even(i.mask.height::DOUBLE * (1024.0::DOUBLE / greatest(i.mask.height, i.mask.width)::DOUBLE), 0) AS nh,
    round_even(i.mask.width::DOUBLE * (1024.0::DOUBLE / greatest(i.mask.height, i.mask.width)::DOUBLE), 0) AS nw
  FROM inst i LEFT JOIN tight t USING (sample_id, ann_idx)
)
SELECT sample_id, ann_idx,
  CASE WHEN len(bbox) = 4 THEN bbox[1] ELSE tx0::DOUBLE END * nw / W AS x0,
  CASE WHEN len(bbox) = 4 THEN bbox[2] ELSE ty0::DOUBLE END * nh / H AS y0,
  CASE WHEN len(bbox) = 4 THEN bbox[1] + bbox[3] ELSE tx1::DOUBLE END * nw / W AS x1,
  CASE WHEN len(bbox) = 4 THEN bbox[2] + bbox[4] ELSE ty1::DOUBLE END * nh / H AS y1
FROM sized
