WITH preds AS (
  SELECT DISTINCT ON (run_id, sample_id, ann_idx, jitter_idx) * FROM predictions WHERE jitter_idx = 0
), truth AS (
  SELECT DISTINCT ON (sample_id, ann_idx) * FROM instances
), pairs AS (
  SELECT p.run_id, p.sample_id, p.ann_idx, t.mask.height AS h, t.mask.width AS w,
    CASE WHEN p.mask.height = t.mask.height AND p.mask.width = t.mask.width THEN p.mask.counts END AS pc,
    t.mask.counts AS tc
  FROM preds p JOIN truth t USING (sample_id, ann_idx)
), runs AS (
  SELECT run_id, sample_id, ann_idx, h, w, which, i, c,
         CAST(sum(c) OVER (PARTITION BY run_id, sample_id, ann_idx, which ORDER BY i) AS BIGINT) AS e
  FROM (SELECT run_id, sample_id, ann_idx, h, w, 'p' AS which, unnest(pc) AS c, generate_subscripts(pc, 1) AS i FROM pairs
        UNION ALL
        SELECT run_id, sample_id, ann_idx, h, w, 't', unnest(tc), generate_subscripts(tc, 1) FROM pairs)
), fg AS (
  SELECT run_id, sample_id, ann_idx, h, w, which, unnest(generate_series(e - c, e - 1)) AS q
  FROM runs WHERE i % 2 = 0 AND c > 0
), cand AS (
  SELECT DISTINCT run_id, sample_id, ann_idx, h, w, which, q FROM (
    SELECT run_id, sample_id, ann_idx, h, w, which, q FROM fg
    UNION ALL SELECT run_id, sample_id, ann_idx, h, w, which, q + 1 FROM fg WHERE (q + 1) % h <> 0
    UNION ALL SELECT run_id, sample_id, ann_idx, h, w, which, q + h FROM fg WHERE q + h < h * w)
), edges AS (
  SELECT c.run_id, c.sample_id, c.ann_idx, c.which, c.q
  FROM cand c
  LEFT JOIN fg s ON s.run_id = c.run_id AND s.sample_id = c.sample_id AND s.ann_idx = c.ann_idx AND s.which = c.which AND s.q = c.q
  LEFT JOIN fg u ON u.run_id = c.run_id AND u.sample_id = c.sample_id AND u.ann_idx = c.ann_idx AND u.which = c.which AND u.q = c.q - 1
  LEFT JOIN fg l ON l.run_id = c.run_id AND l.sample_id = c.sample_id AND l.ann_idx = c.ann_idx AND l.which = c.which AND l.q = c.q - c.h
  WHERE (c.q % c.h > 0 AND (s.q IS NULL) <> (u.q IS NULL))
     OR (c.q // c.h > 0 AND (s.q IS NULL) <> (l.q IS NULL))
), counts AS (
  SELECT run_id, sample_id, ann_idx,
    count(*) FILTER (WHERE np AND nt) AS tp, count(*) FILTER (WHERE np AND NOT nt) AS fp,
    count(*) FILTER (WHERE nt AND NOT np) AS fn
  FROM (SELECT run_id, sample_id, ann_idx, q, bool_or(which = 'p') AS np, bool_or(which = 't') AS nt
        FROM edges GROUP BY run_id, sample_id, ann_idx, q)
  GROUP BY run_id, sample_id, ann_idx
)
SELECT k.run_id, k.sample_id, k.ann_idx,
  coalesce(c.tp, 0) AS tp, coalesce(c.fp, 0) AS fp, coalesce(c.fn, 0) AS fn,
  (2.0 * coalesce(c.tp, 0) + 1e-6) / (2.0 * coalesce(c.tp, 0) + coalesce(c.fp, 0) + coalesce(c.fn, 0) + 1e-6) AS f1
FROM pairs k LEFT JOIN counts c USING (run_id, sample_id, ann_idx)
