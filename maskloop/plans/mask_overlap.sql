WITH preds AS (
  SELECT DISTINCT ON (run_id, sample_id, ann_idx, jitter_idx) * FROM predictions
), truth AS (
  SELECT DISTINCT ON (sample_id, ann_idx) * FROM instances
), pairs AS (
  SELECT p.run_id, p.sample_id, p.ann_idx, p.jitter_idx,
    CASE WHEN p.mask.height = t.mask.height AND p.mask.width = t.mask.width THEN p.mask.counts END AS pc,
    t.mask.counts AS tc
  FROM preds p JOIN truth t USING (sample_id, ann_idx)
), p_runs AS (
  SELECT run_id, sample_id, ann_idx, jitter_idx, i, c,
         sum(c) OVER (PARTITION BY run_id, sample_id, ann_idx, jitter_idx ORDER BY i) AS e
  FROM (SELECT run_id, sample_id, ann_idx, jitter_idx, unnest(pc) AS c, generate_subscripts(pc, 1) AS i FROM pairs)
), t_runs AS (
  SELECT run_id, sample_id, ann_idx, jitter_idx, i, c,
         sum(c) OVER (PARTITION BY run_id, sample_id, ann_idx, jitter_idx ORDER BY i) AS e
  FROM (SELECT run_id, sample_id, ann_idx, jitter_idx, unnest(tc) AS c, generate_subscripts(tc, 1) AS i FROM pairs)
), p_fg AS (SELECT *, e - c AS s FROM p_runs WHERE i % 2 = 0 AND c > 0),
t_fg AS (SELECT *, e - c AS s FROM t_runs WHERE i % 2 = 0 AND c > 0),
inter AS (
  SELECT p.run_id, p.sample_id, p.ann_idx, p.jitter_idx, sum(least(p.e, t.e) - greatest(p.s, t.s)) AS i
  FROM p_fg p JOIN t_fg t USING (run_id, sample_id, ann_idx, jitter_idx)
  WHERE p.s < t.e AND t.s < p.e
  GROUP BY ALL
), areas AS (
  SELECT k.run_id, k.sample_id, k.ann_idx, k.jitter_idx,
    coalesce((SELECT sum(c) FROM p_fg x WHERE x.run_id = k.run_id AND x.sample_id = k.sample_id
              AND x.ann_idx = k.ann_idx AND x.jitter_idx = k.jitter_idx), 0) AS pa,
    coalesce((SELECT sum(c) FROM t_fg x WHERE x.run_id = k.run_id AND x.sample_id = k.sample_id
              AND x.ann_idx = k.ann_idx AND x.jitter_idx = k.jitter_idx), 0) AS ta
  FROM pairs k
)
SELECT a.run_id, a.sample_id, a.ann_idx, a.jitter_idx, CAST(coalesce(i.i, 0) AS BIGINT) AS intersection,
  coalesce(i.i, 0) / (a.pa + a.ta - coalesce(i.i, 0) + 1e-6) AS iou,
  2.0 * coalesce(i.i, 0) / (a.pa + a.ta + 1e-6) AS dice
FROM areas a LEFT JOIN inter i USING (run_id, sample_id, ann_idx, jitter_idx)
