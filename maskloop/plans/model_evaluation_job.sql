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
),
scores AS (
  SELECT a.run_id, a.sample_id, a.ann_idx, a.jitter_idx,
    coalesce(i.i, 0) / (a.pa + a.ta - coalesce(i.i, 0) + 1e-6) AS iou,
    2.0 * coalesce(i.i, 0) / (a.pa + a.ta + 1e-6) AS dice
  FROM areas a LEFT JOIN inter i USING (run_id, sample_id, ann_idx, jitter_idx)
),
bpreds AS (
  SELECT DISTINCT ON (run_id, sample_id, ann_idx, jitter_idx) * FROM predictions WHERE jitter_idx = 0
), btruth AS (
  SELECT DISTINCT ON (sample_id, ann_idx) * FROM instances
), bpairs AS (
  SELECT p.run_id, p.sample_id, p.ann_idx, t.mask.height AS h, t.mask.width AS w,
    CASE WHEN p.mask.height = t.mask.height AND p.mask.width = t.mask.width THEN p.mask.counts END AS pc,
    t.mask.counts AS tc
  FROM bpreds p JOIN btruth t USING (sample_id, ann_idx)
), bruns AS (
  SELECT run_id, sample_id, ann_idx, h, w, which, i, c,
         CAST(sum(c) OVER (PARTITION BY run_id, sample_id, ann_idx, which ORDER BY i) AS BIGINT) AS e
  FROM (SELECT run_id, sample_id, ann_idx, h, w, 'p' AS which, unnest(pc) AS c, generate_subscripts(pc, 1) AS i FROM bpairs
        UNION ALL
        SELECT run_id, sample_id, ann_idx, h, w, 't', unnest(tc), generate_subscripts(tc, 1) FROM bpairs)
), bfg AS (
  SELECT run_id, sample_id, ann_idx, h, w, which, unnest(generate_series(e - c, e - 1)) AS q
  FROM bruns WHERE i % 2 = 0 AND c > 0
), bcand AS (
  SELECT DISTINCT run_id, sample_id, ann_idx, h, w, which, q FROM (
    SELECT run_id, sample_id, ann_idx, h, w, which, q FROM bfg
    UNION ALL SELECT run_id, sample_id, ann_idx, h, w, which, q + 1 FROM bfg WHERE (q + 1) % h <> 0
    UNION ALL SELECT run_id, sample_id, ann_idx, h, w, which, q + h FROM bfg WHERE q + h < h * w)
), bedges AS (
  SELECT c.run_id, c.sample_id, c.ann_idx, c.which, c.q
  FROM bcand c
  LEFT JOIN bfg s ON s.run_id = c.run_id AND s.sample_id = c.sample_id AND s.ann_idx = c.ann_idx AND s.which = c.which AND s.q = c.q
  LEFT JOIN bfg u ON u.run_id = c.run_id AND u.sample_id = c.sample_id AND u.ann_idx = c.ann_idx AND u.which = c.which AND u.q = c.q - 1
  LEFT JOIN bfg l ON l.run_id = c.run_id AND l.sample_id = c.sample_id AND l.ann_idx = c.ann_idx AND l.which = c.which AND l.q = c.q - c.h
  WHERE (c.q % c.h > 0 AND (s.q IS NULL) <> (u.q IS NULL))
     OR (c.q // c.h > 0 AND (s.q IS NULL) <> (l.q IS NULL))
), bcounts AS (
  SELECT run_id, sample_id, ann_idx,
    count(*) FILTER (WHERE np AND nt) AS tp, count(*) FILTER (WHERE np AND NOT nt) AS fp,
    count(*) FILTER (WHERE nt AND NOT np) AS fn
  FROM (SELECT run_id, sample_id, ann_idx, q, bool_or(which = 'p') AS np, bool_or(which = 't') AS nt
        FROM bedges GROUP BY run_id, sample_id, ann_idx, q)
  GROUP BY run_id, sample_id, ann_idx
),
bscores AS (
  SELECT k.run_id, k.sample_id, k.ann_idx,
    (2.0 * coalesce(c.tp, 0) + 1e-6) / (2.0 * coalesce(c.tp, 0) + coalesce(c.fp, 0) + coalesce(c.fn, 0) + 1e-6) AS f1
  FROM bpairs k LEFT JOIN bcounts c USING (run_id, sample_id, ann_idx)
),
test AS (SELECT s.* FROM scores s JOIN truth t USING (sample_id, ann_idx) WHERE t.split = 'test'),
k AS (SELECT sample_id, count(*) AS k FROM truth GROUP BY sample_id),
lines AS (
  SELECT m.manifest AS subset, regexp_extract(regexp_extract(trim(m.image_uri), '[^/]*$'), '^(.*)\.[^.]*$', 1) AS sample_id,
         coalesce(m.ann_idx, 0) AS idx
  FROM manifests m WHERE m.manifest IN ('eval_small_object', 'eval_low_light')
),
subsets AS (
  SELECT s.run_id, l.subset, avg(s.iou) AS mean_iou
  FROM lines l JOIN k USING (sample_id)
  JOIN scores s ON s.sample_id = l.sample_id AND s.ann_idx = least(greatest(l.idx, 0), k.k - 1) AND s.jitter_idx = 0
  GROUP BY s.run_id, l.subset
),
runs AS (
  SELECT run_id,
    avg(iou) FILTER (WHERE jitter_idx = 0) AS iou, avg(dice) FILTER (WHERE jitter_idx = 0) AS dice,
    avg(iou) FILTER (WHERE jitter_idx BETWEEN 1 AND 3) AS robust_iou
  FROM test GROUP BY run_id HAVING count(*) FILTER (WHERE jitter_idx = 0) > 0
),
metrics AS (
  SELECT r.run_id, r.iou, r.dice, r.robust_iou, r.iou - r.robust_iou AS iou_drop,
    (SELECT avg(b.f1) FROM bscores b JOIN truth t USING (sample_id, ann_idx) WHERE t.split = 'test' AND b.run_id = r.run_id) AS boundary_f1,
    (SELECT mean_iou FROM subsets x WHERE x.run_id = r.run_id AND x.subset = 'eval_small_object') AS small_object_iou,
    (SELECT mean_iou FROM subsets x WHERE x.run_id = r.run_id AND x.subset = 'eval_low_light') AS low_light_iou
  FROM runs r
)
SELECT run_id, round(iou, 6) AS iou, round(dice, 6) AS dice, round(boundary_f1, 6) AS boundary_f1,
  round(robust_iou, 6) AS robust_iou, round(iou_drop, 6) AS iou_drop, round(small_object_iou, 6) AS small_object_iou,
  round(low_light_iou, 6) AS low_light_iou,
  coalesce(dice >= 0.8, FALSE) AND coalesce(iou >= 0.7, FALSE) AND coalesce(boundary_f1 >= 0.75, FALSE)
    AND coalesce(iou_drop <= 0.15, FALSE) AND coalesce(robust_iou >= 0.5, FALSE)
    AND coalesce(small_object_iou >= 0.45, FALSE) AND coalesce(low_light_iou >= 0.45, FALSE) AS passed
FROM metrics
