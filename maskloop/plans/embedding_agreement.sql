WITH m AS (
  SELECT DISTINCT ON (producer, sample_id) producer, sample_id,
    CASE WHEN len(shape) = 4 AND shape[1] = 1 THEN shape[2:4] ELSE shape END AS shape,
    list_transform(values, lambda v: v::DOUBLE) AS v
  FROM encoder_maps
), t AS (SELECT sample_id, shape AS tshape, v AS tv FROM m WHERE producer = 'teacher'),
p AS (
  SELECT m.producer, m.shape, m.v AS sv, t.tv
  FROM m JOIN t USING (sample_id)
  WHERE m.producer <> 'teacher' AND m.shape = t.tshape AND len(m.shape) = 3 AND len(m.v) = len(t.tv)
), s AS (
  SELECT producer,
    list_sum(list_transform(list_zip(sv, tv), lambda x: (x[1] - x[2]) * (x[1] - x[2]))) AS sq,
    shape[2] * shape[3] AS pos,
    list_sum(list_transform(list_zip(sv, tv), lambda x: x[1] * x[2])) AS dot,
    sqrt(list_sum(list_transform(sv, lambda x: x * x))) AS na,
    sqrt(list_sum(list_transform(tv, lambda x: x * x))) AS nb
  FROM p
)
SELECT producer, sqrt(sum(sq) / sum(pos)) AS loss,
  avg(CASE WHEN na = 0 OR nb = 0 THEN 0.0 ELSE dot / (na * nb) END) AS mean_cosine,
  count(*) AS pairs
FROM s GROUP BY producer
