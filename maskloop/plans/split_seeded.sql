WITH stems AS (
  SELECT stem FROM objects WHERE ext = '.jpg'
  INTERSECT
  SELECT stem FROM objects WHERE ext = '.json'
), n AS (SELECT count(*) AS n FROM stems),
cuts AS (SELECT CAST(floor(0.7::DOUBLE * n) AS BIGINT) AS a, CAST(floor(0.1::DOUBLE * n) AS BIGINT) AS b FROM n),
ranked AS (SELECT stem, row_number() OVER (ORDER BY md5('42:' || stem), stem) AS r FROM stems)
SELECT stem, CASE WHEN r <= a THEN 'train' WHEN r <= a + b THEN 'val' ELSE 'test' END AS split
FROM ranked, cuts
