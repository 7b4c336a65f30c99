SELECT run_id,
  coalesce(json_valid(payload), FALSE) AND coalesce(CASE WHEN json_type(p, '$.metrics.dice') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.dice')::DOUBLE END >= 0.8, FALSE) AS pass_dice,
  coalesce(json_valid(payload), FALSE) AND coalesce(CASE WHEN json_type(p, '$.metrics.iou') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.iou')::DOUBLE END >= 0.7, FALSE) AS pass_iou,
  coalesce(json_valid(payload), FALSE) AND coalesce(CASE WHEN json_type(p, '$.metrics.runtimeSeconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.runtimeSeconds')::DOUBLE END <= 10800, FALSE) AS pass_runtime,
  coalesce(json_valid(payload), FALSE) AND coalesce(CASE WHEN json_type(p, '$.metrics.boundaryF1') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.boundaryF1')::DOUBLE END >= 0.75, FALSE) AS pass_boundary,
  coalesce(json_valid(payload), FALSE) AND coalesce(CASE WHEN json_type(p, '$.metrics.promptIouDrop') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.promptIouDrop')::DOUBLE END <= 0.15, FALSE) AND coalesce(CASE WHEN json_type(p, '$.metrics.promptRobustIou') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.promptRobustIou')::DOUBLE END >= 0.5, FALSE) AS pass_robust,
  coalesce(json_valid(payload), FALSE) AND coalesce(CASE WHEN json_type(p, '$.metrics.smallObjectIou') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.smallObjectIou')::DOUBLE END >= 0.45, FALSE) AS pass_small,
  coalesce(json_valid(payload), FALSE) AND coalesce(CASE WHEN json_type(p, '$.metrics.lowLightIou') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.lowLightIou')::DOUBLE END >= 0.45, FALSE) AS pass_low_light,
  coalesce(json_valid(payload), FALSE) AND (coalesce(CASE WHEN json_type(p, '$.metrics.dice') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.dice')::DOUBLE END >= 0.8, FALSE)) AND (coalesce(CASE WHEN json_type(p, '$.metrics.iou') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.iou')::DOUBLE END >= 0.7, FALSE)) AND (coalesce(CASE WHEN json_type(p, '$.metrics.runtimeSeconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.runtimeSeconds')::DOUBLE END <= 10800, FALSE)) AND (coalesce(CASE WHEN json_type(p, '$.metrics.boundaryF1') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.boundaryF1')::DOUBLE END >= 0.75, FALSE)) AND (coalesce(CASE WHEN json_type(p, '$.metrics.promptIouDrop') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.promptIouDrop')::DOUBLE END <= 0.15, FALSE) AND coalesce(CASE WHEN json_type(p, '$.metrics.promptRobustIou') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.promptRobustIou')::DOUBLE END >= 0.5, FALSE)) AND (coalesce(CASE WHEN json_type(p, '$.metrics.smallObjectIou') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.smallObjectIou')::DOUBLE END >= 0.45, FALSE)) AND (coalesce(CASE WHEN json_type(p, '$.metrics.lowLightIou') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(p, '$.metrics.lowLightIou')::DOUBLE END >= 0.45, FALSE)) AS passed
FROM (SELECT run_id, payload, CASE WHEN json_valid(payload) THEN payload END AS p FROM training_results)
