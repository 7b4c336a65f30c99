WITH v AS (SELECT run_id, payload, CASE WHEN json_valid(payload) THEN payload END AS p FROM training_results),
r AS (SELECT run_id, payload, CASE WHEN NOT json_valid(payload) THEN 'invalid_payload' WHEN NOT coalesce(json_type(p, '$.status') = 'VARCHAR' AND json_extract_string(p, '$.status') = 'passed', FALSE) THEN 'quality_gate_failed:' || (CASE WHEN json_type(p, '$.status') IS NULL OR json_type(p, '$.status') = 'NULL' THEN 'None' WHEN json_type(p, '$.status') = 'VARCHAR' THEN json_extract_string(p, '$.status') WHEN json_type(p, '$.status') = 'BOOLEAN' THEN CASE WHEN json_extract(p, '$.status')::BOOLEAN THEN 'True' ELSE 'False' END ELSE json_extract(p, '$.status')::VARCHAR END) WHEN NOT coalesce(json_type(p, '$.mlflow') = 'OBJECT', FALSE) THEN 'missing_mlflow_payload' WHEN NOT coalesce(CASE WHEN json_type(p, '$.mlflow.runId') IS NULL OR json_type(p, '$.mlflow.runId') = 'NULL' THEN FALSE WHEN json_type(p, '$.mlflow.runId') = 'BOOLEAN' THEN json_extract(p, '$.mlflow.runId')::BOOLEAN WHEN json_type(p, '$.mlflow.runId') = 'VARCHAR' THEN length(json_extract_string(p, '$.mlflow.runId')) > 0 WHEN json_type(p, '$.mlflow.runId') = 'ARRAY' THEN json_array_length(p, '$.mlflow.runId') > 0 WHEN json_type(p, '$.mlflow.runId') = 'OBJECT' THEN len(json_keys(p, '$.mlflow.runId')) > 0 ELSE json_extract(p, '$.mlflow.runId')::DOUBLE <> 0 END, FALSE) THEN 'missing_mlflow_run_id' WHEN NOT coalesce(json_type(p, '$.mlflow.registered') = 'BOOLEAN' AND json_extract(p, '$.mlflow.registered')::BOOLEAN, FALSE) THEN 'model_not_registered' WHEN NOT coalesce(CASE WHEN json_type(p, '$.mlflow.modelVersion') IS NULL OR json_type(p, '$.mlflow.modelVersion') = 'NULL' THEN FALSE WHEN json_type(p, '$.mlflow.modelVersion') = 'BOOLEAN' THEN json_extract(p, '$.mlflow.modelVersion')::BOOLEAN WHEN json_type(p, '$.mlflow.modelVersion') = 'VARCHAR' THEN length(json_extract_string(p, '$.mlflow.modelVersion')) > 0 WHEN json_type(p, '$.mlflow.modelVersion') = 'ARRAY' THEN json_array_length(p, '$.mlflow.modelVersion') > 0 WHEN json_type(p, '$.mlflow.modelVersion') = 'OBJECT' THEN len(json_keys(p, '$.mlflow.modelVersion')) > 0 ELSE json_extract(p, '$.mlflow.modelVersion')::DOUBLE <> 0 END, FALSE) THEN 'missing_model_version' WHEN NOT coalesce(CASE WHEN json_type(p, '$.mlflow.modelName') IS NULL OR json_type(p, '$.mlflow.modelName') = 'NULL' THEN FALSE WHEN json_type(p, '$.mlflow.modelName') = 'BOOLEAN' THEN json_extract(p, '$.mlflow.modelName')::BOOLEAN WHEN json_type(p, '$.mlflow.modelName') = 'VARCHAR' THEN length(json_extract_string(p, '$.mlflow.modelName')) > 0 WHEN json_type(p, '$.mlflow.modelName') = 'ARRAY' THEN json_array_length(p, '$.mlflow.modelName') > 0 WHEN json_type(p, '$.mlflow.modelName') = 'OBJECT' THEN len(json_keys(p, '$.mlflow.modelName')) > 0 ELSE json_extract(p, '$.mlflow.modelName')::DOUBLE <> 0 END, FALSE) THEN 'missing_model_name' WHEN NOT coalesce(json_type(p, '$.qualityGate') = 'OBJECT', FALSE) THEN 'missing_quality_gate_block' WHEN NOT coalesce(CASE WHEN json_type(p, '$.qualityGate.passed') IS NULL OR json_type(p, '$.qualityGate.passed') = 'NULL' THEN FALSE WHEN json_type(p, '$.qualityGate.passed') = 'BOOLEAN' THEN json_extract(p, '$.qualityGate.passed')::BOOLEAN WHEN json_type(p, '$.qualityGate.passed') = 'VARCHAR' THEN length(json_extract_string(p, '$.qualityGate.passed')) > 0 WHEN json_type(p, '$.qualityGate.passed') = 'ARRAY' THEN json_array_length(p, '$.qualityGate.passed') > 0 WHEN json_type(p, '$.qualityGate.passed') = 'OBJECT' THEN len(json_keys(p, '$.qualityGate.passed')) > 0 ELSE json_extract(p, '$.qualityGate.passed')::DOUBLE <> 0 END, FALSE) THEN 'quality_gate_not_passed:' || (CASE WHEN coalesce(CASE WHEN json_type(p, '$.qualityGate.reason') IS NULL OR json_type(p, '$.qualityGate.reason') = 'NULL' THEN FALSE WHEN json_type(p, '$.qualityGate.reason') = 'BOOLEAN' THEN json_extract(p, '$.qualityGate.reason')::BOOLEAN WHEN json_type(p, '$.qualityGate.reason') = 'VARCHAR' THEN length(json_extract_string(p, '$.qualityGate.reason')) > 0 WHEN json_type(p, '$.qualityGate.reason') = 'ARRAY' THEN json_array_length(p, '$.qualityGate.reason') > 0 WHEN json_type(p, '$.qualityGate.reason') = 'OBJECT' THEN len(json_keys(p, '$.qualityGate.reason')) > 0 ELSE json_extract(p, '$.qualityGate.reason')::DOUBLE <> 0 END, FALSE) THEN CASE WHEN json_type(p, '$.qualityGate.reason') IS NULL OR json_type(p, '$.qualityGate.reason') = 'NULL' THEN 'None' WHEN json_type(p, '$.qualityGate.reason') = 'VARCHAR' THEN json_extract_string(p, '$.qualityGate.reason') WHEN json_type(p, '$.qualityGate.reason') = 'BOOLEAN' THEN CASE WHEN json_extract(p, '$.qualityGate.reason')::BOOLEAN THEN 'True' ELSE 'False' END ELSE json_extract(p, '$.qualityGate.reason')::VARCHAR END WHEN coalesce(CASE WHEN json_type(p, '$.qualityGate.failReason') IS NULL OR json_type(p, '$.qualityGate.failReason') = 'NULL' THEN FALSE WHEN json_type(p, '$.qualityGate.failReason') = 'BOOLEAN' THEN json_extract(p, '$.qualityGate.failReason')::BOOLEAN WHEN json_type(p, '$.qualityGate.failReason') = 'VARCHAR' THEN length(json_extract_string(p, '$.qualityGate.failReason')) > 0 WHEN json_type(p, '$.qualityGate.failReason') = 'ARRAY' THEN json_array_length(p, '$.qualityGate.failReason') > 0 WHEN json_type(p, '$.qualityGate.failReason') = 'OBJECT' THEN len(json_keys(p, '$.qualityGate.failReason')) > 0 ELSE json_extract(p, '$.qualityGate.failReason')::DOUBLE <> 0 END, FALSE) THEN CASE WHEN json_type(p, '$.qualityGate.failReason') IS NULL OR json_type(p, '$.qualityGate.failReason') = 'NULL' THEN 'None' WHEN json_type(p, '$.qualityGate.failReason') = 'VARCHAR' THEN json_extract_string(p, '$.qualityGate.failReason') WHEN json_type(p, '$.qualityGate.failReason') = 'BOOLEAN' THEN CASE WHEN json_extract(p, '$.qualityGate.failReason')::BOOLEAN THEN 'True' ELSE 'False' END ELSE json_extract(p, '$.qualityGate.failReason')::VARCHAR END ELSE 'unspecified' END) WHEN NOT (coalesce(json_type(p, '$.metrics') = 'OBJECT', FALSE) AND coalesce(CASE WHEN json_type(p, '$.metrics') IS NULL OR json_type(p, '$.metrics') = 'NULL' THEN FALSE WHEN json_type(p, '$.metrics') = 'BOOLEAN' THEN json_extract(p, '$.metrics')::BOOLEAN WHEN json_type(p, '$.metrics') = 'VARCHAR' THEN length(json_extract_string(p, '$.metrics')) > 0 WHEN json_type(p, '$.metrics') = 'ARRAY' THEN json_array_length(p, '$.metrics') > 0 WHEN json_type(p, '$.metrics') = 'OBJECT' THEN len(json_keys(p, '$.metrics')) > 0 ELSE json_extract(p, '$.metrics')::DOUBLE <> 0 END, FALSE)) THEN 'missing_metrics' END AS reason FROM v)
SELECT run_id, reason IS NULL AS accepted, coalesce(reason, '') AS reason FROM r
