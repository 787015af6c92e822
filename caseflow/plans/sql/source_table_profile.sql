-- Rows, NULLs, distinct values and exact repeat rows of every column of the eleven inputs.
SELECT 'studies' AS table_name, 'id' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, client_fk, created_at, order_id, patient_id, patient_age, modalities, rules FROM studies)) AS repeated_rows
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'client_fk' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(client_fk) AS nulls, count(DISTINCT client_fk) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, client_fk, created_at, order_id, patient_id, patient_age, modalities, rules FROM studies)) AS repeated_rows
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'created_at' AS column_name, 'TIMESTAMP_NTZ' AS data_type, count(*) AS rows,
    count(*) - count(created_at) AS nulls, count(DISTINCT created_at) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, client_fk, created_at, order_id, patient_id, patient_age, modalities, rules FROM studies)) AS repeated_rows
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'order_id' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, client_fk, created_at, order_id, patient_id, patient_age, modalities, rules FROM studies)) AS repeated_rows
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'patient_id' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(patient_id) AS nulls, count(DISTINCT patient_id) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, client_fk, created_at, order_id, patient_id, patient_age, modalities, rules FROM studies)) AS repeated_rows
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'patient_age' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(patient_age) AS nulls, count(DISTINCT patient_age) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, client_fk, created_at, order_id, patient_id, patient_age, modalities, rules FROM studies)) AS repeated_rows
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'modalities' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(modalities) AS nulls, count(DISTINCT modalities) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, client_fk, created_at, order_id, patient_id, patient_age, modalities, rules FROM studies)) AS repeated_rows
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'rules' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(rules) AS nulls, count(DISTINCT rules) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, client_fk, created_at, order_id, patient_id, patient_age, modalities, rules FROM studies)) AS repeated_rows
FROM studies
UNION ALL
SELECT 'branches' AS table_name, 'id' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, client_name FROM branches)) AS repeated_rows
FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'client_name' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(client_name) AS nulls, count(DISTINCT client_name) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, client_name FROM branches)) AS repeated_rows
FROM branches
UNION ALL
SELECT 'study_statuses' AS table_name, 'study_fk' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(study_fk) AS nulls, count(DISTINCT study_fk) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_fk, status, created_at, by_user_fk FROM study_statuses)) AS repeated_rows
FROM study_statuses
UNION ALL
SELECT 'study_statuses' AS table_name, 'status' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_fk, status, created_at, by_user_fk FROM study_statuses)) AS repeated_rows
FROM study_statuses
UNION ALL
SELECT 'study_statuses' AS table_name, 'created_at' AS column_name, 'TIMESTAMP_NTZ' AS data_type, count(*) AS rows,
    count(*) - count(created_at) AS nulls, count(DISTINCT created_at) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_fk, status, created_at, by_user_fk FROM study_statuses)) AS repeated_rows
FROM study_statuses
UNION ALL
SELECT 'study_statuses' AS table_name, 'by_user_fk' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(by_user_fk) AS nulls, count(DISTINCT by_user_fk) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_fk, status, created_at, by_user_fk FROM study_statuses)) AS repeated_rows
FROM study_statuses
UNION ALL
SELECT 'reports' AS table_name, 'id' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, study_fk, rad_fk, created_at FROM reports)) AS repeated_rows
FROM reports
UNION ALL
SELECT 'reports' AS table_name, 'study_fk' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(study_fk) AS nulls, count(DISTINCT study_fk) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, study_fk, rad_fk, created_at FROM reports)) AS repeated_rows
FROM reports
UNION ALL
SELECT 'reports' AS table_name, 'rad_fk' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(rad_fk) AS nulls, count(DISTINCT rad_fk) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, study_fk, rad_fk, created_at FROM reports)) AS repeated_rows
FROM reports
UNION ALL
SELECT 'reports' AS table_name, 'created_at' AS column_name, 'TIMESTAMP_NTZ' AS data_type, count(*) AS rows,
    count(*) - count(created_at) AS nulls, count(DISTINCT created_at) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, study_fk, rad_fk, created_at FROM reports)) AS repeated_rows
FROM reports
UNION ALL
SELECT 'tat_metrics' AS table_name, 'study_id' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(study_id) AS nulls, count(DISTINCT study_id) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_id, created_datetime, completed_datetime, tat_min FROM tat_metrics)) AS repeated_rows
FROM tat_metrics
UNION ALL
SELECT 'tat_metrics' AS table_name, 'created_datetime' AS column_name, 'TIMESTAMP_NTZ' AS data_type, count(*) AS rows,
    count(*) - count(created_datetime) AS nulls, count(DISTINCT created_datetime) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_id, created_datetime, completed_datetime, tat_min FROM tat_metrics)) AS repeated_rows
FROM tat_metrics
UNION ALL
SELECT 'tat_metrics' AS table_name, 'completed_datetime' AS column_name, 'TIMESTAMP_NTZ' AS data_type, count(*) AS rows,
    count(*) - count(completed_datetime) AS nulls, count(DISTINCT completed_datetime) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_id, created_datetime, completed_datetime, tat_min FROM tat_metrics)) AS repeated_rows
FROM tat_metrics
UNION ALL
SELECT 'tat_metrics' AS table_name, 'tat_min' AS column_name, 'DOUBLE' AS data_type, count(*) AS rows,
    count(*) - count(tat_min) AS nulls, count(DISTINCT tat_min) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_id, created_datetime, completed_datetime, tat_min FROM tat_metrics)) AS repeated_rows
FROM tat_metrics
UNION ALL
SELECT 'ai_model_responses' AS table_name, 'report_fk' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(report_fk) AS nulls, count(DISTINCT report_fk) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT report_fk, findings, created_at FROM ai_model_responses)) AS repeated_rows
FROM ai_model_responses
UNION ALL
SELECT 'ai_model_responses' AS table_name, 'findings' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(findings) AS nulls, count(DISTINCT findings) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT report_fk, findings, created_at FROM ai_model_responses)) AS repeated_rows
FROM ai_model_responses
UNION ALL
SELECT 'ai_model_responses' AS table_name, 'created_at' AS column_name, 'TIMESTAMP_NTZ' AS data_type, count(*) AS rows,
    count(*) - count(created_at) AS nulls, count(DISTINCT created_at) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT report_fk, findings, created_at FROM ai_model_responses)) AS repeated_rows
FROM ai_model_responses
UNION ALL
SELECT 'report_qcs' AS table_name, 'report_fk' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(report_fk) AS nulls, count(DISTINCT report_fk) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT report_fk, status, name, created_at FROM report_qcs)) AS repeated_rows
FROM report_qcs
UNION ALL
SELECT 'report_qcs' AS table_name, 'status' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT report_fk, status, name, created_at FROM report_qcs)) AS repeated_rows
FROM report_qcs
UNION ALL
SELECT 'report_qcs' AS table_name, 'name' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(name) AS nulls, count(DISTINCT name) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT report_fk, status, name, created_at FROM report_qcs)) AS repeated_rows
FROM report_qcs
UNION ALL
SELECT 'report_qcs' AS table_name, 'created_at' AS column_name, 'TIMESTAMP_NTZ' AS data_type, count(*) AS rows,
    count(*) - count(created_at) AS nulls, count(DISTINCT created_at) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT report_fk, status, name, created_at FROM report_qcs)) AS repeated_rows
FROM report_qcs
UNION ALL
SELECT 'ancillaries' AS table_name, 'id' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, first_name, last_name FROM ancillaries)) AS repeated_rows
FROM ancillaries
UNION ALL
SELECT 'ancillaries' AS table_name, 'first_name' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(first_name) AS nulls, count(DISTINCT first_name) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, first_name, last_name FROM ancillaries)) AS repeated_rows
FROM ancillaries
UNION ALL
SELECT 'ancillaries' AS table_name, 'last_name' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(last_name) AS nulls, count(DISTINCT last_name) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, first_name, last_name FROM ancillaries)) AS repeated_rows
FROM ancillaries
UNION ALL
SELECT 'ai_study_logs' AS table_name, 'study_fk' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(study_fk) AS nulls, count(DISTINCT study_fk) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_fk, reason_fk, created_at FROM ai_study_logs)) AS repeated_rows
FROM ai_study_logs
UNION ALL
SELECT 'ai_study_logs' AS table_name, 'reason_fk' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(reason_fk) AS nulls, count(DISTINCT reason_fk) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_fk, reason_fk, created_at FROM ai_study_logs)) AS repeated_rows
FROM ai_study_logs
UNION ALL
SELECT 'ai_study_logs' AS table_name, 'created_at' AS column_name, 'TIMESTAMP_NTZ' AS data_type, count(*) AS rows,
    count(*) - count(created_at) AS nulls, count(DISTINCT created_at) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT study_fk, reason_fk, created_at FROM ai_study_logs)) AS repeated_rows
FROM ai_study_logs
UNION ALL
SELECT 'ai_skip_reasons' AS table_name, 'id' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, reason FROM ai_skip_reasons)) AS repeated_rows
FROM ai_skip_reasons
UNION ALL
SELECT 'ai_skip_reasons' AS table_name, 'reason' AS column_name, 'STRING' AS data_type, count(*) AS rows,
    count(*) - count(reason) AS nulls, count(DISTINCT reason) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, reason FROM ai_skip_reasons)) AS repeated_rows
FROM ai_skip_reasons
UNION ALL
SELECT 'mod_studies' AS table_name, 'id' AS column_name, 'BIGINT' AS data_type, count(*) AS rows,
    count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM mod_studies)) AS repeated_rows
FROM mod_studies
