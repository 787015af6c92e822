-- Row count of each of the eleven tables copied from the warehouse.
SELECT 'studies' AS table_name, count(*) AS rows FROM studies
UNION ALL
SELECT 'branches' AS table_name, count(*) AS rows FROM branches
UNION ALL
SELECT 'study_statuses' AS table_name, count(*) AS rows FROM study_statuses
UNION ALL
SELECT 'reports' AS table_name, count(*) AS rows FROM reports
UNION ALL
SELECT 'tat_metrics' AS table_name, count(*) AS rows FROM tat_metrics
UNION ALL
SELECT 'ai_model_responses' AS table_name, count(*) AS rows FROM ai_model_responses
UNION ALL
SELECT 'report_qcs' AS table_name, count(*) AS rows FROM report_qcs
UNION ALL
SELECT 'ancillaries' AS table_name, count(*) AS rows FROM ancillaries
UNION ALL
SELECT 'ai_study_logs' AS table_name, count(*) AS rows FROM ai_study_logs
UNION ALL
SELECT 'ai_skip_reasons' AS table_name, count(*) AS rows FROM ai_skip_reasons
UNION ALL
SELECT 'mod_studies' AS table_name, count(*) AS rows FROM mod_studies
