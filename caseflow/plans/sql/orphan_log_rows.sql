-- Rows of each child table whose parent key is NULL or points to no parent row.
SELECT 'study_statuses.study_fk' AS child, count(*) AS rows, count(*) FILTER (WHERE study_fk IS NULL) AS null_key_rows,
    count(*) FILTER (WHERE study_fk IS NOT NULL AND study_fk NOT IN (SELECT id FROM studies WHERE id IS NOT NULL)) AS orphan_rows FROM study_statuses
UNION ALL
SELECT 'reports.study_fk', count(*), count(*) FILTER (WHERE study_fk IS NULL),
    count(*) FILTER (WHERE study_fk IS NOT NULL AND study_fk NOT IN (SELECT id FROM studies WHERE id IS NOT NULL)) FROM reports
UNION ALL
SELECT 'tat_metrics.study_id', count(*), count(*) FILTER (WHERE study_id IS NULL),
    count(*) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT id FROM studies WHERE id IS NOT NULL)) FROM tat_metrics
UNION ALL
SELECT 'ai_study_logs.study_fk', count(*), count(*) FILTER (WHERE study_fk IS NULL),
    count(*) FILTER (WHERE study_fk IS NOT NULL AND study_fk NOT IN (SELECT id FROM studies WHERE id IS NOT NULL)) FROM ai_study_logs
UNION ALL
SELECT 'report_qcs.report_fk', count(*), count(*) FILTER (WHERE report_fk IS NULL),
    count(*) FILTER (WHERE report_fk IS NOT NULL AND report_fk NOT IN (SELECT id FROM reports WHERE id IS NOT NULL)) FROM report_qcs
UNION ALL
SELECT 'ai_model_responses.report_fk', count(*), count(*) FILTER (WHERE report_fk IS NULL),
    count(*) FILTER (WHERE report_fk IS NOT NULL AND report_fk NOT IN (SELECT id FROM reports WHERE id IS NOT NULL)) FROM ai_model_responses
