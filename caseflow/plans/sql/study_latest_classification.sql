-- AI classification of the latest response to each study's latest report.
WITH lr AS (
    SELECT study_fk, arg_max(id, row(created_at, id)) FILTER (WHERE created_at IS NOT NULL) AS latest_report_id
    FROM reports GROUP BY study_fk
), f AS (
    SELECT report_fk, arg_max(findings, row(created_at, findings)) FILTER (WHERE findings IS NOT NULL) AS latest_findings
    FROM ai_model_responses WHERE report_fk IS NOT NULL GROUP BY report_fk
)
SELECT lr.study_fk AS study_id, lr.latest_report_id,
    CASE WHEN json_valid(f.latest_findings)
              AND json_type(f.latest_findings, '$.findings.case_type.classification') = 'VARCHAR'
              AND json_extract_string(f.latest_findings, '$.findings.case_type.classification') <> ''
         THEN json_extract_string(f.latest_findings, '$.findings.case_type.classification')
         ELSE 'No Classification Found' END AS classification
FROM lr LEFT JOIN f ON f.report_fk = lr.latest_report_id
