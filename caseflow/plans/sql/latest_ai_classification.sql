-- Latest non-NULL AI findings of each report and the classification they state.
WITH f AS (
    SELECT report_fk, arg_max(findings, row(created_at, findings)) FILTER (WHERE findings IS NOT NULL) AS latest_findings
    FROM ai_model_responses WHERE report_fk IS NOT NULL GROUP BY report_fk
)
SELECT report_fk, latest_findings,
    CASE WHEN json_valid(latest_findings)
              AND json_type(latest_findings, '$.findings.case_type.classification') = 'VARCHAR'
              AND json_extract_string(latest_findings, '$.findings.case_type.classification') <> ''
         THEN json_extract_string(latest_findings, '$.findings.case_type.classification')
         ELSE 'No Classification Found' END AS classification
FROM f
