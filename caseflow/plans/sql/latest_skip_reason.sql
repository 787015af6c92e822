-- Latest logged automation skip reason of each study, with its lookup row.
WITH l AS (
    SELECT study_fk, arg_max(reason_fk, row(created_at, reason_fk)) FILTER (WHERE reason_fk IS NOT NULL) AS latest_reason_fk
    FROM ai_study_logs GROUP BY study_fk
)
SELECT l.study_fk AS study_id, l.latest_reason_fk, r.id AS reason_id, r.reason
FROM l LEFT JOIN ai_skip_reasons r ON r.id = l.latest_reason_fk
