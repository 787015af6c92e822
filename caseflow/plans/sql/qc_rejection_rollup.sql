-- QC reviews rolled up to studies through their report versions.
WITH q AS (
    SELECT r.study_fk, q.status, q.name, q.created_at, a.first_name || ' ' || a.last_name AS author_name
    FROM report_qcs q JOIN reports r ON r.id = q.report_fk LEFT JOIN ancillaries a ON a.id = r.rad_fk
)
SELECT study_fk AS study_id,
    count(*) FILTER (WHERE status IN ('REJECTED', 'EQC_REJECTED')) AS rejected_reports,
    count(*) FILTER (WHERE status = 'EQC_REJECTED') AS eqc_rejected_times,
    count(*) FILTER (WHERE status = 'EQC_REJECTED') > 0 AS eqc_rejected,
    max(created_at) FILTER (WHERE status IN ('REJECTED', 'EQC_REJECTED')) AS rejection_time,
    arg_max(author_name, row(created_at, author_name)) FILTER (WHERE status IN ('REJECTED', 'EQC_REJECTED') AND author_name IS NOT NULL) AS rejected_rad_name,
    max(name) AS qc_name
FROM q GROUP BY study_fk
