-- Activity of every QC reviewer name over all history.
SELECT name, count(*) AS reviews, count(DISTINCT report_fk) AS reports_reviewed,
    count(*) FILTER (WHERE status IN ('REJECTED', 'EQC_REJECTED')) AS rejections,
    count(*) FILTER (WHERE status = 'EQC_REJECTED') AS eqc_rejections,
    min(created_at) AS first_review_at, max(created_at) AS last_review_at
FROM report_qcs WHERE name IS NOT NULL GROUP BY name
