-- Reports, QC reviews and rejections per report author over all history.
WITH q AS (
    SELECT report_fk, count(*) AS qc, count(*) FILTER (WHERE status IN ('REJECTED', 'EQC_REJECTED')) AS rej,
        count(*) FILTER (WHERE status = 'EQC_REJECTED') AS eqc
    FROM report_qcs GROUP BY report_fk
), g AS (
    SELECT r.rad_fk, count(*) AS reports, count(q.report_fk) AS reviewed_reports,
        CAST(coalesce(sum(q.qc), 0) AS BIGINT) AS qc_rows, CAST(coalesce(sum(q.rej), 0) AS BIGINT) AS rejections,
        CAST(coalesce(sum(q.eqc), 0) AS BIGINT) AS eqc_rejections
    FROM reports r LEFT JOIN q ON q.report_fk = r.id WHERE r.rad_fk IS NOT NULL GROUP BY r.rad_fk
)
SELECT g.rad_fk, a.first_name || ' ' || a.last_name AS author_name, g.reports, g.reviewed_reports, g.qc_rows,
    g.rejections, g.eqc_rejections, CASE WHEN g.qc_rows > 0 THEN CAST(g.rejections AS DOUBLE) / g.qc_rows END AS rejection_rate
FROM g LEFT JOIN ancillaries a ON a.id = g.rad_fk
