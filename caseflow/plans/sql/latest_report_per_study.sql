-- Latest report version, its time and the latest known author of every study with reports.
SELECT study_fk AS study_id,
    arg_max(id, row(created_at, id)) FILTER (WHERE created_at IS NOT NULL) AS latest_report_id,
    max(created_at) AS latest_report_time,
    arg_max(rad_fk, row(created_at, id)) FILTER (WHERE created_at IS NOT NULL AND rad_fk IS NOT NULL) AS latest_rad_fk,
    count(*) AS report_versions
FROM reports
GROUP BY study_fk
