-- Whether the latest known author of each study's reports is an automation account.
WITH lr AS (
    SELECT study_fk, arg_max(rad_fk, row(created_at, id)) FILTER (WHERE created_at IS NOT NULL AND rad_fk IS NOT NULL) AS latest_rad_fk
    FROM reports GROUP BY study_fk
)
SELECT s.id AS study_id, lr.latest_rad_fk,
    CASE WHEN lr.latest_rad_fk IN (4417, 4418, 4421, 5230, 5231, 6602, 6603) THEN 'BIONIC' ELSE 'NON-BIONIC' END AS out_report_type
FROM studies s LEFT JOIN lr ON lr.study_fk = s.id
