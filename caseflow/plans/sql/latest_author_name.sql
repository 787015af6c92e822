-- Full name of the latest known author of each study's reports.
WITH lr AS (
    SELECT study_fk, arg_max(rad_fk, row(created_at, id)) FILTER (WHERE created_at IS NOT NULL AND rad_fk IS NOT NULL) AS latest_rad_fk
    FROM reports GROUP BY study_fk
)
SELECT lr.study_fk AS study_id, lr.latest_rad_fk, a.first_name || ' ' || a.last_name AS author_name
FROM lr LEFT JOIN ancillaries a ON a.id = lr.latest_rad_fk
