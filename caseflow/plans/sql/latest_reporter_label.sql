-- User on each study's latest REPORTED event and whether it is an automation account.
WITH r AS (
    SELECT study_fk AS study_id,
        arg_max(by_user_fk, row(created_at, by_user_fk)) FILTER (WHERE by_user_fk IS NOT NULL) AS latest_reporter_fk
    FROM study_statuses
    WHERE status = 'REPORTED' AND study_fk IS NOT NULL
    GROUP BY study_fk
)
SELECT study_id, latest_reporter_fk,
    CASE WHEN latest_reporter_fk IN (4417, 4418, 4421, 5230, 5231, 6602, 6603) THEN 'BIONIC' ELSE 'NON-BIONIC' END AS reported_as
FROM r
