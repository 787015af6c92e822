-- Assignment rows and distinct studies per clock hour of the status log.
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS assignments, count(DISTINCT study_fk) AS studies
FROM study_statuses WHERE status = 'ASSIGNED' GROUP BY 1
