-- First event, first assignment, last completion and event count of every study in the status log.
SELECT study_fk AS study_id,
    min(created_at) AS first_event_at,
    min(created_at) FILTER (WHERE status = 'ASSIGNED') AS first_assigned_at,
    max(created_at) FILTER (WHERE status = 'COMPLETED') AS last_completed_at,
    count(*) AS events
FROM study_statuses WHERE study_fk IS NOT NULL GROUP BY study_fk
