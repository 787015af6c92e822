-- Minutes from creation to first assignment of every study that was assigned.
WITH a AS (
    SELECT study_fk, min(created_at) AS first_assigned_at FROM study_statuses
    WHERE status = 'ASSIGNED' AND study_fk IS NOT NULL GROUP BY study_fk
)
SELECT s.id AS study_id, s.client_fk AS client_id, s.created_at, a.first_assigned_at,
    (epoch_us(a.first_assigned_at) - epoch_us(s.created_at)) / 60000000.0 AS minutes_to_assign
FROM studies s JOIN a ON a.study_fk = s.id
