-- Studies that never reached a merged, deleted or completed status.
SELECT s.id AS study_id, s.client_fk AS client_id, s.created_at,
    (SELECT min(x.created_at) FROM study_statuses x WHERE x.study_fk = s.id) AS first_event_at
FROM studies s
WHERE NOT EXISTS (SELECT 1 FROM study_statuses t WHERE t.study_fk = s.id AND t.status IN ('MERGED', 'DELETED', 'COMPLETED'))
