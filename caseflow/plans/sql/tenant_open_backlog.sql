-- Open studies of the 'ashvara' branches, whatever their creation month.
SELECT s.id AS study_id, s.client_fk AS client_id, b.client_name, s.created_at,
    (SELECT min(x.created_at) FROM study_statuses x WHERE x.study_fk = s.id) AS first_event_at,
    CAST(date_trunc('month', s.created_at) AS DATE) AS study_month
FROM studies s JOIN branches b ON b.id = s.client_fk
WHERE contains(lower(b.client_name), 'ashvara')
  AND NOT EXISTS (SELECT 1 FROM study_statuses t WHERE t.study_fk = s.id AND t.status IN ('MERGED', 'DELETED', 'COMPLETED'))
