-- Studies per month and 'ashvara' branch over all history, with completed, open and deleted-or-merged counts.
WITH f AS (
    SELECT study_fk, bool_or(status = 'COMPLETED') AS completed, bool_or(status IN ('MERGED', 'DELETED', 'COMPLETED')) AS terminal,
        bool_or(status IN ('DELETED', 'MERGED')) AS deleted_or_merged
    FROM study_statuses WHERE study_fk IS NOT NULL GROUP BY study_fk
)
SELECT CAST(date_trunc('month', s.created_at) AS DATE) AS month, s.client_fk AS client_id, max(b.client_name) AS client_name,
    count(*) AS studies, count(*) FILTER (WHERE coalesce(f.completed, false)) AS completed_studies,
    count(*) FILTER (WHERE NOT coalesce(f.terminal, false)) AS open_studies,
    count(*) FILTER (WHERE coalesce(f.deleted_or_merged, false)) AS deleted_or_merged
FROM studies s JOIN branches b ON b.id = s.client_fk LEFT JOIN f ON f.study_fk = s.id
WHERE contains(lower(b.client_name), 'ashvara')
GROUP BY 1, 2
