-- Studies assigned again after their first terminal status.
WITH term AS (
    SELECT study_fk, min(created_at) AS first_terminal_at FROM study_statuses
    WHERE study_fk IS NOT NULL AND status IN ('MERGED', 'DELETED', 'COMPLETED') GROUP BY study_fk
), first_status AS (
    SELECT t.study_fk, min(x.status) AS first_terminal_status
    FROM term t JOIN study_statuses x ON x.study_fk = t.study_fk AND x.created_at = t.first_terminal_at
         AND x.status IN ('MERGED', 'DELETED', 'COMPLETED')
    GROUP BY t.study_fk
), again AS (
    SELECT t.study_fk, min(x.created_at) AS reopened_at
    FROM term t JOIN study_statuses x ON x.study_fk = t.study_fk AND x.status = 'ASSIGNED' AND x.created_at > t.first_terminal_at
    GROUP BY t.study_fk
)
SELECT t.study_fk AS study_id, t.first_terminal_at, f.first_terminal_status, a.reopened_at
FROM term t JOIN first_status f ON f.study_fk = t.study_fk JOIN again a ON a.study_fk = t.study_fk
