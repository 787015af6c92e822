-- Minutes from each status event to the study's next one, per modality and status.
WITH events AS (
  SELECT DISTINCT study_fk, status, created_at FROM study_statuses WHERE study_fk IS NOT NULL
), lasted AS (
  SELECT study_fk, status,
         date_diff('microsecond', created_at, lead(created_at) OVER (PARTITION BY study_fk ORDER BY created_at, status)) AS us
  FROM events
), modality AS (
  SELECT id, CASE WHEN modalities = 'XRAY' AND regexp_extract(replace(coalesce(rules, ''), '\', ''), '"mod_study":"?([-+]?[0-9]*)', 1) IN ('43', '+43')
                  THEN 'XRAY Special' ELSE modalities END AS modality
  FROM studies
)
SELECT m.modality, l.status, count(*)::BIGINT AS events, count(us)::BIGINT AS ended_events, sum(us) / 60e6 AS total_minutes,
       sum(us) / count(us) / 60e6 AS avg_minutes, max(us) / 60e6 AS max_minutes
FROM lasted l LEFT JOIN modality m ON m.id = l.study_fk GROUP BY ALL
