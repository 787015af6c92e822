-- Studies with more than one turnaround row.
WITH d AS (
    SELECT study_id, count(*) AS n FROM tat_metrics GROUP BY study_id, created_datetime, completed_datetime, tat_min
)
SELECT g.study_id, g.metrics_rows, d2.distinct_rows, g.metrics_rows > d2.distinct_rows AS exact_repeat, g.min_tat, g.max_tat
FROM (SELECT study_id, count(*) AS metrics_rows, min(tat_min) AS min_tat, max(tat_min) AS max_tat FROM tat_metrics GROUP BY study_id) g
JOIN (SELECT study_id, count(*) AS distinct_rows FROM d GROUP BY study_id) d2 ON d2.study_id IS NOT DISTINCT FROM g.study_id
WHERE g.metrics_rows >= 2
