-- Turnaround rows that contradict their own timestamps, with the first issue that applies.
WITH m AS (
    SELECT *, (epoch_us(completed_datetime) - epoch_us(created_datetime)) / 60000000.0 AS computed_minutes FROM tat_metrics
), i AS (
    SELECT *, CASE WHEN tat_min IS NULL THEN 'missing_tat'
                   WHEN completed_datetime IS NULL THEN 'missing_completion'
                   WHEN tat_min < 0 THEN 'negative'
                   WHEN abs(tat_min - computed_minutes) > 0.01 THEN 'mismatch' END AS issue
    FROM m
)
SELECT study_id, created_datetime, completed_datetime, tat_min, computed_minutes, issue FROM i WHERE issue IS NOT NULL
