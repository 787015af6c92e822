-- Breach flag of every turnaround row against the limit of the first matching rule.
WITH s AS (
    SELECT id, CASE WHEN modalities = 'XRAY'
                     AND coalesce(TRY_CAST(regexp_extract(coalesce(replace(rules, '\', ''), ''), '"mod_study":"?([-+]?[0-9]*)', 1) AS BIGINT), 0) = 43
                    THEN 'XRAY Special' ELSE modalities END AS modality
    FROM studies
)
SELECT m.study_id, s.modality, m.tat_min AS tat_minutes,
    CAST(CASE WHEN m.tat_min > (CASE WHEN modality = 'XRAY Special' THEN 180 WHEN modality LIKE '%XRAY%' THEN 60 WHEN modality LIKE '%CT%' THEN 180 WHEN modality LIKE '%MRI%' THEN 240 WHEN modality LIKE '%NM%' THEN 1440 END) THEN 1 ELSE 0 END AS INTEGER) AS tat_breach
FROM tat_metrics m LEFT JOIN s ON s.id = m.study_id
