-- Procedure name, count, mod_study code and display modality of every study, read from its rules text.
WITH s AS (
    SELECT id, modalities, coalesce(replace(rules, '\', ''), '') AS c FROM studies
)
SELECT
    id AS study_id,
    array_to_string(regexp_extract_all(
        regexp_extract(c, '"list":\s*(\[(?:"[^"]*"|[^\[\]"]+|\[(?:"[^"]*"|[^\[\]"]+|\[(?:"[^"]*"|[^\[\]"]+)*\])*\])*\]|"[^"]*")', 1),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'), ' ') AS study_name,
    CAST(CASE WHEN json_valid(c) AND json_type(c, '$.list') = 'ARRAY' THEN json_array_length(c, '$.list') ELSE 0 END AS BIGINT) AS study_count,
    coalesce(TRY_CAST(regexp_extract(c, '"mod_study":"?([-+]?[0-9]*)', 1) AS BIGINT), 0) AS mod_study_code,
    CASE WHEN modalities = 'XRAY' AND coalesce(TRY_CAST(regexp_extract(c, '"mod_study":"?([-+]?[0-9]*)', 1) AS BIGINT), 0) = 43
         THEN 'XRAY Special' ELSE modalities END AS modality
FROM s
