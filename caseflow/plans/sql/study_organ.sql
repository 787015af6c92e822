-- Last word of every study's procedure name.
WITH s AS (
    SELECT id, coalesce(replace(rules, '\', ''), '') AS c FROM studies
), n AS (
    SELECT id, array_to_string(regexp_extract_all(
            regexp_extract(c, '"list":\s*(\[(?:"[^"]*"|[^\[\]"]+|\[(?:"[^"]*"|[^\[\]"]+|\[(?:"[^"]*"|[^\[\]"]+)*\])*\])*\]|"[^"]*")', 1),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'), ' ') AS study_name
    FROM s
)
SELECT id AS study_id, study_name,
    CASE WHEN strpos(study_name, ' ') = 0 THEN study_name ELSE regexp_extract(study_name, '([^ ]*)$', 1) END AS organ
FROM n
