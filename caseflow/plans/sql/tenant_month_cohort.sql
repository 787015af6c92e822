-- Studies of branches whose lower-cased name contains 'ashvara', created from the first of the month of the
-- newest study through that study's date.
WITH params AS (SELECT CAST(max(created_at) AS DATE) AS as_of FROM studies)
SELECT s.id AS study_id, s.client_fk AS client_id, b.client_name, s.created_at, CAST(s.created_at AS DATE) AS study_date
FROM studies s JOIN branches b ON s.client_fk = b.id, params p
WHERE contains(lower(b.client_name), 'ashvara')
  AND CAST(s.created_at AS DATE) BETWEEN CAST(date_trunc('month', p.as_of) AS DATE) AND p.as_of
