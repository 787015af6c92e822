-- Digits-only age reading and the Pediatric / Elder group of every study.
SELECT id AS study_id, patient_age,
    CASE WHEN patient_age IS NULL THEN NULL
         ELSE coalesce(TRY_CAST(regexp_replace(patient_age, '[^0-9]', '', 'g') AS INTEGER), 0) END AS age_digits_value,
    CASE WHEN coalesce(TRY_CAST(regexp_replace(patient_age, '[^0-9]', '', 'g') AS INTEGER), 0) < 15
              AND patient_age IS NOT NULL THEN 'Pediatric' ELSE 'Elder' END AS patient_type
FROM studies
