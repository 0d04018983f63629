-- Per patient (of the feed or the training export) and each of the 13 bases:
-- summaries of the non-null values of the cleaned feed with a visit number.
WITH named AS (
    SELECT *, CASE WHEN lower(trim(measure)) = 'γgt' THEN 'ggt' ELSE lower(trim(measure)) END AS m
    FROM visit_records
), cleaned AS (
    SELECT
        record_id, patient_id_anon, site_code, unit, ingested_at, value_text,
        CASE m
            WHEN 'age' THEN 'Age'
            WHEN 'bmi' THEN 'BMI'
            WHEN 'fibs_stiffness_med_bm_1' THEN 'fibs_stiffness_med_BM_1'
            WHEN 'fibrotest_bm_2' THEN 'fibrotest_BM_2'
            WHEN 'aixp_aix_result_bm_3' THEN 'aixp_aix_result_BM_3'
            ELSE m
        END AS measure,
        CAST(visit AS INTEGER) AS visit,
        TRY_CAST(regexp_extract(value_text, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS value,
        recorded_at, named.measure AS sent
    FROM named
), clean AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY record_id
        ORDER BY ingested_at DESC, value_text DESC NULLS LAST, visit DESC NULLS LAST, recorded_at DESC NULLS LAST, sent DESC NULLS LAST, unit DESC NULLS LAST, site_code DESC NULLS LAST, patient_id_anon DESC NULLS LAST) = 1
), obs AS (
    SELECT * FROM clean WHERE visit IS NOT NULL AND value IS NOT NULL
), firsts AS (
    SELECT patient_id_anon, measure, value AS first_value FROM obs
    QUALIFY row_number() OVER (PARTITION BY patient_id_anon, measure
                               ORDER BY visit, recorded_at DESC, record_id DESC) = 1
), lasts AS (
    SELECT patient_id_anon, measure, value AS last_value FROM obs
    QUALIFY row_number() OVER (PARTITION BY patient_id_anon, measure
                               ORDER BY visit DESC, recorded_at DESC, record_id DESC) = 1
), stats AS (
    SELECT patient_id_anon, measure, count(*) AS observed_count, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value,
           min(visit) AS first_observed_visit, max(visit) AS last_observed_visit
    FROM obs GROUP BY patient_id_anon, measure
), patients AS (
    SELECT patient_id_anon FROM visit_records UNION SELECT patient_id_anon FROM cohort_train
), bases(measure) AS (
    VALUES ('Age'), ('BMI'), ('fibs_stiffness_med_BM_1'), ('alt'), ('ast'), ('bilirubin'), ('chol'),
           ('ggt'), ('gluc_fast'), ('plt'), ('triglyc'), ('fibrotest_BM_2'), ('aixp_aix_result_BM_3')
)
SELECT p.patient_id_anon, b.measure, coalesce(s.observed_count, 0) AS observed_count,
       f.first_value, l.last_value, s.min_value, s.max_value, s.mean_value, s.std_value,
       CAST(coalesce(s.first_observed_visit, 0) AS INTEGER) AS first_observed_visit,
       CAST(coalesce(s.last_observed_visit, 0) AS INTEGER) AS last_observed_visit
FROM patients p CROSS JOIN bases b
LEFT JOIN stats s ON s.patient_id_anon = p.patient_id_anon AND s.measure = b.measure
LEFT JOIN firsts f ON f.patient_id_anon = p.patient_id_anon AND f.measure = b.measure
LEFT JOIN lasts l ON l.patient_id_anon = p.patient_id_anon AND l.measure = b.measure
WHERE p.patient_id_anon IS NOT NULL
