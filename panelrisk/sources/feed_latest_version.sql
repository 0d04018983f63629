-- Cleaned site feed, one row per record: the version ingested last
-- (then the greatest value_text, then filled before missing columns); measure names trimmed, lower-cased and
-- mapped to the export's base spelling; values parsed as plain decimals.
WITH named AS (
    SELECT *, CASE WHEN lower(trim(measure)) = 'γgt' THEN 'ggt' ELSE lower(trim(measure)) END AS m
    FROM visit_records
)
, clean AS (
SELECT
    record_id, patient_id_anon, site_code,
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
    value_text, unit, recorded_at, ingested_at, measure AS sent
FROM named
)
SELECT * EXCLUDE (sent) FROM clean
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY ingested_at DESC, value_text DESC NULLS LAST, visit DESC NULLS LAST, recorded_at DESC NULLS LAST, sent DESC NULLS LAST, unit DESC NULLS LAST, site_code DESC NULLS LAST, patient_id_anon DESC NULLS LAST) = 1
