-- Mean of every run's current non-NaN score per target, split and patient or scoring id.
-- NaN is tested on the text form: a pushed-down isnan() filter over Parquet can miss NaN.
WITH latest AS (
    SELECT * FROM run_predictions
    WHERE patient_id_anon IS NOT NULL OR test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, target, split, patient_id_anon, test_id
        ORDER BY written_at DESC, score DESC NULLS LAST) = 1
)
SELECT target, split, patient_id_anon, test_id, avg(score) AS score, CAST(count(*) AS INTEGER) AS n_runs
FROM latest
WHERE score IS NOT NULL AND CAST(score AS VARCHAR) NOT IN ('nan', '-nan')
GROUP BY target, split, patient_id_anon, test_id
