-- Rank-average blend: per run, target and split the average rank of each non-NaN score
-- divided by the group's count, then the mean over runs per target, split and patient or scoring id.
-- NaN is tested on the text form: a pushed-down isnan() filter over Parquet can miss NaN.
WITH latest AS (
    SELECT * FROM run_predictions
    WHERE patient_id_anon IS NOT NULL OR test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, target, split, patient_id_anon, test_id
        ORDER BY written_at DESC, score DESC NULLS LAST) = 1
), v AS (
    SELECT * FROM latest WHERE score IS NOT NULL AND CAST(score AS VARCHAR) NOT IN ('nan', '-nan')
), r AS (
    SELECT target, split, patient_id_anon, test_id,
           (rank() OVER (PARTITION BY run_id, target, split ORDER BY score)
            + (count(*) OVER (PARTITION BY run_id, target, split, score) - 1) / 2.0)
           / count(*) OVER (PARTITION BY run_id, target, split) AS r
    FROM v
)
SELECT target, split, patient_id_anon, test_id, avg(r) AS score, CAST(count(*) AS INTEGER) AS n_runs
FROM r GROUP BY target, split, patient_id_anon, test_id
