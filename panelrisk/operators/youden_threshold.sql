-- Threshold maximising TPR - FPR per run and outcome over each distinct score and +infinity;
-- ties to the highest threshold (compared exactly on integer numerators).
-- NaN is tested on the text form: a pushed-down isnan() filter over Parquet can miss NaN.
WITH latest AS (
    SELECT * FROM run_predictions
    WHERE patient_id_anon IS NOT NULL OR test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, target, split, patient_id_anon, test_id
        ORDER BY written_at DESC, score DESC NULLS LAST) = 1
), oof AS (
    SELECT run_id, target, patient_id_anon, score FROM latest
    WHERE split = 'oof' AND patient_id_anon IS NOT NULL AND score IS NOT NULL AND CAST(score AS VARCHAR) NOT IN ('nan', '-nan')
), clean AS (
    SELECT * FROM cohort_train
    WHERE patient_id_anon IN (
        SELECT patient_id_anon FROM cohort_train c GROUP BY patient_id_anon HAVING count(DISTINCT c) = 1)
    QUALIFY row_number() OVER (PARTITION BY patient_id_anon) = 1
), timed AS (
    SELECT patient_id_anon, evenements_hepatiques_majeurs, evenements_hepatiques_age_occur, death, death_age_occur,
           coalesce(Age_v22, Age_v21, Age_v20, Age_v19, Age_v18, Age_v17, Age_v16, Age_v15, Age_v14, Age_v13, Age_v12, Age_v11, Age_v10, Age_v9, Age_v8, Age_v7, Age_v6, Age_v5, Age_v4, Age_v3, Age_v2, Age_v1) AS last_age
    FROM clean
), labels AS (
    SELECT 'hepatic' AS target, patient_id_anon, CAST(evenements_hepatiques_majeurs AS INTEGER) AS label,
           coalesce(CASE WHEN evenements_hepatiques_majeurs = 1 THEN evenements_hepatiques_age_occur ELSE last_age END, 0.0) AS t
    FROM timed WHERE evenements_hepatiques_majeurs IS NOT NULL
    UNION ALL
    SELECT 'death', patient_id_anon, CAST(death AS INTEGER),
           coalesce(CASE WHEN death = 1 THEN death_age_occur ELSE last_age END, 0.0)
    FROM timed WHERE death IS NOT NULL
), scored AS (
    SELECT o.run_id, o.target, o.patient_id_anon, o.score AS s, l.label AS e, l.t
    FROM oof o JOIN labels l ON l.target = o.target AND l.patient_id_anon = o.patient_id_anon
)
, tot AS (
    SELECT run_id, target, sum(e) AS p, count(*) - sum(e) AS n FROM scored GROUP BY run_id, target
), cand AS (
    SELECT DISTINCT run_id, target, s AS c FROM scored
    UNION ALL
    SELECT DISTINCT run_id, target, 'Infinity'::DOUBLE FROM scored
), rates AS (
    SELECT c.run_id, c.target, c.c,
           count(x.s) FILTER (WHERE x.e = 1) AS tp, count(x.s) FILTER (WHERE x.e = 0) AS fp
    FROM cand c LEFT JOIN scored x ON x.run_id = c.run_id AND x.target = c.target AND x.s >= c.c
    GROUP BY c.run_id, c.target, c.c
), best AS (
    SELECT r.*, t.p, t.n FROM rates r JOIN tot t ON t.run_id = r.run_id AND t.target = r.target
    QUALIFY row_number() OVER (PARTITION BY r.run_id, r.target ORDER BY r.tp * t.n - r.fp * t.p DESC, r.c DESC) = 1
)
SELECT run_id, target,
       CASE WHEN p > 0 AND n > 0 THEN c END AS threshold,
       CASE WHEN p > 0 AND n > 0 THEN tp / p END AS tpr,
       CASE WHEN p > 0 AND n > 0 THEN fp / n END AS fpr,
       CASE WHEN p > 0 AND n > 0 THEN tp / p - fp / n END AS youden_j
FROM best
