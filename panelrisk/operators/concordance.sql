-- Exact censored concordance per run and outcome on the age axis: pair (i, j) is
-- NaN is tested on the text form: a pushed-down isnan() filter over Parquet can miss NaN.
-- comparable when i is an event and t_i < t_j, or t_i = t_j and j is censored.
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
, pairs AS (
    SELECT a.run_id, a.target, count(*) AS comparable,
           count(*) FILTER (WHERE a.s - b.s > 1e-8) AS concordant,
           count(*) FILTER (WHERE abs(a.s - b.s) <= 1e-8) AS tied
    FROM scored a JOIN scored b ON a.run_id = b.run_id AND a.target = b.target
    WHERE a.e = 1 AND (a.t < b.t OR (a.t = b.t AND b.e = 0))
    GROUP BY a.run_id, a.target
), groups AS (
    SELECT run_id, target, count(*) AS n_patients, sum(e) AS n_events FROM scored GROUP BY run_id, target
)
SELECT g.run_id, g.target, g.n_patients, g.n_events,
       coalesce(p.comparable, 0) AS comparable, coalesce(p.concordant, 0) AS concordant, coalesce(p.tied, 0) AS tied,
       CASE WHEN coalesce(p.comparable, 0) = 0 THEN 0.5
            ELSE (p.concordant + p.tied / 2.0) / p.comparable END AS cindex
FROM groups g LEFT JOIN pairs p ON p.run_id = g.run_id AND p.target = g.target
