-- Per outcome: blend (1 - w) * r037 + w * r035 for w = 0, 0.05, ..., 1 over patients with a label and
-- non-NaN scores in both runs; the weight with the highest censored concordance (ties: smallest w).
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
), valid AS (
    SELECT * FROM latest
    WHERE split = 'oof' AND patient_id_anon IS NOT NULL AND score IS NOT NULL
      AND CAST(score AS VARCHAR) NOT IN ('nan', '-nan')
), both_runs AS (
    SELECT a.target, a.patient_id_anon, a.score AS sa, b.score AS sb, l.label AS e, l.t
    FROM valid a
    JOIN valid b ON b.target = a.target AND b.patient_id_anon = a.patient_id_anon AND b.run_id = 'r035'
    JOIN labels l ON l.target = a.target AND l.patient_id_anon = a.patient_id_anon
    WHERE a.run_id = 'r037'
), grid AS (
    SELECT b.*, w.i / 20.0 AS weight, (1 - w.i / 20.0) * b.sa + (w.i / 20.0) * b.sb AS s
    FROM both_runs b, range(0, 21) w(i)
), pairs AS (
    SELECT x.target, x.weight, count(*) AS comparable,
           count(*) FILTER (WHERE x.s - y.s > 1e-8) AS concordant,
           count(*) FILTER (WHERE abs(x.s - y.s) <= 1e-8) AS tied
    FROM grid x JOIN grid y ON x.target = y.target AND x.weight = y.weight
    WHERE x.e = 1 AND (x.t < y.t OR (x.t = y.t AND y.e = 0))
    GROUP BY x.target, x.weight
), ci AS (
    SELECT g.target, g.weight, g.n,
           CASE WHEN coalesce(p.comparable, 0) = 0 THEN 0.5 ELSE (p.concordant + p.tied / 2.0) / p.comparable END AS cindex
    FROM (SELECT target, weight, count(*) AS n FROM grid GROUP BY target, weight) g
    LEFT JOIN pairs p ON p.target = g.target AND p.weight = g.weight
), chosen AS (
    SELECT * FROM ci QUALIFY row_number() OVER (PARTITION BY target ORDER BY cindex DESC, weight) = 1
)
SELECT c.target, c.weight, c.cindex AS blend_cindex,
       (SELECT cindex FROM ci WHERE ci.target = c.target AND ci.weight = 0) AS first_cindex,
       (SELECT cindex FROM ci WHERE ci.target = c.target AND ci.weight = 1) AS second_cindex,
       c.n AS n_patients
FROM chosen c
