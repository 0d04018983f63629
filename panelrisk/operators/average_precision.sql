-- Exact (non-interpolated) average precision per run and outcome; tied scores enter together.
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
, thresholds AS (
    SELECT run_id, target, s, count(*) AS n, sum(e) AS pos FROM scored GROUP BY run_id, target, s
), cumulative AS (
    SELECT run_id, target, s, pos,
           sum(n) OVER (PARTITION BY run_id, target ORDER BY s DESC) AS above,
           sum(pos) OVER (PARTITION BY run_id, target ORDER BY s DESC) AS tp
    FROM thresholds
), groups AS (
    SELECT run_id, target, sum(e) AS n_positive FROM scored GROUP BY run_id, target
)
SELECT g.run_id, g.target, g.n_positive,
       CASE WHEN g.n_positive = 0 THEN NULL
            ELSE (SELECT sum(c.pos / g.n_positive * (c.tp / c.above)) FROM cumulative c
                  WHERE c.run_id = g.run_id AND c.target = g.target) END AS average_precision
FROM groups g
