-- Per run: 0.3 x death concordance + 0.7 x hepatic concordance (0.5 for an outcome without scores)
-- and the mean of the two average precisions.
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
    SELECT run_id, target, sum(e) AS n_positive FROM scored GROUP BY run_id, target
), ci AS (
    SELECT g.run_id, g.target,
           CASE WHEN coalesce(p.comparable, 0) = 0 THEN 0.5
                ELSE (p.concordant + p.tied / 2.0) / p.comparable END AS cindex
    FROM groups g LEFT JOIN pairs p ON p.run_id = g.run_id AND p.target = g.target
), thresholds AS (
    SELECT run_id, target, s, count(*) AS n, sum(e) AS pos FROM scored GROUP BY run_id, target, s
), cumulative AS (
    SELECT run_id, target, s, pos,
           sum(n) OVER (PARTITION BY run_id, target ORDER BY s DESC) AS above,
           sum(pos) OVER (PARTITION BY run_id, target ORDER BY s DESC) AS tp
    FROM thresholds
), ap AS (
    SELECT c.run_id, c.target,
           CASE WHEN g.n_positive = 0 THEN NULL ELSE sum(c.pos / g.n_positive * (c.tp / c.above)) END AS average_precision
    FROM cumulative c JOIN groups g ON g.run_id = c.run_id AND g.target = c.target
    GROUP BY c.run_id, c.target, g.n_positive
), runs AS (
    SELECT DISTINCT run_id FROM run_predictions
), combined AS (
    SELECT r.run_id,
           coalesce(max(ci.cindex) FILTER (WHERE ci.target = 'hepatic'), 0.5) AS cindex_hepatic,
           coalesce(max(ci.cindex) FILTER (WHERE ci.target = 'death'), 0.5) AS cindex_death
    FROM runs r LEFT JOIN ci ON ci.run_id = r.run_id
    GROUP BY r.run_id
), mean_ap AS (
    SELECT r.run_id,
           (max(ap.average_precision) FILTER (WHERE ap.target = 'hepatic')
            + max(ap.average_precision) FILTER (WHERE ap.target = 'death')) / 2 AS mean_average_precision
    FROM runs r LEFT JOIN ap ON ap.run_id = r.run_id
    GROUP BY r.run_id
), scores AS (
    SELECT c.run_id, c.cindex_hepatic, c.cindex_death,
           0.3 * c.cindex_death + 0.7 * c.cindex_hepatic AS combined_score, m.mean_average_precision
    FROM combined c JOIN mean_ap m ON m.run_id = c.run_id
)
SELECT run_id, cindex_hepatic, cindex_death, combined_score, mean_average_precision FROM scores
