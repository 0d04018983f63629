-- Per outcome: mean blend vs rank blend vs best single run among eligible runs (a non-NaN out-of-fold
-- score for every labelled patient and a test score for every scored test id), by censored concordance.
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
    SELECT * FROM latest WHERE score IS NOT NULL AND CAST(score AS VARCHAR) NOT IN ('nan', '-nan')
), need_oof AS (
    SELECT target, count(*) AS n FROM labels GROUP BY target
), have_oof AS (
    SELECT v.run_id, v.target, count(DISTINCT v.patient_id_anon) AS n
    FROM valid v JOIN labels l ON l.target = v.target AND l.patient_id_anon = v.patient_id_anon
    WHERE v.split = 'oof' GROUP BY v.run_id, v.target
), need_test AS (
    SELECT target, count(DISTINCT test_id) AS n FROM latest WHERE split = 'test' GROUP BY target
), have_test AS (
    SELECT run_id, target, count(DISTINCT test_id) AS n FROM valid WHERE split = 'test' GROUP BY run_id, target
), elig AS (
    SELECT h.run_id, h.target FROM have_oof h
    JOIN need_oof n ON n.target = h.target
    LEFT JOIN have_test ht ON ht.run_id = h.run_id AND ht.target = h.target
    LEFT JOIN need_test nt ON nt.target = h.target
    WHERE h.n = n.n AND coalesce(ht.n, 0) = coalesce(nt.n, 0)
), p AS (
    SELECT v.* FROM valid v JOIN elig e ON e.run_id = v.run_id AND e.target = v.target
), ranked AS (
    SELECT p.*,
           (rank() OVER (PARTITION BY run_id, target, split ORDER BY score)
            + (count(*) OVER (PARTITION BY run_id, target, split, score) - 1) / 2.0)
           / count(*) OVER (PARTITION BY run_id, target, split) AS r
    FROM p
), cands AS (
    SELECT 'mean' AS candidate, target, patient_id_anon, avg(score) AS s FROM p WHERE split = 'oof'
    GROUP BY target, patient_id_anon
    UNION ALL
    SELECT 'rank', target, patient_id_anon, avg(r) FROM ranked WHERE split = 'oof' GROUP BY target, patient_id_anon
    UNION ALL
    SELECT 'run:' || run_id, target, patient_id_anon, score FROM p WHERE split = 'oof'
), cscored AS (
    SELECT c.candidate, c.target, c.s, l.label AS e, l.t
    FROM cands c JOIN labels l ON l.target = c.target AND l.patient_id_anon = c.patient_id_anon
), pairs AS (
    SELECT a.candidate, a.target, count(*) AS comparable,
           count(*) FILTER (WHERE a.s - b.s > 1e-8) AS concordant,
           count(*) FILTER (WHERE abs(a.s - b.s) <= 1e-8) AS tied
    FROM cscored a JOIN cscored b ON a.candidate = b.candidate AND a.target = b.target
    WHERE a.e = 1 AND (a.t < b.t OR (a.t = b.t AND b.e = 0))
    GROUP BY a.candidate, a.target
), ci AS (
    SELECT g.candidate, g.target,
           CASE WHEN coalesce(p.comparable, 0) = 0 THEN 0.5 ELSE (p.concordant + p.tied / 2.0) / p.comparable END AS cindex
    FROM (SELECT DISTINCT candidate, target FROM cscored) g
    LEFT JOIN pairs p ON p.candidate = g.candidate AND p.target = g.target
), best AS (
    SELECT target, substr(candidate, 5) AS best_single_run, cindex AS best_single_cindex FROM ci
    WHERE candidate LIKE 'run:%'
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY cindex DESC, substr(candidate, 5)) = 1
), per_target AS (
    SELECT target,
           max(cindex) FILTER (WHERE candidate = 'mean') AS mean_cindex,
           max(cindex) FILTER (WHERE candidate = 'rank') AS rank_cindex
    FROM ci GROUP BY target
)
SELECT t.target, CAST((SELECT count(*) FROM elig e WHERE e.target = t.target) AS INTEGER) AS n_runs,
       t.mean_cindex, t.rank_cindex,
       CASE WHEN t.rank_cindex > t.mean_cindex THEN 'rank' ELSE 'mean' END AS chosen_method,
       b.best_single_run, b.best_single_cindex,
       greatest(CASE WHEN t.rank_cindex > t.mean_cindex THEN t.rank_cindex ELSE t.mean_cindex END, b.best_single_cindex)
           AS reported_cindex
FROM per_target t JOIN best b ON b.target = t.target
