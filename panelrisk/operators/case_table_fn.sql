-- Per outcome, the thirty lowest-scored hard fn cases of run r042 with display columns.
WITH latest AS (
    SELECT * FROM run_predictions
    WHERE patient_id_anon IS NOT NULL OR test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, target, split, patient_id_anon, test_id
        ORDER BY written_at DESC, score DESC NULLS LAST) = 1
), oof AS (
    SELECT target, patient_id_anon,
           CASE WHEN CAST(score AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE score END AS score
    FROM latest WHERE split = 'oof' AND run_id = 'r042' AND patient_id_anon IS NOT NULL
), clean AS (
    SELECT * FROM cohort_train
    WHERE patient_id_anon IN (
        SELECT patient_id_anon FROM cohort_train c GROUP BY patient_id_anon HAVING count(DISTINCT c) = 1)
    QUALIFY row_number() OVER (PARTITION BY patient_id_anon) = 1
), master AS (
    SELECT c.patient_id_anon, c.gender, c.T2DM, c.Hypertension, c.Dyslipidaemia, c.bariatric_surgery,
           CAST(c.evenements_hepatiques_majeurs AS INTEGER) AS evenements_hepatiques_majeurs,
           c.evenements_hepatiques_age_occur,
           CAST(c.death AS INTEGER) AS death, c.death_age_occur,
           h.score AS hepatic_score, d.score AS death_score
    FROM clean c
    LEFT JOIN oof h ON h.patient_id_anon = c.patient_id_anon AND h.target = 'hepatic'
    LEFT JOIN oof d ON d.patient_id_anon = c.patient_id_anon AND d.target = 'death'
), analysed AS (
    SELECT 'hepatic' AS target, patient_id_anon, evenements_hepatiques_majeurs AS label, hepatic_score AS score,
           evenements_hepatiques_age_occur AS event_age
    FROM master WHERE evenements_hepatiques_majeurs IS NOT NULL AND hepatic_score IS NOT NULL
    UNION ALL
    SELECT 'death', patient_id_anon, death, death_score, death_age_occur
    FROM master WHERE death IS NOT NULL AND death_score IS NOT NULL
), cuts AS (
    SELECT target,
           coalesce(quantile_cont(score, 0.25) FILTER (WHERE label = 1), 0.0) AS pos_low,
           coalesce(quantile_cont(score, 0.75) FILTER (WHERE label = 1), 1.0) AS pos_high,
           coalesce(quantile_cont(score, 0.25) FILTER (WHERE label = 0), 0.0) AS neg_low,
           coalesce(quantile_cont(score, 0.90) FILTER (WHERE label = 0), 1.0) AS neg_high
    FROM analysed GROUP BY target
), tot AS (
    SELECT target, sum(label) AS p, count(*) - sum(label) AS n FROM analysed GROUP BY target
), cand AS (
    SELECT DISTINCT target, score AS c FROM analysed
    UNION ALL
    SELECT DISTINCT target, 'Infinity'::DOUBLE FROM analysed
), rates AS (
    SELECT c.target, c.c, count(x.score) FILTER (WHERE x.label = 1) AS tp, count(x.score) FILTER (WHERE x.label = 0) AS fp
    FROM cand c LEFT JOIN analysed x ON x.target = c.target AND x.score >= c.c
    GROUP BY c.target, c.c
), youden AS (
    SELECT r.target, CASE WHEN t.p > 0 AND t.n > 0 THEN r.c END AS thr
    FROM rates r JOIN tot t ON t.target = r.target
    QUALIFY row_number() OVER (PARTITION BY r.target ORDER BY r.tp * t.n - r.fp * t.p DESC, r.c DESC) = 1
), b AS (
    SELECT a.target, a.patient_id_anon, a.label, a.score, y.thr,
           CASE WHEN a.label = 0 AND a.score <= k.neg_low THEN 'well_ranked_negative'
                WHEN a.label = 1 AND a.score >= k.pos_high THEN 'well_ranked_positive'
                WHEN a.label = 0 AND a.score >= k.neg_high THEN 'hard_fp'
                WHEN a.label = 1 AND a.score <= k.pos_low THEN 'hard_fn'
                ELSE 'ambiguous' END AS error_bucket
    FROM analysed a JOIN cuts k ON k.target = a.target LEFT JOIN youden y ON y.target = a.target
), ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY target) AS n,
           row_number() OVER (PARTITION BY target ORDER BY score, patient_id_anon) AS r,
           rank() OVER (PARTITION BY target ORDER BY score)
               + (count(*) OVER (PARTITION BY target, score) - 1) / 2.0 AS avg_rank
    FROM analysed
), deciles AS (
    SELECT target, patient_id_anon, label, score, event_age, avg_rank / n AS score_rank_pct,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((r - 1) * 10.0 / (n - 1)) AS INTEGER)) END AS score_decile
    FROM ranked
), bv AS (
    SELECT patient_id_anon,
           coalesce(Age_v22, Age_v21, Age_v20, Age_v19, Age_v18, Age_v17, Age_v16, Age_v15, Age_v14, Age_v13, Age_v12, Age_v11, Age_v10, Age_v9, Age_v8, Age_v7, Age_v6, Age_v5, Age_v4, Age_v3, Age_v2, Age_v1) AS age,
           list_avg(list_filter([BMI_v1, BMI_v2, BMI_v3, BMI_v4, BMI_v5, BMI_v6, BMI_v7, BMI_v8, BMI_v9, BMI_v10, BMI_v11, BMI_v12, BMI_v13, BMI_v14, BMI_v15, BMI_v16, BMI_v17, BMI_v18, BMI_v19, BMI_v20, BMI_v21, BMI_v22], lambda x: x IS NOT NULL)) AS bmi,
           CAST(Age_v1 IS NOT NULL AS INTEGER) + CAST(Age_v2 IS NOT NULL AS INTEGER) + CAST(Age_v3 IS NOT NULL AS INTEGER) + CAST(Age_v4 IS NOT NULL AS INTEGER) + CAST(Age_v5 IS NOT NULL AS INTEGER) + CAST(Age_v6 IS NOT NULL AS INTEGER) + CAST(Age_v7 IS NOT NULL AS INTEGER) + CAST(Age_v8 IS NOT NULL AS INTEGER) + CAST(Age_v9 IS NOT NULL AS INTEGER) + CAST(Age_v10 IS NOT NULL AS INTEGER) + CAST(Age_v11 IS NOT NULL AS INTEGER) + CAST(Age_v12 IS NOT NULL AS INTEGER) + CAST(Age_v13 IS NOT NULL AS INTEGER) + CAST(Age_v14 IS NOT NULL AS INTEGER) + CAST(Age_v15 IS NOT NULL AS INTEGER) + CAST(Age_v16 IS NOT NULL AS INTEGER) + CAST(Age_v17 IS NOT NULL AS INTEGER) + CAST(Age_v18 IS NOT NULL AS INTEGER) + CAST(Age_v19 IS NOT NULL AS INTEGER) + CAST(Age_v20 IS NOT NULL AS INTEGER) + CAST(Age_v21 IS NOT NULL AS INTEGER) + CAST(Age_v22 IS NOT NULL AS INTEGER) AS cov
    FROM clean
), band_rows AS (
SELECT patient_id_anon,
       CASE WHEN age >= 0 AND age <= 45 THEN '<=45' WHEN age > 45 AND age <= 55 THEN '46-55'
            WHEN age > 55 AND age <= 65 THEN '56-65' WHEN age > 65 AND age <= 200 THEN '66+' ELSE 'nan' END AS age_band,
       CASE WHEN bmi >= 0 AND bmi <= 25 THEN 'normal_or_less' WHEN bmi > 25 AND bmi <= 30 THEN 'overweight'
            WHEN bmi > 30 AND bmi <= 35 THEN 'obesity_I' WHEN bmi > 35 AND bmi <= 100 THEN 'obesity_II_plus'
            ELSE 'nan' END AS bmi_band,
       CASE WHEN cov >= -1 AND cov <= 6 THEN 'sparse' WHEN cov > 6 AND cov <= 12 THEN 'medium'
            WHEN cov > 12 AND cov <= 100 THEN 'dense' ELSE 'nan' END AS visit_coverage_band
FROM bv
), ctx AS (
    SELECT patient_id_anon, gender, T2DM, coalesce(BMI_v22, BMI_v21, BMI_v20, BMI_v19, BMI_v18, BMI_v17, BMI_v16, BMI_v15, BMI_v14, BMI_v13, BMI_v12, BMI_v11, BMI_v10, BMI_v9, BMI_v8, BMI_v7, BMI_v6, BMI_v5, BMI_v4, BMI_v3, BMI_v2, BMI_v1) AS BMI_last_non_null, coalesce(alt_v21, alt_v20, alt_v19, alt_v18, alt_v17, alt_v16, alt_v15, alt_v14, alt_v13, alt_v12, alt_v11, alt_v10, alt_v9, alt_v8, alt_v7, alt_v6, alt_v5, alt_v4, alt_v3, alt_v2, alt_v1) AS alt_last_non_null,
           coalesce(ast_v21, ast_v20, ast_v19, ast_v18, ast_v17, ast_v16, ast_v15, ast_v14, ast_v13, ast_v12, ast_v11, ast_v10, ast_v9, ast_v8, ast_v7, ast_v6, ast_v5, ast_v4, ast_v3, ast_v2, ast_v1) AS ast_last_non_null, coalesce(plt_v21, plt_v20, plt_v19, plt_v18, plt_v17, plt_v16, plt_v15, plt_v14, plt_v13, plt_v12, plt_v11, plt_v10, plt_v9, plt_v8, plt_v7, plt_v6, plt_v5, plt_v4, plt_v3, plt_v2, plt_v1) AS plt_last_non_null,
           list_avg(list_filter([fibs_stiffness_med_BM_1_v1, fibs_stiffness_med_BM_1_v2, fibs_stiffness_med_BM_1_v3, fibs_stiffness_med_BM_1_v4, fibs_stiffness_med_BM_1_v5, fibs_stiffness_med_BM_1_v6, fibs_stiffness_med_BM_1_v7, fibs_stiffness_med_BM_1_v8, fibs_stiffness_med_BM_1_v9, fibs_stiffness_med_BM_1_v10, fibs_stiffness_med_BM_1_v11, fibs_stiffness_med_BM_1_v12, fibs_stiffness_med_BM_1_v13, fibs_stiffness_med_BM_1_v14, fibs_stiffness_med_BM_1_v15, fibs_stiffness_med_BM_1_v16, fibs_stiffness_med_BM_1_v17, fibs_stiffness_med_BM_1_v18, fibs_stiffness_med_BM_1_v19, fibs_stiffness_med_BM_1_v20, fibs_stiffness_med_BM_1_v21, fibs_stiffness_med_BM_1_v22], lambda x: x IS NOT NULL)) AS fibs_stiffness_med_BM_1_visit_mean
    FROM clean
)
SELECT b.target, b.patient_id_anon, b.label, b.score, d.score_rank_pct, a.event_age,
       br.age_band, br.bmi_band, br.visit_coverage_band, c.gender, c.T2DM, c.BMI_last_non_null, c.alt_last_non_null,
       c.ast_last_non_null, c.plt_last_non_null, c.fibs_stiffness_med_BM_1_visit_mean
FROM b
JOIN analysed a ON a.target = b.target AND a.patient_id_anon = b.patient_id_anon
JOIN deciles d ON d.target = b.target AND d.patient_id_anon = b.patient_id_anon
LEFT JOIN band_rows br ON br.patient_id_anon = b.patient_id_anon
LEFT JOIN ctx c ON c.patient_id_anon = b.patient_id_anon
WHERE b.error_bucket = 'hard_fn'
QUALIFY row_number() OVER (PARTITION BY b.target ORDER BY b.score ASC, b.patient_id_anon) <= 30
