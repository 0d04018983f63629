-- Four visit-mean levels centred on the median and divided by the interquartile range (0 as 1),
-- both learned on all rows.
WITH lv AS (
    SELECT patient_id_anon,
        list_avg(list_filter([alt_v1, alt_v2, alt_v3, alt_v4, alt_v5, alt_v6, alt_v7, alt_v8, alt_v9, alt_v10, alt_v11, alt_v12, alt_v13, alt_v14, alt_v15, alt_v16, alt_v17, alt_v18, alt_v19, alt_v20, alt_v21], lambda x: x IS NOT NULL)) AS L_alt,
        list_avg(list_filter([ast_v1, ast_v2, ast_v3, ast_v4, ast_v5, ast_v6, ast_v7, ast_v8, ast_v9, ast_v10, ast_v11, ast_v12, ast_v13, ast_v14, ast_v15, ast_v16, ast_v17, ast_v18, ast_v19, ast_v20, ast_v21], lambda x: x IS NOT NULL)) AS L_ast,
        list_avg(list_filter([ggt_v1, ggt_v2, ggt_v3, ggt_v4, ggt_v5, ggt_v6, ggt_v7, ggt_v8, ggt_v9, ggt_v10, ggt_v11, ggt_v12, ggt_v13, ggt_v14, ggt_v15, ggt_v16, ggt_v17, ggt_v18, ggt_v19, ggt_v20, ggt_v21], lambda x: x IS NOT NULL)) AS L_ggt,
        list_avg(list_filter([BMI_v1, BMI_v2, BMI_v3, BMI_v4, BMI_v5, BMI_v6, BMI_v7, BMI_v8, BMI_v9, BMI_v10, BMI_v11, BMI_v12, BMI_v13, BMI_v14, BMI_v15, BMI_v16, BMI_v17, BMI_v18, BMI_v19, BMI_v20, BMI_v21, BMI_v22], lambda x: x IS NOT NULL)) AS L_BMI
    FROM cohort_train
), cuts AS (
    SELECT quantile_cont(L_alt, [0.25, 0.5, 0.75]) AS q_alt,
        quantile_cont(L_ast, [0.25, 0.5, 0.75]) AS q_ast,
        quantile_cont(L_ggt, [0.25, 0.5, 0.75]) AS q_ggt,
        quantile_cont(L_BMI, [0.25, 0.5, 0.75]) AS q_BMI
    FROM lv
)
SELECT patient_id_anon,
    (L_alt - q_alt[2]) / CASE WHEN q_alt[3] - q_alt[1] = 0 THEN 1.0 ELSE q_alt[3] - q_alt[1] END AS alt_visit_mean_robust,
    (L_ast - q_ast[2]) / CASE WHEN q_ast[3] - q_ast[1] = 0 THEN 1.0 ELSE q_ast[3] - q_ast[1] END AS ast_visit_mean_robust,
    (L_ggt - q_ggt[2]) / CASE WHEN q_ggt[3] - q_ggt[1] = 0 THEN 1.0 ELSE q_ggt[3] - q_ggt[1] END AS ggt_visit_mean_robust,
    (L_BMI - q_BMI[2]) / CASE WHEN q_BMI[3] - q_BMI[1] = 0 THEN 1.0 ELSE q_BMI[3] - q_BMI[1] END AS BMI_visit_mean_robust
FROM lv, cuts
