-- Visit-mean levels standardised within the gender group coded 1 (mean and population deviation,
-- deviation 0 as 1); rows outside the group get null.
WITH lv AS (
    SELECT patient_id_anon, gender,
        list_avg(list_filter([alt_v1, alt_v2, alt_v3, alt_v4, alt_v5, alt_v6, alt_v7, alt_v8, alt_v9, alt_v10, alt_v11, alt_v12, alt_v13, alt_v14, alt_v15, alt_v16, alt_v17, alt_v18, alt_v19, alt_v20, alt_v21], lambda x: x IS NOT NULL)) AS L_alt,
        list_avg(list_filter([ast_v1, ast_v2, ast_v3, ast_v4, ast_v5, ast_v6, ast_v7, ast_v8, ast_v9, ast_v10, ast_v11, ast_v12, ast_v13, ast_v14, ast_v15, ast_v16, ast_v17, ast_v18, ast_v19, ast_v20, ast_v21], lambda x: x IS NOT NULL)) AS L_ast,
        list_avg(list_filter([ggt_v1, ggt_v2, ggt_v3, ggt_v4, ggt_v5, ggt_v6, ggt_v7, ggt_v8, ggt_v9, ggt_v10, ggt_v11, ggt_v12, ggt_v13, ggt_v14, ggt_v15, ggt_v16, ggt_v17, ggt_v18, ggt_v19, ggt_v20, ggt_v21], lambda x: x IS NOT NULL)) AS L_ggt,
        list_avg(list_filter([BMI_v1, BMI_v2, BMI_v3, BMI_v4, BMI_v5, BMI_v6, BMI_v7, BMI_v8, BMI_v9, BMI_v10, BMI_v11, BMI_v12, BMI_v13, BMI_v14, BMI_v15, BMI_v16, BMI_v17, BMI_v18, BMI_v19, BMI_v20, BMI_v21, BMI_v22], lambda x: x IS NOT NULL)) AS L_BMI,
        list_avg(list_filter([plt_v1, plt_v2, plt_v3, plt_v4, plt_v5, plt_v6, plt_v7, plt_v8, plt_v9, plt_v10, plt_v11, plt_v12, plt_v13, plt_v14, plt_v15, plt_v16, plt_v17, plt_v18, plt_v19, plt_v20, plt_v21], lambda x: x IS NOT NULL)) AS L_plt
    FROM cohort_train
), g1 AS (
    SELECT avg(L_alt) AS mu_alt, CASE WHEN coalesce(stddev_pop(L_alt), 0) = 0 THEN 1.0 ELSE stddev_pop(L_alt) END AS sd_alt,
        avg(L_ast) AS mu_ast, CASE WHEN coalesce(stddev_pop(L_ast), 0) = 0 THEN 1.0 ELSE stddev_pop(L_ast) END AS sd_ast,
        avg(L_ggt) AS mu_ggt, CASE WHEN coalesce(stddev_pop(L_ggt), 0) = 0 THEN 1.0 ELSE stddev_pop(L_ggt) END AS sd_ggt,
        avg(L_BMI) AS mu_BMI, CASE WHEN coalesce(stddev_pop(L_BMI), 0) = 0 THEN 1.0 ELSE stddev_pop(L_BMI) END AS sd_BMI,
        avg(L_plt) AS mu_plt, CASE WHEN coalesce(stddev_pop(L_plt), 0) = 0 THEN 1.0 ELSE stddev_pop(L_plt) END AS sd_plt
    FROM lv WHERE gender = 1
)
SELECT patient_id_anon,
    CASE WHEN gender = 1 THEN (L_alt - mu_alt) / sd_alt END AS alt_visit_mean_sex1_zscore,
    CASE WHEN gender = 1 THEN (L_ast - mu_ast) / sd_ast END AS ast_visit_mean_sex1_zscore,
    CASE WHEN gender = 1 THEN (L_ggt - mu_ggt) / sd_ggt END AS ggt_visit_mean_sex1_zscore,
    CASE WHEN gender = 1 THEN (L_BMI - mu_BMI) / sd_BMI END AS BMI_visit_mean_sex1_zscore,
    CASE WHEN gender = 1 THEN (L_plt - mu_plt) / sd_plt END AS plt_visit_mean_sex1_zscore
FROM lv, g1
