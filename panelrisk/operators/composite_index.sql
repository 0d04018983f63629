-- Liver injury and fibrosis composites against reference limits, alt times stiffness, platelet decline flag.
WITH lv AS (
    SELECT patient_id_anon, gender, T2DM, Hypertension, Dyslipidaemia, bariatric_surgery,
        list_avg(list_filter([Age_v1, Age_v2, Age_v3, Age_v4, Age_v5, Age_v6, Age_v7, Age_v8, Age_v9, Age_v10, Age_v11, Age_v12, Age_v13, Age_v14, Age_v15, Age_v16, Age_v17, Age_v18, Age_v19, Age_v20, Age_v21, Age_v22], lambda x: x IS NOT NULL)) AS L_Age,
        list_avg(list_filter([BMI_v1, BMI_v2, BMI_v3, BMI_v4, BMI_v5, BMI_v6, BMI_v7, BMI_v8, BMI_v9, BMI_v10, BMI_v11, BMI_v12, BMI_v13, BMI_v14, BMI_v15, BMI_v16, BMI_v17, BMI_v18, BMI_v19, BMI_v20, BMI_v21, BMI_v22], lambda x: x IS NOT NULL)) AS L_BMI,
        list_avg(list_filter([fibs_stiffness_med_BM_1_v1, fibs_stiffness_med_BM_1_v2, fibs_stiffness_med_BM_1_v3, fibs_stiffness_med_BM_1_v4, fibs_stiffness_med_BM_1_v5, fibs_stiffness_med_BM_1_v6, fibs_stiffness_med_BM_1_v7, fibs_stiffness_med_BM_1_v8, fibs_stiffness_med_BM_1_v9, fibs_stiffness_med_BM_1_v10, fibs_stiffness_med_BM_1_v11, fibs_stiffness_med_BM_1_v12, fibs_stiffness_med_BM_1_v13, fibs_stiffness_med_BM_1_v14, fibs_stiffness_med_BM_1_v15, fibs_stiffness_med_BM_1_v16, fibs_stiffness_med_BM_1_v17, fibs_stiffness_med_BM_1_v18, fibs_stiffness_med_BM_1_v19, fibs_stiffness_med_BM_1_v20, fibs_stiffness_med_BM_1_v21, fibs_stiffness_med_BM_1_v22], lambda x: x IS NOT NULL)) AS L_fibs_stiffness_med_BM_1,
        list_avg(list_filter([alt_v1, alt_v2, alt_v3, alt_v4, alt_v5, alt_v6, alt_v7, alt_v8, alt_v9, alt_v10, alt_v11, alt_v12, alt_v13, alt_v14, alt_v15, alt_v16, alt_v17, alt_v18, alt_v19, alt_v20, alt_v21], lambda x: x IS NOT NULL)) AS L_alt,
        list_avg(list_filter([ast_v1, ast_v2, ast_v3, ast_v4, ast_v5, ast_v6, ast_v7, ast_v8, ast_v9, ast_v10, ast_v11, ast_v12, ast_v13, ast_v14, ast_v15, ast_v16, ast_v17, ast_v18, ast_v19, ast_v20, ast_v21], lambda x: x IS NOT NULL)) AS L_ast,
        list_avg(list_filter([bilirubin_v1, bilirubin_v2, bilirubin_v3, bilirubin_v4, bilirubin_v5, bilirubin_v6, bilirubin_v7, bilirubin_v8, bilirubin_v9, bilirubin_v10, bilirubin_v11, bilirubin_v12, bilirubin_v13, bilirubin_v14, bilirubin_v15, bilirubin_v16, bilirubin_v17, bilirubin_v18, bilirubin_v19, bilirubin_v20, bilirubin_v21], lambda x: x IS NOT NULL)) AS L_bilirubin,
        list_avg(list_filter([chol_v1, chol_v2, chol_v3, chol_v4, chol_v5, chol_v6, chol_v7, chol_v8, chol_v9, chol_v10, chol_v11, chol_v12, chol_v13, chol_v14, chol_v15, chol_v16, chol_v17, chol_v18, chol_v19, chol_v20, chol_v21], lambda x: x IS NOT NULL)) AS L_chol,
        list_avg(list_filter([ggt_v1, ggt_v2, ggt_v3, ggt_v4, ggt_v5, ggt_v6, ggt_v7, ggt_v8, ggt_v9, ggt_v10, ggt_v11, ggt_v12, ggt_v13, ggt_v14, ggt_v15, ggt_v16, ggt_v17, ggt_v18, ggt_v19, ggt_v20, ggt_v21], lambda x: x IS NOT NULL)) AS L_ggt,
        list_avg(list_filter([gluc_fast_v1, gluc_fast_v2, gluc_fast_v3, gluc_fast_v4, gluc_fast_v5, gluc_fast_v6, gluc_fast_v7, gluc_fast_v8, gluc_fast_v9, gluc_fast_v10, gluc_fast_v11, gluc_fast_v12, gluc_fast_v13, gluc_fast_v14, gluc_fast_v15, gluc_fast_v16, gluc_fast_v17, gluc_fast_v18, gluc_fast_v19, gluc_fast_v20, gluc_fast_v21], lambda x: x IS NOT NULL)) AS L_gluc_fast,
        list_avg(list_filter([plt_v1, plt_v2, plt_v3, plt_v4, plt_v5, plt_v6, plt_v7, plt_v8, plt_v9, plt_v10, plt_v11, plt_v12, plt_v13, plt_v14, plt_v15, plt_v16, plt_v17, plt_v18, plt_v19, plt_v20, plt_v21], lambda x: x IS NOT NULL)) AS L_plt,
        list_avg(list_filter([triglyc_v1, triglyc_v2, triglyc_v3, triglyc_v4, triglyc_v5, triglyc_v6, triglyc_v7, triglyc_v8, triglyc_v9, triglyc_v10, triglyc_v11, triglyc_v12, triglyc_v13, triglyc_v14, triglyc_v15, triglyc_v16, triglyc_v17, triglyc_v18, triglyc_v19, triglyc_v20, triglyc_v21], lambda x: x IS NOT NULL)) AS L_triglyc,
        list_avg(list_filter([TRY_CAST(regexp_extract(fibrotest_BM_2_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE)], lambda x: x IS NOT NULL)) AS L_fibrotest_BM_2,
        list_avg(list_filter([TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE)], lambda x: x IS NOT NULL)) AS L_aixp_aix_result_BM_3,
        coalesce(plt_v21, plt_v20, plt_v19, plt_v18, plt_v17, plt_v16, plt_v15, plt_v14, plt_v13, plt_v12, plt_v11, plt_v10, plt_v9, plt_v8, plt_v7, plt_v6, plt_v5, plt_v4, plt_v3, plt_v2, plt_v1) - coalesce(plt_v1, plt_v2, plt_v3, plt_v4, plt_v5, plt_v6, plt_v7, plt_v8, plt_v9, plt_v10, plt_v11, plt_v12, plt_v13, plt_v14, plt_v15, plt_v16, plt_v17, plt_v18, plt_v19, plt_v20, plt_v21) AS D_plt
    FROM cohort_train
)
SELECT patient_id_anon,
    (coalesce(L_alt, 0) / 40 + coalesce(L_ast, 0) / 40 + coalesce(L_ggt, 0) / 50) / 3 AS liver_injury_composite,
    (coalesce(L_fibs_stiffness_med_BM_1, 0) / 13 + coalesce(L_fibrotest_BM_2, 0)) / 2 AS fibrosis_composite,
    L_alt * L_fibs_stiffness_med_BM_1 AS alt_stiffness_product,
    CASE WHEN D_plt < -20 THEN 1.0 ELSE 0.0 END AS plt_declining_flag
FROM lv
