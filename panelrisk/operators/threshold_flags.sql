-- Nine clinical threshold flags on the visit-mean level of each export row: level at or above the
-- threshold gives 1.0, otherwise (missing level included) 0.0.
WITH lv AS (
    SELECT patient_id_anon,
        list_avg(list_filter([BMI_v1, BMI_v2, BMI_v3, BMI_v4, BMI_v5, BMI_v6, BMI_v7, BMI_v8, BMI_v9, BMI_v10, BMI_v11, BMI_v12, BMI_v13, BMI_v14, BMI_v15, BMI_v16, BMI_v17, BMI_v18, BMI_v19, BMI_v20, BMI_v21, BMI_v22], lambda x: x IS NOT NULL)) AS L_BMI,
        list_avg(list_filter([fibs_stiffness_med_BM_1_v1, fibs_stiffness_med_BM_1_v2, fibs_stiffness_med_BM_1_v3, fibs_stiffness_med_BM_1_v4, fibs_stiffness_med_BM_1_v5, fibs_stiffness_med_BM_1_v6, fibs_stiffness_med_BM_1_v7, fibs_stiffness_med_BM_1_v8, fibs_stiffness_med_BM_1_v9, fibs_stiffness_med_BM_1_v10, fibs_stiffness_med_BM_1_v11, fibs_stiffness_med_BM_1_v12, fibs_stiffness_med_BM_1_v13, fibs_stiffness_med_BM_1_v14, fibs_stiffness_med_BM_1_v15, fibs_stiffness_med_BM_1_v16, fibs_stiffness_med_BM_1_v17, fibs_stiffness_med_BM_1_v18, fibs_stiffness_med_BM_1_v19, fibs_stiffness_med_BM_1_v20, fibs_stiffness_med_BM_1_v21, fibs_stiffness_med_BM_1_v22], lambda x: x IS NOT NULL)) AS L_fibs_stiffness_med_BM_1,
        list_avg(list_filter([alt_v1, alt_v2, alt_v3, alt_v4, alt_v5, alt_v6, alt_v7, alt_v8, alt_v9, alt_v10, alt_v11, alt_v12, alt_v13, alt_v14, alt_v15, alt_v16, alt_v17, alt_v18, alt_v19, alt_v20, alt_v21], lambda x: x IS NOT NULL)) AS L_alt,
        list_avg(list_filter([ast_v1, ast_v2, ast_v3, ast_v4, ast_v5, ast_v6, ast_v7, ast_v8, ast_v9, ast_v10, ast_v11, ast_v12, ast_v13, ast_v14, ast_v15, ast_v16, ast_v17, ast_v18, ast_v19, ast_v20, ast_v21], lambda x: x IS NOT NULL)) AS L_ast,
        list_avg(list_filter([ggt_v1, ggt_v2, ggt_v3, ggt_v4, ggt_v5, ggt_v6, ggt_v7, ggt_v8, ggt_v9, ggt_v10, ggt_v11, ggt_v12, ggt_v13, ggt_v14, ggt_v15, ggt_v16, ggt_v17, ggt_v18, ggt_v19, ggt_v20, ggt_v21], lambda x: x IS NOT NULL)) AS L_ggt,
        list_avg(list_filter([gluc_fast_v1, gluc_fast_v2, gluc_fast_v3, gluc_fast_v4, gluc_fast_v5, gluc_fast_v6, gluc_fast_v7, gluc_fast_v8, gluc_fast_v9, gluc_fast_v10, gluc_fast_v11, gluc_fast_v12, gluc_fast_v13, gluc_fast_v14, gluc_fast_v15, gluc_fast_v16, gluc_fast_v17, gluc_fast_v18, gluc_fast_v19, gluc_fast_v20, gluc_fast_v21], lambda x: x IS NOT NULL)) AS L_gluc_fast,
        list_avg(list_filter([plt_v1, plt_v2, plt_v3, plt_v4, plt_v5, plt_v6, plt_v7, plt_v8, plt_v9, plt_v10, plt_v11, plt_v12, plt_v13, plt_v14, plt_v15, plt_v16, plt_v17, plt_v18, plt_v19, plt_v20, plt_v21], lambda x: x IS NOT NULL)) AS L_plt,
        list_avg(list_filter([TRY_CAST(regexp_extract(fibrotest_BM_2_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE)], lambda x: x IS NOT NULL)) AS L_fibrotest_BM_2
    FROM cohort_train
)
SELECT patient_id_anon,
    CASE WHEN L_alt >= 120 THEN 1.0 ELSE 0.0 END AS alt_3x_uln_flag,
    CASE WHEN L_ast >= 120 THEN 1.0 ELSE 0.0 END AS ast_3x_uln_flag,
    CASE WHEN L_ggt >= 100 THEN 1.0 ELSE 0.0 END AS ggt_high_flag,
    CASE WHEN L_plt >= 100 THEN 1.0 ELSE 0.0 END AS plt_severe_low_flag,
    CASE WHEN L_BMI >= 35 THEN 1.0 ELSE 0.0 END AS severe_obese_flag,
    CASE WHEN L_gluc_fast >= 11 THEN 1.0 ELSE 0.0 END AS very_high_glucose_flag,
    CASE WHEN L_fibs_stiffness_med_BM_1 >= 8 THEN 1.0 ELSE 0.0 END AS stiffness_f2_flag,
    CASE WHEN L_fibs_stiffness_med_BM_1 >= 13 THEN 1.0 ELSE 0.0 END AS stiffness_f3_flag,
    CASE WHEN L_fibrotest_BM_2 >= 0.48 THEN 1.0 ELSE 0.0 END AS fibrotest_f2_flag
FROM lv
