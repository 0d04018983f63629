-- Augmentation index and its age-adjusted form, mean liver stiffness, stiffness times BMI, mean FibroTest.
WITH lv AS (
    SELECT patient_id_anon,
        list_avg(list_filter([Age_v1, Age_v2, Age_v3, Age_v4, Age_v5, Age_v6, Age_v7, Age_v8, Age_v9, Age_v10, Age_v11, Age_v12, Age_v13, Age_v14, Age_v15, Age_v16, Age_v17, Age_v18, Age_v19, Age_v20, Age_v21, Age_v22], lambda x: x IS NOT NULL)) AS L_Age,
        list_avg(list_filter([BMI_v1, BMI_v2, BMI_v3, BMI_v4, BMI_v5, BMI_v6, BMI_v7, BMI_v8, BMI_v9, BMI_v10, BMI_v11, BMI_v12, BMI_v13, BMI_v14, BMI_v15, BMI_v16, BMI_v17, BMI_v18, BMI_v19, BMI_v20, BMI_v21, BMI_v22], lambda x: x IS NOT NULL)) AS L_BMI,
        list_avg(list_filter([fibs_stiffness_med_BM_1_v1, fibs_stiffness_med_BM_1_v2, fibs_stiffness_med_BM_1_v3, fibs_stiffness_med_BM_1_v4, fibs_stiffness_med_BM_1_v5, fibs_stiffness_med_BM_1_v6, fibs_stiffness_med_BM_1_v7, fibs_stiffness_med_BM_1_v8, fibs_stiffness_med_BM_1_v9, fibs_stiffness_med_BM_1_v10, fibs_stiffness_med_BM_1_v11, fibs_stiffness_med_BM_1_v12, fibs_stiffness_med_BM_1_v13, fibs_stiffness_med_BM_1_v14, fibs_stiffness_med_BM_1_v15, fibs_stiffness_med_BM_1_v16, fibs_stiffness_med_BM_1_v17, fibs_stiffness_med_BM_1_v18, fibs_stiffness_med_BM_1_v19, fibs_stiffness_med_BM_1_v20, fibs_stiffness_med_BM_1_v21, fibs_stiffness_med_BM_1_v22], lambda x: x IS NOT NULL)) AS L_fibs_stiffness_med_BM_1,
        list_avg(list_filter([TRY_CAST(regexp_extract(fibrotest_BM_2_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE)], lambda x: x IS NOT NULL)) AS L_fibrotest_BM_2,
        list_avg(list_filter([TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE)], lambda x: x IS NOT NULL)) AS L_aixp_aix_result_BM_3
    FROM cohort_train
)
SELECT patient_id_anon,
    L_aixp_aix_result_BM_3 AS aix_mean,
    L_aixp_aix_result_BM_3 - (L_Age - 25) * 0.33 AS aix_age_adjusted,
    L_fibs_stiffness_med_BM_1 AS liver_stiffness_mean,
    L_fibs_stiffness_med_BM_1 * L_BMI AS stiffness_bmi_product,
    L_fibrotest_BM_2 AS fibrotest_mean
FROM lv
