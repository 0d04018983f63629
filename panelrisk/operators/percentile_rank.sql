-- Average rank of each visit-mean level among the non-null levels, divided by the count of all rows.
WITH lv AS (
    SELECT patient_id_anon,
        list_avg(list_filter([alt_v1, alt_v2, alt_v3, alt_v4, alt_v5, alt_v6, alt_v7, alt_v8, alt_v9, alt_v10, alt_v11, alt_v12, alt_v13, alt_v14, alt_v15, alt_v16, alt_v17, alt_v18, alt_v19, alt_v20, alt_v21], lambda x: x IS NOT NULL)) AS L_alt,
        list_avg(list_filter([ast_v1, ast_v2, ast_v3, ast_v4, ast_v5, ast_v6, ast_v7, ast_v8, ast_v9, ast_v10, ast_v11, ast_v12, ast_v13, ast_v14, ast_v15, ast_v16, ast_v17, ast_v18, ast_v19, ast_v20, ast_v21], lambda x: x IS NOT NULL)) AS L_ast,
        list_avg(list_filter([BMI_v1, BMI_v2, BMI_v3, BMI_v4, BMI_v5, BMI_v6, BMI_v7, BMI_v8, BMI_v9, BMI_v10, BMI_v11, BMI_v12, BMI_v13, BMI_v14, BMI_v15, BMI_v16, BMI_v17, BMI_v18, BMI_v19, BMI_v20, BMI_v21, BMI_v22], lambda x: x IS NOT NULL)) AS L_BMI,
        list_avg(list_filter([fibs_stiffness_med_BM_1_v1, fibs_stiffness_med_BM_1_v2, fibs_stiffness_med_BM_1_v3, fibs_stiffness_med_BM_1_v4, fibs_stiffness_med_BM_1_v5, fibs_stiffness_med_BM_1_v6, fibs_stiffness_med_BM_1_v7, fibs_stiffness_med_BM_1_v8, fibs_stiffness_med_BM_1_v9, fibs_stiffness_med_BM_1_v10, fibs_stiffness_med_BM_1_v11, fibs_stiffness_med_BM_1_v12, fibs_stiffness_med_BM_1_v13, fibs_stiffness_med_BM_1_v14, fibs_stiffness_med_BM_1_v15, fibs_stiffness_med_BM_1_v16, fibs_stiffness_med_BM_1_v17, fibs_stiffness_med_BM_1_v18, fibs_stiffness_med_BM_1_v19, fibs_stiffness_med_BM_1_v20, fibs_stiffness_med_BM_1_v21, fibs_stiffness_med_BM_1_v22], lambda x: x IS NOT NULL)) AS L_fibs_stiffness_med_BM_1,
        list_avg(list_filter([TRY_CAST(regexp_extract(fibrotest_BM_2_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(fibrotest_BM_2_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE)], lambda x: x IS NOT NULL)) AS L_fibrotest_BM_2
    FROM cohort_train
)
SELECT patient_id_anon,
    CASE WHEN L_alt IS NOT NULL THEN (rank() OVER (PARTITION BY L_alt IS NULL ORDER BY L_alt) + (count(*) OVER (PARTITION BY L_alt) - 1) / 2.0) / count(*) OVER () END AS alt_visit_mean_pct_rank,
    CASE WHEN L_ast IS NOT NULL THEN (rank() OVER (PARTITION BY L_ast IS NULL ORDER BY L_ast) + (count(*) OVER (PARTITION BY L_ast) - 1) / 2.0) / count(*) OVER () END AS ast_visit_mean_pct_rank,
    CASE WHEN L_BMI IS NOT NULL THEN (rank() OVER (PARTITION BY L_BMI IS NULL ORDER BY L_BMI) + (count(*) OVER (PARTITION BY L_BMI) - 1) / 2.0) / count(*) OVER () END AS BMI_visit_mean_pct_rank,
    CASE WHEN L_fibs_stiffness_med_BM_1 IS NOT NULL THEN (rank() OVER (PARTITION BY L_fibs_stiffness_med_BM_1 IS NULL ORDER BY L_fibs_stiffness_med_BM_1) + (count(*) OVER (PARTITION BY L_fibs_stiffness_med_BM_1) - 1) / 2.0) / count(*) OVER () END AS fibs_stiffness_med_BM_1_visit_mean_pct_rank,
    CASE WHEN L_fibrotest_BM_2 IS NOT NULL THEN (rank() OVER (PARTITION BY L_fibrotest_BM_2 IS NULL ORDER BY L_fibrotest_BM_2) + (count(*) OVER (PARTITION BY L_fibrotest_BM_2) - 1) / 2.0) / count(*) OVER () END AS fibrotest_BM_2_visit_mean_pct_rank
FROM lv
