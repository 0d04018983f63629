-- Cholesterol and augmentation-index flags on visit-mean levels plus the hypertension code.
WITH lv AS (
    SELECT patient_id_anon, T2DM, Hypertension, Dyslipidaemia, bariatric_surgery,
        list_avg(list_filter([chol_v1, chol_v2, chol_v3, chol_v4, chol_v5, chol_v6, chol_v7, chol_v8, chol_v9, chol_v10, chol_v11, chol_v12, chol_v13, chol_v14, chol_v15, chol_v16, chol_v17, chol_v18, chol_v19, chol_v20, chol_v21], lambda x: x IS NOT NULL)) AS L_chol,
        list_avg(list_filter([TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE)], lambda x: x IS NOT NULL)) AS L_aixp_aix_result_BM_3
    FROM cohort_train
)
SELECT patient_id_anon,
    CASE WHEN L_chol > 5.0 THEN 1.0 ELSE 0.0 END AS high_chol_flag, CASE WHEN L_aixp_aix_result_BM_3 > 30 THEN 1.0 ELSE 0.0 END AS high_aix_flag,
    coalesce(Hypertension, 0) + CASE WHEN L_chol > 5.0 THEN 1.0 ELSE 0.0 END + CASE WHEN L_aixp_aix_result_BM_3 > 30 THEN 1.0 ELSE 0.0 END AS cardio_burden_score
FROM lv
