-- Per export row and measure: share of visits observed overall, in the early half and in the late half.
WITH p AS (
    SELECT patient_id_anon,
        Age_v1 AS Age_1,
        Age_v2 AS Age_2,
        Age_v3 AS Age_3,
        Age_v4 AS Age_4,
        Age_v5 AS Age_5,
        Age_v6 AS Age_6,
        Age_v7 AS Age_7,
        Age_v8 AS Age_8,
        Age_v9 AS Age_9,
        Age_v10 AS Age_10,
        Age_v11 AS Age_11,
        Age_v12 AS Age_12,
        Age_v13 AS Age_13,
        Age_v14 AS Age_14,
        Age_v15 AS Age_15,
        Age_v16 AS Age_16,
        Age_v17 AS Age_17,
        Age_v18 AS Age_18,
        Age_v19 AS Age_19,
        Age_v20 AS Age_20,
        Age_v21 AS Age_21,
        Age_v22 AS Age_22,
        BMI_v1 AS BMI_1,
        BMI_v2 AS BMI_2,
        BMI_v3 AS BMI_3,
        BMI_v4 AS BMI_4,
        BMI_v5 AS BMI_5,
        BMI_v6 AS BMI_6,
        BMI_v7 AS BMI_7,
        BMI_v8 AS BMI_8,
        BMI_v9 AS BMI_9,
        BMI_v10 AS BMI_10,
        BMI_v11 AS BMI_11,
        BMI_v12 AS BMI_12,
        BMI_v13 AS BMI_13,
        BMI_v14 AS BMI_14,
        BMI_v15 AS BMI_15,
        BMI_v16 AS BMI_16,
        BMI_v17 AS BMI_17,
        BMI_v18 AS BMI_18,
        BMI_v19 AS BMI_19,
        BMI_v20 AS BMI_20,
        BMI_v21 AS BMI_21,
        BMI_v22 AS BMI_22,
        fibs_stiffness_med_BM_1_v1 AS fibs_stiffness_med_BM_1_1,
        fibs_stiffness_med_BM_1_v2 AS fibs_stiffness_med_BM_1_2,
        fibs_stiffness_med_BM_1_v3 AS fibs_stiffness_med_BM_1_3,
        fibs_stiffness_med_BM_1_v4 AS fibs_stiffness_med_BM_1_4,
        fibs_stiffness_med_BM_1_v5 AS fibs_stiffness_med_BM_1_5,
        fibs_stiffness_med_BM_1_v6 AS fibs_stiffness_med_BM_1_6,
        fibs_stiffness_med_BM_1_v7 AS fibs_stiffness_med_BM_1_7,
        fibs_stiffness_med_BM_1_v8 AS fibs_stiffness_med_BM_1_8,
        fibs_stiffness_med_BM_1_v9 AS fibs_stiffness_med_BM_1_9,
        fibs_stiffness_med_BM_1_v10 AS fibs_stiffness_med_BM_1_10,
        fibs_stiffness_med_BM_1_v11 AS fibs_stiffness_med_BM_1_11,
        fibs_stiffness_med_BM_1_v12 AS fibs_stiffness_med_BM_1_12,
        fibs_stiffness_med_BM_1_v13 AS fibs_stiffness_med_BM_1_13,
        fibs_stiffness_med_BM_1_v14 AS fibs_stiffness_med_BM_1_14,
        fibs_stiffness_med_BM_1_v15 AS fibs_stiffness_med_BM_1_15,
        fibs_stiffness_med_BM_1_v16 AS fibs_stiffness_med_BM_1_16,
        fibs_stiffness_med_BM_1_v17 AS fibs_stiffness_med_BM_1_17,
        fibs_stiffness_med_BM_1_v18 AS fibs_stiffness_med_BM_1_18,
        fibs_stiffness_med_BM_1_v19 AS fibs_stiffness_med_BM_1_19,
        fibs_stiffness_med_BM_1_v20 AS fibs_stiffness_med_BM_1_20,
        fibs_stiffness_med_BM_1_v21 AS fibs_stiffness_med_BM_1_21,
        fibs_stiffness_med_BM_1_v22 AS fibs_stiffness_med_BM_1_22,
        alt_v1 AS alt_1,
        alt_v2 AS alt_2,
        alt_v3 AS alt_3,
        alt_v4 AS alt_4,
        alt_v5 AS alt_5,
        alt_v6 AS alt_6,
        alt_v7 AS alt_7,
        alt_v8 AS alt_8,
        alt_v9 AS alt_9,
        alt_v10 AS alt_10,
        alt_v11 AS alt_11,
        alt_v12 AS alt_12,
        alt_v13 AS alt_13,
        alt_v14 AS alt_14,
        alt_v15 AS alt_15,
        alt_v16 AS alt_16,
        alt_v17 AS alt_17,
        alt_v18 AS alt_18,
        alt_v19 AS alt_19,
        alt_v20 AS alt_20,
        alt_v21 AS alt_21,
        ast_v1 AS ast_1,
        ast_v2 AS ast_2,
        ast_v3 AS ast_3,
        ast_v4 AS ast_4,
        ast_v5 AS ast_5,
        ast_v6 AS ast_6,
        ast_v7 AS ast_7,
        ast_v8 AS ast_8,
        ast_v9 AS ast_9,
        ast_v10 AS ast_10,
        ast_v11 AS ast_11,
        ast_v12 AS ast_12,
        ast_v13 AS ast_13,
        ast_v14 AS ast_14,
        ast_v15 AS ast_15,
        ast_v16 AS ast_16,
        ast_v17 AS ast_17,
        ast_v18 AS ast_18,
        ast_v19 AS ast_19,
        ast_v20 AS ast_20,
        ast_v21 AS ast_21,
        bilirubin_v1 AS bilirubin_1,
        bilirubin_v2 AS bilirubin_2,
        bilirubin_v3 AS bilirubin_3,
        bilirubin_v4 AS bilirubin_4,
        bilirubin_v5 AS bilirubin_5,
        bilirubin_v6 AS bilirubin_6,
        bilirubin_v7 AS bilirubin_7,
        bilirubin_v8 AS bilirubin_8,
        bilirubin_v9 AS bilirubin_9,
        bilirubin_v10 AS bilirubin_10,
        bilirubin_v11 AS bilirubin_11,
        bilirubin_v12 AS bilirubin_12,
        bilirubin_v13 AS bilirubin_13,
        bilirubin_v14 AS bilirubin_14,
        bilirubin_v15 AS bilirubin_15,
        bilirubin_v16 AS bilirubin_16,
        bilirubin_v17 AS bilirubin_17,
        bilirubin_v18 AS bilirubin_18,
        bilirubin_v19 AS bilirubin_19,
        bilirubin_v20 AS bilirubin_20,
        bilirubin_v21 AS bilirubin_21,
        chol_v1 AS chol_1,
        chol_v2 AS chol_2,
        chol_v3 AS chol_3,
        chol_v4 AS chol_4,
        chol_v5 AS chol_5,
        chol_v6 AS chol_6,
        chol_v7 AS chol_7,
        chol_v8 AS chol_8,
        chol_v9 AS chol_9,
        chol_v10 AS chol_10,
        chol_v11 AS chol_11,
        chol_v12 AS chol_12,
        chol_v13 AS chol_13,
        chol_v14 AS chol_14,
        chol_v15 AS chol_15,
        chol_v16 AS chol_16,
        chol_v17 AS chol_17,
        chol_v18 AS chol_18,
        chol_v19 AS chol_19,
        chol_v20 AS chol_20,
        chol_v21 AS chol_21,
        ggt_v1 AS ggt_1,
        ggt_v2 AS ggt_2,
        ggt_v3 AS ggt_3,
        ggt_v4 AS ggt_4,
        ggt_v5 AS ggt_5,
        ggt_v6 AS ggt_6,
        ggt_v7 AS ggt_7,
        ggt_v8 AS ggt_8,
        ggt_v9 AS ggt_9,
        ggt_v10 AS ggt_10,
        ggt_v11 AS ggt_11,
        ggt_v12 AS ggt_12,
        ggt_v13 AS ggt_13,
        ggt_v14 AS ggt_14,
        ggt_v15 AS ggt_15,
        ggt_v16 AS ggt_16,
        ggt_v17 AS ggt_17,
        ggt_v18 AS ggt_18,
        ggt_v19 AS ggt_19,
        ggt_v20 AS ggt_20,
        ggt_v21 AS ggt_21,
        gluc_fast_v1 AS gluc_fast_1,
        gluc_fast_v2 AS gluc_fast_2,
        gluc_fast_v3 AS gluc_fast_3,
        gluc_fast_v4 AS gluc_fast_4,
        gluc_fast_v5 AS gluc_fast_5,
        gluc_fast_v6 AS gluc_fast_6,
        gluc_fast_v7 AS gluc_fast_7,
        gluc_fast_v8 AS gluc_fast_8,
        gluc_fast_v9 AS gluc_fast_9,
        gluc_fast_v10 AS gluc_fast_10,
        gluc_fast_v11 AS gluc_fast_11,
        gluc_fast_v12 AS gluc_fast_12,
        gluc_fast_v13 AS gluc_fast_13,
        gluc_fast_v14 AS gluc_fast_14,
        gluc_fast_v15 AS gluc_fast_15,
        gluc_fast_v16 AS gluc_fast_16,
        gluc_fast_v17 AS gluc_fast_17,
        gluc_fast_v18 AS gluc_fast_18,
        gluc_fast_v19 AS gluc_fast_19,
        gluc_fast_v20 AS gluc_fast_20,
        gluc_fast_v21 AS gluc_fast_21,
        plt_v1 AS plt_1,
        plt_v2 AS plt_2,
        plt_v3 AS plt_3,
        plt_v4 AS plt_4,
        plt_v5 AS plt_5,
        plt_v6 AS plt_6,
        plt_v7 AS plt_7,
        plt_v8 AS plt_8,
        plt_v9 AS plt_9,
        plt_v10 AS plt_10,
        plt_v11 AS plt_11,
        plt_v12 AS plt_12,
        plt_v13 AS plt_13,
        plt_v14 AS plt_14,
        plt_v15 AS plt_15,
        plt_v16 AS plt_16,
        plt_v17 AS plt_17,
        plt_v18 AS plt_18,
        plt_v19 AS plt_19,
        plt_v20 AS plt_20,
        plt_v21 AS plt_21,
        triglyc_v1 AS triglyc_1,
        triglyc_v2 AS triglyc_2,
        triglyc_v3 AS triglyc_3,
        triglyc_v4 AS triglyc_4,
        triglyc_v5 AS triglyc_5,
        triglyc_v6 AS triglyc_6,
        triglyc_v7 AS triglyc_7,
        triglyc_v8 AS triglyc_8,
        triglyc_v9 AS triglyc_9,
        triglyc_v10 AS triglyc_10,
        triglyc_v11 AS triglyc_11,
        triglyc_v12 AS triglyc_12,
        triglyc_v13 AS triglyc_13,
        triglyc_v14 AS triglyc_14,
        triglyc_v15 AS triglyc_15,
        triglyc_v16 AS triglyc_16,
        triglyc_v17 AS triglyc_17,
        triglyc_v18 AS triglyc_18,
        triglyc_v19 AS triglyc_19,
        triglyc_v20 AS triglyc_20,
        triglyc_v21 AS triglyc_21,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_1,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_2,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_3,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_4,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_5,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_6,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_7,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_8,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_9,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_10,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_11,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_12,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_13,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_14,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_15,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_16,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_17,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_18,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_19,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_20,
        TRY_CAST(regexp_extract(fibrotest_BM_2_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS fibrotest_BM_2_21,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_1,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_2,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_3,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_4,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_5,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_6,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_7,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_8,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_9,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_10,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_11,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_12,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_13,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_14,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_15,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_16,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_17,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_18,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_19,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_20,
        TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS aixp_aix_result_BM_3_21
    FROM cohort_train
)
SELECT patient_id_anon,
    (CAST(Age_1 IS NOT NULL AS INTEGER) + CAST(Age_2 IS NOT NULL AS INTEGER) + CAST(Age_3 IS NOT NULL AS INTEGER) + CAST(Age_4 IS NOT NULL AS INTEGER) + CAST(Age_5 IS NOT NULL AS INTEGER) + CAST(Age_6 IS NOT NULL AS INTEGER) + CAST(Age_7 IS NOT NULL AS INTEGER) + CAST(Age_8 IS NOT NULL AS INTEGER) + CAST(Age_9 IS NOT NULL AS INTEGER) + CAST(Age_10 IS NOT NULL AS INTEGER) + CAST(Age_11 IS NOT NULL AS INTEGER) + CAST(Age_12 IS NOT NULL AS INTEGER) + CAST(Age_13 IS NOT NULL AS INTEGER) + CAST(Age_14 IS NOT NULL AS INTEGER) + CAST(Age_15 IS NOT NULL AS INTEGER) + CAST(Age_16 IS NOT NULL AS INTEGER) + CAST(Age_17 IS NOT NULL AS INTEGER) + CAST(Age_18 IS NOT NULL AS INTEGER) + CAST(Age_19 IS NOT NULL AS INTEGER) + CAST(Age_20 IS NOT NULL AS INTEGER) + CAST(Age_21 IS NOT NULL AS INTEGER) + CAST(Age_22 IS NOT NULL AS INTEGER)) / 22.0 AS Age_persistence,
    (CAST(Age_1 IS NOT NULL AS INTEGER) + CAST(Age_2 IS NOT NULL AS INTEGER) + CAST(Age_3 IS NOT NULL AS INTEGER) + CAST(Age_4 IS NOT NULL AS INTEGER) + CAST(Age_5 IS NOT NULL AS INTEGER) + CAST(Age_6 IS NOT NULL AS INTEGER) + CAST(Age_7 IS NOT NULL AS INTEGER) + CAST(Age_8 IS NOT NULL AS INTEGER) + CAST(Age_9 IS NOT NULL AS INTEGER) + CAST(Age_10 IS NOT NULL AS INTEGER) + CAST(Age_11 IS NOT NULL AS INTEGER)) / 11.0 AS Age_early_coverage,
    (CAST(Age_12 IS NOT NULL AS INTEGER) + CAST(Age_13 IS NOT NULL AS INTEGER) + CAST(Age_14 IS NOT NULL AS INTEGER) + CAST(Age_15 IS NOT NULL AS INTEGER) + CAST(Age_16 IS NOT NULL AS INTEGER) + CAST(Age_17 IS NOT NULL AS INTEGER) + CAST(Age_18 IS NOT NULL AS INTEGER) + CAST(Age_19 IS NOT NULL AS INTEGER) + CAST(Age_20 IS NOT NULL AS INTEGER) + CAST(Age_21 IS NOT NULL AS INTEGER) + CAST(Age_22 IS NOT NULL AS INTEGER)) / 11.0 AS Age_late_coverage,
    (CAST(BMI_1 IS NOT NULL AS INTEGER) + CAST(BMI_2 IS NOT NULL AS INTEGER) + CAST(BMI_3 IS NOT NULL AS INTEGER) + CAST(BMI_4 IS NOT NULL AS INTEGER) + CAST(BMI_5 IS NOT NULL AS INTEGER) + CAST(BMI_6 IS NOT NULL AS INTEGER) + CAST(BMI_7 IS NOT NULL AS INTEGER) + CAST(BMI_8 IS NOT NULL AS INTEGER) + CAST(BMI_9 IS NOT NULL AS INTEGER) + CAST(BMI_10 IS NOT NULL AS INTEGER) + CAST(BMI_11 IS NOT NULL AS INTEGER) + CAST(BMI_12 IS NOT NULL AS INTEGER) + CAST(BMI_13 IS NOT NULL AS INTEGER) + CAST(BMI_14 IS NOT NULL AS INTEGER) + CAST(BMI_15 IS NOT NULL AS INTEGER) + CAST(BMI_16 IS NOT NULL AS INTEGER) + CAST(BMI_17 IS NOT NULL AS INTEGER) + CAST(BMI_18 IS NOT NULL AS INTEGER) + CAST(BMI_19 IS NOT NULL AS INTEGER) + CAST(BMI_20 IS NOT NULL AS INTEGER) + CAST(BMI_21 IS NOT NULL AS INTEGER) + CAST(BMI_22 IS NOT NULL AS INTEGER)) / 22.0 AS BMI_persistence,
    (CAST(BMI_1 IS NOT NULL AS INTEGER) + CAST(BMI_2 IS NOT NULL AS INTEGER) + CAST(BMI_3 IS NOT NULL AS INTEGER) + CAST(BMI_4 IS NOT NULL AS INTEGER) + CAST(BMI_5 IS NOT NULL AS INTEGER) + CAST(BMI_6 IS NOT NULL AS INTEGER) + CAST(BMI_7 IS NOT NULL AS INTEGER) + CAST(BMI_8 IS NOT NULL AS INTEGER) + CAST(BMI_9 IS NOT NULL AS INTEGER) + CAST(BMI_10 IS NOT NULL AS INTEGER) + CAST(BMI_11 IS NOT NULL AS INTEGER)) / 11.0 AS BMI_early_coverage,
    (CAST(BMI_12 IS NOT NULL AS INTEGER) + CAST(BMI_13 IS NOT NULL AS INTEGER) + CAST(BMI_14 IS NOT NULL AS INTEGER) + CAST(BMI_15 IS NOT NULL AS INTEGER) + CAST(BMI_16 IS NOT NULL AS INTEGER) + CAST(BMI_17 IS NOT NULL AS INTEGER) + CAST(BMI_18 IS NOT NULL AS INTEGER) + CAST(BMI_19 IS NOT NULL AS INTEGER) + CAST(BMI_20 IS NOT NULL AS INTEGER) + CAST(BMI_21 IS NOT NULL AS INTEGER) + CAST(BMI_22 IS NOT NULL AS INTEGER)) / 11.0 AS BMI_late_coverage,
    (CAST(fibs_stiffness_med_BM_1_1 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_2 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_3 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_4 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_5 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_6 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_7 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_8 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_9 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_10 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_11 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_12 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_13 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_14 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_15 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_16 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_17 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_18 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_19 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_20 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_21 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_22 IS NOT NULL AS INTEGER)) / 22.0 AS fibs_stiffness_med_BM_1_persistence,
    (CAST(fibs_stiffness_med_BM_1_1 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_2 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_3 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_4 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_5 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_6 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_7 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_8 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_9 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_10 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_11 IS NOT NULL AS INTEGER)) / 11.0 AS fibs_stiffness_med_BM_1_early_coverage,
    (CAST(fibs_stiffness_med_BM_1_12 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_13 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_14 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_15 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_16 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_17 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_18 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_19 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_20 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_21 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_22 IS NOT NULL AS INTEGER)) / 11.0 AS fibs_stiffness_med_BM_1_late_coverage,
    (CAST(alt_1 IS NOT NULL AS INTEGER) + CAST(alt_2 IS NOT NULL AS INTEGER) + CAST(alt_3 IS NOT NULL AS INTEGER) + CAST(alt_4 IS NOT NULL AS INTEGER) + CAST(alt_5 IS NOT NULL AS INTEGER) + CAST(alt_6 IS NOT NULL AS INTEGER) + CAST(alt_7 IS NOT NULL AS INTEGER) + CAST(alt_8 IS NOT NULL AS INTEGER) + CAST(alt_9 IS NOT NULL AS INTEGER) + CAST(alt_10 IS NOT NULL AS INTEGER) + CAST(alt_11 IS NOT NULL AS INTEGER) + CAST(alt_12 IS NOT NULL AS INTEGER) + CAST(alt_13 IS NOT NULL AS INTEGER) + CAST(alt_14 IS NOT NULL AS INTEGER) + CAST(alt_15 IS NOT NULL AS INTEGER) + CAST(alt_16 IS NOT NULL AS INTEGER) + CAST(alt_17 IS NOT NULL AS INTEGER) + CAST(alt_18 IS NOT NULL AS INTEGER) + CAST(alt_19 IS NOT NULL AS INTEGER) + CAST(alt_20 IS NOT NULL AS INTEGER) + CAST(alt_21 IS NOT NULL AS INTEGER)) / 21.0 AS alt_persistence,
    (CAST(alt_1 IS NOT NULL AS INTEGER) + CAST(alt_2 IS NOT NULL AS INTEGER) + CAST(alt_3 IS NOT NULL AS INTEGER) + CAST(alt_4 IS NOT NULL AS INTEGER) + CAST(alt_5 IS NOT NULL AS INTEGER) + CAST(alt_6 IS NOT NULL AS INTEGER) + CAST(alt_7 IS NOT NULL AS INTEGER) + CAST(alt_8 IS NOT NULL AS INTEGER) + CAST(alt_9 IS NOT NULL AS INTEGER) + CAST(alt_10 IS NOT NULL AS INTEGER)) / 10.0 AS alt_early_coverage,
    (CAST(alt_11 IS NOT NULL AS INTEGER) + CAST(alt_12 IS NOT NULL AS INTEGER) + CAST(alt_13 IS NOT NULL AS INTEGER) + CAST(alt_14 IS NOT NULL AS INTEGER) + CAST(alt_15 IS NOT NULL AS INTEGER) + CAST(alt_16 IS NOT NULL AS INTEGER) + CAST(alt_17 IS NOT NULL AS INTEGER) + CAST(alt_18 IS NOT NULL AS INTEGER) + CAST(alt_19 IS NOT NULL AS INTEGER) + CAST(alt_20 IS NOT NULL AS INTEGER) + CAST(alt_21 IS NOT NULL AS INTEGER)) / 11.0 AS alt_late_coverage,
    (CAST(ast_1 IS NOT NULL AS INTEGER) + CAST(ast_2 IS NOT NULL AS INTEGER) + CAST(ast_3 IS NOT NULL AS INTEGER) + CAST(ast_4 IS NOT NULL AS INTEGER) + CAST(ast_5 IS NOT NULL AS INTEGER) + CAST(ast_6 IS NOT NULL AS INTEGER) + CAST(ast_7 IS NOT NULL AS INTEGER) + CAST(ast_8 IS NOT NULL AS INTEGER) + CAST(ast_9 IS NOT NULL AS INTEGER) + CAST(ast_10 IS NOT NULL AS INTEGER) + CAST(ast_11 IS NOT NULL AS INTEGER) + CAST(ast_12 IS NOT NULL AS INTEGER) + CAST(ast_13 IS NOT NULL AS INTEGER) + CAST(ast_14 IS NOT NULL AS INTEGER) + CAST(ast_15 IS NOT NULL AS INTEGER) + CAST(ast_16 IS NOT NULL AS INTEGER) + CAST(ast_17 IS NOT NULL AS INTEGER) + CAST(ast_18 IS NOT NULL AS INTEGER) + CAST(ast_19 IS NOT NULL AS INTEGER) + CAST(ast_20 IS NOT NULL AS INTEGER) + CAST(ast_21 IS NOT NULL AS INTEGER)) / 21.0 AS ast_persistence,
    (CAST(ast_1 IS NOT NULL AS INTEGER) + CAST(ast_2 IS NOT NULL AS INTEGER) + CAST(ast_3 IS NOT NULL AS INTEGER) + CAST(ast_4 IS NOT NULL AS INTEGER) + CAST(ast_5 IS NOT NULL AS INTEGER) + CAST(ast_6 IS NOT NULL AS INTEGER) + CAST(ast_7 IS NOT NULL AS INTEGER) + CAST(ast_8 IS NOT NULL AS INTEGER) + CAST(ast_9 IS NOT NULL AS INTEGER) + CAST(ast_10 IS NOT NULL AS INTEGER)) / 10.0 AS ast_early_coverage,
    (CAST(ast_11 IS NOT NULL AS INTEGER) + CAST(ast_12 IS NOT NULL AS INTEGER) + CAST(ast_13 IS NOT NULL AS INTEGER) + CAST(ast_14 IS NOT NULL AS INTEGER) + CAST(ast_15 IS NOT NULL AS INTEGER) + CAST(ast_16 IS NOT NULL AS INTEGER) + CAST(ast_17 IS NOT NULL AS INTEGER) + CAST(ast_18 IS NOT NULL AS INTEGER) + CAST(ast_19 IS NOT NULL AS INTEGER) + CAST(ast_20 IS NOT NULL AS INTEGER) + CAST(ast_21 IS NOT NULL AS INTEGER)) / 11.0 AS ast_late_coverage,
    (CAST(bilirubin_1 IS NOT NULL AS INTEGER) + CAST(bilirubin_2 IS NOT NULL AS INTEGER) + CAST(bilirubin_3 IS NOT NULL AS INTEGER) + CAST(bilirubin_4 IS NOT NULL AS INTEGER) + CAST(bilirubin_5 IS NOT NULL AS INTEGER) + CAST(bilirubin_6 IS NOT NULL AS INTEGER) + CAST(bilirubin_7 IS NOT NULL AS INTEGER) + CAST(bilirubin_8 IS NOT NULL AS INTEGER) + CAST(bilirubin_9 IS NOT NULL AS INTEGER) + CAST(bilirubin_10 IS NOT NULL AS INTEGER) + CAST(bilirubin_11 IS NOT NULL AS INTEGER) + CAST(bilirubin_12 IS NOT NULL AS INTEGER) + CAST(bilirubin_13 IS NOT NULL AS INTEGER) + CAST(bilirubin_14 IS NOT NULL AS INTEGER) + CAST(bilirubin_15 IS NOT NULL AS INTEGER) + CAST(bilirubin_16 IS NOT NULL AS INTEGER) + CAST(bilirubin_17 IS NOT NULL AS INTEGER) + CAST(bilirubin_18 IS NOT NULL AS INTEGER) + CAST(bilirubin_19 IS NOT NULL AS INTEGER) + CAST(bilirubin_20 IS NOT NULL AS INTEGER) + CAST(bilirubin_21 IS NOT NULL AS INTEGER)) / 21.0 AS bilirubin_persistence,
    (CAST(bilirubin_1 IS NOT NULL AS INTEGER) + CAST(bilirubin_2 IS NOT NULL AS INTEGER) + CAST(bilirubin_3 IS NOT NULL AS INTEGER) + CAST(bilirubin_4 IS NOT NULL AS INTEGER) + CAST(bilirubin_5 IS NOT NULL AS INTEGER) + CAST(bilirubin_6 IS NOT NULL AS INTEGER) + CAST(bilirubin_7 IS NOT NULL AS INTEGER) + CAST(bilirubin_8 IS NOT NULL AS INTEGER) + CAST(bilirubin_9 IS NOT NULL AS INTEGER) + CAST(bilirubin_10 IS NOT NULL AS INTEGER)) / 10.0 AS bilirubin_early_coverage,
    (CAST(bilirubin_11 IS NOT NULL AS INTEGER) + CAST(bilirubin_12 IS NOT NULL AS INTEGER) + CAST(bilirubin_13 IS NOT NULL AS INTEGER) + CAST(bilirubin_14 IS NOT NULL AS INTEGER) + CAST(bilirubin_15 IS NOT NULL AS INTEGER) + CAST(bilirubin_16 IS NOT NULL AS INTEGER) + CAST(bilirubin_17 IS NOT NULL AS INTEGER) + CAST(bilirubin_18 IS NOT NULL AS INTEGER) + CAST(bilirubin_19 IS NOT NULL AS INTEGER) + CAST(bilirubin_20 IS NOT NULL AS INTEGER) + CAST(bilirubin_21 IS NOT NULL AS INTEGER)) / 11.0 AS bilirubin_late_coverage,
    (CAST(chol_1 IS NOT NULL AS INTEGER) + CAST(chol_2 IS NOT NULL AS INTEGER) + CAST(chol_3 IS NOT NULL AS INTEGER) + CAST(chol_4 IS NOT NULL AS INTEGER) + CAST(chol_5 IS NOT NULL AS INTEGER) + CAST(chol_6 IS NOT NULL AS INTEGER) + CAST(chol_7 IS NOT NULL AS INTEGER) + CAST(chol_8 IS NOT NULL AS INTEGER) + CAST(chol_9 IS NOT NULL AS INTEGER) + CAST(chol_10 IS NOT NULL AS INTEGER) + CAST(chol_11 IS NOT NULL AS INTEGER) + CAST(chol_12 IS NOT NULL AS INTEGER) + CAST(chol_13 IS NOT NULL AS INTEGER) + CAST(chol_14 IS NOT NULL AS INTEGER) + CAST(chol_15 IS NOT NULL AS INTEGER) + CAST(chol_16 IS NOT NULL AS INTEGER) + CAST(chol_17 IS NOT NULL AS INTEGER) + CAST(chol_18 IS NOT NULL AS INTEGER) + CAST(chol_19 IS NOT NULL AS INTEGER) + CAST(chol_20 IS NOT NULL AS INTEGER) + CAST(chol_21 IS NOT NULL AS INTEGER)) / 21.0 AS chol_persistence,
    (CAST(chol_1 IS NOT NULL AS INTEGER) + CAST(chol_2 IS NOT NULL AS INTEGER) + CAST(chol_3 IS NOT NULL AS INTEGER) + CAST(chol_4 IS NOT NULL AS INTEGER) + CAST(chol_5 IS NOT NULL AS INTEGER) + CAST(chol_6 IS NOT NULL AS INTEGER) + CAST(chol_7 IS NOT NULL AS INTEGER) + CAST(chol_8 IS NOT NULL AS INTEGER) + CAST(chol_9 IS NOT NULL AS INTEGER) + CAST(chol_10 IS NOT NULL AS INTEGER)) / 10.0 AS chol_early_coverage,
    (CAST(chol_11 IS NOT NULL AS INTEGER) + CAST(chol_12 IS NOT NULL AS INTEGER) + CAST(chol_13 IS NOT NULL AS INTEGER) + CAST(chol_14 IS NOT NULL AS INTEGER) + CAST(chol_15 IS NOT NULL AS INTEGER) + CAST(chol_16 IS NOT NULL AS INTEGER) + CAST(chol_17 IS NOT NULL AS INTEGER) + CAST(chol_18 IS NOT NULL AS INTEGER) + CAST(chol_19 IS NOT NULL AS INTEGER) + CAST(chol_20 IS NOT NULL AS INTEGER) + CAST(chol_21 IS NOT NULL AS INTEGER)) / 11.0 AS chol_late_coverage,
    (CAST(ggt_1 IS NOT NULL AS INTEGER) + CAST(ggt_2 IS NOT NULL AS INTEGER) + CAST(ggt_3 IS NOT NULL AS INTEGER) + CAST(ggt_4 IS NOT NULL AS INTEGER) + CAST(ggt_5 IS NOT NULL AS INTEGER) + CAST(ggt_6 IS NOT NULL AS INTEGER) + CAST(ggt_7 IS NOT NULL AS INTEGER) + CAST(ggt_8 IS NOT NULL AS INTEGER) + CAST(ggt_9 IS NOT NULL AS INTEGER) + CAST(ggt_10 IS NOT NULL AS INTEGER) + CAST(ggt_11 IS NOT NULL AS INTEGER) + CAST(ggt_12 IS NOT NULL AS INTEGER) + CAST(ggt_13 IS NOT NULL AS INTEGER) + CAST(ggt_14 IS NOT NULL AS INTEGER) + CAST(ggt_15 IS NOT NULL AS INTEGER) + CAST(ggt_16 IS NOT NULL AS INTEGER) + CAST(ggt_17 IS NOT NULL AS INTEGER) + CAST(ggt_18 IS NOT NULL AS INTEGER) + CAST(ggt_19 IS NOT NULL AS INTEGER) + CAST(ggt_20 IS NOT NULL AS INTEGER) + CAST(ggt_21 IS NOT NULL AS INTEGER)) / 21.0 AS ggt_persistence,
    (CAST(ggt_1 IS NOT NULL AS INTEGER) + CAST(ggt_2 IS NOT NULL AS INTEGER) + CAST(ggt_3 IS NOT NULL AS INTEGER) + CAST(ggt_4 IS NOT NULL AS INTEGER) + CAST(ggt_5 IS NOT NULL AS INTEGER) + CAST(ggt_6 IS NOT NULL AS INTEGER) + CAST(ggt_7 IS NOT NULL AS INTEGER) + CAST(ggt_8 IS NOT NULL AS INTEGER) + CAST(ggt_9 IS NOT NULL AS INTEGER) + CAST(ggt_10 IS NOT NULL AS INTEGER)) / 10.0 AS ggt_early_coverage,
    (CAST(ggt_11 IS NOT NULL AS INTEGER) + CAST(ggt_12 IS NOT NULL AS INTEGER) + CAST(ggt_13 IS NOT NULL AS INTEGER) + CAST(ggt_14 IS NOT NULL AS INTEGER) + CAST(ggt_15 IS NOT NULL AS INTEGER) + CAST(ggt_16 IS NOT NULL AS INTEGER) + CAST(ggt_17 IS NOT NULL AS INTEGER) + CAST(ggt_18 IS NOT NULL AS INTEGER) + CAST(ggt_19 IS NOT NULL AS INTEGER) + CAST(ggt_20 IS NOT NULL AS INTEGER) + CAST(ggt_21 IS NOT NULL AS INTEGER)) / 11.0 AS ggt_late_coverage,
    (CAST(gluc_fast_1 IS NOT NULL AS INTEGER) + CAST(gluc_fast_2 IS NOT NULL AS INTEGER) + CAST(gluc_fast_3 IS NOT NULL AS INTEGER) + CAST(gluc_fast_4 IS NOT NULL AS INTEGER) + CAST(gluc_fast_5 IS NOT NULL AS INTEGER) + CAST(gluc_fast_6 IS NOT NULL AS INTEGER) + CAST(gluc_fast_7 IS NOT NULL AS INTEGER) + CAST(gluc_fast_8 IS NOT NULL AS INTEGER) + CAST(gluc_fast_9 IS NOT NULL AS INTEGER) + CAST(gluc_fast_10 IS NOT NULL AS INTEGER) + CAST(gluc_fast_11 IS NOT NULL AS INTEGER) + CAST(gluc_fast_12 IS NOT NULL AS INTEGER) + CAST(gluc_fast_13 IS NOT NULL AS INTEGER) + CAST(gluc_fast_14 IS NOT NULL AS INTEGER) + CAST(gluc_fast_15 IS NOT NULL AS INTEGER) + CAST(gluc_fast_16 IS NOT NULL AS INTEGER) + CAST(gluc_fast_17 IS NOT NULL AS INTEGER) + CAST(gluc_fast_18 IS NOT NULL AS INTEGER) + CAST(gluc_fast_19 IS NOT NULL AS INTEGER) + CAST(gluc_fast_20 IS NOT NULL AS INTEGER) + CAST(gluc_fast_21 IS NOT NULL AS INTEGER)) / 21.0 AS gluc_fast_persistence,
    (CAST(gluc_fast_1 IS NOT NULL AS INTEGER) + CAST(gluc_fast_2 IS NOT NULL AS INTEGER) + CAST(gluc_fast_3 IS NOT NULL AS INTEGER) + CAST(gluc_fast_4 IS NOT NULL AS INTEGER) + CAST(gluc_fast_5 IS NOT NULL AS INTEGER) + CAST(gluc_fast_6 IS NOT NULL AS INTEGER) + CAST(gluc_fast_7 IS NOT NULL AS INTEGER) + CAST(gluc_fast_8 IS NOT NULL AS INTEGER) + CAST(gluc_fast_9 IS NOT NULL AS INTEGER) + CAST(gluc_fast_10 IS NOT NULL AS INTEGER)) / 10.0 AS gluc_fast_early_coverage,
    (CAST(gluc_fast_11 IS NOT NULL AS INTEGER) + CAST(gluc_fast_12 IS NOT NULL AS INTEGER) + CAST(gluc_fast_13 IS NOT NULL AS INTEGER) + CAST(gluc_fast_14 IS NOT NULL AS INTEGER) + CAST(gluc_fast_15 IS NOT NULL AS INTEGER) + CAST(gluc_fast_16 IS NOT NULL AS INTEGER) + CAST(gluc_fast_17 IS NOT NULL AS INTEGER) + CAST(gluc_fast_18 IS NOT NULL AS INTEGER) + CAST(gluc_fast_19 IS NOT NULL AS INTEGER) + CAST(gluc_fast_20 IS NOT NULL AS INTEGER) + CAST(gluc_fast_21 IS NOT NULL AS INTEGER)) / 11.0 AS gluc_fast_late_coverage,
    (CAST(plt_1 IS NOT NULL AS INTEGER) + CAST(plt_2 IS NOT NULL AS INTEGER) + CAST(plt_3 IS NOT NULL AS INTEGER) + CAST(plt_4 IS NOT NULL AS INTEGER) + CAST(plt_5 IS NOT NULL AS INTEGER) + CAST(plt_6 IS NOT NULL AS INTEGER) + CAST(plt_7 IS NOT NULL AS INTEGER) + CAST(plt_8 IS NOT NULL AS INTEGER) + CAST(plt_9 IS NOT NULL AS INTEGER) + CAST(plt_10 IS NOT NULL AS INTEGER) + CAST(plt_11 IS NOT NULL AS INTEGER) + CAST(plt_12 IS NOT NULL AS INTEGER) + CAST(plt_13 IS NOT NULL AS INTEGER) + CAST(plt_14 IS NOT NULL AS INTEGER) + CAST(plt_15 IS NOT NULL AS INTEGER) + CAST(plt_16 IS NOT NULL AS INTEGER) + CAST(plt_17 IS NOT NULL AS INTEGER) + CAST(plt_18 IS NOT NULL AS INTEGER) + CAST(plt_19 IS NOT NULL AS INTEGER) + CAST(plt_20 IS NOT NULL AS INTEGER) + CAST(plt_21 IS NOT NULL AS INTEGER)) / 21.0 AS plt_persistence,
    (CAST(plt_1 IS NOT NULL AS INTEGER) + CAST(plt_2 IS NOT NULL AS INTEGER) + CAST(plt_3 IS NOT NULL AS INTEGER) + CAST(plt_4 IS NOT NULL AS INTEGER) + CAST(plt_5 IS NOT NULL AS INTEGER) + CAST(plt_6 IS NOT NULL AS INTEGER) + CAST(plt_7 IS NOT NULL AS INTEGER) + CAST(plt_8 IS NOT NULL AS INTEGER) + CAST(plt_9 IS NOT NULL AS INTEGER) + CAST(plt_10 IS NOT NULL AS INTEGER)) / 10.0 AS plt_early_coverage,
    (CAST(plt_11 IS NOT NULL AS INTEGER) + CAST(plt_12 IS NOT NULL AS INTEGER) + CAST(plt_13 IS NOT NULL AS INTEGER) + CAST(plt_14 IS NOT NULL AS INTEGER) + CAST(plt_15 IS NOT NULL AS INTEGER) + CAST(plt_16 IS NOT NULL AS INTEGER) + CAST(plt_17 IS NOT NULL AS INTEGER) + CAST(plt_18 IS NOT NULL AS INTEGER) + CAST(plt_19 IS NOT NULL AS INTEGER) + CAST(plt_20 IS NOT NULL AS INTEGER) + CAST(plt_21 IS NOT NULL AS INTEGER)) / 11.0 AS plt_late_coverage,
    (CAST(triglyc_1 IS NOT NULL AS INTEGER) + CAST(triglyc_2 IS NOT NULL AS INTEGER) + CAST(triglyc_3 IS NOT NULL AS INTEGER) + CAST(triglyc_4 IS NOT NULL AS INTEGER) + CAST(triglyc_5 IS NOT NULL AS INTEGER) + CAST(triglyc_6 IS NOT NULL AS INTEGER) + CAST(triglyc_7 IS NOT NULL AS INTEGER) + CAST(triglyc_8 IS NOT NULL AS INTEGER) + CAST(triglyc_9 IS NOT NULL AS INTEGER) + CAST(triglyc_10 IS NOT NULL AS INTEGER) + CAST(triglyc_11 IS NOT NULL AS INTEGER) + CAST(triglyc_12 IS NOT NULL AS INTEGER) + CAST(triglyc_13 IS NOT NULL AS INTEGER) + CAST(triglyc_14 IS NOT NULL AS INTEGER) + CAST(triglyc_15 IS NOT NULL AS INTEGER) + CAST(triglyc_16 IS NOT NULL AS INTEGER) + CAST(triglyc_17 IS NOT NULL AS INTEGER) + CAST(triglyc_18 IS NOT NULL AS INTEGER) + CAST(triglyc_19 IS NOT NULL AS INTEGER) + CAST(triglyc_20 IS NOT NULL AS INTEGER) + CAST(triglyc_21 IS NOT NULL AS INTEGER)) / 21.0 AS triglyc_persistence,
    (CAST(triglyc_1 IS NOT NULL AS INTEGER) + CAST(triglyc_2 IS NOT NULL AS INTEGER) + CAST(triglyc_3 IS NOT NULL AS INTEGER) + CAST(triglyc_4 IS NOT NULL AS INTEGER) + CAST(triglyc_5 IS NOT NULL AS INTEGER) + CAST(triglyc_6 IS NOT NULL AS INTEGER) + CAST(triglyc_7 IS NOT NULL AS INTEGER) + CAST(triglyc_8 IS NOT NULL AS INTEGER) + CAST(triglyc_9 IS NOT NULL AS INTEGER) + CAST(triglyc_10 IS NOT NULL AS INTEGER)) / 10.0 AS triglyc_early_coverage,
    (CAST(triglyc_11 IS NOT NULL AS INTEGER) + CAST(triglyc_12 IS NOT NULL AS INTEGER) + CAST(triglyc_13 IS NOT NULL AS INTEGER) + CAST(triglyc_14 IS NOT NULL AS INTEGER) + CAST(triglyc_15 IS NOT NULL AS INTEGER) + CAST(triglyc_16 IS NOT NULL AS INTEGER) + CAST(triglyc_17 IS NOT NULL AS INTEGER) + CAST(triglyc_18 IS NOT NULL AS INTEGER) + CAST(triglyc_19 IS NOT NULL AS INTEGER) + CAST(triglyc_20 IS NOT NULL AS INTEGER) + CAST(triglyc_21 IS NOT NULL AS INTEGER)) / 11.0 AS triglyc_late_coverage,
    (CAST(fibrotest_BM_2_1 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_2 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_3 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_4 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_5 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_6 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_7 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_8 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_9 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_10 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_11 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_12 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_13 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_14 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_15 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_16 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_17 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_18 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_19 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_20 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_21 IS NOT NULL AS INTEGER)) / 21.0 AS fibrotest_BM_2_persistence,
    (CAST(fibrotest_BM_2_1 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_2 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_3 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_4 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_5 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_6 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_7 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_8 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_9 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_10 IS NOT NULL AS INTEGER)) / 10.0 AS fibrotest_BM_2_early_coverage,
    (CAST(fibrotest_BM_2_11 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_12 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_13 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_14 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_15 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_16 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_17 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_18 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_19 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_20 IS NOT NULL AS INTEGER) + CAST(fibrotest_BM_2_21 IS NOT NULL AS INTEGER)) / 11.0 AS fibrotest_BM_2_late_coverage,
    (CAST(aixp_aix_result_BM_3_1 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_2 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_3 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_4 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_5 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_6 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_7 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_8 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_9 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_10 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_11 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_12 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_13 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_14 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_15 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_16 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_17 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_18 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_19 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_20 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_21 IS NOT NULL AS INTEGER)) / 21.0 AS aixp_aix_result_BM_3_persistence,
    (CAST(aixp_aix_result_BM_3_1 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_2 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_3 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_4 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_5 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_6 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_7 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_8 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_9 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_10 IS NOT NULL AS INTEGER)) / 10.0 AS aixp_aix_result_BM_3_early_coverage,
    (CAST(aixp_aix_result_BM_3_11 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_12 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_13 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_14 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_15 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_16 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_17 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_18 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_19 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_20 IS NOT NULL AS INTEGER) + CAST(aixp_aix_result_BM_3_21 IS NOT NULL AS INTEGER)) / 11.0 AS aixp_aix_result_BM_3_late_coverage
FROM p
