-- Per export row: all-missing and any-observed flags per measure and the mean observed share over measures.
SELECT patient_id_anon,
    CASE WHEN (CAST(Age_v1 IS NOT NULL AS INTEGER) + CAST(Age_v2 IS NOT NULL AS INTEGER) + CAST(Age_v3 IS NOT NULL AS INTEGER) + CAST(Age_v4 IS NOT NULL AS INTEGER) + CAST(Age_v5 IS NOT NULL AS INTEGER) + CAST(Age_v6 IS NOT NULL AS INTEGER) + CAST(Age_v7 IS NOT NULL AS INTEGER) + CAST(Age_v8 IS NOT NULL AS INTEGER) + CAST(Age_v9 IS NOT NULL AS INTEGER) + CAST(Age_v10 IS NOT NULL AS INTEGER) + CAST(Age_v11 IS NOT NULL AS INTEGER) + CAST(Age_v12 IS NOT NULL AS INTEGER) + CAST(Age_v13 IS NOT NULL AS INTEGER) + CAST(Age_v14 IS NOT NULL AS INTEGER) + CAST(Age_v15 IS NOT NULL AS INTEGER) + CAST(Age_v16 IS NOT NULL AS INTEGER) + CAST(Age_v17 IS NOT NULL AS INTEGER) + CAST(Age_v18 IS NOT NULL AS INTEGER) + CAST(Age_v19 IS NOT NULL AS INTEGER) + CAST(Age_v20 IS NOT NULL AS INTEGER) + CAST(Age_v21 IS NOT NULL AS INTEGER) + CAST(Age_v22 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS Age_all_null_flag,
    CASE WHEN (CAST(Age_v1 IS NOT NULL AS INTEGER) + CAST(Age_v2 IS NOT NULL AS INTEGER) + CAST(Age_v3 IS NOT NULL AS INTEGER) + CAST(Age_v4 IS NOT NULL AS INTEGER) + CAST(Age_v5 IS NOT NULL AS INTEGER) + CAST(Age_v6 IS NOT NULL AS INTEGER) + CAST(Age_v7 IS NOT NULL AS INTEGER) + CAST(Age_v8 IS NOT NULL AS INTEGER) + CAST(Age_v9 IS NOT NULL AS INTEGER) + CAST(Age_v10 IS NOT NULL AS INTEGER) + CAST(Age_v11 IS NOT NULL AS INTEGER) + CAST(Age_v12 IS NOT NULL AS INTEGER) + CAST(Age_v13 IS NOT NULL AS INTEGER) + CAST(Age_v14 IS NOT NULL AS INTEGER) + CAST(Age_v15 IS NOT NULL AS INTEGER) + CAST(Age_v16 IS NOT NULL AS INTEGER) + CAST(Age_v17 IS NOT NULL AS INTEGER) + CAST(Age_v18 IS NOT NULL AS INTEGER) + CAST(Age_v19 IS NOT NULL AS INTEGER) + CAST(Age_v20 IS NOT NULL AS INTEGER) + CAST(Age_v21 IS NOT NULL AS INTEGER) + CAST(Age_v22 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS Age_any_observed_flag,
    CASE WHEN (CAST(BMI_v1 IS NOT NULL AS INTEGER) + CAST(BMI_v2 IS NOT NULL AS INTEGER) + CAST(BMI_v3 IS NOT NULL AS INTEGER) + CAST(BMI_v4 IS NOT NULL AS INTEGER) + CAST(BMI_v5 IS NOT NULL AS INTEGER) + CAST(BMI_v6 IS NOT NULL AS INTEGER) + CAST(BMI_v7 IS NOT NULL AS INTEGER) + CAST(BMI_v8 IS NOT NULL AS INTEGER) + CAST(BMI_v9 IS NOT NULL AS INTEGER) + CAST(BMI_v10 IS NOT NULL AS INTEGER) + CAST(BMI_v11 IS NOT NULL AS INTEGER) + CAST(BMI_v12 IS NOT NULL AS INTEGER) + CAST(BMI_v13 IS NOT NULL AS INTEGER) + CAST(BMI_v14 IS NOT NULL AS INTEGER) + CAST(BMI_v15 IS NOT NULL AS INTEGER) + CAST(BMI_v16 IS NOT NULL AS INTEGER) + CAST(BMI_v17 IS NOT NULL AS INTEGER) + CAST(BMI_v18 IS NOT NULL AS INTEGER) + CAST(BMI_v19 IS NOT NULL AS INTEGER) + CAST(BMI_v20 IS NOT NULL AS INTEGER) + CAST(BMI_v21 IS NOT NULL AS INTEGER) + CAST(BMI_v22 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS BMI_all_null_flag,
    CASE WHEN (CAST(BMI_v1 IS NOT NULL AS INTEGER) + CAST(BMI_v2 IS NOT NULL AS INTEGER) + CAST(BMI_v3 IS NOT NULL AS INTEGER) + CAST(BMI_v4 IS NOT NULL AS INTEGER) + CAST(BMI_v5 IS NOT NULL AS INTEGER) + CAST(BMI_v6 IS NOT NULL AS INTEGER) + CAST(BMI_v7 IS NOT NULL AS INTEGER) + CAST(BMI_v8 IS NOT NULL AS INTEGER) + CAST(BMI_v9 IS NOT NULL AS INTEGER) + CAST(BMI_v10 IS NOT NULL AS INTEGER) + CAST(BMI_v11 IS NOT NULL AS INTEGER) + CAST(BMI_v12 IS NOT NULL AS INTEGER) + CAST(BMI_v13 IS NOT NULL AS INTEGER) + CAST(BMI_v14 IS NOT NULL AS INTEGER) + CAST(BMI_v15 IS NOT NULL AS INTEGER) + CAST(BMI_v16 IS NOT NULL AS INTEGER) + CAST(BMI_v17 IS NOT NULL AS INTEGER) + CAST(BMI_v18 IS NOT NULL AS INTEGER) + CAST(BMI_v19 IS NOT NULL AS INTEGER) + CAST(BMI_v20 IS NOT NULL AS INTEGER) + CAST(BMI_v21 IS NOT NULL AS INTEGER) + CAST(BMI_v22 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS BMI_any_observed_flag,
    CASE WHEN (CAST(fibs_stiffness_med_BM_1_v1 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v2 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v3 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v4 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v5 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v6 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v7 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v8 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v9 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v10 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v11 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v12 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v13 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v14 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v15 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v16 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v17 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v18 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v19 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v20 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v21 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v22 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS fibs_stiffness_med_BM_1_all_null_flag,
    CASE WHEN (CAST(fibs_stiffness_med_BM_1_v1 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v2 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v3 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v4 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v5 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v6 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v7 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v8 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v9 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v10 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v11 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v12 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v13 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v14 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v15 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v16 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v17 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v18 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v19 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v20 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v21 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v22 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS fibs_stiffness_med_BM_1_any_observed_flag,
    CASE WHEN (CAST(alt_v1 IS NOT NULL AS INTEGER) + CAST(alt_v2 IS NOT NULL AS INTEGER) + CAST(alt_v3 IS NOT NULL AS INTEGER) + CAST(alt_v4 IS NOT NULL AS INTEGER) + CAST(alt_v5 IS NOT NULL AS INTEGER) + CAST(alt_v6 IS NOT NULL AS INTEGER) + CAST(alt_v7 IS NOT NULL AS INTEGER) + CAST(alt_v8 IS NOT NULL AS INTEGER) + CAST(alt_v9 IS NOT NULL AS INTEGER) + CAST(alt_v10 IS NOT NULL AS INTEGER) + CAST(alt_v11 IS NOT NULL AS INTEGER) + CAST(alt_v12 IS NOT NULL AS INTEGER) + CAST(alt_v13 IS NOT NULL AS INTEGER) + CAST(alt_v14 IS NOT NULL AS INTEGER) + CAST(alt_v15 IS NOT NULL AS INTEGER) + CAST(alt_v16 IS NOT NULL AS INTEGER) + CAST(alt_v17 IS NOT NULL AS INTEGER) + CAST(alt_v18 IS NOT NULL AS INTEGER) + CAST(alt_v19 IS NOT NULL AS INTEGER) + CAST(alt_v20 IS NOT NULL AS INTEGER) + CAST(alt_v21 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS alt_all_null_flag,
    CASE WHEN (CAST(alt_v1 IS NOT NULL AS INTEGER) + CAST(alt_v2 IS NOT NULL AS INTEGER) + CAST(alt_v3 IS NOT NULL AS INTEGER) + CAST(alt_v4 IS NOT NULL AS INTEGER) + CAST(alt_v5 IS NOT NULL AS INTEGER) + CAST(alt_v6 IS NOT NULL AS INTEGER) + CAST(alt_v7 IS NOT NULL AS INTEGER) + CAST(alt_v8 IS NOT NULL AS INTEGER) + CAST(alt_v9 IS NOT NULL AS INTEGER) + CAST(alt_v10 IS NOT NULL AS INTEGER) + CAST(alt_v11 IS NOT NULL AS INTEGER) + CAST(alt_v12 IS NOT NULL AS INTEGER) + CAST(alt_v13 IS NOT NULL AS INTEGER) + CAST(alt_v14 IS NOT NULL AS INTEGER) + CAST(alt_v15 IS NOT NULL AS INTEGER) + CAST(alt_v16 IS NOT NULL AS INTEGER) + CAST(alt_v17 IS NOT NULL AS INTEGER) + CAST(alt_v18 IS NOT NULL AS INTEGER) + CAST(alt_v19 IS NOT NULL AS INTEGER) + CAST(alt_v20 IS NOT NULL AS INTEGER) + CAST(alt_v21 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS alt_any_observed_flag,
    CASE WHEN (CAST(ast_v1 IS NOT NULL AS INTEGER) + CAST(ast_v2 IS NOT NULL AS INTEGER) + CAST(ast_v3 IS NOT NULL AS INTEGER) + CAST(ast_v4 IS NOT NULL AS INTEGER) + CAST(ast_v5 IS NOT NULL AS INTEGER) + CAST(ast_v6 IS NOT NULL AS INTEGER) + CAST(ast_v7 IS NOT NULL AS INTEGER) + CAST(ast_v8 IS NOT NULL AS INTEGER) + CAST(ast_v9 IS NOT NULL AS INTEGER) + CAST(ast_v10 IS NOT NULL AS INTEGER) + CAST(ast_v11 IS NOT NULL AS INTEGER) + CAST(ast_v12 IS NOT NULL AS INTEGER) + CAST(ast_v13 IS NOT NULL AS INTEGER) + CAST(ast_v14 IS NOT NULL AS INTEGER) + CAST(ast_v15 IS NOT NULL AS INTEGER) + CAST(ast_v16 IS NOT NULL AS INTEGER) + CAST(ast_v17 IS NOT NULL AS INTEGER) + CAST(ast_v18 IS NOT NULL AS INTEGER) + CAST(ast_v19 IS NOT NULL AS INTEGER) + CAST(ast_v20 IS NOT NULL AS INTEGER) + CAST(ast_v21 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS ast_all_null_flag,
    CASE WHEN (CAST(ast_v1 IS NOT NULL AS INTEGER) + CAST(ast_v2 IS NOT NULL AS INTEGER) + CAST(ast_v3 IS NOT NULL AS INTEGER) + CAST(ast_v4 IS NOT NULL AS INTEGER) + CAST(ast_v5 IS NOT NULL AS INTEGER) + CAST(ast_v6 IS NOT NULL AS INTEGER) + CAST(ast_v7 IS NOT NULL AS INTEGER) + CAST(ast_v8 IS NOT NULL AS INTEGER) + CAST(ast_v9 IS NOT NULL AS INTEGER) + CAST(ast_v10 IS NOT NULL AS INTEGER) + CAST(ast_v11 IS NOT NULL AS INTEGER) + CAST(ast_v12 IS NOT NULL AS INTEGER) + CAST(ast_v13 IS NOT NULL AS INTEGER) + CAST(ast_v14 IS NOT NULL AS INTEGER) + CAST(ast_v15 IS NOT NULL AS INTEGER) + CAST(ast_v16 IS NOT NULL AS INTEGER) + CAST(ast_v17 IS NOT NULL AS INTEGER) + CAST(ast_v18 IS NOT NULL AS INTEGER) + CAST(ast_v19 IS NOT NULL AS INTEGER) + CAST(ast_v20 IS NOT NULL AS INTEGER) + CAST(ast_v21 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS ast_any_observed_flag,
    CASE WHEN (CAST(bilirubin_v1 IS NOT NULL AS INTEGER) + CAST(bilirubin_v2 IS NOT NULL AS INTEGER) + CAST(bilirubin_v3 IS NOT NULL AS INTEGER) + CAST(bilirubin_v4 IS NOT NULL AS INTEGER) + CAST(bilirubin_v5 IS NOT NULL AS INTEGER) + CAST(bilirubin_v6 IS NOT NULL AS INTEGER) + CAST(bilirubin_v7 IS NOT NULL AS INTEGER) + CAST(bilirubin_v8 IS NOT NULL AS INTEGER) + CAST(bilirubin_v9 IS NOT NULL AS INTEGER) + CAST(bilirubin_v10 IS NOT NULL AS INTEGER) + CAST(bilirubin_v11 IS NOT NULL AS INTEGER) + CAST(bilirubin_v12 IS NOT NULL AS INTEGER) + CAST(bilirubin_v13 IS NOT NULL AS INTEGER) + CAST(bilirubin_v14 IS NOT NULL AS INTEGER) + CAST(bilirubin_v15 IS NOT NULL AS INTEGER) + CAST(bilirubin_v16 IS NOT NULL AS INTEGER) + CAST(bilirubin_v17 IS NOT NULL AS INTEGER) + CAST(bilirubin_v18 IS NOT NULL AS INTEGER) + CAST(bilirubin_v19 IS NOT NULL AS INTEGER) + CAST(bilirubin_v20 IS NOT NULL AS INTEGER) + CAST(bilirubin_v21 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS bilirubin_all_null_flag,
    CASE WHEN (CAST(bilirubin_v1 IS NOT NULL AS INTEGER) + CAST(bilirubin_v2 IS NOT NULL AS INTEGER) + CAST(bilirubin_v3 IS NOT NULL AS INTEGER) + CAST(bilirubin_v4 IS NOT NULL AS INTEGER) + CAST(bilirubin_v5 IS NOT NULL AS INTEGER) + CAST(bilirubin_v6 IS NOT NULL AS INTEGER) + CAST(bilirubin_v7 IS NOT NULL AS INTEGER) + CAST(bilirubin_v8 IS NOT NULL AS INTEGER) + CAST(bilirubin_v9 IS NOT NULL AS INTEGER) + CAST(bilirubin_v10 IS NOT NULL AS INTEGER) + CAST(bilirubin_v11 IS NOT NULL AS INTEGER) + CAST(bilirubin_v12 IS NOT NULL AS INTEGER) + CAST(bilirubin_v13 IS NOT NULL AS INTEGER) + CAST(bilirubin_v14 IS NOT NULL AS INTEGER) + CAST(bilirubin_v15 IS NOT NULL AS INTEGER) + CAST(bilirubin_v16 IS NOT NULL AS INTEGER) + CAST(bilirubin_v17 IS NOT NULL AS INTEGER) + CAST(bilirubin_v18 IS NOT NULL AS INTEGER) + CAST(bilirubin_v19 IS NOT NULL AS INTEGER) + CAST(bilirubin_v20 IS NOT NULL AS INTEGER) + CAST(bilirubin_v21 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS bilirubin_any_observed_flag,
    CASE WHEN (CAST(chol_v1 IS NOT NULL AS INTEGER) + CAST(chol_v2 IS NOT NULL AS INTEGER) + CAST(chol_v3 IS NOT NULL AS INTEGER) + CAST(chol_v4 IS NOT NULL AS INTEGER) + CAST(chol_v5 IS NOT NULL AS INTEGER) + CAST(chol_v6 IS NOT NULL AS INTEGER) + CAST(chol_v7 IS NOT NULL AS INTEGER) + CAST(chol_v8 IS NOT NULL AS INTEGER) + CAST(chol_v9 IS NOT NULL AS INTEGER) + CAST(chol_v10 IS NOT NULL AS INTEGER) + CAST(chol_v11 IS NOT NULL AS INTEGER) + CAST(chol_v12 IS NOT NULL AS INTEGER) + CAST(chol_v13 IS NOT NULL AS INTEGER) + CAST(chol_v14 IS NOT NULL AS INTEGER) + CAST(chol_v15 IS NOT NULL AS INTEGER) + CAST(chol_v16 IS NOT NULL AS INTEGER) + CAST(chol_v17 IS NOT NULL AS INTEGER) + CAST(chol_v18 IS NOT NULL AS INTEGER) + CAST(chol_v19 IS NOT NULL AS INTEGER) + CAST(chol_v20 IS NOT NULL AS INTEGER) + CAST(chol_v21 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS chol_all_null_flag,
    CASE WHEN (CAST(chol_v1 IS NOT NULL AS INTEGER) + CAST(chol_v2 IS NOT NULL AS INTEGER) + CAST(chol_v3 IS NOT NULL AS INTEGER) + CAST(chol_v4 IS NOT NULL AS INTEGER) + CAST(chol_v5 IS NOT NULL AS INTEGER) + CAST(chol_v6 IS NOT NULL AS INTEGER) + CAST(chol_v7 IS NOT NULL AS INTEGER) + CAST(chol_v8 IS NOT NULL AS INTEGER) + CAST(chol_v9 IS NOT NULL AS INTEGER) + CAST(chol_v10 IS NOT NULL AS INTEGER) + CAST(chol_v11 IS NOT NULL AS INTEGER) + CAST(chol_v12 IS NOT NULL AS INTEGER) + CAST(chol_v13 IS NOT NULL AS INTEGER) + CAST(chol_v14 IS NOT NULL AS INTEGER) + CAST(chol_v15 IS NOT NULL AS INTEGER) + CAST(chol_v16 IS NOT NULL AS INTEGER) + CAST(chol_v17 IS NOT NULL AS INTEGER) + CAST(chol_v18 IS NOT NULL AS INTEGER) + CAST(chol_v19 IS NOT NULL AS INTEGER) + CAST(chol_v20 IS NOT NULL AS INTEGER) + CAST(chol_v21 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS chol_any_observed_flag,
    CASE WHEN (CAST(ggt_v1 IS NOT NULL AS INTEGER) + CAST(ggt_v2 IS NOT NULL AS INTEGER) + CAST(ggt_v3 IS NOT NULL AS INTEGER) + CAST(ggt_v4 IS NOT NULL AS INTEGER) + CAST(ggt_v5 IS NOT NULL AS INTEGER) + CAST(ggt_v6 IS NOT NULL AS INTEGER) + CAST(ggt_v7 IS NOT NULL AS INTEGER) + CAST(ggt_v8 IS NOT NULL AS INTEGER) + CAST(ggt_v9 IS NOT NULL AS INTEGER) + CAST(ggt_v10 IS NOT NULL AS INTEGER) + CAST(ggt_v11 IS NOT NULL AS INTEGER) + CAST(ggt_v12 IS NOT NULL AS INTEGER) + CAST(ggt_v13 IS NOT NULL AS INTEGER) + CAST(ggt_v14 IS NOT NULL AS INTEGER) + CAST(ggt_v15 IS NOT NULL AS INTEGER) + CAST(ggt_v16 IS NOT NULL AS INTEGER) + CAST(ggt_v17 IS NOT NULL AS INTEGER) + CAST(ggt_v18 IS NOT NULL AS INTEGER) + CAST(ggt_v19 IS NOT NULL AS INTEGER) + CAST(ggt_v20 IS NOT NULL AS INTEGER) + CAST(ggt_v21 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS ggt_all_null_flag,
    CASE WHEN (CAST(ggt_v1 IS NOT NULL AS INTEGER) + CAST(ggt_v2 IS NOT NULL AS INTEGER) + CAST(ggt_v3 IS NOT NULL AS INTEGER) + CAST(ggt_v4 IS NOT NULL AS INTEGER) + CAST(ggt_v5 IS NOT NULL AS INTEGER) + CAST(ggt_v6 IS NOT NULL AS INTEGER) + CAST(ggt_v7 IS NOT NULL AS INTEGER) + CAST(ggt_v8 IS NOT NULL AS INTEGER) + CAST(ggt_v9 IS NOT NULL AS INTEGER) + CAST(ggt_v10 IS NOT NULL AS INTEGER) + CAST(ggt_v11 IS NOT NULL AS INTEGER) + CAST(ggt_v12 IS NOT NULL AS INTEGER) + CAST(ggt_v13 IS NOT NULL AS INTEGER) + CAST(ggt_v14 IS NOT NULL AS INTEGER) + CAST(ggt_v15 IS NOT NULL AS INTEGER) + CAST(ggt_v16 IS NOT NULL AS INTEGER) + CAST(ggt_v17 IS NOT NULL AS INTEGER) + CAST(ggt_v18 IS NOT NULL AS INTEGER) + CAST(ggt_v19 IS NOT NULL AS INTEGER) + CAST(ggt_v20 IS NOT NULL AS INTEGER) + CAST(ggt_v21 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS ggt_any_observed_flag,
    CASE WHEN (CAST(gluc_fast_v1 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v2 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v3 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v4 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v5 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v6 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v7 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v8 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v9 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v10 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v11 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v12 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v13 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v14 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v15 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v16 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v17 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v18 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v19 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v20 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v21 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS gluc_fast_all_null_flag,
    CASE WHEN (CAST(gluc_fast_v1 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v2 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v3 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v4 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v5 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v6 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v7 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v8 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v9 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v10 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v11 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v12 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v13 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v14 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v15 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v16 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v17 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v18 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v19 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v20 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v21 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS gluc_fast_any_observed_flag,
    CASE WHEN (CAST(plt_v1 IS NOT NULL AS INTEGER) + CAST(plt_v2 IS NOT NULL AS INTEGER) + CAST(plt_v3 IS NOT NULL AS INTEGER) + CAST(plt_v4 IS NOT NULL AS INTEGER) + CAST(plt_v5 IS NOT NULL AS INTEGER) + CAST(plt_v6 IS NOT NULL AS INTEGER) + CAST(plt_v7 IS NOT NULL AS INTEGER) + CAST(plt_v8 IS NOT NULL AS INTEGER) + CAST(plt_v9 IS NOT NULL AS INTEGER) + CAST(plt_v10 IS NOT NULL AS INTEGER) + CAST(plt_v11 IS NOT NULL AS INTEGER) + CAST(plt_v12 IS NOT NULL AS INTEGER) + CAST(plt_v13 IS NOT NULL AS INTEGER) + CAST(plt_v14 IS NOT NULL AS INTEGER) + CAST(plt_v15 IS NOT NULL AS INTEGER) + CAST(plt_v16 IS NOT NULL AS INTEGER) + CAST(plt_v17 IS NOT NULL AS INTEGER) + CAST(plt_v18 IS NOT NULL AS INTEGER) + CAST(plt_v19 IS NOT NULL AS INTEGER) + CAST(plt_v20 IS NOT NULL AS INTEGER) + CAST(plt_v21 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS plt_all_null_flag,
    CASE WHEN (CAST(plt_v1 IS NOT NULL AS INTEGER) + CAST(plt_v2 IS NOT NULL AS INTEGER) + CAST(plt_v3 IS NOT NULL AS INTEGER) + CAST(plt_v4 IS NOT NULL AS INTEGER) + CAST(plt_v5 IS NOT NULL AS INTEGER) + CAST(plt_v6 IS NOT NULL AS INTEGER) + CAST(plt_v7 IS NOT NULL AS INTEGER) + CAST(plt_v8 IS NOT NULL AS INTEGER) + CAST(plt_v9 IS NOT NULL AS INTEGER) + CAST(plt_v10 IS NOT NULL AS INTEGER) + CAST(plt_v11 IS NOT NULL AS INTEGER) + CAST(plt_v12 IS NOT NULL AS INTEGER) + CAST(plt_v13 IS NOT NULL AS INTEGER) + CAST(plt_v14 IS NOT NULL AS INTEGER) + CAST(plt_v15 IS NOT NULL AS INTEGER) + CAST(plt_v16 IS NOT NULL AS INTEGER) + CAST(plt_v17 IS NOT NULL AS INTEGER) + CAST(plt_v18 IS NOT NULL AS INTEGER) + CAST(plt_v19 IS NOT NULL AS INTEGER) + CAST(plt_v20 IS NOT NULL AS INTEGER) + CAST(plt_v21 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS plt_any_observed_flag,
    CASE WHEN (CAST(triglyc_v1 IS NOT NULL AS INTEGER) + CAST(triglyc_v2 IS NOT NULL AS INTEGER) + CAST(triglyc_v3 IS NOT NULL AS INTEGER) + CAST(triglyc_v4 IS NOT NULL AS INTEGER) + CAST(triglyc_v5 IS NOT NULL AS INTEGER) + CAST(triglyc_v6 IS NOT NULL AS INTEGER) + CAST(triglyc_v7 IS NOT NULL AS INTEGER) + CAST(triglyc_v8 IS NOT NULL AS INTEGER) + CAST(triglyc_v9 IS NOT NULL AS INTEGER) + CAST(triglyc_v10 IS NOT NULL AS INTEGER) + CAST(triglyc_v11 IS NOT NULL AS INTEGER) + CAST(triglyc_v12 IS NOT NULL AS INTEGER) + CAST(triglyc_v13 IS NOT NULL AS INTEGER) + CAST(triglyc_v14 IS NOT NULL AS INTEGER) + CAST(triglyc_v15 IS NOT NULL AS INTEGER) + CAST(triglyc_v16 IS NOT NULL AS INTEGER) + CAST(triglyc_v17 IS NOT NULL AS INTEGER) + CAST(triglyc_v18 IS NOT NULL AS INTEGER) + CAST(triglyc_v19 IS NOT NULL AS INTEGER) + CAST(triglyc_v20 IS NOT NULL AS INTEGER) + CAST(triglyc_v21 IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS triglyc_all_null_flag,
    CASE WHEN (CAST(triglyc_v1 IS NOT NULL AS INTEGER) + CAST(triglyc_v2 IS NOT NULL AS INTEGER) + CAST(triglyc_v3 IS NOT NULL AS INTEGER) + CAST(triglyc_v4 IS NOT NULL AS INTEGER) + CAST(triglyc_v5 IS NOT NULL AS INTEGER) + CAST(triglyc_v6 IS NOT NULL AS INTEGER) + CAST(triglyc_v7 IS NOT NULL AS INTEGER) + CAST(triglyc_v8 IS NOT NULL AS INTEGER) + CAST(triglyc_v9 IS NOT NULL AS INTEGER) + CAST(triglyc_v10 IS NOT NULL AS INTEGER) + CAST(triglyc_v11 IS NOT NULL AS INTEGER) + CAST(triglyc_v12 IS NOT NULL AS INTEGER) + CAST(triglyc_v13 IS NOT NULL AS INTEGER) + CAST(triglyc_v14 IS NOT NULL AS INTEGER) + CAST(triglyc_v15 IS NOT NULL AS INTEGER) + CAST(triglyc_v16 IS NOT NULL AS INTEGER) + CAST(triglyc_v17 IS NOT NULL AS INTEGER) + CAST(triglyc_v18 IS NOT NULL AS INTEGER) + CAST(triglyc_v19 IS NOT NULL AS INTEGER) + CAST(triglyc_v20 IS NOT NULL AS INTEGER) + CAST(triglyc_v21 IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS triglyc_any_observed_flag,
    CASE WHEN (CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS fibrotest_BM_2_all_null_flag,
    CASE WHEN (CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS fibrotest_BM_2_any_observed_flag,
    CASE WHEN (CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER)) = 0 THEN 1.0 ELSE 0.0 END AS aixp_aix_result_BM_3_all_null_flag,
    CASE WHEN (CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER)) = 0 THEN 0.0 ELSE 1.0 END AS aixp_aix_result_BM_3_any_observed_flag,
    ((CAST(Age_v1 IS NOT NULL AS INTEGER) + CAST(Age_v2 IS NOT NULL AS INTEGER) + CAST(Age_v3 IS NOT NULL AS INTEGER) + CAST(Age_v4 IS NOT NULL AS INTEGER) + CAST(Age_v5 IS NOT NULL AS INTEGER) + CAST(Age_v6 IS NOT NULL AS INTEGER) + CAST(Age_v7 IS NOT NULL AS INTEGER) + CAST(Age_v8 IS NOT NULL AS INTEGER) + CAST(Age_v9 IS NOT NULL AS INTEGER) + CAST(Age_v10 IS NOT NULL AS INTEGER) + CAST(Age_v11 IS NOT NULL AS INTEGER) + CAST(Age_v12 IS NOT NULL AS INTEGER) + CAST(Age_v13 IS NOT NULL AS INTEGER) + CAST(Age_v14 IS NOT NULL AS INTEGER) + CAST(Age_v15 IS NOT NULL AS INTEGER) + CAST(Age_v16 IS NOT NULL AS INTEGER) + CAST(Age_v17 IS NOT NULL AS INTEGER) + CAST(Age_v18 IS NOT NULL AS INTEGER) + CAST(Age_v19 IS NOT NULL AS INTEGER) + CAST(Age_v20 IS NOT NULL AS INTEGER) + CAST(Age_v21 IS NOT NULL AS INTEGER) + CAST(Age_v22 IS NOT NULL AS INTEGER)) / 22.0 + (CAST(BMI_v1 IS NOT NULL AS INTEGER) + CAST(BMI_v2 IS NOT NULL AS INTEGER) + CAST(BMI_v3 IS NOT NULL AS INTEGER) + CAST(BMI_v4 IS NOT NULL AS INTEGER) + CAST(BMI_v5 IS NOT NULL AS INTEGER) + CAST(BMI_v6 IS NOT NULL AS INTEGER) + CAST(BMI_v7 IS NOT NULL AS INTEGER) + CAST(BMI_v8 IS NOT NULL AS INTEGER) + CAST(BMI_v9 IS NOT NULL AS INTEGER) + CAST(BMI_v10 IS NOT NULL AS INTEGER) + CAST(BMI_v11 IS NOT NULL AS INTEGER) + CAST(BMI_v12 IS NOT NULL AS INTEGER) + CAST(BMI_v13 IS NOT NULL AS INTEGER) + CAST(BMI_v14 IS NOT NULL AS INTEGER) + CAST(BMI_v15 IS NOT NULL AS INTEGER) + CAST(BMI_v16 IS NOT NULL AS INTEGER) + CAST(BMI_v17 IS NOT NULL AS INTEGER) + CAST(BMI_v18 IS NOT NULL AS INTEGER) + CAST(BMI_v19 IS NOT NULL AS INTEGER) + CAST(BMI_v20 IS NOT NULL AS INTEGER) + CAST(BMI_v21 IS NOT NULL AS INTEGER) + CAST(BMI_v22 IS NOT NULL AS INTEGER)) / 22.0 + (CAST(fibs_stiffness_med_BM_1_v1 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v2 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v3 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v4 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v5 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v6 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v7 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v8 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v9 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v10 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v11 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v12 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v13 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v14 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v15 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v16 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v17 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v18 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v19 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v20 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v21 IS NOT NULL AS INTEGER) + CAST(fibs_stiffness_med_BM_1_v22 IS NOT NULL AS INTEGER)) / 22.0 + (CAST(alt_v1 IS NOT NULL AS INTEGER) + CAST(alt_v2 IS NOT NULL AS INTEGER) + CAST(alt_v3 IS NOT NULL AS INTEGER) + CAST(alt_v4 IS NOT NULL AS INTEGER) + CAST(alt_v5 IS NOT NULL AS INTEGER) + CAST(alt_v6 IS NOT NULL AS INTEGER) + CAST(alt_v7 IS NOT NULL AS INTEGER) + CAST(alt_v8 IS NOT NULL AS INTEGER) + CAST(alt_v9 IS NOT NULL AS INTEGER) + CAST(alt_v10 IS NOT NULL AS INTEGER) + CAST(alt_v11 IS NOT NULL AS INTEGER) + CAST(alt_v12 IS NOT NULL AS INTEGER) + CAST(alt_v13 IS NOT NULL AS INTEGER) + CAST(alt_v14 IS NOT NULL AS INTEGER) + CAST(alt_v15 IS NOT NULL AS INTEGER) + CAST(alt_v16 IS NOT NULL AS INTEGER) + CAST(alt_v17 IS NOT NULL AS INTEGER) + CAST(alt_v18 IS NOT NULL AS INTEGER) + CAST(alt_v19 IS NOT NULL AS INTEGER) + CAST(alt_v20 IS NOT NULL AS INTEGER) + CAST(alt_v21 IS NOT NULL AS INTEGER)) / 21.0 + (CAST(ast_v1 IS NOT NULL AS INTEGER) + CAST(ast_v2 IS NOT NULL AS INTEGER) + CAST(ast_v3 IS NOT NULL AS INTEGER) + CAST(ast_v4 IS NOT NULL AS INTEGER) + CAST(ast_v5 IS NOT NULL AS INTEGER) + CAST(ast_v6 IS NOT NULL AS INTEGER) + CAST(ast_v7 IS NOT NULL AS INTEGER) + CAST(ast_v8 IS NOT NULL AS INTEGER) + CAST(ast_v9 IS NOT NULL AS INTEGER) + CAST(ast_v10 IS NOT NULL AS INTEGER) + CAST(ast_v11 IS NOT NULL AS INTEGER) + CAST(ast_v12 IS NOT NULL AS INTEGER) + CAST(ast_v13 IS NOT NULL AS INTEGER) + CAST(ast_v14 IS NOT NULL AS INTEGER) + CAST(ast_v15 IS NOT NULL AS INTEGER) + CAST(ast_v16 IS NOT NULL AS INTEGER) + CAST(ast_v17 IS NOT NULL AS INTEGER) + CAST(ast_v18 IS NOT NULL AS INTEGER) + CAST(ast_v19 IS NOT NULL AS INTEGER) + CAST(ast_v20 IS NOT NULL AS INTEGER) + CAST(ast_v21 IS NOT NULL AS INTEGER)) / 21.0 + (CAST(bilirubin_v1 IS NOT NULL AS INTEGER) + CAST(bilirubin_v2 IS NOT NULL AS INTEGER) + CAST(bilirubin_v3 IS NOT NULL AS INTEGER) + CAST(bilirubin_v4 IS NOT NULL AS INTEGER) + CAST(bilirubin_v5 IS NOT NULL AS INTEGER) + CAST(bilirubin_v6 IS NOT NULL AS INTEGER) + CAST(bilirubin_v7 IS NOT NULL AS INTEGER) + CAST(bilirubin_v8 IS NOT NULL AS INTEGER) + CAST(bilirubin_v9 IS NOT NULL AS INTEGER) + CAST(bilirubin_v10 IS NOT NULL AS INTEGER) + CAST(bilirubin_v11 IS NOT NULL AS INTEGER) + CAST(bilirubin_v12 IS NOT NULL AS INTEGER) + CAST(bilirubin_v13 IS NOT NULL AS INTEGER) + CAST(bilirubin_v14 IS NOT NULL AS INTEGER) + CAST(bilirubin_v15 IS NOT NULL AS INTEGER) + CAST(bilirubin_v16 IS NOT NULL AS INTEGER) + CAST(bilirubin_v17 IS NOT NULL AS INTEGER) + CAST(bilirubin_v18 IS NOT NULL AS INTEGER) + CAST(bilirubin_v19 IS NOT NULL AS INTEGER) + CAST(bilirubin_v20 IS NOT NULL AS INTEGER) + CAST(bilirubin_v21 IS NOT NULL AS INTEGER)) / 21.0 + (CAST(chol_v1 IS NOT NULL AS INTEGER) + CAST(chol_v2 IS NOT NULL AS INTEGER) + CAST(chol_v3 IS NOT NULL AS INTEGER) + CAST(chol_v4 IS NOT NULL AS INTEGER) + CAST(chol_v5 IS NOT NULL AS INTEGER) + CAST(chol_v6 IS NOT NULL AS INTEGER) + CAST(chol_v7 IS NOT NULL AS INTEGER) + CAST(chol_v8 IS NOT NULL AS INTEGER) + CAST(chol_v9 IS NOT NULL AS INTEGER) + CAST(chol_v10 IS NOT NULL AS INTEGER) + CAST(chol_v11 IS NOT NULL AS INTEGER) + CAST(chol_v12 IS NOT NULL AS INTEGER) + CAST(chol_v13 IS NOT NULL AS INTEGER) + CAST(chol_v14 IS NOT NULL AS INTEGER) + CAST(chol_v15 IS NOT NULL AS INTEGER) + CAST(chol_v16 IS NOT NULL AS INTEGER) + CAST(chol_v17 IS NOT NULL AS INTEGER) + CAST(chol_v18 IS NOT NULL AS INTEGER) + CAST(chol_v19 IS NOT NULL AS INTEGER) + CAST(chol_v20 IS NOT NULL AS INTEGER) + CAST(chol_v21 IS NOT NULL AS INTEGER)) / 21.0 + (CAST(ggt_v1 IS NOT NULL AS INTEGER) + CAST(ggt_v2 IS NOT NULL AS INTEGER) + CAST(ggt_v3 IS NOT NULL AS INTEGER) + CAST(ggt_v4 IS NOT NULL AS INTEGER) + CAST(ggt_v5 IS NOT NULL AS INTEGER) + CAST(ggt_v6 IS NOT NULL AS INTEGER) + CAST(ggt_v7 IS NOT NULL AS INTEGER) + CAST(ggt_v8 IS NOT NULL AS INTEGER) + CAST(ggt_v9 IS NOT NULL AS INTEGER) + CAST(ggt_v10 IS NOT NULL AS INTEGER) + CAST(ggt_v11 IS NOT NULL AS INTEGER) + CAST(ggt_v12 IS NOT NULL AS INTEGER) + CAST(ggt_v13 IS NOT NULL AS INTEGER) + CAST(ggt_v14 IS NOT NULL AS INTEGER) + CAST(ggt_v15 IS NOT NULL AS INTEGER) + CAST(ggt_v16 IS NOT NULL AS INTEGER) + CAST(ggt_v17 IS NOT NULL AS INTEGER) + CAST(ggt_v18 IS NOT NULL AS INTEGER) + CAST(ggt_v19 IS NOT NULL AS INTEGER) + CAST(ggt_v20 IS NOT NULL AS INTEGER) + CAST(ggt_v21 IS NOT NULL AS INTEGER)) / 21.0 + (CAST(gluc_fast_v1 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v2 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v3 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v4 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v5 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v6 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v7 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v8 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v9 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v10 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v11 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v12 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v13 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v14 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v15 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v16 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v17 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v18 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v19 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v20 IS NOT NULL AS INTEGER) + CAST(gluc_fast_v21 IS NOT NULL AS INTEGER)) / 21.0 + (CAST(plt_v1 IS NOT NULL AS INTEGER) + CAST(plt_v2 IS NOT NULL AS INTEGER) + CAST(plt_v3 IS NOT NULL AS INTEGER) + CAST(plt_v4 IS NOT NULL AS INTEGER) + CAST(plt_v5 IS NOT NULL AS INTEGER) + CAST(plt_v6 IS NOT NULL AS INTEGER) + CAST(plt_v7 IS NOT NULL AS INTEGER) + CAST(plt_v8 IS NOT NULL AS INTEGER) + CAST(plt_v9 IS NOT NULL AS INTEGER) + CAST(plt_v10 IS NOT NULL AS INTEGER) + CAST(plt_v11 IS NOT NULL AS INTEGER) + CAST(plt_v12 IS NOT NULL AS INTEGER) + CAST(plt_v13 IS NOT NULL AS INTEGER) + CAST(plt_v14 IS NOT NULL AS INTEGER) + CAST(plt_v15 IS NOT NULL AS INTEGER) + CAST(plt_v16 IS NOT NULL AS INTEGER) + CAST(plt_v17 IS NOT NULL AS INTEGER) + CAST(plt_v18 IS NOT NULL AS INTEGER) + CAST(plt_v19 IS NOT NULL AS INTEGER) + CAST(plt_v20 IS NOT NULL AS INTEGER) + CAST(plt_v21 IS NOT NULL AS INTEGER)) / 21.0 + (CAST(triglyc_v1 IS NOT NULL AS INTEGER) + CAST(triglyc_v2 IS NOT NULL AS INTEGER) + CAST(triglyc_v3 IS NOT NULL AS INTEGER) + CAST(triglyc_v4 IS NOT NULL AS INTEGER) + CAST(triglyc_v5 IS NOT NULL AS INTEGER) + CAST(triglyc_v6 IS NOT NULL AS INTEGER) + CAST(triglyc_v7 IS NOT NULL AS INTEGER) + CAST(triglyc_v8 IS NOT NULL AS INTEGER) + CAST(triglyc_v9 IS NOT NULL AS INTEGER) + CAST(triglyc_v10 IS NOT NULL AS INTEGER) + CAST(triglyc_v11 IS NOT NULL AS INTEGER) + CAST(triglyc_v12 IS NOT NULL AS INTEGER) + CAST(triglyc_v13 IS NOT NULL AS INTEGER) + CAST(triglyc_v14 IS NOT NULL AS INTEGER) + CAST(triglyc_v15 IS NOT NULL AS INTEGER) + CAST(triglyc_v16 IS NOT NULL AS INTEGER) + CAST(triglyc_v17 IS NOT NULL AS INTEGER) + CAST(triglyc_v18 IS NOT NULL AS INTEGER) + CAST(triglyc_v19 IS NOT NULL AS INTEGER) + CAST(triglyc_v20 IS NOT NULL AS INTEGER) + CAST(triglyc_v21 IS NOT NULL AS INTEGER)) / 21.0 + (CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER)) / 21.0 + (CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER) + CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS INTEGER)) / 21.0) / 13.0 AS total_panel_coverage
FROM cohort_train
