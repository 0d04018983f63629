-- One row per export row, measure and visit number with the parsed value (null kept).
SELECT patient_id_anon, 'Age' AS measure, 1 AS visit, CAST(Age_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 2 AS visit, CAST(Age_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 3 AS visit, CAST(Age_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 4 AS visit, CAST(Age_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 5 AS visit, CAST(Age_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 6 AS visit, CAST(Age_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 7 AS visit, CAST(Age_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 8 AS visit, CAST(Age_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 9 AS visit, CAST(Age_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 10 AS visit, CAST(Age_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 11 AS visit, CAST(Age_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 12 AS visit, CAST(Age_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 13 AS visit, CAST(Age_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 14 AS visit, CAST(Age_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 15 AS visit, CAST(Age_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 16 AS visit, CAST(Age_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 17 AS visit, CAST(Age_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 18 AS visit, CAST(Age_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 19 AS visit, CAST(Age_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 20 AS visit, CAST(Age_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 21 AS visit, CAST(Age_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'Age' AS measure, 22 AS visit, CAST(Age_v22 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 1 AS visit, CAST(BMI_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 2 AS visit, CAST(BMI_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 3 AS visit, CAST(BMI_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 4 AS visit, CAST(BMI_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 5 AS visit, CAST(BMI_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 6 AS visit, CAST(BMI_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 7 AS visit, CAST(BMI_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 8 AS visit, CAST(BMI_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 9 AS visit, CAST(BMI_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 10 AS visit, CAST(BMI_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 11 AS visit, CAST(BMI_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 12 AS visit, CAST(BMI_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 13 AS visit, CAST(BMI_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 14 AS visit, CAST(BMI_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 15 AS visit, CAST(BMI_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 16 AS visit, CAST(BMI_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 17 AS visit, CAST(BMI_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 18 AS visit, CAST(BMI_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 19 AS visit, CAST(BMI_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 20 AS visit, CAST(BMI_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 21 AS visit, CAST(BMI_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'BMI' AS measure, 22 AS visit, CAST(BMI_v22 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 1 AS visit, CAST(fibs_stiffness_med_BM_1_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 2 AS visit, CAST(fibs_stiffness_med_BM_1_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 3 AS visit, CAST(fibs_stiffness_med_BM_1_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 4 AS visit, CAST(fibs_stiffness_med_BM_1_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 5 AS visit, CAST(fibs_stiffness_med_BM_1_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 6 AS visit, CAST(fibs_stiffness_med_BM_1_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 7 AS visit, CAST(fibs_stiffness_med_BM_1_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 8 AS visit, CAST(fibs_stiffness_med_BM_1_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 9 AS visit, CAST(fibs_stiffness_med_BM_1_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 10 AS visit, CAST(fibs_stiffness_med_BM_1_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 11 AS visit, CAST(fibs_stiffness_med_BM_1_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 12 AS visit, CAST(fibs_stiffness_med_BM_1_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 13 AS visit, CAST(fibs_stiffness_med_BM_1_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 14 AS visit, CAST(fibs_stiffness_med_BM_1_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 15 AS visit, CAST(fibs_stiffness_med_BM_1_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 16 AS visit, CAST(fibs_stiffness_med_BM_1_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 17 AS visit, CAST(fibs_stiffness_med_BM_1_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 18 AS visit, CAST(fibs_stiffness_med_BM_1_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 19 AS visit, CAST(fibs_stiffness_med_BM_1_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 20 AS visit, CAST(fibs_stiffness_med_BM_1_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 21 AS visit, CAST(fibs_stiffness_med_BM_1_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibs_stiffness_med_BM_1' AS measure, 22 AS visit, CAST(fibs_stiffness_med_BM_1_v22 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 1 AS visit, CAST(alt_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 2 AS visit, CAST(alt_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 3 AS visit, CAST(alt_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 4 AS visit, CAST(alt_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 5 AS visit, CAST(alt_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 6 AS visit, CAST(alt_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 7 AS visit, CAST(alt_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 8 AS visit, CAST(alt_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 9 AS visit, CAST(alt_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 10 AS visit, CAST(alt_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 11 AS visit, CAST(alt_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 12 AS visit, CAST(alt_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 13 AS visit, CAST(alt_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 14 AS visit, CAST(alt_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 15 AS visit, CAST(alt_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 16 AS visit, CAST(alt_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 17 AS visit, CAST(alt_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 18 AS visit, CAST(alt_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 19 AS visit, CAST(alt_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 20 AS visit, CAST(alt_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'alt' AS measure, 21 AS visit, CAST(alt_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 1 AS visit, CAST(ast_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 2 AS visit, CAST(ast_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 3 AS visit, CAST(ast_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 4 AS visit, CAST(ast_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 5 AS visit, CAST(ast_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 6 AS visit, CAST(ast_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 7 AS visit, CAST(ast_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 8 AS visit, CAST(ast_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 9 AS visit, CAST(ast_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 10 AS visit, CAST(ast_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 11 AS visit, CAST(ast_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 12 AS visit, CAST(ast_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 13 AS visit, CAST(ast_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 14 AS visit, CAST(ast_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 15 AS visit, CAST(ast_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 16 AS visit, CAST(ast_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 17 AS visit, CAST(ast_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 18 AS visit, CAST(ast_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 19 AS visit, CAST(ast_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 20 AS visit, CAST(ast_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ast' AS measure, 21 AS visit, CAST(ast_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 1 AS visit, CAST(bilirubin_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 2 AS visit, CAST(bilirubin_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 3 AS visit, CAST(bilirubin_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 4 AS visit, CAST(bilirubin_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 5 AS visit, CAST(bilirubin_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 6 AS visit, CAST(bilirubin_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 7 AS visit, CAST(bilirubin_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 8 AS visit, CAST(bilirubin_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 9 AS visit, CAST(bilirubin_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 10 AS visit, CAST(bilirubin_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 11 AS visit, CAST(bilirubin_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 12 AS visit, CAST(bilirubin_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 13 AS visit, CAST(bilirubin_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 14 AS visit, CAST(bilirubin_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 15 AS visit, CAST(bilirubin_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 16 AS visit, CAST(bilirubin_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 17 AS visit, CAST(bilirubin_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 18 AS visit, CAST(bilirubin_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 19 AS visit, CAST(bilirubin_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 20 AS visit, CAST(bilirubin_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'bilirubin' AS measure, 21 AS visit, CAST(bilirubin_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 1 AS visit, CAST(chol_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 2 AS visit, CAST(chol_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 3 AS visit, CAST(chol_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 4 AS visit, CAST(chol_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 5 AS visit, CAST(chol_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 6 AS visit, CAST(chol_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 7 AS visit, CAST(chol_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 8 AS visit, CAST(chol_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 9 AS visit, CAST(chol_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 10 AS visit, CAST(chol_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 11 AS visit, CAST(chol_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 12 AS visit, CAST(chol_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 13 AS visit, CAST(chol_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 14 AS visit, CAST(chol_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 15 AS visit, CAST(chol_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 16 AS visit, CAST(chol_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 17 AS visit, CAST(chol_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 18 AS visit, CAST(chol_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 19 AS visit, CAST(chol_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 20 AS visit, CAST(chol_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'chol' AS measure, 21 AS visit, CAST(chol_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 1 AS visit, CAST(ggt_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 2 AS visit, CAST(ggt_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 3 AS visit, CAST(ggt_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 4 AS visit, CAST(ggt_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 5 AS visit, CAST(ggt_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 6 AS visit, CAST(ggt_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 7 AS visit, CAST(ggt_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 8 AS visit, CAST(ggt_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 9 AS visit, CAST(ggt_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 10 AS visit, CAST(ggt_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 11 AS visit, CAST(ggt_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 12 AS visit, CAST(ggt_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 13 AS visit, CAST(ggt_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 14 AS visit, CAST(ggt_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 15 AS visit, CAST(ggt_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 16 AS visit, CAST(ggt_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 17 AS visit, CAST(ggt_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 18 AS visit, CAST(ggt_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 19 AS visit, CAST(ggt_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 20 AS visit, CAST(ggt_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'ggt' AS measure, 21 AS visit, CAST(ggt_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 1 AS visit, CAST(gluc_fast_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 2 AS visit, CAST(gluc_fast_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 3 AS visit, CAST(gluc_fast_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 4 AS visit, CAST(gluc_fast_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 5 AS visit, CAST(gluc_fast_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 6 AS visit, CAST(gluc_fast_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 7 AS visit, CAST(gluc_fast_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 8 AS visit, CAST(gluc_fast_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 9 AS visit, CAST(gluc_fast_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 10 AS visit, CAST(gluc_fast_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 11 AS visit, CAST(gluc_fast_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 12 AS visit, CAST(gluc_fast_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 13 AS visit, CAST(gluc_fast_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 14 AS visit, CAST(gluc_fast_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 15 AS visit, CAST(gluc_fast_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 16 AS visit, CAST(gluc_fast_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 17 AS visit, CAST(gluc_fast_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 18 AS visit, CAST(gluc_fast_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 19 AS visit, CAST(gluc_fast_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 20 AS visit, CAST(gluc_fast_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'gluc_fast' AS measure, 21 AS visit, CAST(gluc_fast_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 1 AS visit, CAST(plt_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 2 AS visit, CAST(plt_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 3 AS visit, CAST(plt_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 4 AS visit, CAST(plt_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 5 AS visit, CAST(plt_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 6 AS visit, CAST(plt_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 7 AS visit, CAST(plt_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 8 AS visit, CAST(plt_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 9 AS visit, CAST(plt_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 10 AS visit, CAST(plt_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 11 AS visit, CAST(plt_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 12 AS visit, CAST(plt_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 13 AS visit, CAST(plt_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 14 AS visit, CAST(plt_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 15 AS visit, CAST(plt_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 16 AS visit, CAST(plt_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 17 AS visit, CAST(plt_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 18 AS visit, CAST(plt_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 19 AS visit, CAST(plt_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 20 AS visit, CAST(plt_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'plt' AS measure, 21 AS visit, CAST(plt_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 1 AS visit, CAST(triglyc_v1 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 2 AS visit, CAST(triglyc_v2 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 3 AS visit, CAST(triglyc_v3 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 4 AS visit, CAST(triglyc_v4 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 5 AS visit, CAST(triglyc_v5 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 6 AS visit, CAST(triglyc_v6 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 7 AS visit, CAST(triglyc_v7 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 8 AS visit, CAST(triglyc_v8 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 9 AS visit, CAST(triglyc_v9 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 10 AS visit, CAST(triglyc_v10 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 11 AS visit, CAST(triglyc_v11 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 12 AS visit, CAST(triglyc_v12 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 13 AS visit, CAST(triglyc_v13 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 14 AS visit, CAST(triglyc_v14 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 15 AS visit, CAST(triglyc_v15 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 16 AS visit, CAST(triglyc_v16 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 17 AS visit, CAST(triglyc_v17 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 18 AS visit, CAST(triglyc_v18 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 19 AS visit, CAST(triglyc_v19 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 20 AS visit, CAST(triglyc_v20 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'triglyc' AS measure, 21 AS visit, CAST(triglyc_v21 AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 1 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 2 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 3 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 4 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 5 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 6 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 7 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 8 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 9 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 10 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 11 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 12 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 13 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 14 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 15 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 16 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 17 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 18 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 19 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 20 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'fibrotest_BM_2' AS measure, 21 AS visit, CAST(TRY_CAST(regexp_extract(fibrotest_BM_2_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 1 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v1, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 2 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 3 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v3, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 4 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 5 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v5, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 6 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v6, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 7 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 8 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v8, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 9 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v9, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 10 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v10, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 11 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v11, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 12 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v12, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 13 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v13, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 14 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v14, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 15 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v15, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 16 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v16, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 17 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v17, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 18 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v18, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 19 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v19, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 20 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v20, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
UNION ALL
SELECT patient_id_anon, 'aixp_aix_result_BM_3' AS measure, 21 AS visit, CAST(TRY_CAST(regexp_extract(aixp_aix_result_BM_3_v21, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS DOUBLE) AS value FROM cohort_train
