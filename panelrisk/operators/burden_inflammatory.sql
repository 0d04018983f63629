-- Liver enzyme and bilirubin elevation flags on visit-mean levels (strictly above the limit) and their sum.
WITH lv AS (
    SELECT patient_id_anon,
        list_avg(list_filter([alt_v1, alt_v2, alt_v3, alt_v4, alt_v5, alt_v6, alt_v7, alt_v8, alt_v9, alt_v10, alt_v11, alt_v12, alt_v13, alt_v14, alt_v15, alt_v16, alt_v17, alt_v18, alt_v19, alt_v20, alt_v21], lambda x: x IS NOT NULL)) AS L_alt,
        list_avg(list_filter([ast_v1, ast_v2, ast_v3, ast_v4, ast_v5, ast_v6, ast_v7, ast_v8, ast_v9, ast_v10, ast_v11, ast_v12, ast_v13, ast_v14, ast_v15, ast_v16, ast_v17, ast_v18, ast_v19, ast_v20, ast_v21], lambda x: x IS NOT NULL)) AS L_ast,
        list_avg(list_filter([bilirubin_v1, bilirubin_v2, bilirubin_v3, bilirubin_v4, bilirubin_v5, bilirubin_v6, bilirubin_v7, bilirubin_v8, bilirubin_v9, bilirubin_v10, bilirubin_v11, bilirubin_v12, bilirubin_v13, bilirubin_v14, bilirubin_v15, bilirubin_v16, bilirubin_v17, bilirubin_v18, bilirubin_v19, bilirubin_v20, bilirubin_v21], lambda x: x IS NOT NULL)) AS L_bilirubin,
        list_avg(list_filter([ggt_v1, ggt_v2, ggt_v3, ggt_v4, ggt_v5, ggt_v6, ggt_v7, ggt_v8, ggt_v9, ggt_v10, ggt_v11, ggt_v12, ggt_v13, ggt_v14, ggt_v15, ggt_v16, ggt_v17, ggt_v18, ggt_v19, ggt_v20, ggt_v21], lambda x: x IS NOT NULL)) AS L_ggt
    FROM cohort_train
)
SELECT patient_id_anon,
    CASE WHEN L_alt > 40 THEN 1.0 ELSE 0.0 END AS high_alt_flag,
    CASE WHEN L_ast > 40 THEN 1.0 ELSE 0.0 END AS high_ast_flag,
    CASE WHEN L_ggt > 50 THEN 1.0 ELSE 0.0 END AS high_ggt_flag,
    CASE WHEN L_bilirubin > 1.2 THEN 1.0 ELSE 0.0 END AS high_bilirubin_flag,
    CASE WHEN L_alt > 40 THEN 1.0 ELSE 0.0 END + CASE WHEN L_ast > 40 THEN 1.0 ELSE 0.0 END + CASE WHEN L_ggt > 50 THEN 1.0 ELSE 0.0 END + CASE WHEN L_bilirubin > 1.2 THEN 1.0 ELSE 0.0 END AS inflammatory_burden_score
FROM lv
