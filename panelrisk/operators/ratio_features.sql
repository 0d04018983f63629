-- Guarded liver-enzyme ratios, FIB-4 proxy and triglyceride to cholesterol ratio from visit-mean levels;
-- a missing or zero denominator counts as 1.
WITH lv AS (
    SELECT patient_id_anon,
        list_avg(list_filter([Age_v1, Age_v2, Age_v3, Age_v4, Age_v5, Age_v6, Age_v7, Age_v8, Age_v9, Age_v10, Age_v11, Age_v12, Age_v13, Age_v14, Age_v15, Age_v16, Age_v17, Age_v18, Age_v19, Age_v20, Age_v21, Age_v22], lambda x: x IS NOT NULL)) AS L_Age,
        list_avg(list_filter([alt_v1, alt_v2, alt_v3, alt_v4, alt_v5, alt_v6, alt_v7, alt_v8, alt_v9, alt_v10, alt_v11, alt_v12, alt_v13, alt_v14, alt_v15, alt_v16, alt_v17, alt_v18, alt_v19, alt_v20, alt_v21], lambda x: x IS NOT NULL)) AS L_alt,
        list_avg(list_filter([ast_v1, ast_v2, ast_v3, ast_v4, ast_v5, ast_v6, ast_v7, ast_v8, ast_v9, ast_v10, ast_v11, ast_v12, ast_v13, ast_v14, ast_v15, ast_v16, ast_v17, ast_v18, ast_v19, ast_v20, ast_v21], lambda x: x IS NOT NULL)) AS L_ast,
        list_avg(list_filter([chol_v1, chol_v2, chol_v3, chol_v4, chol_v5, chol_v6, chol_v7, chol_v8, chol_v9, chol_v10, chol_v11, chol_v12, chol_v13, chol_v14, chol_v15, chol_v16, chol_v17, chol_v18, chol_v19, chol_v20, chol_v21], lambda x: x IS NOT NULL)) AS L_chol,
        list_avg(list_filter([ggt_v1, ggt_v2, ggt_v3, ggt_v4, ggt_v5, ggt_v6, ggt_v7, ggt_v8, ggt_v9, ggt_v10, ggt_v11, ggt_v12, ggt_v13, ggt_v14, ggt_v15, ggt_v16, ggt_v17, ggt_v18, ggt_v19, ggt_v20, ggt_v21], lambda x: x IS NOT NULL)) AS L_ggt,
        list_avg(list_filter([plt_v1, plt_v2, plt_v3, plt_v4, plt_v5, plt_v6, plt_v7, plt_v8, plt_v9, plt_v10, plt_v11, plt_v12, plt_v13, plt_v14, plt_v15, plt_v16, plt_v17, plt_v18, plt_v19, plt_v20, plt_v21], lambda x: x IS NOT NULL)) AS L_plt,
        list_avg(list_filter([triglyc_v1, triglyc_v2, triglyc_v3, triglyc_v4, triglyc_v5, triglyc_v6, triglyc_v7, triglyc_v8, triglyc_v9, triglyc_v10, triglyc_v11, triglyc_v12, triglyc_v13, triglyc_v14, triglyc_v15, triglyc_v16, triglyc_v17, triglyc_v18, triglyc_v19, triglyc_v20, triglyc_v21], lambda x: x IS NOT NULL)) AS L_triglyc
    FROM cohort_train
)
SELECT patient_id_anon,
    L_ast / (CASE WHEN L_alt IS NULL OR L_alt = 0 THEN 1.0 ELSE L_alt END) AS ast_alt_ratio,
    L_ggt / (CASE WHEN L_alt IS NULL OR L_alt = 0 THEN 1.0 ELSE L_alt END) AS ggt_alt_ratio,
    L_Age * L_ast / ((CASE WHEN L_plt IS NULL OR L_plt = 0 THEN 1.0 ELSE L_plt END) * CASE WHEN (CASE WHEN L_alt IS NULL OR L_alt = 0 THEN 1.0 ELSE L_alt END) < 0 THEN 'NaN'::DOUBLE ELSE sqrt((CASE WHEN L_alt IS NULL OR L_alt = 0 THEN 1.0 ELSE L_alt END)) END) AS fib4_proxy,
    L_triglyc / (CASE WHEN L_chol IS NULL OR L_chol = 0 THEN 1.0 ELSE L_chol END) AS triglyc_chol_ratio
FROM lv
