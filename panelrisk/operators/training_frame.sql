-- Model-ready rows per outcome: clean labelled patients, event time and every feature column as double
-- in export order (text cells parsed as plain decimals, missing kept).
WITH clean AS (
    SELECT * FROM cohort_train
    WHERE patient_id_anon IN (
        SELECT patient_id_anon FROM cohort_train c GROUP BY patient_id_anon HAVING count(DISTINCT c) = 1)
    QUALIFY row_number() OVER (PARTITION BY patient_id_anon) = 1
), f AS (
    SELECT patient_id_anon, evenements_hepatiques_majeurs, evenements_hepatiques_age_occur, death, death_age_occur,
           coalesce(Age_v22, Age_v21, Age_v20, Age_v19, Age_v18, Age_v17, Age_v16, Age_v15, Age_v14, Age_v13, Age_v12, Age_v11, Age_v10, Age_v9, Age_v8, Age_v7, Age_v6, Age_v5, Age_v4, Age_v3, Age_v2, Age_v1) AS last_age,
           [CAST("gender" AS DOUBLE), CAST("T2DM" AS DOUBLE), CAST("Hypertension" AS DOUBLE), CAST("Dyslipidaemia" AS DOUBLE), CAST("bariatric_surgery" AS DOUBLE), CAST("bariatric_surgery_age" AS DOUBLE), CAST("Age_v1" AS DOUBLE), CAST("Age_v2" AS DOUBLE), CAST("Age_v3" AS DOUBLE), CAST("Age_v4" AS DOUBLE), CAST("Age_v5" AS DOUBLE), CAST("Age_v6" AS DOUBLE), CAST("Age_v7" AS DOUBLE), CAST("Age_v8" AS DOUBLE), CAST("Age_v9" AS DOUBLE), CAST("Age_v10" AS DOUBLE), CAST("Age_v11" AS DOUBLE), CAST("Age_v12" AS DOUBLE), CAST("Age_v13" AS DOUBLE), CAST("Age_v14" AS DOUBLE), CAST("Age_v15" AS DOUBLE), CAST("Age_v16" AS DOUBLE), CAST("Age_v17" AS DOUBLE), CAST("Age_v18" AS DOUBLE), CAST("Age_v19" AS DOUBLE), CAST("Age_v20" AS DOUBLE), CAST("Age_v21" AS DOUBLE), CAST("Age_v22" AS DOUBLE), CAST("BMI_v1" AS DOUBLE), CAST("BMI_v2" AS DOUBLE), CAST("BMI_v3" AS DOUBLE), CAST("BMI_v4" AS DOUBLE), CAST("BMI_v5" AS DOUBLE), CAST("BMI_v6" AS DOUBLE), CAST("BMI_v7" AS DOUBLE), CAST("BMI_v8" AS DOUBLE), CAST("BMI_v9" AS DOUBLE), CAST("BMI_v10" AS DOUBLE), CAST("BMI_v11" AS DOUBLE), CAST("BMI_v12" AS DOUBLE), CAST("BMI_v13" AS DOUBLE), CAST("BMI_v14" AS DOUBLE), CAST("BMI_v15" AS DOUBLE), CAST("BMI_v16" AS DOUBLE), CAST("BMI_v17" AS DOUBLE), CAST("BMI_v18" AS DOUBLE), CAST("BMI_v19" AS DOUBLE), CAST("BMI_v20" AS DOUBLE), CAST("BMI_v21" AS DOUBLE), CAST("BMI_v22" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v1" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v2" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v3" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v4" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v5" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v6" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v7" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v8" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v9" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v10" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v11" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v12" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v13" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v14" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v15" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v16" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v17" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v18" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v19" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v20" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v21" AS DOUBLE), CAST("fibs_stiffness_med_BM_1_v22" AS DOUBLE), CAST("alt_v1" AS DOUBLE), CAST("alt_v2" AS DOUBLE), CAST("alt_v3" AS DOUBLE), CAST("alt_v4" AS DOUBLE), CAST("alt_v5" AS DOUBLE), CAST("alt_v6" AS DOUBLE), CAST("alt_v7" AS DOUBLE), CAST("alt_v8" AS DOUBLE), CAST("alt_v9" AS DOUBLE), CAST("alt_v10" AS DOUBLE), CAST("alt_v11" AS DOUBLE), CAST("alt_v12" AS DOUBLE), CAST("alt_v13" AS DOUBLE), CAST("alt_v14" AS DOUBLE), CAST("alt_v15" AS DOUBLE), CAST("alt_v16" AS DOUBLE), CAST("alt_v17" AS DOUBLE), CAST("alt_v18" AS DOUBLE), CAST("alt_v19" AS DOUBLE), CAST("alt_v20" AS DOUBLE), CAST("alt_v21" AS DOUBLE), CAST("ast_v1" AS DOUBLE), CAST("ast_v2" AS DOUBLE), CAST("ast_v3" AS DOUBLE), CAST("ast_v4" AS DOUBLE), CAST("ast_v5" AS DOUBLE), CAST("ast_v6" AS DOUBLE), CAST("ast_v7" AS DOUBLE), CAST("ast_v8" AS DOUBLE), CAST("ast_v9" AS DOUBLE), CAST("ast_v10" AS DOUBLE), CAST("ast_v11" AS DOUBLE), CAST("ast_v12" AS DOUBLE), CAST("ast_v13" AS DOUBLE), CAST("ast_v14" AS DOUBLE), CAST("ast_v15" AS DOUBLE), CAST("ast_v16" AS DOUBLE), CAST("ast_v17" AS DOUBLE), CAST("ast_v18" AS DOUBLE), CAST("ast_v19" AS DOUBLE), CAST("ast_v20" AS DOUBLE), CAST("ast_v21" AS DOUBLE), CAST("bilirubin_v1" AS DOUBLE), CAST("bilirubin_v2" AS DOUBLE), CAST("bilirubin_v3" AS DOUBLE), CAST("bilirubin_v4" AS DOUBLE), CAST("bilirubin_v5" AS DOUBLE), CAST("bilirubin_v6" AS DOUBLE), CAST("bilirubin_v7" AS DOUBLE), CAST("bilirubin_v8" AS DOUBLE), CAST("bilirubin_v9" AS DOUBLE), CAST("bilirubin_v10" AS DOUBLE), CAST("bilirubin_v11" AS DOUBLE), CAST("bilirubin_v12" AS DOUBLE), CAST("bilirubin_v13" AS DOUBLE), CAST("bilirubin_v14" AS DOUBLE), CAST("bilirubin_v15" AS DOUBLE), CAST("bilirubin_v16" AS DOUBLE), CAST("bilirubin_v17" AS DOUBLE), CAST("bilirubin_v18" AS DOUBLE), CAST("bilirubin_v19" AS DOUBLE), CAST("bilirubin_v20" AS DOUBLE), CAST("bilirubin_v21" AS DOUBLE), CAST("chol_v1" AS DOUBLE), CAST("chol_v2" AS DOUBLE), CAST("chol_v3" AS DOUBLE), CAST("chol_v4" AS DOUBLE), CAST("chol_v5" AS DOUBLE), CAST("chol_v6" AS DOUBLE), CAST("chol_v7" AS DOUBLE), CAST("chol_v8" AS DOUBLE), CAST("chol_v9" AS DOUBLE), CAST("chol_v10" AS DOUBLE), CAST("chol_v11" AS DOUBLE), CAST("chol_v12" AS DOUBLE), CAST("chol_v13" AS DOUBLE), CAST("chol_v14" AS DOUBLE), CAST("chol_v15" AS DOUBLE), CAST("chol_v16" AS DOUBLE), CAST("chol_v17" AS DOUBLE), CAST("chol_v18" AS DOUBLE), CAST("chol_v19" AS DOUBLE), CAST("chol_v20" AS DOUBLE), CAST("chol_v21" AS DOUBLE), CAST("ggt_v1" AS DOUBLE), CAST("ggt_v2" AS DOUBLE), CAST("ggt_v3" AS DOUBLE), CAST("ggt_v4" AS DOUBLE), CAST("ggt_v5" AS DOUBLE), CAST("ggt_v6" AS DOUBLE), CAST("ggt_v7" AS DOUBLE), CAST("ggt_v8" AS DOUBLE), CAST("ggt_v9" AS DOUBLE), CAST("ggt_v10" AS DOUBLE), CAST("ggt_v11" AS DOUBLE), CAST("ggt_v12" AS DOUBLE), CAST("ggt_v13" AS DOUBLE), CAST("ggt_v14" AS DOUBLE), CAST("ggt_v15" AS DOUBLE), CAST("ggt_v16" AS DOUBLE), CAST("ggt_v17" AS DOUBLE), CAST("ggt_v18" AS DOUBLE), CAST("ggt_v19" AS DOUBLE), CAST("ggt_v20" AS DOUBLE), CAST("ggt_v21" AS DOUBLE), CAST("gluc_fast_v1" AS DOUBLE), CAST("gluc_fast_v2" AS DOUBLE), CAST("gluc_fast_v3" AS DOUBLE), CAST("gluc_fast_v4" AS DOUBLE), CAST("gluc_fast_v5" AS DOUBLE), CAST("gluc_fast_v6" AS DOUBLE), CAST("gluc_fast_v7" AS DOUBLE), CAST("gluc_fast_v8" AS DOUBLE), CAST("gluc_fast_v9" AS DOUBLE), CAST("gluc_fast_v10" AS DOUBLE), CAST("gluc_fast_v11" AS DOUBLE), CAST("gluc_fast_v12" AS DOUBLE), CAST("gluc_fast_v13" AS DOUBLE), CAST("gluc_fast_v14" AS DOUBLE), CAST("gluc_fast_v15" AS DOUBLE), CAST("gluc_fast_v16" AS DOUBLE), CAST("gluc_fast_v17" AS DOUBLE), CAST("gluc_fast_v18" AS DOUBLE), CAST("gluc_fast_v19" AS DOUBLE), CAST("gluc_fast_v20" AS DOUBLE), CAST("gluc_fast_v21" AS DOUBLE), CAST("plt_v1" AS DOUBLE), CAST("plt_v2" AS DOUBLE), CAST("plt_v3" AS DOUBLE), CAST("plt_v4" AS DOUBLE), CAST("plt_v5" AS DOUBLE), CAST("plt_v6" AS DOUBLE), CAST("plt_v7" AS DOUBLE), CAST("plt_v8" AS DOUBLE), CAST("plt_v9" AS DOUBLE), CAST("plt_v10" AS DOUBLE), CAST("plt_v11" AS DOUBLE), CAST("plt_v12" AS DOUBLE), CAST("plt_v13" AS DOUBLE), CAST("plt_v14" AS DOUBLE), CAST("plt_v15" AS DOUBLE), CAST("plt_v16" AS DOUBLE), CAST("plt_v17" AS DOUBLE), CAST("plt_v18" AS DOUBLE), CAST("plt_v19" AS DOUBLE), CAST("plt_v20" AS DOUBLE), CAST("plt_v21" AS DOUBLE), CAST("triglyc_v1" AS DOUBLE), CAST("triglyc_v2" AS DOUBLE), CAST("triglyc_v3" AS DOUBLE), CAST("triglyc_v4" AS DOUBLE), CAST("triglyc_v5" AS DOUBLE), CAST("triglyc_v6" AS DOUBLE), CAST("triglyc_v7" AS DOUBLE), CAST("triglyc_v8" AS DOUBLE), CAST("triglyc_v9" AS DOUBLE), CAST("triglyc_v10" AS DOUBLE), CAST("triglyc_v11" AS DOUBLE), CAST("triglyc_v12" AS DOUBLE), CAST("triglyc_v13" AS DOUBLE), CAST("triglyc_v14" AS DOUBLE), CAST("triglyc_v15" AS DOUBLE), CAST("triglyc_v16" AS DOUBLE), CAST("triglyc_v17" AS DOUBLE), CAST("triglyc_v18" AS DOUBLE), CAST("triglyc_v19" AS DOUBLE), CAST("triglyc_v20" AS DOUBLE), CAST("triglyc_v21" AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v1", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v2", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v3", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v4", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v5", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v6", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v7", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v8", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v9", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v10", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v11", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v12", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v13", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v14", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v15", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v16", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v17", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v18", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v19", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v20", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("fibrotest_BM_2_v21", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v1", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v2", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v3", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v4", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v5", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v6", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v7", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v8", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v9", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v10", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v11", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v12", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v13", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v14", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v15", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v16", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v17", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v18", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v19", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v20", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE), TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v21", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE)] AS features
    FROM clean
)
SELECT 'hepatic' AS target, patient_id_anon, CAST(evenements_hepatiques_majeurs AS INTEGER) AS label,
       coalesce(CASE WHEN evenements_hepatiques_majeurs = 1 THEN evenements_hepatiques_age_occur ELSE last_age END, 0.0) AS event_time,
       features
FROM f WHERE evenements_hepatiques_majeurs IS NOT NULL
UNION ALL
SELECT 'death', patient_id_anon, CAST(death AS INTEGER),
       coalesce(CASE WHEN death = 1 THEN death_age_occur ELSE last_age END, 0.0), features
FROM f WHERE death IS NOT NULL
