-- Obesity, glucose and triglyceride flags on visit-mean levels plus the diabetes and dyslipidaemia codes.
WITH lv AS (
    SELECT patient_id_anon, T2DM, Hypertension, Dyslipidaemia, bariatric_surgery,
        list_avg(list_filter([BMI_v1, BMI_v2, BMI_v3, BMI_v4, BMI_v5, BMI_v6, BMI_v7, BMI_v8, BMI_v9, BMI_v10, BMI_v11, BMI_v12, BMI_v13, BMI_v14, BMI_v15, BMI_v16, BMI_v17, BMI_v18, BMI_v19, BMI_v20, BMI_v21, BMI_v22], lambda x: x IS NOT NULL)) AS L_BMI,
        list_avg(list_filter([gluc_fast_v1, gluc_fast_v2, gluc_fast_v3, gluc_fast_v4, gluc_fast_v5, gluc_fast_v6, gluc_fast_v7, gluc_fast_v8, gluc_fast_v9, gluc_fast_v10, gluc_fast_v11, gluc_fast_v12, gluc_fast_v13, gluc_fast_v14, gluc_fast_v15, gluc_fast_v16, gluc_fast_v17, gluc_fast_v18, gluc_fast_v19, gluc_fast_v20, gluc_fast_v21], lambda x: x IS NOT NULL)) AS L_gluc_fast,
        list_avg(list_filter([triglyc_v1, triglyc_v2, triglyc_v3, triglyc_v4, triglyc_v5, triglyc_v6, triglyc_v7, triglyc_v8, triglyc_v9, triglyc_v10, triglyc_v11, triglyc_v12, triglyc_v13, triglyc_v14, triglyc_v15, triglyc_v16, triglyc_v17, triglyc_v18, triglyc_v19, triglyc_v20, triglyc_v21], lambda x: x IS NOT NULL)) AS L_triglyc
    FROM cohort_train
)
SELECT patient_id_anon,
    CASE WHEN L_BMI >= 30 THEN 1.0 ELSE 0.0 END AS obese_flag, CASE WHEN L_gluc_fast >= 7.0 THEN 1.0 ELSE 0.0 END AS high_glucose_flag, CASE WHEN L_triglyc >= 1.7 THEN 1.0 ELSE 0.0 END AS high_triglyc_flag,
    CASE WHEN L_BMI >= 30 THEN 1.0 ELSE 0.0 END + CASE WHEN L_gluc_fast >= 7.0 THEN 1.0 ELSE 0.0 END + CASE WHEN L_triglyc >= 1.7 THEN 1.0 ELSE 0.0 END + coalesce(T2DM, 0) + coalesce(Dyslipidaemia, 0) AS metabolic_burden_score
FROM lv
