-- Age, BMI and visit-coverage bands per export row: right-closed, lowest edge included, else 'nan'.
WITH v AS (
    SELECT patient_id_anon,
           coalesce(Age_v22, Age_v21, Age_v20, Age_v19, Age_v18, Age_v17, Age_v16, Age_v15, Age_v14, Age_v13, Age_v12, Age_v11, Age_v10, Age_v9, Age_v8, Age_v7, Age_v6, Age_v5, Age_v4, Age_v3, Age_v2, Age_v1) AS age,
           list_avg(list_filter([BMI_v1, BMI_v2, BMI_v3, BMI_v4, BMI_v5, BMI_v6, BMI_v7, BMI_v8, BMI_v9, BMI_v10, BMI_v11, BMI_v12, BMI_v13, BMI_v14, BMI_v15, BMI_v16, BMI_v17, BMI_v18, BMI_v19, BMI_v20, BMI_v21, BMI_v22], lambda x: x IS NOT NULL)) AS bmi,
           CAST(Age_v1 IS NOT NULL AS INTEGER) + CAST(Age_v2 IS NOT NULL AS INTEGER) + CAST(Age_v3 IS NOT NULL AS INTEGER) + CAST(Age_v4 IS NOT NULL AS INTEGER) + CAST(Age_v5 IS NOT NULL AS INTEGER) + CAST(Age_v6 IS NOT NULL AS INTEGER) + CAST(Age_v7 IS NOT NULL AS INTEGER) + CAST(Age_v8 IS NOT NULL AS INTEGER) + CAST(Age_v9 IS NOT NULL AS INTEGER) + CAST(Age_v10 IS NOT NULL AS INTEGER) + CAST(Age_v11 IS NOT NULL AS INTEGER) + CAST(Age_v12 IS NOT NULL AS INTEGER) + CAST(Age_v13 IS NOT NULL AS INTEGER) + CAST(Age_v14 IS NOT NULL AS INTEGER) + CAST(Age_v15 IS NOT NULL AS INTEGER) + CAST(Age_v16 IS NOT NULL AS INTEGER) + CAST(Age_v17 IS NOT NULL AS INTEGER) + CAST(Age_v18 IS NOT NULL AS INTEGER) + CAST(Age_v19 IS NOT NULL AS INTEGER) + CAST(Age_v20 IS NOT NULL AS INTEGER) + CAST(Age_v21 IS NOT NULL AS INTEGER) + CAST(Age_v22 IS NOT NULL AS INTEGER) AS cov
    FROM cohort_train
)
SELECT patient_id_anon,
       CASE WHEN age >= 0 AND age <= 45 THEN '<=45' WHEN age > 45 AND age <= 55 THEN '46-55'
            WHEN age > 55 AND age <= 65 THEN '56-65' WHEN age > 65 AND age <= 200 THEN '66+' ELSE 'nan' END AS age_band,
       CASE WHEN bmi >= 0 AND bmi <= 25 THEN 'normal_or_less' WHEN bmi > 25 AND bmi <= 30 THEN 'overweight'
            WHEN bmi > 30 AND bmi <= 35 THEN 'obesity_I' WHEN bmi > 35 AND bmi <= 100 THEN 'obesity_II_plus'
            ELSE 'nan' END AS bmi_band,
       CASE WHEN cov >= -1 AND cov <= 6 THEN 'sparse' WHEN cov > 6 AND cov <= 12 THEN 'medium'
            WHEN cov > 12 AND cov <= 100 THEN 'dense' ELSE 'nan' END AS visit_coverage_band
FROM v
