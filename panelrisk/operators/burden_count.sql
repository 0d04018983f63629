-- Comorbidity count (codes above zero) and weighted burden (diabetes counted twice) per export row.
SELECT patient_id_anon,
       CAST((coalesce(T2DM, 0) > 0)::INTEGER + (coalesce(Hypertension, 0) > 0)::INTEGER
            + (coalesce(Dyslipidaemia, 0) > 0)::INTEGER + (coalesce(bariatric_surgery, 0) > 0)::INTEGER AS DOUBLE)
           AS comorbidity_count,
       CAST(2 * coalesce(T2DM, 0) + coalesce(Hypertension, 0) + coalesce(Dyslipidaemia, 0)
            + coalesce(bariatric_surgery, 0) AS DOUBLE) AS comorbidity_burden_score
FROM cohort_train
