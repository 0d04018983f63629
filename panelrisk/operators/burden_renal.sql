-- Low platelet flag on the visit-mean level plus the hypertension and diabetes codes.
WITH lv AS (
    SELECT patient_id_anon, T2DM, Hypertension, Dyslipidaemia, bariatric_surgery,
        list_avg(list_filter([plt_v1, plt_v2, plt_v3, plt_v4, plt_v5, plt_v6, plt_v7, plt_v8, plt_v9, plt_v10, plt_v11, plt_v12, plt_v13, plt_v14, plt_v15, plt_v16, plt_v17, plt_v18, plt_v19, plt_v20, plt_v21], lambda x: x IS NOT NULL)) AS L_plt
    FROM cohort_train
)
SELECT patient_id_anon,
    CASE WHEN L_plt < 150 THEN 1.0 ELSE 0.0 END AS low_plt_flag,
    CASE WHEN L_plt < 150 THEN 1.0 ELSE 0.0 END + coalesce(Hypertension, 0) + coalesce(T2DM, 0) AS renal_cardio_burden_score
FROM lv
