-- alt and BMI visit-mean levels standardised within ten-year bands of the mean visit age
-- (band mean, sample deviation; a band without values has mean 0, a missing or zero deviation is 1).
WITH lv AS (
    SELECT patient_id_anon, CAST(floor(list_avg(list_filter([Age_v1, Age_v2, Age_v3, Age_v4, Age_v5, Age_v6, Age_v7, Age_v8, Age_v9, Age_v10, Age_v11, Age_v12, Age_v13, Age_v14, Age_v15, Age_v16, Age_v17, Age_v18, Age_v19, Age_v20, Age_v21, Age_v22], lambda x: x IS NOT NULL)) / 10) AS INTEGER) AS band,
           list_avg(list_filter([alt_v1, alt_v2, alt_v3, alt_v4, alt_v5, alt_v6, alt_v7, alt_v8, alt_v9, alt_v10, alt_v11, alt_v12, alt_v13, alt_v14, alt_v15, alt_v16, alt_v17, alt_v18, alt_v19, alt_v20, alt_v21], lambda x: x IS NOT NULL)) AS m_alt, list_avg(list_filter([BMI_v1, BMI_v2, BMI_v3, BMI_v4, BMI_v5, BMI_v6, BMI_v7, BMI_v8, BMI_v9, BMI_v10, BMI_v11, BMI_v12, BMI_v13, BMI_v14, BMI_v15, BMI_v16, BMI_v17, BMI_v18, BMI_v19, BMI_v20, BMI_v21, BMI_v22], lambda x: x IS NOT NULL)) AS m_BMI
    FROM cohort_train
), long AS (
    SELECT patient_id_anon, 'alt' AS measure, band, m_alt AS m FROM lv
    UNION ALL
    SELECT patient_id_anon, 'BMI', band, m_BMI FROM lv
), stats AS (
    SELECT measure, band, coalesce(avg(m), 0) AS mu,
           CASE WHEN stddev_samp(m) IS NULL OR stddev_samp(m) = 0 THEN 1.0 ELSE stddev_samp(m) END AS sigma
    FROM long GROUP BY measure, band
)
SELECT l.patient_id_anon, l.measure, l.band,
       CASE WHEN l.band IS NOT NULL THEN (l.m - s.mu) / s.sigma END AS zscore
FROM long l JOIN stats s ON s.measure = l.measure AND s.band IS NOT DISTINCT FROM l.band
