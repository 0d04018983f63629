-- Per export row and outcome: label, last observed visit age and time on the age axis
-- (event age for events, last age otherwise, 0.0 when that is missing).
WITH t AS (SELECT *, coalesce(Age_v22, Age_v21, Age_v20, Age_v19, Age_v18, Age_v17, Age_v16, Age_v15, Age_v14, Age_v13, Age_v12, Age_v11, Age_v10, Age_v9, Age_v8, Age_v7, Age_v6, Age_v5, Age_v4, Age_v3, Age_v2, Age_v1) AS last_age FROM cohort_train)
SELECT patient_id_anon, 'hepatic' AS target, CAST(evenements_hepatiques_majeurs AS INTEGER) AS label, last_age,
       coalesce(CASE WHEN evenements_hepatiques_majeurs = 1 THEN evenements_hepatiques_age_occur ELSE last_age END, 0.0)
           AS event_time
FROM t
UNION ALL
SELECT patient_id_anon, 'death', CAST(death AS INTEGER), last_age,
       coalesce(CASE WHEN death = 1 THEN death_age_occur ELSE last_age END, 0.0)
FROM t
