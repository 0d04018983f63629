-- Every clean training patient with both outcomes' event ages, labels and run r042's out-of-fold scores.
WITH latest AS (
    SELECT * FROM run_predictions
    WHERE patient_id_anon IS NOT NULL OR test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, target, split, patient_id_anon, test_id
        ORDER BY written_at DESC, score DESC NULLS LAST) = 1
), oof AS (
    SELECT target, patient_id_anon, score FROM latest
    WHERE split = 'oof' AND run_id = 'r042' AND patient_id_anon IS NOT NULL
), clean AS (
    SELECT * FROM cohort_train
    WHERE patient_id_anon IN (
        SELECT patient_id_anon FROM cohort_train c GROUP BY patient_id_anon HAVING count(DISTINCT c) = 1)
    QUALIFY row_number() OVER (PARTITION BY patient_id_anon) = 1
)
SELECT c.patient_id_anon,
       CAST(c.evenements_hepatiques_age_occur AS DOUBLE) AS hepatic_actual,
       CAST(c.evenements_hepatiques_majeurs AS INTEGER) AS hepatic_target,
       h.score AS hepatic_oof_score,
       CAST(c.death_age_occur AS DOUBLE) AS death_actual,
       CAST(c.death AS INTEGER) AS death_target,
       d.score AS death_oof_score
FROM clean c
LEFT JOIN oof h ON h.patient_id_anon = c.patient_id_anon AND h.target = 'hepatic'
LEFT JOIN oof d ON d.patient_id_anon = c.patient_id_anon AND d.target = 'death'
