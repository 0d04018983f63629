-- Rows, positives and positive rate per outcome and fold of run r042's out-of-fold rows with a clean label.
WITH latest AS (
    SELECT * FROM run_predictions
    WHERE patient_id_anon IS NOT NULL OR test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, target, split, patient_id_anon, test_id
        ORDER BY written_at DESC, score DESC NULLS LAST) = 1
), oof AS (
    SELECT target, patient_id_anon, fold FROM latest WHERE split = 'oof' AND run_id = 'r042' AND patient_id_anon IS NOT NULL
), clean AS (
    SELECT * FROM cohort_train
    WHERE patient_id_anon IN (
        SELECT patient_id_anon FROM cohort_train c GROUP BY patient_id_anon HAVING count(DISTINCT c) = 1)
    QUALIFY row_number() OVER (PARTITION BY patient_id_anon) = 1
), labels AS (
    SELECT 'hepatic' AS target, patient_id_anon, evenements_hepatiques_majeurs AS label FROM clean
    UNION ALL
    SELECT 'death', patient_id_anon, death FROM clean
)
SELECT o.target, o.fold, count(*) AS row_count, count(*) FILTER (WHERE l.label = 1) AS positive_count,
       count(*) FILTER (WHERE l.label = 1) / count(*) AS positive_rate
FROM oof o JOIN labels l ON l.target = o.target AND l.patient_id_anon = o.patient_id_anon
WHERE l.label IS NOT NULL
GROUP BY o.target, o.fold
