-- Per run and outcome: out-of-fold keys matching clean patients, unknown keys, null raw labels,
-- labelled patients without a score, and whether the run passes.
WITH latest AS (
    SELECT * FROM run_predictions
    WHERE patient_id_anon IS NOT NULL OR test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, target, split, patient_id_anon, test_id
        ORDER BY written_at DESC, score DESC NULLS LAST) = 1
), oof AS (
    SELECT run_id, target, patient_id_anon FROM latest WHERE split = 'oof' AND patient_id_anon IS NOT NULL
), clean AS (
    SELECT * FROM cohort_train
    WHERE patient_id_anon IN (
        SELECT patient_id_anon FROM cohort_train c GROUP BY patient_id_anon HAVING count(DISTINCT c) = 1)
    QUALIFY row_number() OVER (PARTITION BY patient_id_anon) = 1
), labels AS (
    SELECT 'hepatic' AS target, patient_id_anon, evenements_hepatiques_majeurs AS label FROM clean
    UNION ALL
    SELECT 'death', patient_id_anon, death FROM clean
), per_run AS (
    SELECT o.run_id, o.target,
           count(l.patient_id_anon) AS n_scored,
           count(*) FILTER (WHERE l.patient_id_anon IS NULL) AS n_unknown,
           count(*) FILTER (WHERE l.patient_id_anon IS NOT NULL AND l.label IS NULL) AS n_null_label
    FROM oof o LEFT JOIN labels l ON l.target = o.target AND l.patient_id_anon = o.patient_id_anon
    GROUP BY o.run_id, o.target
), missing AS (
    SELECT r.run_id, r.target, count(l.patient_id_anon) AS n_missing
    FROM per_run r
    JOIN labels l ON l.target = r.target AND l.label IS NOT NULL
    LEFT JOIN oof o ON o.run_id = r.run_id AND o.target = l.target AND o.patient_id_anon = l.patient_id_anon
    WHERE o.patient_id_anon IS NULL
    GROUP BY r.run_id, r.target
)
SELECT p.run_id, p.target, p.n_scored, p.n_unknown, p.n_null_label, coalesce(m.n_missing, 0) AS n_missing,
       p.n_unknown = 0 AND coalesce(m.n_missing, 0) = 0 AS passed
FROM per_run p LEFT JOIN missing m ON m.run_id = p.run_id AND m.target = p.target
