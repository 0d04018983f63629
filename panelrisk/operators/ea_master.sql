-- Error-analysis base: every clean training patient with codes, both outcomes and run r042's
-- out-of-fold scores (NaN as null). NaN is tested on the text form (pushed-down isnan() can miss it).
WITH latest AS (
    SELECT * FROM run_predictions
    WHERE patient_id_anon IS NOT NULL OR test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, target, split, patient_id_anon, test_id
        ORDER BY written_at DESC, score DESC NULLS LAST) = 1
), oof AS (
    SELECT target, patient_id_anon,
           CASE WHEN CAST(score AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE score END AS score
    FROM latest WHERE split = 'oof' AND run_id = 'r042' AND patient_id_anon IS NOT NULL
), clean AS (
    SELECT * FROM cohort_train
    WHERE patient_id_anon IN (
        SELECT patient_id_anon FROM cohort_train c GROUP BY patient_id_anon HAVING count(DISTINCT c) = 1)
    QUALIFY row_number() OVER (PARTITION BY patient_id_anon) = 1
), master AS (
    SELECT c.patient_id_anon, c.gender, c.T2DM, c.Hypertension, c.Dyslipidaemia, c.bariatric_surgery,
           CAST(c.evenements_hepatiques_majeurs AS INTEGER) AS evenements_hepatiques_majeurs,
           c.evenements_hepatiques_age_occur,
           CAST(c.death AS INTEGER) AS death, c.death_age_occur,
           h.score AS hepatic_score, d.score AS death_score
    FROM clean c
    LEFT JOIN oof h ON h.patient_id_anon = c.patient_id_anon AND h.target = 'hepatic'
    LEFT JOIN oof d ON d.patient_id_anon = c.patient_id_anon AND d.target = 'death'
)
SELECT * FROM master
