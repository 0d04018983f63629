-- Per outcome and score decile of run r042: rows, events, event rate, mean and median score and event age.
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
), analysed AS (
    SELECT 'hepatic' AS target, patient_id_anon, evenements_hepatiques_majeurs AS label, hepatic_score AS score,
           evenements_hepatiques_age_occur AS event_age
    FROM master WHERE evenements_hepatiques_majeurs IS NOT NULL AND hepatic_score IS NOT NULL
    UNION ALL
    SELECT 'death', patient_id_anon, death, death_score, death_age_occur
    FROM master WHERE death IS NOT NULL AND death_score IS NOT NULL
), ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY target) AS n,
           row_number() OVER (PARTITION BY target ORDER BY score, patient_id_anon) AS r,
           rank() OVER (PARTITION BY target ORDER BY score)
               + (count(*) OVER (PARTITION BY target, score) - 1) / 2.0 AS avg_rank
    FROM analysed
), deciles AS (
    SELECT target, patient_id_anon, label, score, event_age, avg_rank / n AS score_rank_pct,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((r - 1) * 10.0 / (n - 1)) AS INTEGER)) END AS score_decile
    FROM ranked
)
SELECT target, score_decile, count(*) AS row_count, count(*) FILTER (WHERE label = 1) AS positive_count,
       count(*) FILTER (WHERE label = 1) / count(*) AS event_rate,
       avg(score) AS mean_score, median(score) AS median_score,
       avg(event_age) AS mean_event_age, median(event_age) AS median_event_age
FROM deciles GROUP BY target, score_decile
ORDER BY target, score_decile DESC
