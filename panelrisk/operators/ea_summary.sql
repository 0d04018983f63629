-- Per outcome: analysed rows, events, mean score, Youden threshold and top / bottom decile event rates of run r042.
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
), cuts AS (
    SELECT target,
           coalesce(quantile_cont(score, 0.25) FILTER (WHERE label = 1), 0.0) AS pos_low,
           coalesce(quantile_cont(score, 0.75) FILTER (WHERE label = 1), 1.0) AS pos_high,
           coalesce(quantile_cont(score, 0.25) FILTER (WHERE label = 0), 0.0) AS neg_low,
           coalesce(quantile_cont(score, 0.90) FILTER (WHERE label = 0), 1.0) AS neg_high
    FROM analysed GROUP BY target
), tot AS (
    SELECT target, sum(label) AS p, count(*) - sum(label) AS n FROM analysed GROUP BY target
), cand AS (
    SELECT DISTINCT target, score AS c FROM analysed
    UNION ALL
    SELECT DISTINCT target, 'Infinity'::DOUBLE FROM analysed
), rates AS (
    SELECT c.target, c.c, count(x.score) FILTER (WHERE x.label = 1) AS tp, count(x.score) FILTER (WHERE x.label = 0) AS fp
    FROM cand c LEFT JOIN analysed x ON x.target = c.target AND x.score >= c.c
    GROUP BY c.target, c.c
), youden AS (
    SELECT r.target, CASE WHEN t.p > 0 AND t.n > 0 THEN r.c END AS thr
    FROM rates r JOIN tot t ON t.target = r.target
    QUALIFY row_number() OVER (PARTITION BY r.target ORDER BY r.tp * t.n - r.fp * t.p DESC, r.c DESC) = 1
), b AS (
    SELECT a.target, a.patient_id_anon, a.label, a.score, y.thr,
           CASE WHEN a.label = 0 AND a.score <= k.neg_low THEN 'well_ranked_negative'
                WHEN a.label = 1 AND a.score >= k.pos_high THEN 'well_ranked_positive'
                WHEN a.label = 0 AND a.score >= k.neg_high THEN 'hard_fp'
                WHEN a.label = 1 AND a.score <= k.pos_low THEN 'hard_fn'
                ELSE 'ambiguous' END AS error_bucket
    FROM analysed a JOIN cuts k ON k.target = a.target LEFT JOIN youden y ON y.target = a.target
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
), per_decile AS (
    SELECT target, score_decile, count(*) FILTER (WHERE label = 1) / count(*) AS event_rate FROM deciles GROUP BY target, score_decile
)
SELECT a.target, count(*) AS row_count, count(*) FILTER (WHERE a.label = 1) AS positive_count, avg(a.score) AS mean_score,
       any_value(y.thr) AS youden_threshold,
       any_value(t.event_rate) AS top_decile_event_rate,
       any_value(bt.event_rate) AS bottom_decile_event_rate
FROM analysed a
LEFT JOIN youden y ON y.target = a.target
LEFT JOIN per_decile t ON t.target = a.target AND t.score_decile = 10
LEFT JOIN per_decile bt ON bt.target = a.target AND bt.score_decile = 1
GROUP BY a.target
