-- Run r042's current test scores for both outcomes, ids scored for both only.
WITH latest AS (
    SELECT * FROM run_predictions
    WHERE patient_id_anon IS NOT NULL OR test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, target, split, patient_id_anon, test_id
        ORDER BY written_at DESC, score DESC NULLS LAST) = 1
), t AS (
    SELECT target, test_id, score FROM latest WHERE split = 'test' AND run_id = 'r042' AND test_id IS NOT NULL
)
SELECT h.test_id, h.score AS risk_hepatic_event_prediction, d.score AS risk_death_prediction
FROM t h JOIN t d ON h.test_id = d.test_id AND h.target = 'hepatic' AND d.target = 'death'
ORDER BY h.test_id
