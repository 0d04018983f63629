-- Current prediction per key (run, target, split, patient or scoring id):
-- the latest write wins; at equal write time the greatest score, NaN above every number.
SELECT run_id, target, split, patient_id_anon, test_id, fold, score, written_at
FROM run_predictions
WHERE patient_id_anon IS NOT NULL OR test_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, target, split, patient_id_anon, test_id
    ORDER BY written_at DESC, score DESC NULLS LAST) = 1
