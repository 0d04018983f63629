-- Every stored importance with its rank within run and target (importance descending, then feature name).
SELECT run_id, target, feature, importance, source_model,
       CAST(row_number() OVER (PARTITION BY run_id, target ORDER BY importance DESC, feature) AS INTEGER) AS rank
FROM feature_importance
