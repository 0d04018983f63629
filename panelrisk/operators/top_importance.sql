-- The twenty most important features of run r042 per outcome (ties by feature name).
SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY importance DESC, feature) AS INTEGER) AS rank,
       feature, importance
FROM feature_importance WHERE run_id = 'r042'
QUALIFY rank <= 20
