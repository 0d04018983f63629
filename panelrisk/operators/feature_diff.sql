-- Engineered features of run r042 (hepatic rows): features that are not raw columns of the training export.
SELECT DISTINCT run_id, feature
FROM feature_importance
WHERE run_id = 'r042' AND target = 'hepatic'
  AND feature NOT IN (
      SELECT column_name FROM (DESCRIBE cohort_train)
      WHERE column_name NOT IN ('patient_id_anon', 'evenements_hepatiques_majeurs', 'evenements_hepatiques_age_occur',
                                'death', 'death_age_occur'))
