-- One-row audit of the training export: sizes, distinct and repeated ids, static and visit-group
-- column counts (visit columns are named <base>_v<digits>) and label counts per outcome.
WITH cols AS (
    SELECT column_name FROM (DESCRIBE cohort_train)
), visit_cols AS (
    SELECT regexp_extract(column_name, '^(.+)_v([0-9]+)$', 1) AS base FROM cols
    WHERE regexp_matches(column_name, '^(.+)_v([0-9]+)$')
), groups AS (
    SELECT base, CAST(count(*) AS INTEGER) AS n FROM visit_cols GROUP BY base
), shape AS (
    SELECT CAST((SELECT count(*) FROM cols) AS INTEGER) AS column_count,
           CAST((SELECT count(*) FROM cols) - (SELECT count(*) FROM visit_cols) AS INTEGER) AS static_column_count,
           CAST((SELECT count(*) FROM groups) AS INTEGER) AS visit_group_count,
           (SELECT map_from_entries(list({'k': base, 'v': n})) FROM groups) AS visit_groups
), counts AS (
    SELECT count(*) AS row_count, count(DISTINCT patient_id_anon) AS unique_id_count,
           count(*) FILTER (WHERE evenements_hepatiques_majeurs = 1) AS hepatic_positive,
           count(*) FILTER (WHERE evenements_hepatiques_majeurs = 0) AS hepatic_negative,
           count(*) FILTER (WHERE evenements_hepatiques_majeurs IS NULL) AS hepatic_null,
           count(*) FILTER (WHERE death = 1) AS death_positive,
           count(*) FILTER (WHERE death = 0) AS death_negative,
           count(*) FILTER (WHERE death IS NULL) AS death_null
    FROM cohort_train
)
SELECT c.row_count, s.column_count, c.unique_id_count, c.row_count - c.unique_id_count AS duplicate_id_count,
       s.static_column_count, s.visit_group_count, s.visit_groups,
       c.hepatic_positive, c.hepatic_negative, c.hepatic_null, c.death_positive, c.death_negative, c.death_null
FROM counts c, shape s
