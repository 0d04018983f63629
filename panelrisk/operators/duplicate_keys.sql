-- Keys seen in two or more rows of each keyed input, with distinct full rows among them.
SELECT 'cohort_train' AS table_name, patient_id_anon AS key_value, count(*) AS row_count,
       count(DISTINCT c) AS distinct_rows, count(DISTINCT c) > 1 AS conflicting
FROM cohort_train c GROUP BY patient_id_anon HAVING count(*) > 1
UNION ALL
SELECT 'cohort_test', CAST(test_id AS VARCHAR), count(*), count(DISTINCT c), count(DISTINCT c) > 1
FROM cohort_test c GROUP BY test_id HAVING count(*) > 1
UNION ALL
SELECT 'submission_template', CAST(test_id AS VARCHAR), count(*), count(DISTINCT c), count(DISTINCT c) > 1
FROM submission_template c GROUP BY test_id HAVING count(*) > 1
UNION ALL
SELECT 'visit_records', CAST(record_id AS VARCHAR), count(*), count(DISTINCT c), count(DISTINCT c) > 1
FROM visit_records c GROUP BY record_id HAVING count(*) > 1
