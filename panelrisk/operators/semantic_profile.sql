-- Per column of the training export (in export order): non-null, numeric and distinct value counts under
-- the dictionary's semantic name (the raw name when the dictionary has none).
WITH per_col AS (
    SELECT 0 AS pos, 'patient_id_anon' AS raw_name, count("patient_id_anon") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("patient_id_anon", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "patient_id_anon") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 1 AS pos, 'gender' AS raw_name, count("gender") AS non_null_count, count("gender") AS numeric_count, count(DISTINCT "gender") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 2 AS pos, 'T2DM' AS raw_name, count("T2DM") AS non_null_count, count("T2DM") AS numeric_count, count(DISTINCT "T2DM") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 3 AS pos, 'Hypertension' AS raw_name, count("Hypertension") AS non_null_count, count("Hypertension") AS numeric_count, count(DISTINCT "Hypertension") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 4 AS pos, 'Dyslipidaemia' AS raw_name, count("Dyslipidaemia") AS non_null_count, count("Dyslipidaemia") AS numeric_count, count(DISTINCT "Dyslipidaemia") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 5 AS pos, 'bariatric_surgery' AS raw_name, count("bariatric_surgery") AS non_null_count, count("bariatric_surgery") AS numeric_count, count(DISTINCT "bariatric_surgery") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 6 AS pos, 'bariatric_surgery_age' AS raw_name, count("bariatric_surgery_age") AS non_null_count, count("bariatric_surgery_age") AS numeric_count, count(DISTINCT "bariatric_surgery_age") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 7 AS pos, 'Age_v1' AS raw_name, count("Age_v1") AS non_null_count, count("Age_v1") AS numeric_count, count(DISTINCT "Age_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 8 AS pos, 'Age_v2' AS raw_name, count("Age_v2") AS non_null_count, count("Age_v2") AS numeric_count, count(DISTINCT "Age_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 9 AS pos, 'Age_v3' AS raw_name, count("Age_v3") AS non_null_count, count("Age_v3") AS numeric_count, count(DISTINCT "Age_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 10 AS pos, 'Age_v4' AS raw_name, count("Age_v4") AS non_null_count, count("Age_v4") AS numeric_count, count(DISTINCT "Age_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 11 AS pos, 'Age_v5' AS raw_name, count("Age_v5") AS non_null_count, count("Age_v5") AS numeric_count, count(DISTINCT "Age_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 12 AS pos, 'Age_v6' AS raw_name, count("Age_v6") AS non_null_count, count("Age_v6") AS numeric_count, count(DISTINCT "Age_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 13 AS pos, 'Age_v7' AS raw_name, count("Age_v7") AS non_null_count, count("Age_v7") AS numeric_count, count(DISTINCT "Age_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 14 AS pos, 'Age_v8' AS raw_name, count("Age_v8") AS non_null_count, count("Age_v8") AS numeric_count, count(DISTINCT "Age_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 15 AS pos, 'Age_v9' AS raw_name, count("Age_v9") AS non_null_count, count("Age_v9") AS numeric_count, count(DISTINCT "Age_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 16 AS pos, 'Age_v10' AS raw_name, count("Age_v10") AS non_null_count, count("Age_v10") AS numeric_count, count(DISTINCT "Age_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 17 AS pos, 'Age_v11' AS raw_name, count("Age_v11") AS non_null_count, count("Age_v11") AS numeric_count, count(DISTINCT "Age_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 18 AS pos, 'Age_v12' AS raw_name, count("Age_v12") AS non_null_count, count("Age_v12") AS numeric_count, count(DISTINCT "Age_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 19 AS pos, 'Age_v13' AS raw_name, count("Age_v13") AS non_null_count, count("Age_v13") AS numeric_count, count(DISTINCT "Age_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 20 AS pos, 'Age_v14' AS raw_name, count("Age_v14") AS non_null_count, count("Age_v14") AS numeric_count, count(DISTINCT "Age_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 21 AS pos, 'Age_v15' AS raw_name, count("Age_v15") AS non_null_count, count("Age_v15") AS numeric_count, count(DISTINCT "Age_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 22 AS pos, 'Age_v16' AS raw_name, count("Age_v16") AS non_null_count, count("Age_v16") AS numeric_count, count(DISTINCT "Age_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 23 AS pos, 'Age_v17' AS raw_name, count("Age_v17") AS non_null_count, count("Age_v17") AS numeric_count, count(DISTINCT "Age_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 24 AS pos, 'Age_v18' AS raw_name, count("Age_v18") AS non_null_count, count("Age_v18") AS numeric_count, count(DISTINCT "Age_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 25 AS pos, 'Age_v19' AS raw_name, count("Age_v19") AS non_null_count, count("Age_v19") AS numeric_count, count(DISTINCT "Age_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 26 AS pos, 'Age_v20' AS raw_name, count("Age_v20") AS non_null_count, count("Age_v20") AS numeric_count, count(DISTINCT "Age_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 27 AS pos, 'Age_v21' AS raw_name, count("Age_v21") AS non_null_count, count("Age_v21") AS numeric_count, count(DISTINCT "Age_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 28 AS pos, 'Age_v22' AS raw_name, count("Age_v22") AS non_null_count, count("Age_v22") AS numeric_count, count(DISTINCT "Age_v22") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 29 AS pos, 'BMI_v1' AS raw_name, count("BMI_v1") AS non_null_count, count("BMI_v1") AS numeric_count, count(DISTINCT "BMI_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 30 AS pos, 'BMI_v2' AS raw_name, count("BMI_v2") AS non_null_count, count("BMI_v2") AS numeric_count, count(DISTINCT "BMI_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 31 AS pos, 'BMI_v3' AS raw_name, count("BMI_v3") AS non_null_count, count("BMI_v3") AS numeric_count, count(DISTINCT "BMI_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 32 AS pos, 'BMI_v4' AS raw_name, count("BMI_v4") AS non_null_count, count("BMI_v4") AS numeric_count, count(DISTINCT "BMI_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 33 AS pos, 'BMI_v5' AS raw_name, count("BMI_v5") AS non_null_count, count("BMI_v5") AS numeric_count, count(DISTINCT "BMI_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 34 AS pos, 'BMI_v6' AS raw_name, count("BMI_v6") AS non_null_count, count("BMI_v6") AS numeric_count, count(DISTINCT "BMI_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 35 AS pos, 'BMI_v7' AS raw_name, count("BMI_v7") AS non_null_count, count("BMI_v7") AS numeric_count, count(DISTINCT "BMI_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 36 AS pos, 'BMI_v8' AS raw_name, count("BMI_v8") AS non_null_count, count("BMI_v8") AS numeric_count, count(DISTINCT "BMI_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 37 AS pos, 'BMI_v9' AS raw_name, count("BMI_v9") AS non_null_count, count("BMI_v9") AS numeric_count, count(DISTINCT "BMI_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 38 AS pos, 'BMI_v10' AS raw_name, count("BMI_v10") AS non_null_count, count("BMI_v10") AS numeric_count, count(DISTINCT "BMI_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 39 AS pos, 'BMI_v11' AS raw_name, count("BMI_v11") AS non_null_count, count("BMI_v11") AS numeric_count, count(DISTINCT "BMI_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 40 AS pos, 'BMI_v12' AS raw_name, count("BMI_v12") AS non_null_count, count("BMI_v12") AS numeric_count, count(DISTINCT "BMI_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 41 AS pos, 'BMI_v13' AS raw_name, count("BMI_v13") AS non_null_count, count("BMI_v13") AS numeric_count, count(DISTINCT "BMI_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 42 AS pos, 'BMI_v14' AS raw_name, count("BMI_v14") AS non_null_count, count("BMI_v14") AS numeric_count, count(DISTINCT "BMI_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 43 AS pos, 'BMI_v15' AS raw_name, count("BMI_v15") AS non_null_count, count("BMI_v15") AS numeric_count, count(DISTINCT "BMI_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 44 AS pos, 'BMI_v16' AS raw_name, count("BMI_v16") AS non_null_count, count("BMI_v16") AS numeric_count, count(DISTINCT "BMI_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 45 AS pos, 'BMI_v17' AS raw_name, count("BMI_v17") AS non_null_count, count("BMI_v17") AS numeric_count, count(DISTINCT "BMI_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 46 AS pos, 'BMI_v18' AS raw_name, count("BMI_v18") AS non_null_count, count("BMI_v18") AS numeric_count, count(DISTINCT "BMI_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 47 AS pos, 'BMI_v19' AS raw_name, count("BMI_v19") AS non_null_count, count("BMI_v19") AS numeric_count, count(DISTINCT "BMI_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 48 AS pos, 'BMI_v20' AS raw_name, count("BMI_v20") AS non_null_count, count("BMI_v20") AS numeric_count, count(DISTINCT "BMI_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 49 AS pos, 'BMI_v21' AS raw_name, count("BMI_v21") AS non_null_count, count("BMI_v21") AS numeric_count, count(DISTINCT "BMI_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 50 AS pos, 'BMI_v22' AS raw_name, count("BMI_v22") AS non_null_count, count("BMI_v22") AS numeric_count, count(DISTINCT "BMI_v22") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 51 AS pos, 'fibs_stiffness_med_BM_1_v1' AS raw_name, count("fibs_stiffness_med_BM_1_v1") AS non_null_count, count("fibs_stiffness_med_BM_1_v1") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 52 AS pos, 'fibs_stiffness_med_BM_1_v2' AS raw_name, count("fibs_stiffness_med_BM_1_v2") AS non_null_count, count("fibs_stiffness_med_BM_1_v2") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 53 AS pos, 'fibs_stiffness_med_BM_1_v3' AS raw_name, count("fibs_stiffness_med_BM_1_v3") AS non_null_count, count("fibs_stiffness_med_BM_1_v3") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 54 AS pos, 'fibs_stiffness_med_BM_1_v4' AS raw_name, count("fibs_stiffness_med_BM_1_v4") AS non_null_count, count("fibs_stiffness_med_BM_1_v4") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 55 AS pos, 'fibs_stiffness_med_BM_1_v5' AS raw_name, count("fibs_stiffness_med_BM_1_v5") AS non_null_count, count("fibs_stiffness_med_BM_1_v5") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 56 AS pos, 'fibs_stiffness_med_BM_1_v6' AS raw_name, count("fibs_stiffness_med_BM_1_v6") AS non_null_count, count("fibs_stiffness_med_BM_1_v6") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 57 AS pos, 'fibs_stiffness_med_BM_1_v7' AS raw_name, count("fibs_stiffness_med_BM_1_v7") AS non_null_count, count("fibs_stiffness_med_BM_1_v7") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 58 AS pos, 'fibs_stiffness_med_BM_1_v8' AS raw_name, count("fibs_stiffness_med_BM_1_v8") AS non_null_count, count("fibs_stiffness_med_BM_1_v8") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 59 AS pos, 'fibs_stiffness_med_BM_1_v9' AS raw_name, count("fibs_stiffness_med_BM_1_v9") AS non_null_count, count("fibs_stiffness_med_BM_1_v9") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 60 AS pos, 'fibs_stiffness_med_BM_1_v10' AS raw_name, count("fibs_stiffness_med_BM_1_v10") AS non_null_count, count("fibs_stiffness_med_BM_1_v10") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 61 AS pos, 'fibs_stiffness_med_BM_1_v11' AS raw_name, count("fibs_stiffness_med_BM_1_v11") AS non_null_count, count("fibs_stiffness_med_BM_1_v11") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 62 AS pos, 'fibs_stiffness_med_BM_1_v12' AS raw_name, count("fibs_stiffness_med_BM_1_v12") AS non_null_count, count("fibs_stiffness_med_BM_1_v12") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 63 AS pos, 'fibs_stiffness_med_BM_1_v13' AS raw_name, count("fibs_stiffness_med_BM_1_v13") AS non_null_count, count("fibs_stiffness_med_BM_1_v13") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 64 AS pos, 'fibs_stiffness_med_BM_1_v14' AS raw_name, count("fibs_stiffness_med_BM_1_v14") AS non_null_count, count("fibs_stiffness_med_BM_1_v14") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 65 AS pos, 'fibs_stiffness_med_BM_1_v15' AS raw_name, count("fibs_stiffness_med_BM_1_v15") AS non_null_count, count("fibs_stiffness_med_BM_1_v15") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 66 AS pos, 'fibs_stiffness_med_BM_1_v16' AS raw_name, count("fibs_stiffness_med_BM_1_v16") AS non_null_count, count("fibs_stiffness_med_BM_1_v16") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 67 AS pos, 'fibs_stiffness_med_BM_1_v17' AS raw_name, count("fibs_stiffness_med_BM_1_v17") AS non_null_count, count("fibs_stiffness_med_BM_1_v17") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 68 AS pos, 'fibs_stiffness_med_BM_1_v18' AS raw_name, count("fibs_stiffness_med_BM_1_v18") AS non_null_count, count("fibs_stiffness_med_BM_1_v18") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 69 AS pos, 'fibs_stiffness_med_BM_1_v19' AS raw_name, count("fibs_stiffness_med_BM_1_v19") AS non_null_count, count("fibs_stiffness_med_BM_1_v19") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 70 AS pos, 'fibs_stiffness_med_BM_1_v20' AS raw_name, count("fibs_stiffness_med_BM_1_v20") AS non_null_count, count("fibs_stiffness_med_BM_1_v20") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 71 AS pos, 'fibs_stiffness_med_BM_1_v21' AS raw_name, count("fibs_stiffness_med_BM_1_v21") AS non_null_count, count("fibs_stiffness_med_BM_1_v21") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 72 AS pos, 'fibs_stiffness_med_BM_1_v22' AS raw_name, count("fibs_stiffness_med_BM_1_v22") AS non_null_count, count("fibs_stiffness_med_BM_1_v22") AS numeric_count, count(DISTINCT "fibs_stiffness_med_BM_1_v22") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 73 AS pos, 'alt_v1' AS raw_name, count("alt_v1") AS non_null_count, count("alt_v1") AS numeric_count, count(DISTINCT "alt_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 74 AS pos, 'alt_v2' AS raw_name, count("alt_v2") AS non_null_count, count("alt_v2") AS numeric_count, count(DISTINCT "alt_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 75 AS pos, 'alt_v3' AS raw_name, count("alt_v3") AS non_null_count, count("alt_v3") AS numeric_count, count(DISTINCT "alt_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 76 AS pos, 'alt_v4' AS raw_name, count("alt_v4") AS non_null_count, count("alt_v4") AS numeric_count, count(DISTINCT "alt_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 77 AS pos, 'alt_v5' AS raw_name, count("alt_v5") AS non_null_count, count("alt_v5") AS numeric_count, count(DISTINCT "alt_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 78 AS pos, 'alt_v6' AS raw_name, count("alt_v6") AS non_null_count, count("alt_v6") AS numeric_count, count(DISTINCT "alt_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 79 AS pos, 'alt_v7' AS raw_name, count("alt_v7") AS non_null_count, count("alt_v7") AS numeric_count, count(DISTINCT "alt_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 80 AS pos, 'alt_v8' AS raw_name, count("alt_v8") AS non_null_count, count("alt_v8") AS numeric_count, count(DISTINCT "alt_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 81 AS pos, 'alt_v9' AS raw_name, count("alt_v9") AS non_null_count, count("alt_v9") AS numeric_count, count(DISTINCT "alt_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 82 AS pos, 'alt_v10' AS raw_name, count("alt_v10") AS non_null_count, count("alt_v10") AS numeric_count, count(DISTINCT "alt_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 83 AS pos, 'alt_v11' AS raw_name, count("alt_v11") AS non_null_count, count("alt_v11") AS numeric_count, count(DISTINCT "alt_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 84 AS pos, 'alt_v12' AS raw_name, count("alt_v12") AS non_null_count, count("alt_v12") AS numeric_count, count(DISTINCT "alt_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 85 AS pos, 'alt_v13' AS raw_name, count("alt_v13") AS non_null_count, count("alt_v13") AS numeric_count, count(DISTINCT "alt_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 86 AS pos, 'alt_v14' AS raw_name, count("alt_v14") AS non_null_count, count("alt_v14") AS numeric_count, count(DISTINCT "alt_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 87 AS pos, 'alt_v15' AS raw_name, count("alt_v15") AS non_null_count, count("alt_v15") AS numeric_count, count(DISTINCT "alt_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 88 AS pos, 'alt_v16' AS raw_name, count("alt_v16") AS non_null_count, count("alt_v16") AS numeric_count, count(DISTINCT "alt_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 89 AS pos, 'alt_v17' AS raw_name, count("alt_v17") AS non_null_count, count("alt_v17") AS numeric_count, count(DISTINCT "alt_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 90 AS pos, 'alt_v18' AS raw_name, count("alt_v18") AS non_null_count, count("alt_v18") AS numeric_count, count(DISTINCT "alt_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 91 AS pos, 'alt_v19' AS raw_name, count("alt_v19") AS non_null_count, count("alt_v19") AS numeric_count, count(DISTINCT "alt_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 92 AS pos, 'alt_v20' AS raw_name, count("alt_v20") AS non_null_count, count("alt_v20") AS numeric_count, count(DISTINCT "alt_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 93 AS pos, 'alt_v21' AS raw_name, count("alt_v21") AS non_null_count, count("alt_v21") AS numeric_count, count(DISTINCT "alt_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 94 AS pos, 'ast_v1' AS raw_name, count("ast_v1") AS non_null_count, count("ast_v1") AS numeric_count, count(DISTINCT "ast_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 95 AS pos, 'ast_v2' AS raw_name, count("ast_v2") AS non_null_count, count("ast_v2") AS numeric_count, count(DISTINCT "ast_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 96 AS pos, 'ast_v3' AS raw_name, count("ast_v3") AS non_null_count, count("ast_v3") AS numeric_count, count(DISTINCT "ast_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 97 AS pos, 'ast_v4' AS raw_name, count("ast_v4") AS non_null_count, count("ast_v4") AS numeric_count, count(DISTINCT "ast_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 98 AS pos, 'ast_v5' AS raw_name, count("ast_v5") AS non_null_count, count("ast_v5") AS numeric_count, count(DISTINCT "ast_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 99 AS pos, 'ast_v6' AS raw_name, count("ast_v6") AS non_null_count, count("ast_v6") AS numeric_count, count(DISTINCT "ast_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 100 AS pos, 'ast_v7' AS raw_name, count("ast_v7") AS non_null_count, count("ast_v7") AS numeric_count, count(DISTINCT "ast_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 101 AS pos, 'ast_v8' AS raw_name, count("ast_v8") AS non_null_count, count("ast_v8") AS numeric_count, count(DISTINCT "ast_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 102 AS pos, 'ast_v9' AS raw_name, count("ast_v9") AS non_null_count, count("ast_v9") AS numeric_count, count(DISTINCT "ast_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 103 AS pos, 'ast_v10' AS raw_name, count("ast_v10") AS non_null_count, count("ast_v10") AS numeric_count, count(DISTINCT "ast_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 104 AS pos, 'ast_v11' AS raw_name, count("ast_v11") AS non_null_count, count("ast_v11") AS numeric_count, count(DISTINCT "ast_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 105 AS pos, 'ast_v12' AS raw_name, count("ast_v12") AS non_null_count, count("ast_v12") AS numeric_count, count(DISTINCT "ast_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 106 AS pos, 'ast_v13' AS raw_name, count("ast_v13") AS non_null_count, count("ast_v13") AS numeric_count, count(DISTINCT "ast_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 107 AS pos, 'ast_v14' AS raw_name, count("ast_v14") AS non_null_count, count("ast_v14") AS numeric_count, count(DISTINCT "ast_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 108 AS pos, 'ast_v15' AS raw_name, count("ast_v15") AS non_null_count, count("ast_v15") AS numeric_count, count(DISTINCT "ast_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 109 AS pos, 'ast_v16' AS raw_name, count("ast_v16") AS non_null_count, count("ast_v16") AS numeric_count, count(DISTINCT "ast_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 110 AS pos, 'ast_v17' AS raw_name, count("ast_v17") AS non_null_count, count("ast_v17") AS numeric_count, count(DISTINCT "ast_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 111 AS pos, 'ast_v18' AS raw_name, count("ast_v18") AS non_null_count, count("ast_v18") AS numeric_count, count(DISTINCT "ast_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 112 AS pos, 'ast_v19' AS raw_name, count("ast_v19") AS non_null_count, count("ast_v19") AS numeric_count, count(DISTINCT "ast_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 113 AS pos, 'ast_v20' AS raw_name, count("ast_v20") AS non_null_count, count("ast_v20") AS numeric_count, count(DISTINCT "ast_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 114 AS pos, 'ast_v21' AS raw_name, count("ast_v21") AS non_null_count, count("ast_v21") AS numeric_count, count(DISTINCT "ast_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 115 AS pos, 'bilirubin_v1' AS raw_name, count("bilirubin_v1") AS non_null_count, count("bilirubin_v1") AS numeric_count, count(DISTINCT "bilirubin_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 116 AS pos, 'bilirubin_v2' AS raw_name, count("bilirubin_v2") AS non_null_count, count("bilirubin_v2") AS numeric_count, count(DISTINCT "bilirubin_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 117 AS pos, 'bilirubin_v3' AS raw_name, count("bilirubin_v3") AS non_null_count, count("bilirubin_v3") AS numeric_count, count(DISTINCT "bilirubin_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 118 AS pos, 'bilirubin_v4' AS raw_name, count("bilirubin_v4") AS non_null_count, count("bilirubin_v4") AS numeric_count, count(DISTINCT "bilirubin_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 119 AS pos, 'bilirubin_v5' AS raw_name, count("bilirubin_v5") AS non_null_count, count("bilirubin_v5") AS numeric_count, count(DISTINCT "bilirubin_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 120 AS pos, 'bilirubin_v6' AS raw_name, count("bilirubin_v6") AS non_null_count, count("bilirubin_v6") AS numeric_count, count(DISTINCT "bilirubin_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 121 AS pos, 'bilirubin_v7' AS raw_name, count("bilirubin_v7") AS non_null_count, count("bilirubin_v7") AS numeric_count, count(DISTINCT "bilirubin_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 122 AS pos, 'bilirubin_v8' AS raw_name, count("bilirubin_v8") AS non_null_count, count("bilirubin_v8") AS numeric_count, count(DISTINCT "bilirubin_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 123 AS pos, 'bilirubin_v9' AS raw_name, count("bilirubin_v9") AS non_null_count, count("bilirubin_v9") AS numeric_count, count(DISTINCT "bilirubin_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 124 AS pos, 'bilirubin_v10' AS raw_name, count("bilirubin_v10") AS non_null_count, count("bilirubin_v10") AS numeric_count, count(DISTINCT "bilirubin_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 125 AS pos, 'bilirubin_v11' AS raw_name, count("bilirubin_v11") AS non_null_count, count("bilirubin_v11") AS numeric_count, count(DISTINCT "bilirubin_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 126 AS pos, 'bilirubin_v12' AS raw_name, count("bilirubin_v12") AS non_null_count, count("bilirubin_v12") AS numeric_count, count(DISTINCT "bilirubin_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 127 AS pos, 'bilirubin_v13' AS raw_name, count("bilirubin_v13") AS non_null_count, count("bilirubin_v13") AS numeric_count, count(DISTINCT "bilirubin_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 128 AS pos, 'bilirubin_v14' AS raw_name, count("bilirubin_v14") AS non_null_count, count("bilirubin_v14") AS numeric_count, count(DISTINCT "bilirubin_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 129 AS pos, 'bilirubin_v15' AS raw_name, count("bilirubin_v15") AS non_null_count, count("bilirubin_v15") AS numeric_count, count(DISTINCT "bilirubin_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 130 AS pos, 'bilirubin_v16' AS raw_name, count("bilirubin_v16") AS non_null_count, count("bilirubin_v16") AS numeric_count, count(DISTINCT "bilirubin_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 131 AS pos, 'bilirubin_v17' AS raw_name, count("bilirubin_v17") AS non_null_count, count("bilirubin_v17") AS numeric_count, count(DISTINCT "bilirubin_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 132 AS pos, 'bilirubin_v18' AS raw_name, count("bilirubin_v18") AS non_null_count, count("bilirubin_v18") AS numeric_count, count(DISTINCT "bilirubin_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 133 AS pos, 'bilirubin_v19' AS raw_name, count("bilirubin_v19") AS non_null_count, count("bilirubin_v19") AS numeric_count, count(DISTINCT "bilirubin_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 134 AS pos, 'bilirubin_v20' AS raw_name, count("bilirubin_v20") AS non_null_count, count("bilirubin_v20") AS numeric_count, count(DISTINCT "bilirubin_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 135 AS pos, 'bilirubin_v21' AS raw_name, count("bilirubin_v21") AS non_null_count, count("bilirubin_v21") AS numeric_count, count(DISTINCT "bilirubin_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 136 AS pos, 'chol_v1' AS raw_name, count("chol_v1") AS non_null_count, count("chol_v1") AS numeric_count, count(DISTINCT "chol_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 137 AS pos, 'chol_v2' AS raw_name, count("chol_v2") AS non_null_count, count("chol_v2") AS numeric_count, count(DISTINCT "chol_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 138 AS pos, 'chol_v3' AS raw_name, count("chol_v3") AS non_null_count, count("chol_v3") AS numeric_count, count(DISTINCT "chol_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 139 AS pos, 'chol_v4' AS raw_name, count("chol_v4") AS non_null_count, count("chol_v4") AS numeric_count, count(DISTINCT "chol_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 140 AS pos, 'chol_v5' AS raw_name, count("chol_v5") AS non_null_count, count("chol_v5") AS numeric_count, count(DISTINCT "chol_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 141 AS pos, 'chol_v6' AS raw_name, count("chol_v6") AS non_null_count, count("chol_v6") AS numeric_count, count(DISTINCT "chol_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 142 AS pos, 'chol_v7' AS raw_name, count("chol_v7") AS non_null_count, count("chol_v7") AS numeric_count, count(DISTINCT "chol_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 143 AS pos, 'chol_v8' AS raw_name, count("chol_v8") AS non_null_count, count("chol_v8") AS numeric_count, count(DISTINCT "chol_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 144 AS pos, 'chol_v9' AS raw_name, count("chol_v9") AS non_null_count, count("chol_v9") AS numeric_count, count(DISTINCT "chol_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 145 AS pos, 'chol_v10' AS raw_name, count("chol_v10") AS non_null_count, count("chol_v10") AS numeric_count, count(DISTINCT "chol_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 146 AS pos, 'chol_v11' AS raw_name, count("chol_v11") AS non_null_count, count("chol_v11") AS numeric_count, count(DISTINCT "chol_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 147 AS pos, 'chol_v12' AS raw_name, count("chol_v12") AS non_null_count, count("chol_v12") AS numeric_count, count(DISTINCT "chol_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 148 AS pos, 'chol_v13' AS raw_name, count("chol_v13") AS non_null_count, count("chol_v13") AS numeric_count, count(DISTINCT "chol_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 149 AS pos, 'chol_v14' AS raw_name, count("chol_v14") AS non_null_count, count("chol_v14") AS numeric_count, count(DISTINCT "chol_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 150 AS pos, 'chol_v15' AS raw_name, count("chol_v15") AS non_null_count, count("chol_v15") AS numeric_count, count(DISTINCT "chol_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 151 AS pos, 'chol_v16' AS raw_name, count("chol_v16") AS non_null_count, count("chol_v16") AS numeric_count, count(DISTINCT "chol_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 152 AS pos, 'chol_v17' AS raw_name, count("chol_v17") AS non_null_count, count("chol_v17") AS numeric_count, count(DISTINCT "chol_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 153 AS pos, 'chol_v18' AS raw_name, count("chol_v18") AS non_null_count, count("chol_v18") AS numeric_count, count(DISTINCT "chol_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 154 AS pos, 'chol_v19' AS raw_name, count("chol_v19") AS non_null_count, count("chol_v19") AS numeric_count, count(DISTINCT "chol_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 155 AS pos, 'chol_v20' AS raw_name, count("chol_v20") AS non_null_count, count("chol_v20") AS numeric_count, count(DISTINCT "chol_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 156 AS pos, 'chol_v21' AS raw_name, count("chol_v21") AS non_null_count, count("chol_v21") AS numeric_count, count(DISTINCT "chol_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 157 AS pos, 'ggt_v1' AS raw_name, count("ggt_v1") AS non_null_count, count("ggt_v1") AS numeric_count, count(DISTINCT "ggt_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 158 AS pos, 'ggt_v2' AS raw_name, count("ggt_v2") AS non_null_count, count("ggt_v2") AS numeric_count, count(DISTINCT "ggt_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 159 AS pos, 'ggt_v3' AS raw_name, count("ggt_v3") AS non_null_count, count("ggt_v3") AS numeric_count, count(DISTINCT "ggt_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 160 AS pos, 'ggt_v4' AS raw_name, count("ggt_v4") AS non_null_count, count("ggt_v4") AS numeric_count, count(DISTINCT "ggt_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 161 AS pos, 'ggt_v5' AS raw_name, count("ggt_v5") AS non_null_count, count("ggt_v5") AS numeric_count, count(DISTINCT "ggt_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 162 AS pos, 'ggt_v6' AS raw_name, count("ggt_v6") AS non_null_count, count("ggt_v6") AS numeric_count, count(DISTINCT "ggt_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 163 AS pos, 'ggt_v7' AS raw_name, count("ggt_v7") AS non_null_count, count("ggt_v7") AS numeric_count, count(DISTINCT "ggt_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 164 AS pos, 'ggt_v8' AS raw_name, count("ggt_v8") AS non_null_count, count("ggt_v8") AS numeric_count, count(DISTINCT "ggt_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 165 AS pos, 'ggt_v9' AS raw_name, count("ggt_v9") AS non_null_count, count("ggt_v9") AS numeric_count, count(DISTINCT "ggt_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 166 AS pos, 'ggt_v10' AS raw_name, count("ggt_v10") AS non_null_count, count("ggt_v10") AS numeric_count, count(DISTINCT "ggt_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 167 AS pos, 'ggt_v11' AS raw_name, count("ggt_v11") AS non_null_count, count("ggt_v11") AS numeric_count, count(DISTINCT "ggt_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 168 AS pos, 'ggt_v12' AS raw_name, count("ggt_v12") AS non_null_count, count("ggt_v12") AS numeric_count, count(DISTINCT "ggt_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 169 AS pos, 'ggt_v13' AS raw_name, count("ggt_v13") AS non_null_count, count("ggt_v13") AS numeric_count, count(DISTINCT "ggt_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 170 AS pos, 'ggt_v14' AS raw_name, count("ggt_v14") AS non_null_count, count("ggt_v14") AS numeric_count, count(DISTINCT "ggt_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 171 AS pos, 'ggt_v15' AS raw_name, count("ggt_v15") AS non_null_count, count("ggt_v15") AS numeric_count, count(DISTINCT "ggt_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 172 AS pos, 'ggt_v16' AS raw_name, count("ggt_v16") AS non_null_count, count("ggt_v16") AS numeric_count, count(DISTINCT "ggt_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 173 AS pos, 'ggt_v17' AS raw_name, count("ggt_v17") AS non_null_count, count("ggt_v17") AS numeric_count, count(DISTINCT "ggt_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 174 AS pos, 'ggt_v18' AS raw_name, count("ggt_v18") AS non_null_count, count("ggt_v18") AS numeric_count, count(DISTINCT "ggt_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 175 AS pos, 'ggt_v19' AS raw_name, count("ggt_v19") AS non_null_count, count("ggt_v19") AS numeric_count, count(DISTINCT "ggt_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 176 AS pos, 'ggt_v20' AS raw_name, count("ggt_v20") AS non_null_count, count("ggt_v20") AS numeric_count, count(DISTINCT "ggt_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 177 AS pos, 'ggt_v21' AS raw_name, count("ggt_v21") AS non_null_count, count("ggt_v21") AS numeric_count, count(DISTINCT "ggt_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 178 AS pos, 'gluc_fast_v1' AS raw_name, count("gluc_fast_v1") AS non_null_count, count("gluc_fast_v1") AS numeric_count, count(DISTINCT "gluc_fast_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 179 AS pos, 'gluc_fast_v2' AS raw_name, count("gluc_fast_v2") AS non_null_count, count("gluc_fast_v2") AS numeric_count, count(DISTINCT "gluc_fast_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 180 AS pos, 'gluc_fast_v3' AS raw_name, count("gluc_fast_v3") AS non_null_count, count("gluc_fast_v3") AS numeric_count, count(DISTINCT "gluc_fast_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 181 AS pos, 'gluc_fast_v4' AS raw_name, count("gluc_fast_v4") AS non_null_count, count("gluc_fast_v4") AS numeric_count, count(DISTINCT "gluc_fast_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 182 AS pos, 'gluc_fast_v5' AS raw_name, count("gluc_fast_v5") AS non_null_count, count("gluc_fast_v5") AS numeric_count, count(DISTINCT "gluc_fast_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 183 AS pos, 'gluc_fast_v6' AS raw_name, count("gluc_fast_v6") AS non_null_count, count("gluc_fast_v6") AS numeric_count, count(DISTINCT "gluc_fast_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 184 AS pos, 'gluc_fast_v7' AS raw_name, count("gluc_fast_v7") AS non_null_count, count("gluc_fast_v7") AS numeric_count, count(DISTINCT "gluc_fast_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 185 AS pos, 'gluc_fast_v8' AS raw_name, count("gluc_fast_v8") AS non_null_count, count("gluc_fast_v8") AS numeric_count, count(DISTINCT "gluc_fast_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 186 AS pos, 'gluc_fast_v9' AS raw_name, count("gluc_fast_v9") AS non_null_count, count("gluc_fast_v9") AS numeric_count, count(DISTINCT "gluc_fast_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 187 AS pos, 'gluc_fast_v10' AS raw_name, count("gluc_fast_v10") AS non_null_count, count("gluc_fast_v10") AS numeric_count, count(DISTINCT "gluc_fast_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 188 AS pos, 'gluc_fast_v11' AS raw_name, count("gluc_fast_v11") AS non_null_count, count("gluc_fast_v11") AS numeric_count, count(DISTINCT "gluc_fast_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 189 AS pos, 'gluc_fast_v12' AS raw_name, count("gluc_fast_v12") AS non_null_count, count("gluc_fast_v12") AS numeric_count, count(DISTINCT "gluc_fast_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 190 AS pos, 'gluc_fast_v13' AS raw_name, count("gluc_fast_v13") AS non_null_count, count("gluc_fast_v13") AS numeric_count, count(DISTINCT "gluc_fast_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 191 AS pos, 'gluc_fast_v14' AS raw_name, count("gluc_fast_v14") AS non_null_count, count("gluc_fast_v14") AS numeric_count, count(DISTINCT "gluc_fast_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 192 AS pos, 'gluc_fast_v15' AS raw_name, count("gluc_fast_v15") AS non_null_count, count("gluc_fast_v15") AS numeric_count, count(DISTINCT "gluc_fast_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 193 AS pos, 'gluc_fast_v16' AS raw_name, count("gluc_fast_v16") AS non_null_count, count("gluc_fast_v16") AS numeric_count, count(DISTINCT "gluc_fast_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 194 AS pos, 'gluc_fast_v17' AS raw_name, count("gluc_fast_v17") AS non_null_count, count("gluc_fast_v17") AS numeric_count, count(DISTINCT "gluc_fast_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 195 AS pos, 'gluc_fast_v18' AS raw_name, count("gluc_fast_v18") AS non_null_count, count("gluc_fast_v18") AS numeric_count, count(DISTINCT "gluc_fast_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 196 AS pos, 'gluc_fast_v19' AS raw_name, count("gluc_fast_v19") AS non_null_count, count("gluc_fast_v19") AS numeric_count, count(DISTINCT "gluc_fast_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 197 AS pos, 'gluc_fast_v20' AS raw_name, count("gluc_fast_v20") AS non_null_count, count("gluc_fast_v20") AS numeric_count, count(DISTINCT "gluc_fast_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 198 AS pos, 'gluc_fast_v21' AS raw_name, count("gluc_fast_v21") AS non_null_count, count("gluc_fast_v21") AS numeric_count, count(DISTINCT "gluc_fast_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 199 AS pos, 'plt_v1' AS raw_name, count("plt_v1") AS non_null_count, count("plt_v1") AS numeric_count, count(DISTINCT "plt_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 200 AS pos, 'plt_v2' AS raw_name, count("plt_v2") AS non_null_count, count("plt_v2") AS numeric_count, count(DISTINCT "plt_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 201 AS pos, 'plt_v3' AS raw_name, count("plt_v3") AS non_null_count, count("plt_v3") AS numeric_count, count(DISTINCT "plt_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 202 AS pos, 'plt_v4' AS raw_name, count("plt_v4") AS non_null_count, count("plt_v4") AS numeric_count, count(DISTINCT "plt_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 203 AS pos, 'plt_v5' AS raw_name, count("plt_v5") AS non_null_count, count("plt_v5") AS numeric_count, count(DISTINCT "plt_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 204 AS pos, 'plt_v6' AS raw_name, count("plt_v6") AS non_null_count, count("plt_v6") AS numeric_count, count(DISTINCT "plt_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 205 AS pos, 'plt_v7' AS raw_name, count("plt_v7") AS non_null_count, count("plt_v7") AS numeric_count, count(DISTINCT "plt_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 206 AS pos, 'plt_v8' AS raw_name, count("plt_v8") AS non_null_count, count("plt_v8") AS numeric_count, count(DISTINCT "plt_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 207 AS pos, 'plt_v9' AS raw_name, count("plt_v9") AS non_null_count, count("plt_v9") AS numeric_count, count(DISTINCT "plt_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 208 AS pos, 'plt_v10' AS raw_name, count("plt_v10") AS non_null_count, count("plt_v10") AS numeric_count, count(DISTINCT "plt_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 209 AS pos, 'plt_v11' AS raw_name, count("plt_v11") AS non_null_count, count("plt_v11") AS numeric_count, count(DISTINCT "plt_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 210 AS pos, 'plt_v12' AS raw_name, count("plt_v12") AS non_null_count, count("plt_v12") AS numeric_count, count(DISTINCT "plt_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 211 AS pos, 'plt_v13' AS raw_name, count("plt_v13") AS non_null_count, count("plt_v13") AS numeric_count, count(DISTINCT "plt_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 212 AS pos, 'plt_v14' AS raw_name, count("plt_v14") AS non_null_count, count("plt_v14") AS numeric_count, count(DISTINCT "plt_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 213 AS pos, 'plt_v15' AS raw_name, count("plt_v15") AS non_null_count, count("plt_v15") AS numeric_count, count(DISTINCT "plt_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 214 AS pos, 'plt_v16' AS raw_name, count("plt_v16") AS non_null_count, count("plt_v16") AS numeric_count, count(DISTINCT "plt_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 215 AS pos, 'plt_v17' AS raw_name, count("plt_v17") AS non_null_count, count("plt_v17") AS numeric_count, count(DISTINCT "plt_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 216 AS pos, 'plt_v18' AS raw_name, count("plt_v18") AS non_null_count, count("plt_v18") AS numeric_count, count(DISTINCT "plt_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 217 AS pos, 'plt_v19' AS raw_name, count("plt_v19") AS non_null_count, count("plt_v19") AS numeric_count, count(DISTINCT "plt_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 218 AS pos, 'plt_v20' AS raw_name, count("plt_v20") AS non_null_count, count("plt_v20") AS numeric_count, count(DISTINCT "plt_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 219 AS pos, 'plt_v21' AS raw_name, count("plt_v21") AS non_null_count, count("plt_v21") AS numeric_count, count(DISTINCT "plt_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 220 AS pos, 'triglyc_v1' AS raw_name, count("triglyc_v1") AS non_null_count, count("triglyc_v1") AS numeric_count, count(DISTINCT "triglyc_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 221 AS pos, 'triglyc_v2' AS raw_name, count("triglyc_v2") AS non_null_count, count("triglyc_v2") AS numeric_count, count(DISTINCT "triglyc_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 222 AS pos, 'triglyc_v3' AS raw_name, count("triglyc_v3") AS non_null_count, count("triglyc_v3") AS numeric_count, count(DISTINCT "triglyc_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 223 AS pos, 'triglyc_v4' AS raw_name, count("triglyc_v4") AS non_null_count, count("triglyc_v4") AS numeric_count, count(DISTINCT "triglyc_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 224 AS pos, 'triglyc_v5' AS raw_name, count("triglyc_v5") AS non_null_count, count("triglyc_v5") AS numeric_count, count(DISTINCT "triglyc_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 225 AS pos, 'triglyc_v6' AS raw_name, count("triglyc_v6") AS non_null_count, count("triglyc_v6") AS numeric_count, count(DISTINCT "triglyc_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 226 AS pos, 'triglyc_v7' AS raw_name, count("triglyc_v7") AS non_null_count, count("triglyc_v7") AS numeric_count, count(DISTINCT "triglyc_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 227 AS pos, 'triglyc_v8' AS raw_name, count("triglyc_v8") AS non_null_count, count("triglyc_v8") AS numeric_count, count(DISTINCT "triglyc_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 228 AS pos, 'triglyc_v9' AS raw_name, count("triglyc_v9") AS non_null_count, count("triglyc_v9") AS numeric_count, count(DISTINCT "triglyc_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 229 AS pos, 'triglyc_v10' AS raw_name, count("triglyc_v10") AS non_null_count, count("triglyc_v10") AS numeric_count, count(DISTINCT "triglyc_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 230 AS pos, 'triglyc_v11' AS raw_name, count("triglyc_v11") AS non_null_count, count("triglyc_v11") AS numeric_count, count(DISTINCT "triglyc_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 231 AS pos, 'triglyc_v12' AS raw_name, count("triglyc_v12") AS non_null_count, count("triglyc_v12") AS numeric_count, count(DISTINCT "triglyc_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 232 AS pos, 'triglyc_v13' AS raw_name, count("triglyc_v13") AS non_null_count, count("triglyc_v13") AS numeric_count, count(DISTINCT "triglyc_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 233 AS pos, 'triglyc_v14' AS raw_name, count("triglyc_v14") AS non_null_count, count("triglyc_v14") AS numeric_count, count(DISTINCT "triglyc_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 234 AS pos, 'triglyc_v15' AS raw_name, count("triglyc_v15") AS non_null_count, count("triglyc_v15") AS numeric_count, count(DISTINCT "triglyc_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 235 AS pos, 'triglyc_v16' AS raw_name, count("triglyc_v16") AS non_null_count, count("triglyc_v16") AS numeric_count, count(DISTINCT "triglyc_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 236 AS pos, 'triglyc_v17' AS raw_name, count("triglyc_v17") AS non_null_count, count("triglyc_v17") AS numeric_count, count(DISTINCT "triglyc_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 237 AS pos, 'triglyc_v18' AS raw_name, count("triglyc_v18") AS non_null_count, count("triglyc_v18") AS numeric_count, count(DISTINCT "triglyc_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 238 AS pos, 'triglyc_v19' AS raw_name, count("triglyc_v19") AS non_null_count, count("triglyc_v19") AS numeric_count, count(DISTINCT "triglyc_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 239 AS pos, 'triglyc_v20' AS raw_name, count("triglyc_v20") AS non_null_count, count("triglyc_v20") AS numeric_count, count(DISTINCT "triglyc_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 240 AS pos, 'triglyc_v21' AS raw_name, count("triglyc_v21") AS non_null_count, count("triglyc_v21") AS numeric_count, count(DISTINCT "triglyc_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 241 AS pos, 'fibrotest_BM_2_v1' AS raw_name, count("fibrotest_BM_2_v1") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v1", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 242 AS pos, 'fibrotest_BM_2_v2' AS raw_name, count("fibrotest_BM_2_v2") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v2", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 243 AS pos, 'fibrotest_BM_2_v3' AS raw_name, count("fibrotest_BM_2_v3") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v3", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 244 AS pos, 'fibrotest_BM_2_v4' AS raw_name, count("fibrotest_BM_2_v4") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v4", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 245 AS pos, 'fibrotest_BM_2_v5' AS raw_name, count("fibrotest_BM_2_v5") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v5", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 246 AS pos, 'fibrotest_BM_2_v6' AS raw_name, count("fibrotest_BM_2_v6") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v6", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 247 AS pos, 'fibrotest_BM_2_v7' AS raw_name, count("fibrotest_BM_2_v7") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v7", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 248 AS pos, 'fibrotest_BM_2_v8' AS raw_name, count("fibrotest_BM_2_v8") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v8", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 249 AS pos, 'fibrotest_BM_2_v9' AS raw_name, count("fibrotest_BM_2_v9") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v9", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 250 AS pos, 'fibrotest_BM_2_v10' AS raw_name, count("fibrotest_BM_2_v10") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v10", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 251 AS pos, 'fibrotest_BM_2_v11' AS raw_name, count("fibrotest_BM_2_v11") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v11", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 252 AS pos, 'fibrotest_BM_2_v12' AS raw_name, count("fibrotest_BM_2_v12") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v12", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 253 AS pos, 'fibrotest_BM_2_v13' AS raw_name, count("fibrotest_BM_2_v13") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v13", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 254 AS pos, 'fibrotest_BM_2_v14' AS raw_name, count("fibrotest_BM_2_v14") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v14", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 255 AS pos, 'fibrotest_BM_2_v15' AS raw_name, count("fibrotest_BM_2_v15") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v15", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 256 AS pos, 'fibrotest_BM_2_v16' AS raw_name, count("fibrotest_BM_2_v16") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v16", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 257 AS pos, 'fibrotest_BM_2_v17' AS raw_name, count("fibrotest_BM_2_v17") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v17", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 258 AS pos, 'fibrotest_BM_2_v18' AS raw_name, count("fibrotest_BM_2_v18") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v18", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 259 AS pos, 'fibrotest_BM_2_v19' AS raw_name, count("fibrotest_BM_2_v19") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v19", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 260 AS pos, 'fibrotest_BM_2_v20' AS raw_name, count("fibrotest_BM_2_v20") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v20", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 261 AS pos, 'fibrotest_BM_2_v21' AS raw_name, count("fibrotest_BM_2_v21") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("fibrotest_BM_2_v21", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "fibrotest_BM_2_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 262 AS pos, 'aixp_aix_result_BM_3_v1' AS raw_name, count("aixp_aix_result_BM_3_v1") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v1", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v1") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 263 AS pos, 'aixp_aix_result_BM_3_v2' AS raw_name, count("aixp_aix_result_BM_3_v2") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v2", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v2") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 264 AS pos, 'aixp_aix_result_BM_3_v3' AS raw_name, count("aixp_aix_result_BM_3_v3") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v3", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v3") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 265 AS pos, 'aixp_aix_result_BM_3_v4' AS raw_name, count("aixp_aix_result_BM_3_v4") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v4", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v4") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 266 AS pos, 'aixp_aix_result_BM_3_v5' AS raw_name, count("aixp_aix_result_BM_3_v5") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v5", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v5") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 267 AS pos, 'aixp_aix_result_BM_3_v6' AS raw_name, count("aixp_aix_result_BM_3_v6") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v6", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v6") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 268 AS pos, 'aixp_aix_result_BM_3_v7' AS raw_name, count("aixp_aix_result_BM_3_v7") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v7", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v7") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 269 AS pos, 'aixp_aix_result_BM_3_v8' AS raw_name, count("aixp_aix_result_BM_3_v8") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v8", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v8") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 270 AS pos, 'aixp_aix_result_BM_3_v9' AS raw_name, count("aixp_aix_result_BM_3_v9") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v9", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v9") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 271 AS pos, 'aixp_aix_result_BM_3_v10' AS raw_name, count("aixp_aix_result_BM_3_v10") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v10", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v10") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 272 AS pos, 'aixp_aix_result_BM_3_v11' AS raw_name, count("aixp_aix_result_BM_3_v11") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v11", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v11") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 273 AS pos, 'aixp_aix_result_BM_3_v12' AS raw_name, count("aixp_aix_result_BM_3_v12") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v12", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v12") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 274 AS pos, 'aixp_aix_result_BM_3_v13' AS raw_name, count("aixp_aix_result_BM_3_v13") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v13", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v13") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 275 AS pos, 'aixp_aix_result_BM_3_v14' AS raw_name, count("aixp_aix_result_BM_3_v14") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v14", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v14") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 276 AS pos, 'aixp_aix_result_BM_3_v15' AS raw_name, count("aixp_aix_result_BM_3_v15") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v15", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v15") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 277 AS pos, 'aixp_aix_result_BM_3_v16' AS raw_name, count("aixp_aix_result_BM_3_v16") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v16", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v16") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 278 AS pos, 'aixp_aix_result_BM_3_v17' AS raw_name, count("aixp_aix_result_BM_3_v17") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v17", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v17") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 279 AS pos, 'aixp_aix_result_BM_3_v18' AS raw_name, count("aixp_aix_result_BM_3_v18") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v18", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v18") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 280 AS pos, 'aixp_aix_result_BM_3_v19' AS raw_name, count("aixp_aix_result_BM_3_v19") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v19", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v19") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 281 AS pos, 'aixp_aix_result_BM_3_v20' AS raw_name, count("aixp_aix_result_BM_3_v20") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v20", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v20") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 282 AS pos, 'aixp_aix_result_BM_3_v21' AS raw_name, count("aixp_aix_result_BM_3_v21") AS non_null_count, count(*) FILTER (WHERE TRY_CAST(regexp_extract("aixp_aix_result_BM_3_v21", '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL) AS numeric_count, count(DISTINCT "aixp_aix_result_BM_3_v21") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 283 AS pos, 'evenements_hepatiques_majeurs' AS raw_name, count("evenements_hepatiques_majeurs") AS non_null_count, count("evenements_hepatiques_majeurs") AS numeric_count, count(DISTINCT "evenements_hepatiques_majeurs") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 284 AS pos, 'evenements_hepatiques_age_occur' AS raw_name, count("evenements_hepatiques_age_occur") AS non_null_count, count("evenements_hepatiques_age_occur") AS numeric_count, count(DISTINCT "evenements_hepatiques_age_occur") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 285 AS pos, 'death' AS raw_name, count("death") AS non_null_count, count("death") AS numeric_count, count(DISTINCT "death") AS distinct_count FROM cohort_train
    UNION ALL
    SELECT 286 AS pos, 'death_age_occur' AS raw_name, count("death_age_occur") AS non_null_count, count("death_age_occur") AS numeric_count, count(DISTINCT "death_age_occur") AS distinct_count FROM cohort_train
)
SELECT p.raw_name, coalesce(d.semantic_name, p.raw_name) AS semantic_name, d.category,
       p.non_null_count, p.numeric_count, p.distinct_count
FROM per_col p LEFT JOIN column_dictionary d ON d.variable_name = p.raw_name
ORDER BY p.pos
