"""Cohort vocabulary: column names, outcomes, clinical thresholds and weights.

Every constant that fixes a feature's meaning lives here so that the
operators stay generic and a different cohort can pass its own values.
"""

from __future__ import annotations

from dataclasses import dataclass

# Entity key of the training export and key of the scoring export.
ID_COLUMN = "patient_id_anon"
TEST_ID_COLUMN = "test_id"

# Visit columns are named <base>_v<k>; k is the 1-based visit number.
VISIT_COLUMN_PATTERN = r"^(?P<base>.+)_v(?P<visit>\d+)$"

# The thirteen repeated measures of the clinical export, in export order.
VISIT_BASES = (
    "Age",
    "BMI",
    "fibs_stiffness_med_BM_1",
    "alt",
    "ast",
    "bilirubin",
    "chol",
    "ggt",
    "gluc_fast",
    "plt",
    "triglyc",
    "fibrotest_BM_2",
    "aixp_aix_result_BM_3",
)

# Static comorbidity codes (0 = absent, 1 = present, 2 = present and treated).
COMORBIDITY_CODES = ("T2DM", "Hypertension", "Dyslipidaemia", "bariatric_surgery")
STATIC_CODES = ("gender",) + COMORBIDITY_CODES


@dataclass(frozen=True)
class Outcome:
    """A right-censored binary outcome on the age axis."""

    name: str
    label: str
    event_age: str


# hepatic = major hepatic event; death = all-cause death.
OUTCOMES = (
    Outcome("hepatic", "evenements_hepatiques_majeurs", "evenements_hepatiques_age_occur"),
    Outcome("death", "death", "death_age_occur"),
)
OUTCOME_BY_NAME = {o.name: o for o in OUTCOMES}
OUTCOME_COLUMNS = tuple(c for o in OUTCOMES for c in (o.label, o.event_age))
NON_FEATURE_COLUMNS = (ID_COLUMN,) + OUTCOME_COLUMNS

# Competition score: weighted concordance of the two outcomes.
COMBINED_WEIGHTS = {"death": 0.3, "hepatic": 0.7}

# Measure used as the time axis for censoring.
AGE_BASE = "Age"

# Scoring id column names of a submission file.
SUBMISSION_COLUMNS = {"hepatic": "risk_hepatic_event", "death": "risk_death"}
TEST_PREDICTION_COLUMNS = {
    "hepatic": "risk_hepatic_event_prediction",
    "death": "risk_death_prediction",
}

# Cross-validation defaults: five folds, seed 7.
N_FOLDS = 5
FOLD_SEED = 7

# Default run analysed by the single-run reports.
DEFAULT_RUN = "r042"

# Biomarkers used by the learned-statistics transforms.
LOG_WINSOR_BASES = ("alt", "ast", "ggt", "bilirubin", "triglyc", "gluc_fast", "plt", "BMI", "chol")
QBIN_BASES = ("alt", "ast", "ggt", "BMI")
GROUP_Z_BASES = ("alt", "ast", "ggt", "BMI", "plt")
GROUP_Z_CODES = (0.0, 1.0)  # gender codes tested for the group z-score
GROUP_MIN_VALUES = 3
AGE_BAND_Z_BASES = ("alt", "BMI")
PCT_RANK_BASES = ("alt", "ast", "BMI", "fibs_stiffness_med_BM_1", "fibrotest_BM_2")
ROBUST_BASES = ("alt", "ast", "ggt", "BMI")
MIN_VALUES_FOR_CUTS = 5

# Comorbidity weights of the weighted burden score (T2DM counts twice).
COMORBIDITY_WEIGHTS = {"T2DM": 2.0, "Hypertension": 1.0, "Dyslipidaemia": 1.0, "bariatric_surgery": 1.0}

# Metabolic flags: (name, base, threshold), all ">=".
METABOLIC_FLAGS = (
    ("obese_flag", "BMI", 30.0),
    ("high_glucose_flag", "gluc_fast", 7.0),
    ("high_triglyc_flag", "triglyc", 1.7),
)
# Inflammatory flags: (name, base, threshold), all ">".
INFLAMMATORY_FLAGS = (
    ("high_alt_flag", "alt", 40.0),
    ("high_ast_flag", "ast", 40.0),
    ("high_ggt_flag", "ggt", 50.0),
    ("high_bilirubin_flag", "bilirubin", 1.2),
)
# Cardiovascular flags: (name, base, threshold), all ">".
CARDIO_FLAGS = (
    ("high_chol_flag", "chol", 5.0),
    ("high_aix_flag", "aixp_aix_result_BM_3", 30.0),
)
# Renal flag: platelets below 150.
LOW_PLT_THRESHOLD = 150.0

# Clinical threshold flags: (name, base, threshold), all ">=", missing as 0.
# plt_severe_low_flag fires at or above 100, as the original feature set defines it.
THRESHOLD_FLAGS = (
    ("alt_3x_uln_flag", "alt", 120.0),
    ("ast_3x_uln_flag", "ast", 120.0),
    ("ggt_high_flag", "ggt", 100.0),
    ("plt_severe_low_flag", "plt", 100.0),
    ("severe_obese_flag", "BMI", 35.0),
    ("very_high_glucose_flag", "gluc_fast", 11.0),
    ("stiffness_f2_flag", "fibs_stiffness_med_BM_1", 8.0),
    ("stiffness_f3_flag", "fibs_stiffness_med_BM_1", 13.0),
    ("fibrotest_f2_flag", "fibrotest_BM_2", 0.48),
)

# Feature pairs multiplied by the pairwise interaction family.
INTERACTION_PAIRS = (
    ("fib4_proxy", "fibrotest_mean"),
    ("metabolic_burden_score", "inflammatory_burden_score"),
    ("comorbidity_count", "ast_alt_ratio"),
    ("log1p_alt", "log1p_ast"),
    ("BMI_visit_mean", "gluc_fast_visit_mean"),
    ("liver_stiffness_mean", "fibrotest_mean"),
)
INTERACTION_NAME_CHARS = 20

# Band edges of the error analysis (right-closed, lowest edge included).
AGE_BANDS = ((0.0, 45.0, "<=45"), (45.0, 55.0, "46-55"), (55.0, 65.0, "56-65"), (65.0, 200.0, "66+"))
BMI_BANDS = (
    (0.0, 25.0, "normal_or_less"),
    (25.0, 30.0, "overweight"),
    (30.0, 35.0, "obesity_I"),
    (35.0, 100.0, "obesity_II_plus"),
)
COVERAGE_BANDS = ((-1.0, 6.0, "sparse"), (6.0, 12.0, "medium"), (12.0, 100.0, "dense"))
MISSING_LEVEL = "nan"

# Subgroup axes of the error analysis.
SUBGROUP_AXES = (
    "gender",
    "T2DM",
    "Hypertension",
    "Dyslipidaemia",
    "bariatric_surgery",
    "age_band",
    "bmi_band",
    "visit_coverage_band",
)

# Features studied by the error analysis when importances give fewer than six.
FALLBACK_FEATURES = {
    "hepatic": (
        "fibs_stiffness_med_BM_1_visit_mean",
        "fibs_stiffness_med_BM_1_last_non_null",
        "fibs_stiffness_med_BM_1_visit_min",
        "ast_visit_mean",
        "alt_visit_mean",
        "plt_visit_mean",
    ),
    "death": (
        "age_last_non_null",
        "BMI_visit_mean",
        "gluc_fast_visit_mean",
        "triglyc_visit_mean",
        "ggt_visit_mean",
        "plt_visit_mean",
    ),
}
N_STUDY_FEATURES = 6
CASE_TABLE_SIZE = 30
TOP_IMPORTANCE_SIZE = 20

# Hard-error bucket cut points: (positives low, positives high, negatives low, negatives high).
BUCKET_QUANTILES = (0.25, 0.75, 0.25, 0.90)

# Tolerance under which two scores count as tied in the concordance index.
SCORE_TIE_TOLERANCE = 1e-8
