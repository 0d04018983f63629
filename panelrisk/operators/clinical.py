"""Clinical feature families: burden scores, flags, ratios, composites, interactions.

Each family maps already-projected columns (visit-mean levels ``<b>_visit_mean``,
static codes, and outputs of earlier families) to new named columns.  They are
pure SQL expressions, applied as one projection per dependency level, so a
family never shuffles and never joins the frame back to itself.
"""

from __future__ import annotations

from collections import OrderedDict

from panelrisk import spec
from panelrisk.functions.values import dlit, flag_sql, guarded_sql, q, z_sql


def c(name: str) -> str:
    return q(name)


def level(base: str) -> str:
    """Visit-mean level L(b) of a measure."""
    return q(f"{base}_visit_mean")


def _add(terms) -> str:
    return "(" + " + ".join(terms) + ")"


def burden_count() -> "OrderedDict[str, str]":
    """Number of comorbidities present (code > 0) and their weighted code sum, null codes as 0."""
    codes = spec.COMORBIDITY_CODES
    return OrderedDict(
        comorbidity_count=_add([flag_sql(f"{c(x)} > 0") for x in codes]),
        comorbidity_burden_score=_add([f"{dlit(spec.COMORBIDITY_WEIGHTS[x])} * {z_sql(c(x))}" for x in codes]),
    )


def burden_metabolic() -> "OrderedDict[str, str]":
    """Obesity, glucose, triglyceride flags (>=) plus diabetes and dyslipidaemia codes."""
    out = OrderedDict((name, flag_sql(f"{level(b)} >= {dlit(t)}")) for name, b, t in spec.METABOLIC_FLAGS)
    out["metabolic_burden_score"] = _add(list(out.values()) + [z_sql(c("T2DM")), z_sql(c("Dyslipidaemia"))])
    return out


def burden_inflammatory() -> "OrderedDict[str, str]":
    """Liver enzyme and bilirubin elevation flags (>) and their sum."""
    out = OrderedDict((name, flag_sql(f"{level(b)} > {dlit(t)}")) for name, b, t in spec.INFLAMMATORY_FLAGS)
    out["inflammatory_burden_score"] = _add(list(out.values()))
    return out


def burden_cardio() -> "OrderedDict[str, str]":
    """Cholesterol and augmentation-index flags (>) plus the hypertension code."""
    out = OrderedDict((name, flag_sql(f"{level(b)} > {dlit(t)}")) for name, b, t in spec.CARDIO_FLAGS)
    out["cardio_burden_score"] = _add([z_sql(c("Hypertension"))] + list(out.values()))
    return out


def burden_renal() -> "OrderedDict[str, str]":
    """Low platelet flag plus hypertension and diabetes codes."""
    low = flag_sql(f"{level('plt')} < {dlit(spec.LOW_PLT_THRESHOLD)}")
    return OrderedDict(
        low_plt_flag=low,
        renal_cardio_burden_score=_add([low, z_sql(c("Hypertension")), z_sql(c("T2DM"))]),
    )


def burden_total() -> "OrderedDict[str, str]":
    """Sum of four burden scores, a high-risk gate (> 3) and its product with the FIB-4 proxy."""
    parts = ["comorbidity_burden_score", "metabolic_burden_score", "inflammatory_burden_score", "cardio_burden_score"]
    total = _add([z_sql(c(p)) for p in parts])
    return OrderedDict(
        total_burden_score=total,
        high_risk_gate=flag_sql(f"{total} > 3"),
        burden_fib4_interaction=f"{total} * {c('fib4_proxy')}",
    )


def threshold_flags() -> "OrderedDict[str, str]":
    """Nine clinical threshold flags on visit-mean levels, all >=, missing as 0."""
    return OrderedDict((name, flag_sql(f"{level(b)} >= {dlit(t)}")) for name, b, t in spec.THRESHOLD_FLAGS)


def ratio_features() -> "OrderedDict[str, str]":
    """Guarded enzyme ratios, FIB-4 proxy and triglyceride/cholesterol ratio."""
    alt = guarded_sql(level("alt"))
    return OrderedDict(
        ast_alt_ratio=f"{level('ast')} / {alt}",
        ggt_alt_ratio=f"{level('ggt')} / {alt}",
        fib4_proxy=f"({level('Age')} * {level('ast')}) / ({guarded_sql(level('plt'))} * sqrt({alt}))",
        triglyc_chol_ratio=f"{level('triglyc')} / {guarded_sql(level('chol'))}",
    )


def adjusted_measures() -> "OrderedDict[str, str]":
    """Augmentation index, its age adjustment, stiffness, stiffness x BMI, FibroTest."""
    aix = level("aixp_aix_result_BM_3")
    return OrderedDict(
        aix_mean=aix,
        aix_age_adjusted=f"({aix} - ({level('Age')} - 25D) * 0.33D)",
        liver_stiffness_mean=level("fibs_stiffness_med_BM_1"),
        stiffness_bmi_product=f"{level('fibs_stiffness_med_BM_1')} * {level('BMI')}",
        fibrotest_mean=level("fibrotest_BM_2"),
    )


def log_transform(bases=spec.LOG_WINSOR_BASES) -> "OrderedDict[str, str]":
    """log(1 + level), negative levels clipped to 0, null kept."""
    return OrderedDict(
        (f"log1p_{b}", f"log1p(CASE WHEN {level(b)} < 0 THEN 0D ELSE {level(b)} END)") for b in bases
    )


def interaction_name(a: str, b: str) -> str:
    n = spec.INTERACTION_NAME_CHARS
    return f"inter_{a[:n]}_{b[:n]}"


def pairwise_interactions(pairs=spec.INTERACTION_PAIRS) -> "OrderedDict[str, str]":
    """Plain products of fixed feature pairs, nulls propagating."""
    return OrderedDict((interaction_name(a, b), f"{c(a)} * {c(b)}") for a, b in pairs)


def endpoint_block_a() -> "OrderedDict[str, str]":
    """Hepatic-event block: stiffness x FibroTest, stiffness change and worsening, FIB-4 risk flags."""
    delta = f"({c('fibs_stiffness_med_BM_1_last_non_null')} - {c('fibs_stiffness_med_BM_1_first_non_null')})"
    return OrderedDict(
        hepatic_stiffness_fibrotest=f"{level('fibs_stiffness_med_BM_1')} * {level('fibrotest_BM_2')}",
        hepatic_stiffness_delta=delta,
        hepatic_stiffness_worsening=flag_sql(f"{delta} > 0", null_as_zero=False),
        fib4_high_risk_flag=flag_sql(f"{c('fib4_proxy')} > 2.67D"),
        fib4_intermediate_flag=flag_sql(f"{c('fib4_proxy')} > 1.3D"),
    )


def endpoint_block_b() -> "OrderedDict[str, str]":
    """Death block: age level, elderly flags, age x comorbidity burden, augmentation-index age score."""
    age = level("Age")
    return OrderedDict(
        death_age_feature=age,
        elderly_flag=flag_sql(f"{age} > 65"),
        very_elderly_flag=flag_sql(f"{age} > 75"),
        age_comorbidity_interaction=f"{age} * {c('comorbidity_burden_score')}",
        death_cardio_age_score=f"({level('aixp_aix_result_BM_3')} + 0.1D * {age})",
    )


def code_interactions() -> "OrderedDict[str, str]":
    """Gender and bariatric codes times BMI, diabetes code and age (codes as numbers)."""
    return OrderedDict(
        gender_bmi_interact=f"{c('gender')} * {level('BMI')}",
        gender_t2dm_interact=f"{c('gender')} * {c('T2DM')}",
        gender_age_interact=f"{c('gender')} * {level('Age')}",
        bariatric_bmi_interact=f"{c('bariatric_surgery')} * {level('BMI')}",
    )


def composite_index() -> "OrderedDict[str, str]":
    """Liver injury and fibrosis composites against reference limits, alt x stiffness, platelet decline."""
    plt_delta = f"({c('plt_last_non_null')} - {c('plt_first_non_null')})"
    return OrderedDict(
        liver_injury_composite=(
            f"(({z_sql(level('alt'))} / 40D) + ({z_sql(level('ast'))} / 40D) + ({z_sql(level('ggt'))} / 50D)) / 3D"
        ),
        fibrosis_composite=f"(({z_sql(level('fibs_stiffness_med_BM_1'))} / 13D) + {z_sql(level('fibrotest_BM_2'))}) / 2D",
        alt_stiffness_product=f"{level('alt')} * {level('fibs_stiffness_med_BM_1')}",
        plt_declining_flag=flag_sql(f"{plt_delta} < -20"),
    )


def composite_log_index() -> "OrderedDict[str, str]":
    """Triglyceride-glucose index, insulin-resistance proxy, atherogenic ratio."""
    t = f"greatest(coalesce({level('triglyc')}, 1D), 0.01D)"
    g = f"greatest(coalesce({level('gluc_fast')}, 1D), 0.01D)"
    return OrderedDict(
        tyg_index=f"ln({t} * {g} / 2D)",
        homa_ir_proxy=f"{level('gluc_fast')} * {level('BMI')} / 22.5D",
        atherogenic_index=f"{level('triglyc')} / {guarded_sql(level('chol'))}",
    )


def gated_interactions() -> "OrderedDict[str, str]":
    """BMI products with alt, ggt, triglycerides and the obesity-gated inflammatory score."""
    return OrderedDict(
        bmi_alt_product=f"{level('BMI')} * {level('alt')}",
        bmi_ggt_product=f"{level('BMI')} * {level('ggt')}",
        obese_inflam_gate=f"{c('obese_flag')} * {c('inflammatory_burden_score')}",
        bmi_triglyc_product=f"{level('BMI')} * {level('triglyc')}",
    )


def stress_interactions() -> "OrderedDict[str, str]":
    """Augmentation index x age and x triglycerides, hypertension x cholesterol, cardio burden x age."""
    return OrderedDict(
        aix_age_product=f"{level('aixp_aix_result_BM_3')} * {level('Age')}",
        htn_chol_interact=f"{c('Hypertension')} * {level('chol')}",
        aix_triglyc_product=f"{level('aixp_aix_result_BM_3')} * {level('triglyc')}",
        cardio_age_product=f"{c('cardio_burden_score')} * {level('Age')}",
    )


def normalised_products() -> "OrderedDict[str, str]":
    """Stiffness, FIB-4 proxy and BMI x stiffness per platelet level (150 when missing or zero)."""
    p = guarded_sql(level("plt"), 150.0)
    return OrderedDict(
        stiffness_per_plt=f"{level('fibs_stiffness_med_BM_1')} / {p}",
        fib4_per_plt=f"{c('fib4_proxy')} * (1D / {p})",
        bmi_stiff_per_plt=f"{level('BMI')} * {level('fibs_stiffness_med_BM_1')} / {p}",
    )
