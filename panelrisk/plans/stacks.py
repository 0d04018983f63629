"""Feature-family registry and stack assembly.

A family is a named set of output columns with declared dependencies on
other families.  ``build_features`` resolves the dependencies, groups the
families into dependency levels and applies each level as one projection on
top of the per-measure statistics from ``visit_levels``.  Learned families
(winsorising, bins, group z-scores, ranks, robust scaling) run their fit job
first; the fitted scalars are returned with the frame so the same model can
be applied to the scoring table.
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from panelrisk import spec
from panelrisk.operators import clinical as cl
from panelrisk.operators import transforms as tr
from panelrisk.operators import visits as vi
from panelrisk.functions.values import dlit, q, select_sql, sql_on
from panelrisk.sources.tables import materialize as materialize_table


@dataclass(frozen=True)
class Family:
    name: str
    deps: tuple = ()
    kind: str = "expr"  # "visit" (uses measure widths), "expr", or "learned"


# The thirty families in the order the experiment chain adds them.
FAMILIES = OrderedDict(
    (f.name, f)
    for f in [
        Family("visit_summary", kind="visit"),
        Family("visit_stats", kind="visit"),
        Family("visit_trend", kind="visit"),
        Family("visit_coverage", kind="visit"),
        Family("visit_trajectory", kind="visit"),
        Family("panel_missingness", kind="visit"),
        Family("log_winsorize", kind="learned"),
        Family("burden_count"),
        Family("burden_metabolic"),
        Family("burden_inflammatory"),
        Family("burden_cardio"),
        Family("burden_renal"),
        Family("ratio_features"),
        Family("adjusted_measures"),
        Family("pairwise_interactions", deps=("ratio_features", "adjusted_measures", "burden_count",
                                               "burden_metabolic", "burden_inflammatory", "log_winsorize")),
        Family("burden_total", deps=("burden_count", "burden_metabolic", "burden_inflammatory",
                                      "burden_cardio", "ratio_features")),
        Family("threshold_flags"),
        Family("quantile_bins", deps=("burden_total", "ratio_features"), kind="learned"),
        Family("group_zscore", kind="learned"),
        Family("age_band_zscore_wide", kind="learned"),
        Family("percentile_rank", deps=("burden_total", "burden_count", "ratio_features", "adjusted_measures"),
               kind="learned"),
        Family("robust_scale", deps=("ratio_features",), kind="learned"),
        Family("endpoint_block_a", deps=("ratio_features",)),
        Family("endpoint_block_b", deps=("burden_count",)),
        Family("code_interactions"),
        Family("composite_index"),
        Family("composite_log_index"),
        Family("gated_interactions", deps=("burden_metabolic", "burden_inflammatory")),
        Family("stress_interactions", deps=("burden_cardio",)),
        Family("normalised_products", deps=("ratio_features",)),
    ]
)

# The curated eight-family stack.
CORE_FAMILIES = (
    "visit_summary",
    "visit_stats",
    "visit_coverage",
    "visit_trajectory",
    "log_winsorize",
    "burden_inflammatory",
    "burden_renal",
    "ratio_features",
)

# Families whose features belong to one endpoint only.
ENDPOINT_BLOCKS = {"hepatic": ("endpoint_block_a",), "death": ("endpoint_block_b",)}

_VISIT = {
    "visit_summary": vi.visit_summary,
    "visit_stats": vi.visit_stats,
    "visit_trend": vi.visit_trend,
    "visit_coverage": vi.visit_coverage,
    "visit_trajectory": vi.visit_trajectory,
    "panel_missingness": vi.panel_missingness,
}
_EXPR = {
    "burden_count": cl.burden_count,
    "burden_metabolic": cl.burden_metabolic,
    "burden_inflammatory": cl.burden_inflammatory,
    "burden_cardio": cl.burden_cardio,
    "burden_renal": cl.burden_renal,
    "ratio_features": cl.ratio_features,
    "adjusted_measures": cl.adjusted_measures,
    "pairwise_interactions": cl.pairwise_interactions,
    "burden_total": cl.burden_total,
    "threshold_flags": cl.threshold_flags,
    "endpoint_block_a": cl.endpoint_block_a,
    "endpoint_block_b": cl.endpoint_block_b,
    "code_interactions": cl.code_interactions,
    "composite_index": cl.composite_index,
    "composite_log_index": cl.composite_log_index,
    "gated_interactions": cl.gated_interactions,
    "stress_interactions": cl.stress_interactions,
    "normalised_products": cl.normalised_products,
}

# Age-band z-score columns of the wide stack use fixed ten-year bands.
AGE_BANDS_WIDE = tuple(range(0, 12))


def resolve(names) -> list[str]:
    """Requested families plus their dependencies, in registry order."""
    wanted = set()

    def visit(n):
        if n in wanted:
            return
        for d in FAMILIES[n].deps:
            visit(d)
        wanted.add(n)

    for n in names:
        visit(n)
    return [n for n in FAMILIES if n in wanted]


@dataclass
class FeatureModel:
    """Learned scalars and value distributions of a stack, reusable on the scoring table."""

    fitted: dict = field(default_factory=dict)


def _learned(name: str, frame: DataFrame, model: FeatureModel, fit: bool) -> "OrderedDict":
    if name == "log_winsorize":
        if fit:
            model.fitted[name] = tr.winsorize_fit(frame)
        out = cl.log_transform()
        out.update(tr.winsorize_transform(model.fitted[name]))
        return out
    if name == "quantile_bins":
        if fit:
            model.fitted[name] = tr.quantile_bins_fit(frame, QBIN_SOURCES)
        return tr.quantile_bins_transform(model.fitted[name])
    if name == "group_zscore":
        if fit:
            model.fitted[name] = tr.group_zscore_fit(frame)
        return tr.group_zscore_transform(model.fitted[name])
    if name == "age_band_zscore_wide":
        if fit:
            model.fitted[name] = _age_band_fit(frame)
        return _age_band_wide(model.fitted[name])
    if name == "robust_scale":
        if fit:
            model.fitted[name] = tr.robust_scale_fit(frame, ROBUST_SOURCES)
        return tr.robust_scale_transform(model.fitted[name])
    raise KeyError(name)


# Columns ranked in the full stack (average-rank percentile over all rows).
PCT_RANK_SOURCES = ("fib4_proxy", "fibrotest_mean", "liver_stiffness_mean", "total_burden_score",
                    "comorbidity_burden_score", "alt_visit_mean", "ast_visit_mean", "BMI_visit_mean")


def _pct_name(column: str) -> str:
    return f"{column}_pct_rank"


# Columns binned and robust-scaled in the full stack.
QBIN_SOURCES = (*spec.QBIN_BASES, "fib4_proxy", "total_burden_score")
ROBUST_SOURCES = (*spec.ROBUST_BASES, "fib4_proxy")


def _age_band_fit(frame: DataFrame) -> dict:
    """Per ten-year band of mean age: mean (0 if none) and sample deviation (null or 0 -> 1)."""
    aggs = []
    for i, b in enumerate(spec.AGE_BAND_Z_BASES):
        aggs += [f"avg({cl.level(b)}) AS mu{i}", f"stddev_samp({cl.level(b)}) AS sd{i}"]
    band = f"CAST(floor({cl.level('Age')} / 10) AS INT)"
    rows = sql_on(frame, f"SELECT {band} AS band, {', '.join(aggs)} FROM {{t}} GROUP BY {band}").collect()
    out = {}
    for r in rows:
        for i, b in enumerate(spec.AGE_BAND_Z_BASES):
            sd = r[f"sd{i}"]
            mu = r[f"mu{i}"]
            out[(b, r["band"])] = (mu if mu is not None else 0.0, sd if sd not in (None, 0.0) and sd == sd else 1.0)
    return out


def _age_band_wide(fitted: dict) -> "OrderedDict":
    band = f"CAST(floor({cl.level('Age')} / 10) AS INT)"
    out = OrderedDict()
    for b in spec.AGE_BAND_Z_BASES:
        for k in AGE_BANDS_WIDE:
            mu, sd = fitted.get((b, k), (0.0, 1.0))
            out[f"{b}_age_band{k}_zscore"] = (
                f"CASE WHEN {band} = {k} THEN ({cl.level(b)} - {dlit(mu)}) / {dlit(sd)} END")
    return out


def dependency_levels(order) -> list[list[str]]:
    """Group families so that each group only depends on earlier groups."""
    depth = {}
    for n in order:
        depth[n] = 1 + max((depth[d] for d in FAMILIES[n].deps), default=-1)
    levels = [[] for _ in range(max(depth.values(), default=-1) + 1)]
    for n in order:
        levels[depth[n]].append(n)
    return levels


def build_features(train: DataFrame, families, keep=None, model: FeatureModel | None = None,
                   materialize: bool = False):
    """Raw columns plus the requested families (and their dependencies).

    Returns ``(frame, feature_names, model)``.  ``feature_names`` lists the
    engineered columns in family order; ``keep`` defaults to every raw column
    (visit columns parsed to double).  Families are applied one dependency
    level per projection, so even the full stack is a handful of selects.
    With ``materialize`` the per-measure statistics are checkpointed to the
    shared checkpoint folder first, so the fit jobs and the final projection
    read them instead of re-parsing the export.  Pass a fitted ``model`` to
    apply learned scalars instead of refitting.
    """
    order = resolve(families)
    fit = model is None
    model = model or FeatureModel()
    keep = list(train.columns if keep is None else keep)
    frame, widths = vi.visit_levels(train, keep=keep)
    if materialize:
        frame = materialize_table(frame)
    features: "OrderedDict[str, str]" = OrderedDict()
    for group in dependency_levels(order):
        new: "OrderedDict[str, str]" = OrderedDict()
        for name in group:
            fam = FAMILIES[name]
            if fam.kind == "visit":
                feats = _VISIT[name](widths)
            elif fam.kind == "expr":
                feats = _EXPR[name]()
            elif name == "percentile_rank":
                # ranked after the projections: a join per column, placed here in column order
                for c in PCT_RANK_SOURCES:
                    features.setdefault(_pct_name(c), None)
                continue
            else:
                feats = _learned(name, frame, model, fit)
            for k, v in feats.items():
                if k not in features and k not in new:
                    new[k] = v
        present = [c for c in frame.columns if c not in new]
        frame = select_sql(frame, [q(c) for c in present] + [f"{v} AS {q(k)}" for k, v in new.items()])
        features.update(new)
    if "percentile_rank" in order:
        # the ranks read the projected stack once per ranked column: checkpoint it first
        frame = materialize_table(frame)
        if fit:
            model.fitted["percentile_rank"] = tr.value_distribution(frame, PCT_RANK_SOURCES)
            frame = tr.attach_percentile_ranks(frame, PCT_RANK_SOURCES, _pct_name)
        else:
            frame = tr.attach_learned_ranks(frame, model.fitted["percentile_rank"], PCT_RANK_SOURCES, _pct_name)
    names = [n for n in features if n not in keep]
    return select_sql(frame, [q(c) for c in keep + names]), names, model
