"""Longitudinal visit features of the wide export.

``visit_levels`` projects, once per row, the per-measure statistics every
family needs (count, mean, sample deviation, extremes, first/last value and
visit, early/late coverage counts).  Each measure's visits are packed into
one ``array<double>`` (strings parsed once per cell) and summarised with
array functions.  The families below are projections over those named
columns, so a whole feature stack is a short chain of narrow selects: no
shuffle, no join.  Expressions are SQL text so that a projection of several
hundred columns is planned from a single statement.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame

from panelrisk import spec
from panelrisk.functions.values import flag_sql, guarded_sql, q, select_sql
from panelrisk.sources.cohort import VisitPanel


def visit_levels(df: DataFrame, keep=(spec.ID_COLUMN,), bases=None) -> tuple[DataFrame, dict]:
    """Row-preserving projection of per-measure statistics.

    Returns the frame and ``widths``: visit columns per measure (K, from the
    schema).  Kept visit columns come out parsed as double.  Repeated input
    rows stay repeated.
    """
    panel = VisitPanel(df, bases=bases)
    keep = list(keep)
    parsed = {}
    for b in panel.bases:
        parsed.update({n: v for v, (_, n) in zip(panel.values(b), panel.groups[b])})
    stage1 = [f"{parsed[c]} AS {q(c)}" if c in parsed else q(c) for c in keep]
    stage1 += [f"{panel.array(b)} AS {q('_arr_' + b)}" for b in panel.bases]
    packed = select_sql(df, stage1)

    widths = {b: panel.width(b) for b in panel.bases}
    stage2 = [q(c) for c in keep]
    for b, k in widths.items():
        arr = q("_arr_" + b)
        obs = f"filter({arr}, x -> x IS NOT NULL)"
        mid = k // 2
        visits = panel.visits(b)
        vis_arr = f"array({', '.join(str(v) for v in visits)})"
        first_pos = f"array_position(transform({arr}, x -> x IS NOT NULL), true)"
        last_pos = f"array_position(reverse(transform({arr}, x -> x IS NOT NULL)), true)"
        stage2 += [
            arr,
            f"size({obs}) AS {q(b + '_observed_count')}",
            f"try_divide(aggregate({obs}, 0D, (a, x) -> a + x), size({obs})) AS {q(b + '_visit_mean')}",
            f"array_min({arr}) AS {q(b + '_visit_min')}",
            f"array_max({arr}) AS {q(b + '_visit_max')}",
            f"try_element_at({obs}, 1) AS {q(b + '_first_non_null')}",
            f"try_element_at({obs}, -1) AS {q(b + '_last_non_null')}",
            f"CAST(CASE WHEN {first_pos} = 0 THEN 0 ELSE element_at({vis_arr}, CAST({first_pos} AS INT)) END AS INT)"
            f" AS {q(b + '_first_observed_visit')}",
            f"CAST(CASE WHEN {last_pos} = 0 THEN 0 ELSE element_at({vis_arr}, CAST({k + 1} - {last_pos} AS INT)) END"
            f" AS INT) AS {q(b + '_last_observed_visit')}",
            (f"size(filter(slice({arr}, 1, {mid}), x -> x IS NOT NULL))" if mid else "0")
            + f" AS {q(b + '_early_count')}",
            f"size(filter(slice({arr}, {mid + 1}, {k - mid}), x -> x IS NOT NULL)) AS {q(b + '_late_count')}",
        ]
    summarised = select_sql(packed, stage2)

    stage3 = [q(c) for c in summarised.columns if not c.startswith("_arr_")]
    for b in widths:
        mu, n = q(b + "_visit_mean"), q(b + "_observed_count")
        ss = f"aggregate(filter({q('_arr_' + b)}, x -> x IS NOT NULL), 0D, (a, x) -> a + (x - {mu}) * (x - {mu}))"
        stage3.append(f"CASE WHEN {n} > 1 THEN sqrt({ss} / ({n} - 1)) END AS {q(b + '_visit_std')}")
    return select_sql(summarised, stage3), widths


def c(name: str) -> str:
    return q(name)


def visit_summary(widths: dict) -> "OrderedDict[str, str]":
    """First and last observed value, their change and the observed count per measure."""
    out = OrderedDict()
    for b in widths:
        delta = f"({c(b + '_last_non_null')} - {c(b + '_first_non_null')})"
        out[f"{b}_first_non_null"] = c(b + "_first_non_null")
        out[f"{b}_last_non_null"] = c(b + "_last_non_null")
        out[f"{b}_delta_last_first"] = delta
        out[f"{b}_abs_delta_last_first"] = f"abs{delta}"
        out[f"{b}_observed_count"] = f"CAST({c(b + '_observed_count')} AS DOUBLE)"
    return out


def visit_stats(widths: dict) -> "OrderedDict[str, str]":
    """Minimum, maximum, mean, sample deviation and range of each measure's visits."""
    out = OrderedDict()
    for b in widths:
        out[f"{b}_visit_min"] = c(b + "_visit_min")
        out[f"{b}_visit_max"] = c(b + "_visit_max")
        out[f"{b}_visit_mean"] = c(b + "_visit_mean")
        out[f"{b}_visit_std"] = c(b + "_visit_std")
        out[f"{b}_visit_range"] = f"({c(b + '_visit_max')} - {c(b + '_visit_min')})"
    return out


def visit_trend(widths: dict) -> "OrderedDict[str, str]":
    """Slope proxy (change per observed visit), rising/falling flags, coefficient of variation."""
    out = OrderedDict()
    for b in widths:
        delta = f"({c(b + '_last_non_null')} - {c(b + '_first_non_null')})"
        n = f"CAST({c(b + '_observed_count')} AS DOUBLE)"
        out[f"{b}_slope_proxy"] = f"{delta} / {guarded_sql(n)}"
        out[f"{b}_trend_positive"] = flag_sql(f"{delta} > 0", null_as_zero=False)
        out[f"{b}_trend_negative"] = flag_sql(f"{delta} < 0", null_as_zero=False)
        out[f"{b}_cv"] = f"{c(b + '_visit_std')} / {guarded_sql(c(b + '_visit_mean'))}"
    return out


def visit_coverage(widths: dict) -> "OrderedDict[str, str]":
    """Share of visit slots observed overall, in the early half and in the late half."""
    out = OrderedDict()
    for b, k in widths.items():
        mid = k // 2
        out[f"{b}_persistence"] = f"{c(b + '_observed_count')} / {float(k)!r}D"
        out[f"{b}_early_coverage"] = f"{c(b + '_early_count')} / {float(mid)!r}D" if mid else "CAST(NULL AS DOUBLE)"
        out[f"{b}_late_coverage"] = f"{c(b + '_late_count')} / {float(k - mid)!r}D"
    return out


def visit_trajectory(widths: dict) -> "OrderedDict[str, str]":
    """First and last observed visit number (0 when none) and the span between them."""
    out = OrderedDict()
    for b in widths:
        first = f"CAST({c(b + '_first_observed_visit')} AS DOUBLE)"
        last = f"CAST({c(b + '_last_observed_visit')} AS DOUBLE)"
        out[f"{b}_first_observed_visit"] = first
        out[f"{b}_last_observed_visit"] = last
        out[f"{b}_obs_span"] = f"({last} - {first})"
    return out


def panel_missingness(widths: dict) -> "OrderedDict[str, str]":
    """All-missing and any-observed flags per measure and mean panel coverage."""
    out = OrderedDict()
    shares = []
    for b, k in widths.items():
        none = f"CAST({c(b + '_observed_count')} = 0 AS DOUBLE)"
        out[f"{b}_all_null_flag"] = none
        out[f"{b}_any_observed_flag"] = f"(1D - {none})"
        shares.append(f"{c(b + '_observed_count')} / {float(k)!r}D")
    if shares:
        out["total_panel_coverage"] = f"({' + '.join(shares)}) / {float(len(shares))!r}D"
    return out


def visit_context(widths: dict) -> "OrderedDict[str, str]":
    """Per-measure context of the error analysis: counts, missing share, first/last, extremes, mean, deviation, change."""
    out = OrderedDict()
    for b, k in widths.items():
        n = c(b + "_observed_count")
        out[f"{b}_visit_obs_count"] = f"CAST({n} AS BIGINT)"
        out[f"{b}_visit_missing_fraction"] = f"(1D - {n} / {float(k)!r}D)"
        out[f"{b}_first_non_null"] = c(b + "_first_non_null")
        out[f"{b}_last_non_null"] = c(b + "_last_non_null")
        out[f"{b}_visit_min"] = c(b + "_visit_min")
        out[f"{b}_visit_max"] = c(b + "_visit_max")
        out[f"{b}_visit_mean"] = c(b + "_visit_mean")
        out[f"{b}_visit_std"] = c(b + "_visit_std")
        out[f"{b}_visit_delta"] = f"({c(b + '_last_non_null')} - {c(b + '_first_non_null')})"
    return out


def apply_family(levels: DataFrame, feats: "OrderedDict[str, str]", keep) -> DataFrame:
    """Key columns plus a family's features, one SQL projection."""
    return select_sql(levels, [q(k) for k in keep] + [f"{e} AS {q(n)}" for n, e in feats.items()])


def wide_family(df: DataFrame, family, keep=(spec.ID_COLUMN,)) -> DataFrame:
    """Apply one visit family to a wide export: key columns plus the family's features."""
    levels, widths = visit_levels(df, keep=keep)
    return apply_family(levels, family(widths), keep)


def visits_wide_to_long(df: DataFrame) -> DataFrame:
    """One row per input row, measure and visit slot; gaps kept as null values.

    A single ``inline`` generator emits the slots of each row in one pass
    (no shuffle); visit numbers come from the column names, so v10 follows v9.
    """
    panel = VisitPanel(df)
    pieces = []
    for b in panel.bases:
        for k, v in zip(panel.visits(b), panel.values(b)):
            pieces.append(f"named_struct('measure', '{b}', 'visit', {k}, 'value', {v})")
    return select_sql(df, [q(spec.ID_COLUMN), f"inline(array({', '.join(pieces)}))"])
