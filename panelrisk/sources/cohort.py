"""The wide cohort export: visit groups, clean patients and outcome columns.

A wide export holds one row per patient with ``<base>_v<k>`` columns for
repeated measurements.  ``VisitPanel`` discovers the groups from the schema
(metadata only, no job) and hands out column expressions over the parsed
visit values.  All per-row features are narrow projections: no shuffle, no
join, one pass over the rows.
"""

from __future__ import annotations

import re
from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions.values import as_double_sql, q, select_sql, sql_on


def visit_groups(columns) -> "OrderedDict[str, list[tuple[int, str]]]":
    """Group ``<base>_v<k>`` columns by base, visits in numeric order.

    Bases keep the order of their first column in the schema.
    """
    pattern = re.compile(spec.VISIT_COLUMN_PATTERN)
    groups: "OrderedDict[str, list[tuple[int, str]]]" = OrderedDict()
    for name in columns:
        m = pattern.match(name)
        if m:
            groups.setdefault(m.group("base"), []).append((int(m.group("visit")), name))
    for base in groups:
        groups[base].sort()
    return groups


class VisitPanel:
    """SQL expressions over the visit groups of a wide frame.

    Values are parsed per cell: strings must be plain decimals with a point
    (anything else is missing), numbers are taken as they are.  Methods
    return SQL text, so a projection of hundreds of expressions is submitted
    to Spark in a single statement.
    """

    def __init__(self, df: DataFrame, bases=None):
        self.df = df
        types = {f.name: f.dataType for f in df.schema.fields}
        groups = visit_groups(df.columns)
        if bases is not None:
            groups = OrderedDict((b, groups[b]) for b in bases if b in groups)
        self.groups = groups
        self._values = {
            base: [as_double_sql(name, types[name]) for _, name in cols] for base, cols in groups.items()
        }
        self._visits = {base: [k for k, _ in cols] for base, cols in groups.items()}

    @property
    def bases(self):
        return list(self.groups)

    def width(self, base: str) -> int:
        """Number of visit columns K of a base (from the schema, not the data)."""
        return len(self.groups[base])

    def values(self, base: str) -> list[str]:
        return list(self._values[base])

    def visits(self, base: str) -> list[int]:
        return list(self._visits[base])

    def array(self, base: str) -> str:
        return f"array({', '.join(self._values[base])})"

    def count(self, base: str) -> str:
        return f"size(filter({self.array(base)}, x -> x IS NOT NULL))"

    def mean(self, base: str) -> str:
        obs = f"filter({self.array(base)}, x -> x IS NOT NULL)"
        return f"try_divide(aggregate({obs}, 0D, (a, x) -> a + x), size({obs}))"

    def first(self, base: str) -> str:
        return f"coalesce({', '.join(self._values[base])})"

    def last(self, base: str) -> str:
        return f"coalesce({', '.join(reversed(self._values[base]))})"


def clean_patients(train: DataFrame, columns=None) -> DataFrame:
    """One row per patient: exact re-exports kept once, conflicting patients dropped.

    A patient is clean when all of its full rows are identical.  Each row is
    reduced to a 64-bit hash of every cell plus its null mask, so the single
    shuffle on the patient key moves the hash and the requested ``columns``
    only, with map-side partial aggregation.  When all hashes of a patient
    agree, its rows are identical and any of them is the clean row.
    """
    key = spec.ID_COLUMN
    columns = list(train.columns if columns is None else columns)
    cells = [q(c) for c in train.columns]
    mask = f"array({', '.join(f'{c} IS NULL' for c in cells)})"
    payload = [c for c in columns if c != key] or [key]
    hashed = select_sql(train, [
        q(key), f"xxhash64({', '.join(cells)}, {mask}) AS _h",
        f"struct({', '.join(q(c) for c in payload)}) AS _row",
    ])
    grouped = sql_on(
        hashed, f"SELECT {q(key)}, first(_row) AS _row FROM {{t}} GROUP BY {q(key)} HAVING min(_h) = max(_h)"
    )
    out = [q(key) if c == key else f"_row.{q(c)} AS {q(c)}" for c in columns]
    return select_sql(grouped, out)


def clean_outcomes(train: DataFrame) -> DataFrame:
    """Clean patients with their labels, event ages and last observed visit age."""
    panel = VisitPanel(train, bases=[spec.AGE_BASE])
    age_cols = [n for _, n in panel.groups[spec.AGE_BASE]]
    cleaned = clean_patients(train, [spec.ID_COLUMN, *age_cols, *spec.OUTCOME_COLUMNS])
    panel = VisitPanel(cleaned, bases=[spec.AGE_BASE])
    return select_sql(cleaned, [q(spec.ID_COLUMN), *[q(c) for c in spec.OUTCOME_COLUMNS],
                                f"{panel.last(spec.AGE_BASE)} AS last_age"])


def outcome_frame(outcomes: DataFrame, outcome: spec.Outcome, drop_null_labels: bool = True, keep=()) -> DataFrame:
    """Rows (target, patient, label, time) for one outcome, with the columns ``keep`` after them.

    time = event age for events, last observed visit age otherwise; null becomes 0.
    """
    label = F.col(outcome.label).cast("int")
    time = F.coalesce(
        F.when(label == 1, F.col(outcome.event_age)).otherwise(F.col("last_age")), F.lit(0.0)
    )
    df = outcomes.select(
        F.lit(outcome.name).alias("target"),
        spec.ID_COLUMN,
        label.alias("label"),
        time.alias("event_time"),
        *keep,
    )
    return df.filter(F.col("label").isNotNull()) if drop_null_labels else df


def labelled_outcomes(outcomes: DataFrame) -> DataFrame:
    """Both outcomes stacked long: (target, patient, label, event_time), null labels dropped."""
    frames = [outcome_frame(outcomes, o) for o in spec.OUTCOMES]
    return frames[0].unionByName(frames[1])
