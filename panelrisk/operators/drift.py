"""Differences between two exports of the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.values import as_double_sql, select_sql
from panelrisk.operators.ranks import prefix_sums
from panelrisk.sources.tables import materialize


def _values(df: DataFrame, columns: list[str], side: str) -> DataFrame:
    """(column number, value, 1 on this side) for every value that is a number."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = [f"named_struct('number', {i}, 'value', {as_double_sql(c, types[c])})" for i, c in enumerate(columns) if c in types]
    if not cells:
        return df.sparkSession.createDataFrame([], "number int, value double, old long, new long")
    found = select_sql(df, [f"inline(array({', '.join(cells)}))"]).where("value IS NOT NULL AND NOT isnan(value)")
    return found.select("number", "value", *[F.lit(int(side == s)).cast("long").alias(s) for s in ("old", "new")])


def column_drift(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: whether ``new`` has it, both shares of missing values, and the distance between the distributions.

    The distance is the greatest difference, over all numbers, between the shares of values up to that number; null if
    either side has no value.  Strings are read as plain decimals; null, NaN and other text are missing.  A column that
    ``new`` lacks is missing throughout.  Both sides are counted per distinct value and swept in order together, in
    value buckets, so no task sees a whole column.
    """
    both = _values(old, columns, "old").unionByName(_values(new, columns, "new"))
    counts = materialize(both.groupBy("number", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    totals = counts.groupBy("number").agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new"))
    swept = prefix_sums(counts, ["number"], "value", ["old", "new"]).join(F.broadcast(totals), "number")  # a row per column
    gap = F.abs((F.col("below_old") + F.col("old")) / F.nullif("n_old", F.lit(0)) - (F.col("below_new") + F.col("new")) / F.nullif("n_new", F.lit(0)))
    distances = swept.groupBy("number").agg(F.max(gap).alias("distance"))
    rows_old, rows_new = old.count(), new.count()
    names = old.sparkSession.createDataFrame([(i, c, c in new.columns) for i, c in enumerate(columns)], "number int, column_name string, in_new boolean")
    missing = lambda rows, n: (F.lit(rows) - F.coalesce(n, F.lit(0))) / F.nullif(F.lit(rows), F.lit(0))
    return names.join(totals, "number", "left").join(distances, "number", "left").select(
        "column_name", "in_new", missing(rows_old, F.col("n_old")).alias("old_missing"),
        F.when(~F.col("in_new"), 1.0).otherwise(missing(rows_new, F.col("n_new"))).alias("new_missing"), "distance")
