"""A fibrosis score followed through a patient's measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk import spec

MEASURES = {"Age": "age", "alt": "alt", "ast": "ast", "plt": "plt"}
HIGH, INTERMEDIATE = 2.67, 1.3  # usual FIB-4 limits of advanced and of possible fibrosis


def fib4_course(visits: DataFrame) -> DataFrame:
    """FIB-4 at each time a patient's age, ALT, AST or platelets were recorded, from the values current then.

    ``visits`` is the cleaned visit table.  A value is current until the next
    record of its measure; of several at one time the greatest ``record_id``
    counts.  Times before all four are known are left out, as are values that
    are missing, infinite or not above 0, and records without patient or time.
    ``newly_high`` marks rows at high risk whose previous row was not.
    """
    key = spec.ID_COLUMN
    usable = visits.where(F.col("measure").isin(*MEASURES) & (F.col("value") > 0) & (F.col("value") < float("inf"))
                          & F.col(key).isNotNull() & F.col("recorded_at").isNotNull())
    times = usable.groupBy(key, "recorded_at").agg(*[
        F.max_by(F.when(F.col("measure") == m, F.col("value")), F.when(F.col("measure") == m, F.col("record_id"))).alias(name)
        for m, name in MEASURES.items()])
    order = Window.partitionBy(key).orderBy("recorded_at")
    current = times.select(key, "recorded_at", *[F.last(n, ignorenulls=True).over(order).alias(n) for n in MEASURES.values()]).dropna()
    scored = current.withColumn("fib4_proxy", F.col("age") * F.col("ast") / (F.col("plt") * F.sqrt("alt")))
    level = F.when(F.col("fib4_proxy") > HIGH, "high").when(F.col("fib4_proxy") > INTERMEDIATE, "intermediate").otherwise("low")
    before = F.coalesce(F.lag("risk_level").over(order), F.lit("none"))
    return scored.withColumn("risk_level", level).withColumn("newly_high", (F.col("risk_level") == "high") & (before != "high"))
