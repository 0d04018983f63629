"""Event-free share over time under censoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.operators.ranks import prefix_sums


def event_free_share(rows: DataFrame, keys, time: str = "event_time", event: str = "label") -> DataFrame:
    """Product-limit estimate per group: keys, ``time``, ``at_risk``, ``events`` and ``event_free`` at each time with an event.

    A row with ``event`` 1 has its event at ``time``; any other row is censored there and still at risk at that time.
    Rows are first counted per distinct time.  How many are still at risk comes from bucketed prefix counts; only the
    running product sees a group's event times in one task, one row each.
    """
    keys = list(keys)
    counted = rows.select(*keys, time, F.lit(1).cast("long").alias("n"), F.coalesce((F.col(event) == 1).cast("long"), F.lit(0)).alias("events"))
    later = prefix_sums(counted, keys, time, ["n", "events"], descending=True)
    steps = later.where("events > 0").select(*keys, time, (F.col("below_n") + F.col("n")).cast("long").alias("at_risk"), F.col("events").cast("long").alias("events"))
    so_far = Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.withColumn("event_free", F.product(1 - F.col("events") / F.col("at_risk")).over(so_far))
