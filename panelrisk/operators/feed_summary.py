"""Visit summaries from the long feed: one row per patient and measure.

The long form is the scale form of the visit data: partial aggregation on
(patient, measure) runs map-side, so a patient with hundreds of rows or a
site sending a tenth of the feed only adds rows to combine, and the one
shuffle is on the group key.  The spine (every patient times every base)
is produced with ``explode`` over the fixed base list, not with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import spec

ID = spec.ID_COLUMN


def feed_summary(visits: DataFrame, patients: DataFrame, bases=spec.VISIT_BASES) -> DataFrame:
    """Per patient and base: counts, first/last, min/max/mean/std and observed visit range.

    ``visits`` is the cleaned long table (latest version per record);
    ``patients`` a one-column frame of patient ids to include even without
    values.  Rows with a null visit or a null value do not count.  First and
    last values are taken at the lowest and highest visit; within one visit
    the latest ``recorded_at`` and then the greatest ``record_id`` win.
    """
    obs = visits.filter(F.col("visit").isNotNull() & F.col("value").isNotNull()) \
        .filter(F.col("measure").isin(list(bases)))
    first = F.min_by(F.col("value"), F.struct(F.col("visit"), -F.unix_micros("recorded_at"), -F.col("record_id")))
    last = F.max_by(F.col("value"), F.struct(F.col("visit"), F.unix_micros("recorded_at"), F.col("record_id")))
    stats = obs.groupBy(ID, "measure").agg(
        F.count(F.lit(1)).alias("observed_count"),
        first.alias("first_value"),
        last.alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("visit").alias("first_observed_visit"),
        F.max("visit").alias("last_observed_visit"),
    )
    spine = patients.select(ID).filter(F.col(ID).isNotNull()).distinct() \
        .select(ID, F.explode(F.array(*[F.lit(b) for b in bases])).alias("measure"))
    j = spine.join(stats, [ID, "measure"], "left")
    return j.select(
        ID, "measure",
        F.coalesce(F.col("observed_count"), F.lit(0)).cast("long").alias("observed_count"),
        "first_value", "last_value", "min_value", "max_value", "mean_value", "std_value",
        F.coalesce(F.col("first_observed_visit"), F.lit(0)).cast("int").alias("first_observed_visit"),
        F.coalesce(F.col("last_observed_visit"), F.lit(0)).cast("int").alias("last_observed_visit"),
    )


def long_to_wide(visits: DataFrame, columns) -> DataFrame:
    """Wide ``<base>_v<k>`` columns per patient from the cleaned long table.

    ``columns`` is the list of ``(base, visit, column name)`` to build, in
    output order (a fixed list, so the pivot needs no discovery pass).
    Several values for one patient, base and visit: the latest
    ``recorded_at`` then the greatest ``record_id`` wins.  One aggregation
    on (patient, base, visit) with map-side combining, then one grouped
    pivot on the patient.
    """
    obs = visits.filter(F.col("visit").isNotNull() & F.col("value").isNotNull())
    cells = obs.groupBy(ID, "measure", "visit").agg(
        F.max_by("value", F.struct("recorded_at", "record_id")).alias("value"))
    keyed = cells.select(ID, F.concat(F.col("measure"), F.lit("_v"), F.col("visit").cast("string")).alias("_c"), "value")
    names = [name for _, _, name in columns]
    wide = keyed.groupBy(ID).pivot("_c", names).agg(F.first("value"))
    return wide.select(ID, *[F.col(f"`{n}`").cast("double").alias(n) for n in names])


MEASURE_STATISTICS = ("n", "first", "last", "low", "high", "mean")


def measure_features(visits: DataFrame, bases=spec.VISIT_BASES) -> DataFrame:
    """One array of numbers per patient: for each base the count, first, last, least, greatest and mean visit value.

    ``visits`` has ``patient_id_anon, measure, visit, value`` and ``recorded_at``, which may be null as in the wide
    export, so both forms of the data give the same features.  Of several values for one visit the latest recorded
    counts, then the greatest.  Nothing depends on the order of the rows: the mean sums decimals, which is exact.
    Patients without a usable value are absent.
    """
    usable = visits.where(F.col("measure").isin(*bases) & F.col("visit").isNotNull() & (F.abs("value") < 1e15))
    cells = usable.groupBy(ID, "measure", "visit").agg(F.max_by("value", F.struct("recorded_at", "value")).alias("value"))
    mean = F.sum(F.col("value").cast("decimal(28,10)")).cast("double") / F.count("value")
    stats = cells.groupBy(ID, "measure").agg(
        F.count("value").cast("double").alias("n"), F.min_by("value", "visit").alias("first"), F.max_by("value", "visit").alias("last"),
        F.min("value").alias("low"), F.max("value").alias("high"), mean.alias("mean"))
    return stats.groupBy(ID).agg(F.array(*[F.max(F.when(F.col("measure") == b, F.col(s))) for b in bases for s in MEASURE_STATISTICS]).alias("features"))
