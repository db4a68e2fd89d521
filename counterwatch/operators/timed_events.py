"""Where each instance's time went each day: CPU and its longest waits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.functions.columns import micros_to_seconds
from counterwatch.operators.segments import SEGMENT, day_bounds, within_segments
from counterwatch.schemas import AMOUNT

DAY = ["log_time", "instance_number"]


def _ends(measure: str) -> list:
    """Aggregates: the first and last non-NULL reading of a measure, with their ids."""
    at = F.when(F.col(measure).isNotNull(), F.col("snap_id"))
    return [F.min_by(measure, at).alias(f"{measure}_first"), F.min(at).alias(f"{measure}_from"),
            F.max_by(measure, at).alias(f"{measure}_last"), F.max(at).alias(f"{measure}_to")]


def _use(measure: str):
    """Closing minus opening reading of a segment, over the parts that ``_ends`` gave."""
    used = (F.max_by(f"{measure}_last", f"{measure}_to")
            - F.min_by(f"{measure}_first", f"{measure}_from")).cast(AMOUNT)
    return F.greatest(used, F.when(used.isNotNull(), F.lit(0).cast(AMOUNT))).alias(measure)


def timed_use(readings: DataFrame, bounds: DataFrame) -> DataFrame:
    """Time and waits of each counter on an instance's day.

    ``readings`` has name, wait_class, micros and waits. Use is the last minus the
    first non-NULL reading of each segment, never below 0, summed over the day's
    segments; the class is that of the day's last row. Copies of a reading change
    neither end, so they need no removal. A counter is first reduced per class,
    which is nearly always one, as only fixed-width values can be aggregated by hash.
    """
    parts = (within_segments(readings, bounds).groupBy(*SEGMENT, "name", "wait_class")
             .agg(*_ends("micros"), *_ends("waits"), F.max("snap_id").alias("seen")))
    segments = (parts.groupBy(*SEGMENT, "name")
                .agg(_use("micros"), _use("waits"), F.max_by("wait_class", "seen").alias("wait_class"),
                     F.max("seen").alias("seen")))
    return (segments.groupBy(*DAY, "name")
            .agg(F.sum("micros").cast(AMOUNT).alias("micros"), F.sum("waits").cast(AMOUNT).alias("waits"),
                 F.max_by("wait_class", "seen").alias("wait_class")))


def top_timed_events(snaps: DataFrame, wait_counters: DataFrame, time_counters: DataFrame,
                     k: int = 5, instance: int | None = None, day=None) -> DataFrame:
    """Per instance and day, the ``k`` entries that took most time: wait events other
    than idle ones, and ``CPU Used``, with their share of the time of all entries.

    Entries that took no time are left out. Ties go by name in binary order. For CPU
    there are no waits. ``snaps`` is the output of ``scan_snapshots``.
    """
    bounds = day_bounds(snaps)
    if day is not None:
        bounds = bounds.where(F.col("log_time") == F.lit(day).cast("date"))
    if instance is not None:
        bounds, wait_counters, time_counters = (
            t.where(F.col("instance_number") == instance) for t in (bounds, wait_counters, time_counters))
    waits = wait_counters.select(
        "instance_number", "snap_id", F.col("event_name").alias("name"), "wait_class",
        F.col("time_waited_micro").alias("micros"), F.col("total_waits").alias("waits"))
    cpu = time_counters.where(F.lower("stat_name").contains("cpu")).select(
        "instance_number", "snap_id", F.col("stat_name").alias("name"), F.lit("CPU").alias("wait_class"),
        F.col("value").alias("micros"), F.lit(None).cast(AMOUNT).alias("waits"))
    events = timed_use(waits, bounds).where("wait_class <> 'Idle'")
    used = (timed_use(cpu, bounds).groupBy(*DAY)
            .agg(F.sum("micros").cast(AMOUNT).alias("micros"))
            .select(*DAY, F.lit("CPU Used").alias("name"), "micros", F.lit(None).cast(AMOUNT).alias("waits"),
                    F.lit("CPU").alias("wait_class")))
    entries = events.select(*used.columns).unionByName(used).where("micros > 0")
    whole = Window.partitionBy(*DAY)
    ranked = (entries.withColumn("total", F.sum("micros").over(whole))
              .withColumn("position", F.row_number().over(whole.orderBy(F.desc("micros"), "name"))))
    micros = F.col("micros").cast("double")
    return ranked.where(F.col("position") <= k).select(
        *DAY, "position", "name", "wait_class", micros_to_seconds("micros").alias("time_sec"),
        (100 * micros / F.col("total").cast("double")).alias("pct_of_total"), "waits",
        F.when(F.col("waits") > 0, micros / 1000 / F.col("waits").cast("double")).alias("avg_wait_ms"))
