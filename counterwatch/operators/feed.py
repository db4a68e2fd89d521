"""Checks of the raw counter feed: readings that distort daily usage."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.schemas import AMOUNT
from counterwatch.sources.tables import spread

LIFETIME = ["family", "name", "instance_number", "startup_time"]


def _readings(counters: DataFrame, family: str, known: DataFrame, key: str, name: str,
              value: str, waits: str | None = None) -> DataFrame:
    """Counters in one long form, with whether their dictionary knows them. ``_key`` keeps
    rows apart that differ in nothing else; it is NULL where the name is the key."""
    rows = counters.select(
        F.lit(family).alias("family"), "instance_number", "snap_id", F.col(key).alias("_key"),
        F.col(name).alias("name"), F.col(value).cast(AMOUNT).alias("value"),
        (F.col(waits).cast(AMOUNT) if waits else F.lit(0).cast(AMOUNT)).alias("waits"))
    return (rows.join(known.select(F.col(known.columns[0]).alias("_key"), F.lit(True).alias("known"))
                      .distinct(), "_key", "left")
            .withColumn("_key", F.lit(None).cast("string") if key == name else F.col("_key").cast("string")))


def counter_faults(snapshots: DataFrame, stat_counters: DataFrame, wait_counters: DataFrame,
                   time_counters: DataFrame, stat_names: DataFrame, event_names: DataFrame,
                   time_names: DataFrame) -> DataFrame:
    """One row per reading and fault; a clean feed gives none.

    ``null``: the value, or a wait's count, is NULL. ``no_snapshot``: the instance has
    no snapshot with that id. ``unknown_name``: the dictionary lacks the counter, so
    rollups drop it. ``fell``: value or count is below the last known one of the same
    instance lifetime, though cumulative counters only grow; statistics naming memory
    are gauges and may fall. ``gap``: no reading at a snapshot although the series has
    earlier and later ones in that lifetime; the value is NULL.

    Snapshots are numbered within their lifetime, so a gap shows as a jump of that
    number between neighbouring readings, and only the missing numbers are made up.

    All faults are found in one pass over the readings. Many readings are clustered by
    snapshot, so that copies are dropped and snapshots met after one shuffle.
    """
    readings = (
        _readings(stat_counters, "statistic", stat_names.select("statistic_no"), "statistic_no",
                  "stat_name", "value")
        .unionByName(_readings(wait_counters, "wait", event_names.select("name"), "event_name",
                               "event_name", "time_waited_micro", "total_waits"))
        .unionByName(_readings(time_counters, "time", time_names.select("stat_id"), "stat_id",
                               "stat_name", "value")))
    rows = sum(c.count() for c in (stat_counters, wait_counters, time_counters))
    readings = spread(readings, rows, "instance_number", "snap_id").distinct().drop("_key")
    life = Window.partitionBy("instance_number", "startup_time").orderBy("snap_id")
    taken = (snapshots.select("instance_number", "snap_id", "startup_time").distinct()
             .withColumn("number", F.row_number().over(life)))
    met = readings.join(taken, ["instance_number", "snap_id"], "left")

    series = Window.partitionBy(*LIFETIME).orderBy("snap_id")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    fell = [F.col(c) < F.last(c, ignorenulls=True).over(before) for c in ("value", "waits")]
    placed = F.col("number").isNotNull()
    gauge = (F.col("family") == "statistic") & F.col("name").contains("memory")
    checked = met.withColumns({
        "fell": placed & ~gauge & (F.coalesce(fell[0], F.lit(False)) | F.coalesce(fell[1], F.lit(False))),
        "last_number": F.when(placed, F.lag("number").over(series))})

    faults = {"null": F.col("value").isNull() | F.col("waits").isNull(), "no_snapshot": ~placed,
              "unknown_name": F.col("known").isNull(), "fell": F.col("fell")}
    numbers = F.sequence(F.col("last_number") + 1, F.col("number") - 1)
    fault_at = lambda fault, number: F.struct(F.lit(fault).alias("fault"), number.cast("int").alias("missing"))
    jumps = F.col("number") > F.col("last_number") + 1
    gaps = F.when(jumps, F.transform(numbers, lambda n: fault_at("gap", n))).otherwise(F.array())
    own = F.array_compact(F.array(*[F.when(holds, fault_at(fault, F.lit(None))) for fault, holds in faults.items()]))
    faulty = checked.where(reduce(lambda a, b: a | b, faults.values(), jumps))
    found = faulty.select(*LIFETIME, "snap_id", "value", F.inline(F.concat(own, gaps)))
    skipped = taken.select("instance_number", "startup_time", F.col("number").alias("missing"),
                           F.col("snap_id").alias("_skipped"), F.lit(True).alias("_there"))
    gap = F.col("fault") == "gap"
    return (found.join(skipped, ["instance_number", "startup_time", "missing"], "left")
            .where(~gap | F.col("_there"))
            .select("family", "instance_number", F.when(gap, F.col("_skipped")).otherwise(F.col("snap_id")).alias("snap_id"),
                    "name", "fault", F.when(~gap, F.col("value")).alias("value")))
