"""Loading exported snapshots and counters into a clean store, kept by day and instance.

A snapshot belongs to the day its interval begins on, and a counter row to the day
of its snapshot. Where that snapshot is missing, the instance's latest one before it
dates the row; without any such snapshot the row is set aside in a table of its own
until one arrives. Every load dates the rows again that lack their own snapshot, so
parts can come in any order, and a load that was lost half-way can simply be repeated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.sources.store import Store
from counterwatch.sources.tables import snapshot_day, spread

COUNTERS = ["stat_counters", "wait_counters", "time_counters"]
LOADED = ["snapshots", *COUNTERS]
MOMENT = ["instance_number", "snap_id"]


def _changed_days(rows: DataFrame) -> list:
    """The distinct days of ``rows``, one value per day."""
    return [r[0] for r in rows.select("log_time").distinct().collect()]


def moment_days(snapshots: DataFrame, moments: DataFrame) -> DataFrame:
    """The day of each (instance, snap_id) at which a counter was read, and whether that
    snapshot is known (``exact``); NULL if the instance has no snapshot up to then.

    It works on distinct moments, one row per instance and hour, not on the counters.
    """
    known = snapshots.select(*MOMENT, "log_time").groupBy(*MOMENT).agg(F.min("log_time").alias("own"))
    order = Window.partitionBy("instance_number").orderBy("snap_id")
    return (moments.select(*MOMENT).distinct().join(known, MOMENT, "full")
            .select(*MOMENT, F.last("own", ignorenulls=True).over(order).alias("log_time"),
                    F.col("own").isNotNull().alias("exact")))


def dated_once(counters: DataFrame, days: DataFrame) -> DataFrame:
    """Counters without exact repeats, each with its day from ``days`` (see ``moment_days``).
    A large table is clustered by moment first, so it is shuffled once for both."""
    rows = spread(counters, counters.count(), *MOMENT).distinct()
    return rows.join(days, MOMENT).select(*counters.columns, "log_time", "exact")


def _load_snapshots(store: Store, snapshots: DataFrame) -> DataFrame:
    rows = snapshots.withColumn("log_time", snapshot_day()).distinct()
    if not store.has("snapshots"):
        return store.write("snapshots", rows)
    held = store.read("snapshots")
    fresh = store.write("fresh_snapshots", rows.subtract(held))
    days = _changed_days(fresh)
    if not days:
        return held
    return store.write("snapshots", held.where(F.col("log_time").isin(days)).unionByName(fresh), days=days)


def _load_counters(store: Store, name: str, counters: DataFrame, snapshots: DataFrame):
    """Add counters to the days they belong to; days that gain or lose no row keep their files."""
    columns, aside = counters.columns, f"{name}_aside"
    if not store.has(name):
        days = store.write(f"days_{name}", moment_days(snapshots, counters))
        dated = dated_once(counters, days)
        store.write(name, dated.where("log_time IS NOT NULL"))
        # Mostly every moment has its day, and the counters needn't be read again.
        late = counters.limit(0) if days.where("log_time IS NULL").isEmpty() else dated.where("log_time IS NULL")
        store.write(aside, late.select(*columns))
        return
    held, waiting = store.read(name), store.read(aside)
    loose = held.where(~F.col("exact"))
    again = counters.unionByName(waiting).unionByName(loose.select(*columns)).distinct()
    dated = store.write(f"dated_{name}", again.join(moment_days(snapshots, again), MOMENT)
                        .select(*columns, "log_time", "exact"))
    if dated.isEmpty():
        return
    placed = dated.where("log_time IS NOT NULL")
    changes = store.write(f"changes_{name}", placed.subtract(held).withColumn("gone", F.lit(False)).unionByName(
        loose.subtract(placed).withColumn("gone", F.lit(True))))
    days = _changed_days(changes)
    if days:
        kept = held.where(F.col("log_time").isin(days)).subtract(changes.where("gone").drop("gone"))
        store.write(name, kept.unionByName(changes.where("NOT gone").drop("gone")), days=days)
    left = dated.where("log_time IS NULL").select(*columns)
    if not (left.subtract(waiting).isEmpty() and waiting.subtract(left).isEmpty()):
        store.write(aside, left)


def load_counters(store: Store, tables: dict) -> DataFrame:
    """Load ``tables`` (snapshots and the three counter tables, by name) into ``store``.

    Exact repeats are stored once and NULL values stay. Returns, per table, day and
    instance of the rows given, how many were ``received``, repeats included, and how
    many the store now holds there; ``log_time`` is NULL for rows set aside.
    """
    snapshots = _load_snapshots(store, tables["snapshots"])
    place = ["log_time", "instance_number"]
    found = []
    for name in LOADED:
        rows = tables[name]
        if name == "snapshots":
            given = rows.select(*MOMENT, snapshot_day().alias("log_time"), F.lit(1).alias("received"))
            held = snapshots
        else:
            _load_counters(store, name, rows, snapshots)
            given = (rows.groupBy(*MOMENT).agg(F.count("*").alias("received"))
                     .join(moment_days(snapshots, rows), MOMENT))
            held = store.read(name).select(*place).unionByName(
                store.read(f"{name}_aside").select(F.lit(None).cast("date").alias("log_time"), "instance_number"))
        received = given.groupBy(*place).agg(F.sum("received").alias("received"), F.lit(0).cast("bigint").alias("stored"))
        stored = held.groupBy(*place).agg(F.lit(0).cast("bigint").alias("received"), F.count("*").alias("stored"))
        found.append(received.unionByName(stored).groupBy(*place)
                     .agg(F.sum("received").alias("received"), F.sum("stored").alias("stored"))
                     .where("received > 0").select(F.lit(name).alias("source"), *place, "received", "stored"))
    summary = found[0]
    for more in found[1:]:
        summary = summary.unionByName(more)
    return summary


def loaded_tables(store: Store) -> dict:
    """The loaded tables by name; each has its rows' day as ``log_time``."""
    return {name: store.read(name) for name in LOADED}
