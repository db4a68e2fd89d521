"""Typed readers for the counter repository and its dictionaries.

Every table is read with its declared schema, so a file that drifts fails
loudly instead of silently changing a type, and Parquet receives the column
list and filters of each query (column pruning and predicate pushdown).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterwatch import schemas
from counterwatch.schemas import AMOUNT

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table from ``{folder}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder}/{name}.parquet")


ROWS_PER_TASK = 200_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` clustered by ``keys`` over as many tasks as its ``rows`` need, so that what one
    task holds stays the same however large a table gets. Where one task per core is enough,
    ``df`` is returned as it is. More shuffle partitions than cores are no help, as Spark
    merges small ones until about one per core is left."""
    tasks = -(-rows // ROWS_PER_TASK)
    spark = df.sparkSession
    sure = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df if tasks <= sure else df.repartition(tasks, *keys)


def clustered(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``spread``, but clustered by ``keys`` in any case."""
    wide = spread(df, rows, *keys)
    return df.repartition(*keys) if wide is df else wide


def snapshot_day(profile: str = "interval"):
    """A snapshot's day: the interval profile dates it by the start of its interval,
    the endpoint profile by its sampling moment."""
    return F.to_date("begin_interval_time" if profile == "interval" else "snap_time")


def scan_snapshots(snapshots: DataFrame, profile: str = "interval", days=None,
                   instance=None) -> DataFrame:
    """Snapshots in one clean schema with ``log_time``, the snapshot's day.

    ``days`` is an inclusive pair of dates; filters on the day and instance are
    applied after dating.
    """
    df = (snapshots.select("snap_id", "instance_number", "startup_time", "begin_interval_time",
                           "end_interval_time", "snap_time")
          .withColumn("log_time", snapshot_day(profile)))
    if days is not None:
        df = df.where(F.col("log_time").between(F.lit(days[0]).cast("date"),
                                                F.lit(days[1]).cast("date")))
    if instance is not None:
        df = df.where(F.col("instance_number") == instance)
    # Copies are dropped first, so they collapse map-side before any shuffle
    # (one snapshot copied many times never lands in one task). The day is a
    # function of the row, so the copy-free table is then clustered once by
    # instance and day; segments, day bounds and the day census all reuse
    # that clustering. A day of one instance holds about a day of snapshots,
    # so no group can grow with the fleet.
    return clustered(df.dropDuplicates(["instance_number", "snap_id"]), snapshots.count(),
                     "instance_number", "log_time")


_COUNTER_SOURCES = {
    "statistic": ("stat_name", "value"),
    "wait": ("event_name", "time_waited_micro"),
    "waits": ("event_name", "total_waits"),
    "time": ("stat_name", "value"),
}


def scan_counters(counters: DataFrame, kind: str, snap_range=None, instance=None) -> DataFrame:
    """Statistic, wait or time counters as ``(instance_number, snap_id, name, value)``;
    kind ``waits`` gives the number of waits instead of their time.

    ``snap_range`` is an inclusive pair of ids. Both filters sit directly on
    the scan so Parquet can skip row groups.
    """
    name_col, value_col = _COUNTER_SOURCES[kind]
    df = counters
    if snap_range is not None:
        df = df.where(F.col("snap_id").between(snap_range[0], snap_range[1]))
    if instance is not None:
        df = df.where(F.col("instance_number") == instance)
    return (df.select("instance_number", "snap_id", F.col(name_col).alias("name"),
                      F.col(value_col).cast(AMOUNT).alias("value"))
            .dropDuplicates(["instance_number", "snap_id", "name"]))
