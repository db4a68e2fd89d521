"""Hourly and daily drill-down reports between an opening and a closing reading.

Per instance and time bucket, the bucket's smallest and largest snap_id pick
the opening and closing readings. Readings meet these ids in one equi-join on
``(instance_number, snap_id)``; a name seen at only one end still reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterwatch.functions.columns import micros_to_seconds, reset_delta
from counterwatch.schemas import AMOUNT
from counterwatch.sources.tables import spread


def buckets(snapshots: DataFrame, grain: str = "day", time_col: str = "begin_interval_time",
            open_offset: int = 0, instance=None) -> DataFrame:
    """Per instance and bucket: the opening id (min + offset) and closing id (max)."""
    s = snapshots.dropDuplicates(["snap_id", "instance_number"])
    if instance is not None:
        s = s.where(F.col("instance_number") == instance)
    start = F.date_trunc(grain, F.col(time_col)).cast("timestamp_ntz")
    return (s.groupBy("instance_number", start.alias("snap_time"))
            .agg((F.min("snap_id") + open_offset).alias("open_id"),
                 F.max("snap_id").alias("max_snap_id")))


def paired_readings(readings: DataFrame, bk: DataFrame, measures, carried=()) -> DataFrame:
    """Opening and closing readings per bucket and name, with the reset rule
    applied to each measure independently.

    ``readings`` has ``instance_number, snap_id, name``, the measures and the
    ``carried`` columns, which come from the closing reading, or the opening
    one if there is no other. Only readings at a bucket's ends are kept, so one
    join and one grouping pair them; copies are equal and change no maximum.
    With many readings, the join and the grouping get more tasks.
    """
    end = lambda c, role: F.struct(F.col(c).alias("snap_id"), F.lit(role).alias("role"))
    ends = (bk.withColumn("e", F.explode(F.array(end("open_id", "open"), end("max_snap_id", "close"))))
            .select("instance_number", "snap_time", "open_id", "max_snap_id", "e.*"))
    at = lambda role, c: F.max(F.when(F.col("role") == role, F.col(c)))
    rows = readings.count()
    met = spread(readings, rows, "instance_number", "snap_id").join(ends, ["instance_number", "snap_id"])
    both = (spread(met, 2 * rows, "instance_number", "name", "snap_time")
            .groupBy("instance_number", "name", "snap_time", "open_id", "max_snap_id")
            .agg(at("open", "open_id").alias("open_snap_id"),
                 *[at("open", m).alias("o_" + m) for m in measures],
                 *[at("close", m).alias("c_" + m) for m in measures],
                 *[F.coalesce(at("close", c), at("open", c)).alias(c) for c in carried]))
    return both.select("instance_number", "name", *carried, "snap_time", "open_snap_id",
                       "max_snap_id", *[reset_delta(F.col("o_" + m), F.col("c_" + m)).alias(m)
                                        for m in measures])


def _counter_readings(counters, name_col, measures, name=None, extra=()):
    r = counters
    if name is not None:
        r = r.where(F.col(name_col) == name)
    return r.select("instance_number", "snap_id", F.col(name_col).alias("name"), *extra,
                    *[F.col(m).cast(AMOUNT) for m in measures])


def bucket_delta(snapshots: DataFrame, stat_counters: DataFrame, grain: str = "day",
                 time_col: str = "begin_interval_time", open_offset: int = 0, name=None,
                 instance=None) -> DataFrame:
    """Per statistic and bucket, the usage between the opening and closing reading."""
    bk = buckets(snapshots, grain, time_col, open_offset, instance)
    r = _counter_readings(stat_counters, "stat_name", ["value"], name)
    return (paired_readings(r, bk, ["value"])
            .select("instance_number", "name", "snap_time", "open_snap_id", "max_snap_id",
                    F.col("value").alias("delta")))


def _wait_drill(snapshots, wait_counters, grain, time_col, event, instance):
    bk = buckets(snapshots, grain, time_col, -1, instance)
    r = _counter_readings(wait_counters, "event_name", ["time_waited_micro", "total_waits"],
                          event)
    p = paired_readings(r, bk, ["time_waited_micro", "total_waits"])
    t, w = F.col("time_waited_micro"), F.col("total_waits")
    avg_ms = F.when(F.coalesce(w, F.lit(0)) == 0, F.lit(0).cast("decimal(28,3)")).otherwise(
        F.round(t / F.lit(1000) / w, 3).cast("decimal(28,3)"))
    return p.select("instance_number", "name", "snap_time",
                    F.col("open_snap_id").alias("min_snap_id"), "max_snap_id",
                    micros_to_seconds(t).alias("time_waited_sec"),
                    avg_ms.alias("avg_time_waited_ms"), w.alias("total_waits"))


def event_by_hour(snapshots, wait_counters, event=None, instance=None, day=None) -> DataFrame:
    """Hourly wait seconds and average wait (ms) per event, bucketed by the
    start of each interval and opened at the snapshot before the hour."""
    s = snapshots
    if day is not None:
        s = s.where(F.to_date("begin_interval_time") == F.lit(day).cast("date"))
    return _wait_drill(s, wait_counters, "hour", "begin_interval_time", event, instance).drop(
        "total_waits")


def event_by_day(snapshots, wait_counters, event=None, instance=None) -> DataFrame:
    """Daily wait seconds, average wait and waits per event, bucketed by the
    end of each interval and opened at the snapshot before the day."""
    return _wait_drill(snapshots, wait_counters, "day", "end_interval_time", event, instance)


def statistic_by_day(snapshots, stat_counters, name=None, instance=None) -> DataFrame:
    """Count accrued between each day's first and last snapshot per statistic."""
    return (bucket_delta(snapshots, stat_counters, "day", "begin_interval_time", 0, name,
                         instance)
            .select("instance_number", "name", "snap_time",
                    F.col("open_snap_id").alias("min_snap_id"), "max_snap_id",
                    F.col("delta").alias("total_count")))


def _class_events(snapshots, wait_counters, wait_class, instance):
    bk = buckets(snapshots, "day", "begin_interval_time", 0, instance)
    r = wait_counters
    if wait_class is not None:
        r = r.where(F.col("wait_class") == wait_class)
    r = _counter_readings(r, "event_name", ["time_waited_micro"], extra=("wait_class",))
    return paired_readings(r, bk, ["time_waited_micro"], carried=["wait_class"])


def wait_class_events_by_day(snapshots, wait_counters, wait_class=None,
                             instance=None) -> DataFrame:
    """Seconds waited per event and day inside each wait class."""
    return (_class_events(snapshots, wait_counters, wait_class, instance)
            .select("instance_number", "wait_class", "name", "snap_time",
                    micros_to_seconds("time_waited_micro").alias("time_waited_sec")))


def wait_class_by_day(snapshots, wait_counters, wait_class=None, instance=None) -> DataFrame:
    """Seconds waited per class and day; resets are handled per event, then
    the events' deltas are summed and rounded."""
    return (_class_events(snapshots, wait_counters, wait_class, instance)
            .groupBy("instance_number", "wait_class", "snap_time")
            .agg(F.sum("time_waited_micro").alias("micros"))
            .select("instance_number", "wait_class", "snap_time",
                    micros_to_seconds("micros").alias("time_waited_sec")))


def report_subtotals(report: DataFrame, group: str = "name", measure: str = "time_waited_sec",
                     fn: str = "avg") -> DataFrame:
    """Detail rows plus summary rows, as one grouping-sets aggregate.

    Per (instance, ``group``) and over everything, ``fn`` ('avg' or 'sum') of
    ``measure``: the average daily wait seconds per event or class, or the
    grand sum of a count. ``level`` is 'detail', 'name' or 'all'.
    """
    agg = F.avg if fn == "avg" else F.sum
    value = F.col(measure).cast("double")
    detail = report.select(F.lit("detail").alias("level"), "instance_number",
                           F.col(group).alias("name"), "snap_time", value.alias(measure))
    summary = (report.rollup("instance_number", F.col(group).alias("name"))
               .agg(agg(value).alias(measure), F.grouping_id().alias("gid"))
               .where(F.col("gid").isin(0, 3))
               .select(F.when(F.col("gid") == 0, "name").otherwise("all").alias("level"),
                       "instance_number", "name",
                       F.lit(None).cast("timestamp_ntz").alias("snap_time"), measure))
    return detail.unionByName(summary)
