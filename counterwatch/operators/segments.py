"""Days, restarts and the snapshot-id bounds that cut counters into days.

A *segment* is the snapshots of one instance on one day that share a
``startup_time``: inside it the counters only grow, so differences are
meaningful. Everything here is keyed by instance, so one instance never
influences another, and nothing loops over days on the driver.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.sources.tables import spread

SEGMENT = ["instance_number", "log_time", "startup_time"]


def day_census(snaps: DataFrame) -> DataFrame:
    """Per day: distinct startups and instances, the snap_id range, and
    whether any single instance restarted that day.

    ``snaps`` is the output of ``scan_snapshots``.
    """
    per_instance = (snaps.groupBy("log_time", "instance_number")
                    .agg(F.count_distinct("startup_time").alias("startups"),
                         F.min("snap_id").alias("lo"), F.max("snap_id").alias("hi")))
    return (per_instance.groupBy("log_time")
            .agg(F.sum("startups").cast("bigint").alias("startups"),
                 F.count("instance_number").cast("bigint").alias("instances"),
                 F.min("lo").alias("min_snap_id"), F.max("hi").alias("max_snap_id"),
                 F.max(F.col("startups") > 1).alias("restarted")))


def restart_segments(snaps: DataFrame) -> DataFrame:
    """First and last snap_id and the snapshot count of each segment."""
    return (snaps.groupBy(*SEGMENT)
            .agg(F.min("snap_id").alias("first_snap_id"), F.max("snap_id").alias("last_snap_id"),
                 F.count("snap_id").cast("bigint").alias("snapshots")))


def day_bounds(snaps: DataFrame) -> DataFrame:
    """Segment bounds, the day's last segment extended to the next day's first
    snapshot when the instance has not restarted in between.

    That shared snapshot closes one day and opens the next, so no interval is
    lost at midnight. Computed on all snapshots; filter days afterwards.
    Segments and the per-day window reuse the (instance, day) clustering of
    ``scan_snapshots``; only the small table of day openings, shifted back
    one day, is shuffled to meet them.
    """
    day = Window.partitionBy("instance_number", "log_time")
    segs = (restart_segments(snaps)
            .withColumn("last_first", F.max("first_snap_id").over(day))
            .withColumn("open_id", F.min("first_snap_id").over(day)))
    openings = (segs.where(F.col("first_snap_id") == F.col("open_id"))
                .select("instance_number", F.date_sub("log_time", 1).alias("log_time"),
                        F.col("open_id").alias("next_snap_id"),
                        F.col("startup_time").alias("next_startup")))
    b = segs.join(openings, ["instance_number", "log_time"], "left")
    extend = ((F.col("first_snap_id") == F.col("last_first"))
              & F.col("next_snap_id").isNotNull()
              & (F.col("next_startup") == F.col("startup_time")))
    return b.select(*SEGMENT, F.col("first_snap_id").alias("begin_snap_id"),
                    F.when(extend, F.col("next_snap_id")).otherwise(F.col("last_snap_id"))
                    .alias("end_snap_id"),
                    extend.alias("extended"))


def within_segments(readings: DataFrame, bounds: DataFrame, rows: int = 0) -> DataFrame:
    """``readings`` with the segments whose bounds hold their snap_id: one row per
    pair, so a snapshot shared by two days appears under both.

    The range condition gets an equi-join to run on: ids are cut into slices as
    wide as the instance's widest segment, so every segment touches two slices at
    most, however far its ids are apart. A reading is then compared with the few
    segments that share its slice. The widths, one number per instance, are broadcast, so
    readings aren't gathered by instance to meet them. ``rows``, the number of counter rows behind the
    readings, sets the number of tasks once there are too many segments to broadcast.
    """
    spans = bounds.withColumn("_ids", F.col("end_snap_id") - F.col("begin_snap_id") + 1)
    widths = spans.groupBy("instance_number").agg(F.max("_ids").alias("_width"))
    slice_of = lambda c: F.expr(f"{c} div _width")
    slices = F.array_distinct(F.array(slice_of("begin_snap_id"), slice_of("end_snap_id")))
    cut = (bounds.join(widths, "instance_number")
           .select(*SEGMENT, F.col("begin_snap_id").alias("_begin"),
                   F.col("end_snap_id").alias("_end"), F.explode(slices).alias("_slice")))
    sliced = readings.join(F.broadcast(widths), "instance_number").withColumn("_slice", slice_of("snap_id"))
    return (spread(sliced, rows, "instance_number", "_slice")
            .join(cut, ["instance_number", "_slice"])
            .where(F.col("snap_id").between(F.col("_begin"), F.col("_end")))
            .drop("_slice", "_width", "_begin", "_end"))


def endpoint_ids(bounds: DataFrame) -> DataFrame:
    """The opening and closing snap_id of each segment, tagged by role."""
    return bounds.select(*SEGMENT, "begin_snap_id", "end_snap_id",
                         F.explode(F.array(
                             F.struct(F.col("begin_snap_id").alias("snap_id"),
                                      F.lit("open").alias("role")),
                             F.struct(F.col("end_snap_id").alias("snap_id"),
                                      F.lit("close").alias("role")))).alias("e"))\
        .select(*SEGMENT, "begin_snap_id", "end_snap_id", "e.snap_id", "e.role")


def instance_lifetimes(snaps: DataFrame) -> DataFrame:
    """One row per instance lifetime (instance and startup_time): its first and
    last snapshot, how many snapshots it has, when it was last seen and how
    many hours it had been up by then. Short lifetimes flag unstable hosts."""
    return (snaps.groupBy("instance_number", "startup_time")
            .agg(F.min("snap_id").alias("first_snap_id"), F.max("snap_id").alias("last_snap_id"),
                 F.count_distinct("snap_id").alias("snapshots"),
                 F.max("end_interval_time").alias("last_seen"))
            .withColumn("hours_up",
                        F.expr("timestampdiff(SECOND, startup_time, last_seen)") / 3600.0))


def _second_of_day(ts):
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def instance_coverage(snaps: DataFrame) -> DataFrame:
    """Per instance and day: how many of the day's 24 hours the snapshot
    intervals cover, the hours missing, the longest uncovered stretch and the
    number of snapshots and startups.

    A day with missing hours (an outage, a stopped collector) has understated
    totals, so it should not read as a quiet day. An interval that crosses
    midnight covers its part of each day, and counts as a snapshot of the day
    it begins on. Overlaps are counted once: intervals are taken in order of
    their start, and each adds only what lies past the furthest end before it.
    A group is one instance's day of snapshots.
    """
    day = F.lit(86400)
    last = F.to_date(F.col("end_interval_time") - F.expr("INTERVAL 1 SECOND"))
    s = snaps.select(
        "instance_number", "snap_id", "startup_time", "begin_interval_time", "end_interval_time",
        F.col("log_time").alias("begun"),
        F.explode(F.sequence("log_time", F.greatest("log_time", last))).alias("log_time"))
    own = F.col("begun") == F.col("log_time")
    s = s.select(
        "instance_number", "log_time", "snap_id", F.when(own, F.col("startup_time")).alias("startup_time"),
        own.alias("own"), F.when(own, _second_of_day("begin_interval_time")).otherwise(0).alias("b"),
        F.when(F.to_date("end_interval_time") > F.col("log_time"), day)
        .otherwise(_second_of_day("end_interval_time")).alias("e"))
    earlier = (Window.partitionBy("instance_number", "log_time")
               .orderBy("b", "snap_id").rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn("reach", F.coalesce(F.max("e").over(earlier), F.lit(0)))
    s = s.select("instance_number", "log_time", "own", "startup_time", "e",
                 F.greatest(F.col("e") - F.greatest("b", "reach"), F.lit(0)).alias("adds"),
                 F.greatest(F.col("b") - F.col("reach"), F.lit(0)).alias("gap_before"))
    covered = F.sum("adds") / 3600.0
    return (s.groupBy("instance_number", "log_time")
            .agg(F.count(F.when(F.col("own"), 1)).alias("snapshots"),
                 F.count_distinct("startup_time").alias("startups"),
                 covered.alias("covered_hours"),
                 (F.lit(24.0) - covered).alias("missing_hours"),
                 (F.greatest(F.max("gap_before"), day - F.max("e")) / 3600.0)
                 .alias("longest_gap_hours")))
