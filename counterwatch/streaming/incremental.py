"""The daily run as a stream: collect and judge days as snapshots arrive.

Snapshot rows are read with Structured Streaming; each micro-batch is
recorded by day and then handed to the batch monitor through
``foreachBatch``: windowed deltas (``lag``) are not allowed on a stream, and
the batch plan is exactly the nightly one. What is kept between batches is the
first and last day of each instance, so a batch reads the snapshots of the days
that it can change and no others. A day of an instance is finished once that
instance has a snapshot on a later day. Every write is an idempotent upsert, so a
replayed batch or a restart from the checkpoint changes nothing.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from counterwatch.operators.crossings import exceeded_totals, threshold_crossings
from counterwatch.operators.daily import finished_days, interval_series, narrow_to
from counterwatch.operators.segments import day_bounds
from counterwatch.plans.monitor import Monitor, day_list, on_days
from counterwatch.schemas import CROSSINGS, SNAPSHOTS
from counterwatch.sources.store import new_version
from counterwatch.sources.tables import scan_snapshots, snapshot_day


def snapshot_stream(spark, folder: str, file_name: str = "snapshots.parquet",
                    files_per_batch: int = 1) -> DataFrame:
    """A stream of snapshot rows from the Parquet files of ``folder`` named
    like ``file_name``, in arrival (file) order."""
    return (spark.readStream.schema(SNAPSHOTS)
            .option("pathGlobFilter", file_name)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


class IncrementalMonitor:
    """Runs a ``Monitor`` over a stream of snapshots."""

    unfinished = False  # whether days that are still running are collected too

    def __init__(self, monitor: Monitor):
        self.monitor = monitor
        self.store = monitor.store
        self.arrivals = f"{self.store.root}/arrivals"
        self.query = None

    def arrived(self, days) -> DataFrame:
        """The snapshot rows of some days recorded so far; only their files are read."""
        stored = self.monitor.spark.read.schema(StructType([*SNAPSHOTS, StructField("log_time", DateType())])).parquet(self.arrivals)
        return on_days(stored, days).drop("log_time", "batch", "v")

    def process(self, batch: DataFrame, batch_id: int):
        """One micro-batch: record it, then collect and judge the days it can
        change: finished days it touches, the day before each, days that only
        now became finished, and (for their baselines) every later day."""
        m = self.monitor
        # A new folder per attempt: a replayed batch adds copies, never loses rows.
        folder = f"{self.arrivals}/batch={batch_id}/v={new_version()}"
        dated = batch.withColumn("log_time", snapshot_day(m.s.profile))
        dated.repartition("log_time").write.partitionBy("log_time").parquet(folder)

        span = (dated.groupBy("instance_number")
                .agg(F.min("log_time").alias("first_day"), F.max("log_time").alias("last_day")))
        touched = set(day_list(dated))
        near = touched | {d - timedelta(days=1) for d in touched}
        if self.store.has("days_seen"):
            seen = self.store.read("days_seen")
            moved = seen.join(span.select("instance_number", F.col("last_day").alias("now")), "instance_number")
            near |= set(day_list(moved.where("now > last_day").select(F.col("last_day").alias("log_time"))))
            span = (seen.unionByName(span).groupBy("instance_number")
                    .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))
        last = span.select("instance_number", "last_day")

        m.src = m.src.with_snapshots(self.arrived(near | {d + timedelta(days=1) for d in near}))
        bounds = day_bounds(m.snapshots())
        days = [d for d in day_list(bounds if self.unfinished else finished_days(bounds, last)) if d in near]
        if days:
            self.judge(days, last, span.agg(F.min("first_day")).first()[0])
        # Last, so that a batch that fails before finds the same state again.
        self.store.write("days_seen", span, ["instance_number", "first_day", "last_day"])

    def judge(self, days, last: DataFrame, first_day) -> list:
        """Collect the days and judge them and all later ones again; all days since the
        stream began if old history expired, as that is gone from their baselines.
        Returns the judged days."""
        m = self.monitor
        oldest = lambda: m.history().agg(F.min("log_time")).first()[0]
        before = oldest()
        m.nightly_collection(days, report=False, digest=False, finished=False if self.unfinished else last)
        since = days[0] if oldest() == before else first_day
        again = set(day_list(m.history().where(F.col("log_time") >= F.lit(since)))) - set(days)
        if again:
            m.store_warnings(m.history(), sorted(again))
        return sorted(again | set(days))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              every: str = "1 hour"):
        """Start monitoring. ``available_now`` processes what has arrived and
        stops; otherwise the query keeps running, polling ``every`` interval,
        until ``stop`` is called. Restarting with the same checkpoint resumes
        where the last run stopped."""
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
        self.query = w.start()
        return self.query

    def stop(self):
        """Stop monitoring; the checkpoint keeps the position for a restart."""
        if self.query is not None:
            self.query.stop()
            self.query = None


class EarlyWarnings(IncrementalMonitor):
    """Warns while a day is still running: as soon as a metric's total so far is above
    its threshold, with the moment at which it passed it.

    Each micro-batch judges the running days as if they ended now, and replaces the
    stored warnings of all days that it judges, so one that a restart or a late snapshot
    undoes is withdrawn. Unfinished days enter the monitor's history, so give it a store
    of its own, not that of the daily run. For the interval profile.
    """

    unfinished = True

    def judge(self, days, last, first_day) -> list:
        judged = super().judge(days, last, first_day)
        m, s = self.monitor, self.monitor.s
        exceeded = self.store.write("exceeded", exceeded_totals(
            m.history(), m.catalog(), judged, keep_days=s.retention, mode=s.baseline))
        warned = day_list(exceeded)
        snaps = scan_snapshots(self.arrived({d + timedelta(days=n) for d in warned for n in (0, 1)}))
        bounds = on_days(day_bounds(snaps), warned)
        src = m.src.counters_of(warned)
        counters = narrow_to(bounds, warned, src.stat_counters, src.wait_counters, src.time_counters)
        series = interval_series(*counters, src.stat_names, exceeded.select("metric_type", "name").distinct())
        self.store.write("early_warnings", threshold_crossings(exceeded, series, bounds, snaps),
                         CROSSINGS.names, judged)
        return judged

    def warnings(self) -> DataFrame:
        """The early warnings that stand now."""
        if self.store.has("early_warnings"):
            return self.store.read("early_warnings")
        return self.monitor.spark.createDataFrame([], CROSSINGS)
