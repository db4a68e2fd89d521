"""The monitor's runs: nightly collection, backfill, enabling a metric and
installing from scratch, for either profile.

State (catalog, daily, history, warnings, outbox, reports) lives in a
``Store``; a step writes only the days that it changes, so a run costs as much as
its days, however much is kept. A run that dies part-way can simply be run again,
and running a day twice gives the same state.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterwatch.operators import alerts, catalog as cat, causes, daily, endpoint, history, reports
from counterwatch.operators.alerts import WARNING_COLUMNS
from counterwatch.operators.baselines import warmup_gate
from counterwatch.operators.daily import DAILY_COLUMNS
from counterwatch.operators.segments import day_bounds
from counterwatch.schemas import HISTORY
from counterwatch.sources.loading import COUNTERS, loaded_tables
from counterwatch.sources.store import Store, new_version
from counterwatch.sources.tables import read_table, scan_snapshots, spread

INPUTS = ["snapshots", "stat_counters", "wait_counters", "time_counters", "stat_names",
          "event_names", "time_names", "metric_catalog", "metric_history", "job_outputs",
          "recipients"]

OUTBOX_COLUMNS = ["log_time", "sender", "recipients", "subject", "body"]


@dataclass
class Sources:
    """The input tables of one counter repository."""
    spark: SparkSession
    tables: dict

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls(spark, {n: read_table(spark, folder, n) for n in INPUTS})

    def __getattr__(self, name):
        try:
            return self.tables[name]
        except KeyError as e:
            raise AttributeError(name) from e

    def with_snapshots(self, snapshots: DataFrame) -> "Sources":
        t = dict(self.tables)
        t["snapshots"] = snapshots
        return Sources(self.spark, t)

    def with_loaded(self, store: Store) -> "Sources":
        """These sources with the snapshots and counters that ``load_counters`` keeps."""
        return Sources(self.spark, {**self.tables, **loaded_tables(store)})

    def counters_of(self, days) -> "Sources":
        """Only the counters that interval daily rows of ``days`` need, where the tables
        are kept by day: those of the days, and of the days after, whose first reading closes them."""
        near = sorted({d + timedelta(days=n) for d in days for n in (0, 1)})
        pruned = {n: self.tables[n].where(F.col("log_time").isin(near)) for n in COUNTERS
                  if "log_time" in self.tables[n].columns}
        return Sources(self.spark, {**self.tables, **pruned})


@dataclass
class Settings:
    """Switches and parameters of a run; see each operator for their meaning."""
    profile: str = "interval"
    name_like: str = "%"
    type_like: str = "%"
    keep_days: int | None = None
    baseline: str = "prior"
    spike: str = "intended"
    restart_stats: str = "pooled"
    who: str = "auto"
    system: str = "FLEET"
    host: str = "localhost"

    @property
    def retention(self) -> int:
        if self.keep_days is not None:
            return self.keep_days
        return 367 if self.profile == "interval" else 91


def day_list(df: DataFrame) -> list:
    """Distinct days of a small day list, in order (one row per day)."""
    return [r[0] for r in df.select("log_time").distinct().orderBy("log_time").collect()]


def run_time(days) -> datetime:
    """When the scheduled run for the latest of ``days`` happens: 01:00 the next day."""
    last = max(days)
    return datetime(last.year, last.month, last.day, 1) + timedelta(days=1)


def on_days(df: DataFrame, days) -> DataFrame:
    return df.where(F.col("log_time").isin(list(days)))


# What a correction does to a day's matching history rows.
CORRECTIONS = {"exclude": history.exclude_stats, "include": history.include_stats,
               "delete": history.delete_stats}


class Monitor:
    """The verbs of the monitor over one source and one state store."""

    def __init__(self, src: Sources, store: Store, settings: Settings | None = None):
        self.src = src
        self.store = store
        self.s = settings or Settings()
        self.spark = src.spark

    # state -----------------------------------------------------------------
    def adopt(self, catalog: DataFrame | None = None, history_rows: DataFrame | None = None,
              with_history: bool = True):
        """Start the store from an existing catalog and (optionally) history."""
        c = catalog if catalog is not None else self.src.metric_catalog
        self.store.write("catalog", c.dropDuplicates(["metric_type", "name"]), cat.CATALOG_COLUMNS)
        if with_history:
            h = history_rows if history_rows is not None else self.src.metric_history
            h = spread(h.select(*DAILY_COLUMNS), h.count(), "instance_number", "log_time")
            self.store.write("history", h.distinct(), DAILY_COLUMNS)
        return self

    def catalog(self) -> DataFrame:
        return self.store.read("catalog")

    def history(self) -> DataFrame:
        return self.store.read("history")

    def warnings(self) -> DataFrame:
        if self.store.has("warnings"):
            return self.store.read("warnings")
        return self.spark.createDataFrame([], _warning_schema(self.spark))

    def clear(self):
        """Empty daily, history and warnings."""
        empty = self.spark.createDataFrame([], HISTORY)
        self.store.write("daily", empty, DAILY_COLUMNS)
        self.store.write("history", empty, DAILY_COLUMNS)
        self.store.write("warnings", self.spark.createDataFrame([], _warning_schema(self.spark)),
                         WARNING_COLUMNS)

    # collection ------------------------------------------------------------
    def snapshots(self) -> DataFrame:
        return scan_snapshots(self.src.snapshots, self.s.profile)

    def collect_days(self, days, finished: bool = False, metrics: DataFrame | None = None) -> DataFrame:
        """Daily rows of the chosen days for the selected, monitored metrics.

        ``finished`` leaves out instances whose day isn't over yet; ``metrics``
        (metric_type, name) narrows the selection further.
        """
        s = self.s
        catalog = self.catalog()
        if metrics is not None:
            catalog = catalog.join(metrics, ["metric_type", "name"], "left_semi")
        if s.profile == "interval":
            src = self.src if days is None else self.src.counters_of(days)
            return daily.populate_daily(
                self.snapshots(), src.stat_counters, src.wait_counters,
                src.time_counters, src.stat_names, catalog, days, s.name_like,
                s.type_like, s.restart_stats, finished)
        return endpoint.endpoint_populate_daily(
            self.snapshots(), self.src.stat_counters, self.src.wait_counters,
            self.src.time_counters, self.src.stat_names, self.src.event_names,
            self.src.time_names, catalog, days, s.name_like, s.type_like,
            finished)

    def pending_days(self) -> list:
        """Days that history lacks, altogether or for an instance that finished
        them after its last day in history."""
        fin = (daily.finished_days(day_bounds(self.snapshots()))
               .select("log_time", "instance_number").distinct())
        done = self.history().select("log_time").distinct().withColumn("held", F.lit(True))
        last = self.history().groupBy("instance_number").agg(F.max("log_time").alias("last_day"))
        new = F.col("last_day").isNull() | (F.col("log_time") > F.col("last_day"))
        return day_list(fin.join(done, "log_time", "left").join(last, "instance_number", "left")
                        .where(F.col("held").isNull() | new))

    def judge(self, hist: DataFrame, days, instances=None) -> DataFrame:
        s = self.s
        if s.profile == "interval":
            return alerts.check_daily_stats(hist, self.catalog(), days, instances, s.baseline,
                                            s.spike, s.retention)
        return alerts.endpoint_alerts(hist, self.catalog(), days, instances, s.baseline,
                                      s.retention)

    def judged_scope(self, hist: DataFrame, days) -> DataFrame:
        """The (day, instance) pairs whose warnings are judged anew: every one of
        ``days`` for each instance warmed up by then, whether or not it still
        has a row that can be judged."""
        since = (warmup_gate(hist).where("eligible").groupBy("instance_number")
                 .agg(F.min("log_time").alias("since")))
        each = F.explode(F.array(*map(F.lit, days)).cast("array<date>"))
        return (since.withColumn("log_time", each).where("log_time >= since")
                .select("log_time", "instance_number"))

    def store_warnings(self, hist: DataFrame, days, now=None) -> DataFrame:
        """Judge the days and replace the stored warnings of every judged
        (day, instance), including those that now have none."""
        days = list(days)
        stored, expired = self.warnings(), []
        if now is not None:
            old = history.has_expired(now, self.s.retention)
            expired, stored = day_list(stored.where(old)), stored.where(~old)
        rows = history.replace_warnings(on_days(stored, days), self.judge(hist, days),
                                        self.judged_scope(hist, days))
        return on_days(self.store.write("warnings", rows, WARNING_COLUMNS, days + expired), days)

    def purge(self, now, keep_days: int | None = None) -> DataFrame:
        """Drop the history days that have expired; returns history."""
        old = self.history().where(history.has_expired(now, keep_days or self.s.retention))
        return self.store.write("history", old.limit(0), DAILY_COLUMNS, day_list(old))

    def collect(self, days, finished: bool = False) -> DataFrame:
        """Collect the days into history, in place of their matching rows there;
        returns history."""
        s = self.s
        fresh = self.store.write("daily", self.collect_days(days, finished), DAILY_COLUMNS)
        rows = history.populate_hist(on_days(self.history(), days), fresh, self.catalog(), days,
                                     s.name_like, s.type_like)
        return self.store.write("history", rows, DAILY_COLUMNS, days)

    def nightly_collection(self, days=None, now=None, report=True, digest=True,
                           finished=None) -> DataFrame:
        """The daily run: purge, collect the days into history, judge them,
        store their warnings and deliver the report. Without chosen days it takes
        what is pending, and only from instances whose day is over."""
        finished = days is None if finished is None else finished
        days = self.pending_days() if days is None else list(days)
        if not days:
            return self.warnings().where(F.lit(False))
        now = now or run_time(days)
        self.purge(now)
        warned = self.store_warnings(self.collect(days, finished), days, now)
        if report:
            self.write_reports(warned, days)
        if digest and self.s.profile == "interval":
            self.send_digest(warned)
        return warned

    def warning_causes(self, warned: DataFrame) -> DataFrame:
        """The counters behind the warnings of an interval-profile run."""
        src = self.src
        return causes.warning_causes(warned, self.history(), day_bounds(self.snapshots()), src.stat_counters,
                                     src.wait_counters, src.time_counters, src.stat_names)

    def backfill(self, now=None) -> DataFrame:
        """Load every (snapshot day, selected metric) pair missing from history,
        then judge the added days against the history before them.

        Only the counters of missing pairs are read. Pairs that turn out to have no
        usage are remembered with the day's number of snapshots, and looked up again
        only when more have arrived, so a backfill with nothing to add reads no counter.
        """
        pair = ["log_time", "metric_type", "name"]
        sizes = self.snapshots().groupBy("log_time").agg(F.count("*").alias("snapshots"))
        missing = history.missing_pairs(sizes, self.history(), self.catalog(), self.s.name_like,
                                        self.s.type_like)
        without = self.store.read("without_usage") if self.store.has("without_usage") else None
        if without is not None:
            missing = missing.join(without, [*pair, "snapshots"], "left_anti")
        missing = self.store.write("missing", missing, [*pair, "snapshots"])
        days = day_list(missing)
        if not days:
            return self.history()
        rows = self.collect_days(days, metrics=missing.select("metric_type", "name").distinct())
        fresh = self.store.write("daily", rows.join(missing, pair, "left_semi"), DAILY_COLUMNS)
        none = missing.join(fresh, pair, "left_anti")
        if without is not None:
            none = none.unionByName(without.join(missing, pair, "left_anti"))
        self.store.write("without_usage", none, [*pair, "snapshots"])
        added = day_list(fresh)
        hist = self.store.write("history", on_days(self.history(), added).unionByName(fresh),
                                DAILY_COLUMNS, added)
        if added:
            self.store_warnings(hist, added)
        return hist

    def exclude_day(self, day, name_like="%", type_like="%") -> DataFrame:
        """Leave a day's matching rows out of baselines; returns history. Stored
        warnings stay as they are, see ``correct_day``."""
        return self._curate("exclude", day, name_like, type_like)

    def include_day(self, day, name_like="%", type_like="%") -> DataFrame:
        """Count a day's matching rows again; returns history."""
        return self._curate("include", day, name_like, type_like)

    def delete_day(self, day, name_like="%", type_like="%") -> DataFrame:
        """Remove a day's matching rows; returns history."""
        return self._curate("delete", day, name_like, type_like)

    def _curate(self, action, day, name_like, type_like) -> DataFrame:
        day = day if isinstance(day, date) else date.fromisoformat(day)
        rows = CORRECTIONS[action](on_days(self.history(), [day]), self.catalog(), day, name_like,
                                   type_like)
        return self.store.write("history", rows, DAILY_COLUMNS, [day])

    def correct_day(self, action, day, name_like="%", type_like="%") -> DataFrame:
        """Exclude, include or delete a day's matching rows, and judge that day and
        all later ones, whose baselines contain it, again. Their stored warnings are
        replaced; returns the warnings that came, went or changed their label."""
        day = day if isinstance(day, date) else date.fromisoformat(day)
        old = self.history()
        days = day_list(old.where(F.col("log_time") >= F.lit(day)))
        new = self._curate(action, day, name_like, type_like)
        after = self.store.write("warnings", self.judge(new, days), WARNING_COLUMNS, days)
        return alerts.changed_labels(self.judge(old, days), on_days(after, days))

    # configuration ---------------------------------------------------------
    def enable_metric(self, name_like, type_like, now, amt=10000, pct=50, spike=20) -> DataFrame:
        """Enable matching metrics, then backfill their history."""
        c = cat.enable_metric(self.catalog(), name_like, type_like, self.s.who, now, amt, pct,
                              spike)
        self.store.write("catalog", c, cat.CATALOG_COLUMNS)
        prev = (self.s.name_like, self.s.type_like)
        self.s.name_like, self.s.type_like = name_like, type_like
        try:
            return self.backfill(now)
        finally:
            self.s.name_like, self.s.type_like = prev

    def disable_metric(self, name_like, type_like, now) -> DataFrame:
        """Disable matching metrics; their history stays."""
        c = cat.disable_metric(self.catalog(), name_like, type_like, self.s.who, now)
        return self.store.write("catalog", c, cat.CATALOG_COLUMNS)

    def disable_metric_as(self, who, name_like, type_like, now) -> DataFrame:
        self.s.who = who
        return self.disable_metric(name_like, type_like, now)

    def install(self, now) -> DataFrame:
        """Seed the catalog, clear state, backfill every snapshot day and write
        a first report for the latest day."""
        self.store.write("catalog", cat.seed_catalog(self.src.stat_names, self.src.event_names,
                                                     now, self.s.profile,
                                                     self.src.wait_counters),
                         cat.CATALOG_COLUMNS)
        self.clear()
        hist = self.backfill(now)
        last = hist.agg(F.max("log_time")).first()[0]
        if last is not None:
            self.write_reports(self.warnings().where(F.col("log_time") == last), [last])
        return hist

    # delivery --------------------------------------------------------------
    def lines(self, warned: DataFrame) -> DataFrame:
        if self.s.profile == "interval":
            return reports.warning_lines(warned)
        return reports.endpoint_warning_lines(warned)

    def banner(self, path=""):
        return reports.banner_lines(self.spark, host=self.s.host, path=path,
                                    job=f"{self.s.system} capacity monitor")

    def write_reports(self, warned: DataFrame, days, path: str | None = None) -> str:
        """One report per day: banner, then that day's lines sorted.

        path: a new folder to write to; by default one in the store. Returns it.
        """
        path = path or f"{self.store.root}/reports/v={new_version()}"
        lines = self.lines(warned).select("log_time", F.lit(1).alias("section"),
                                          F.lit(0).alias("seq"), "warning_type", "metric_type",
                                          "name", "instance_number", "line")
        head = (self.banner(path)
                .withColumn("log_time", F.explode(F.array(*[F.lit(d) for d in days])))
                .select("log_time", F.lit(0).alias("section"), "seq",
                        F.lit(None).cast("string").alias("warning_type"),
                        F.lit(None).cast("string").alias("metric_type"),
                        F.lit(None).cast("string").alias("name"),
                        F.lit(None).cast("int").alias("instance_number"), "line"))
        (head.unionByName(lines).repartition("log_time")
         .sortWithinPartitions("log_time", "section", "seq", "warning_type", "metric_type", "name",
                               "instance_number")
         .select("log_time", "line").write.partitionBy("log_time").text(path))
        return path

    def send_digest(self, warned: DataFrame) -> DataFrame:
        out = reports.alert_digest(self.lines(warned), self.banner(), self.src.recipients,
                                   self.s.system, self.s.host)
        prev = (self.store.read("outbox") if self.store.has("outbox")
                else self.spark.createDataFrame([], "log_time date, sender string, "
                                                "recipients string, subject string, body string"))
        days = out.select("log_time").distinct()
        merged = prev.join(days, "log_time", "left_anti").unionByName(out.select(*OUTBOX_COLUMNS))
        return self.store.write("outbox", merged, OUTBOX_COLUMNS)


def _warning_schema(spark):
    return ("log_time date, metric_type string, name string, instance_number int, "
            "value decimal(28,2), min_value decimal(28,2), avg_value double, "
            "max_value decimal(28,2), high_threshold double, daily_min decimal(28,2), "
            "daily_avg double, daily_max decimal(28,2), min_daily_min decimal(28,2), "
            "avg_daily_avg double, max_daily_max decimal(28,2), daily_max_threshold double, "
            "spike_value double, spike_threshold decimal(28,2), warning_type string, "
            "comments string")
