"""Ready-made jobs: each takes a SparkSession and the folder holding the input
tables (``{folder}/{table}.parquet``) and returns the job's DataFrame.

Day and time parameters that the jobs need are derived from the data
(the latest history day, the run time that follows it), so every job is
repeatable. Jobs that change state work in a fresh store under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterwatch.operators import (
    alerts,
    baselines as bl,
    catalog as cat,
    clusters,
    daily,
    drilldown,
    endpoint,
    families,
    feed,
    forecast,
    history as hist,
    hours,
    levels,
    reports,
    segments,
    timed_events,
)
from counterwatch.plans.monitor import Monitor, Settings, Sources, day_list, run_time
from counterwatch.sources.loading import LOADED, load_counters
from counterwatch.sources.store import Store
from counterwatch.sources.tables import read_table, scan_counters, scan_snapshots
from counterwatch.streaming.incremental import EarlyWarnings, IncrementalMonitor, snapshot_stream

# Author and time stamped on catalog edits made by the jobs.
EDITOR = "capacity_admin"


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _latest_history_day(spark, folder):
    return _t(spark, folder, "metric_history").agg(F.max("log_time")).first()[0]


def _edit_time(spark, folder) -> datetime:
    """The run time after the latest history day (01:00 the next day)."""
    return run_time([_latest_history_day(spark, folder)])


def _snaps(spark, folder, profile="interval"):
    return scan_snapshots(_t(spark, folder, "snapshots"), profile)


# scans and segments ---------------------------------------------------------

def scan_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """All snapshots, deduplicated and dated by the start of their interval."""
    return _snaps(spark, folder)


def scan_counters_job(spark, folder):
    """Statistic counters in long form, all ids and instances."""
    return scan_counters(_t(spark, folder, "stat_counters"), "statistic")


def day_census_job(spark, folder):
    return segments.day_census(_snaps(spark, folder))


def restart_segments_job(spark, folder):
    return segments.restart_segments(_snaps(spark, folder))


def day_bounds_job(spark, folder):
    return segments.day_bounds(_snaps(spark, folder))


def instance_lifetimes_job(spark, folder):
    """Every instance lifetime seen in the snapshots."""
    return segments.instance_lifetimes(_snaps(spark, folder))


def instance_coverage_job(spark, folder):
    """Hours covered by snapshots per instance and day, over all snapshots."""
    return segments.instance_coverage(_snaps(spark, folder))


def counter_deltas_job(spark, folder):
    """Deltas of every raw statistic within its day segments."""
    counters = _t(spark, folder, "stat_counters")
    return daily.counter_deltas(families.statistic_series(counters),
                                segments.day_bounds(_snaps(spark, folder)), counters.count())


def stat_class_series_job(spark, folder):
    return families.stat_class_series(_t(spark, folder, "stat_counters"),
                                      _t(spark, folder, "stat_names"))


def wait_class_series_job(spark, folder):
    return families.wait_class_series(_t(spark, folder, "wait_counters"))


def cpu_series_job(spark, folder):
    return families.cpu_series(_t(spark, folder, "time_counters"))


def resolve_names_job(spark, folder):
    names = ["stat_counters", "wait_counters", "time_counters", "stat_names", "event_names",
             "time_names"]
    return families.resolve_names(*[_t(spark, folder, n) for n in names])


# interval daily rows ----------------------------------------------------------

def daily_statistic_job(spark, folder):
    return daily.daily_statistic(_snaps(spark, folder), _t(spark, folder, "stat_counters"))


def daily_stat_class_job(spark, folder):
    return daily.daily_stat_class(_snaps(spark, folder), _t(spark, folder, "stat_counters"),
                                  _t(spark, folder, "stat_names"))


def daily_event_job(spark, folder):
    return daily.daily_event(_snaps(spark, folder), _t(spark, folder, "wait_counters"))


def daily_wait_class_job(spark, folder):
    return daily.daily_wait_class(_snaps(spark, folder), _t(spark, folder, "wait_counters"))


def daily_cpu_job(spark, folder):
    return daily.daily_cpu(_snaps(spark, folder), _t(spark, folder, "time_counters"))


def merge_segments_job(spark, folder):
    """Statistic segment rows of every day folded into daily rows."""
    counters = _t(spark, folder, "stat_counters")
    seg = daily.segment_usage(families.statistic_series(counters),
                              segments.day_bounds(_snaps(spark, folder)), counters.count())
    return daily.merge_segments(seg)


def monitored_series_job(spark, folder):
    """Monitored statistic and statistic-class segment rows."""
    c = _t(spark, folder, "stat_counters")
    series = (families.statistic_series(c)
              .unionByName(families.stat_class_series(c, _t(spark, folder, "stat_names"))))
    rows = daily.segment_usage(series, segments.day_bounds(_snaps(spark, folder)), c.count())
    return (daily.monitored_series(rows, _t(spark, folder, "metric_catalog"))
            .select("log_time", "metric_type", "name", "instance_number", "startup_time",
                    "value"))


def _monitor(spark, folder, profile="interval", adopt=True, with_history=True) -> Monitor:
    m = Monitor(Sources.from_folder(spark, folder), Store.fresh(spark), Settings(profile=profile))
    return m.adopt(with_history=with_history) if adopt else m


def populate_daily_job(spark, folder):
    """Daily rows of every finished day, written to the daily table."""
    m = _monitor(spark, folder, with_history=False)
    return m.store.write("daily", m.collect_days(None), daily.DAILY_COLUMNS)


# endpoint daily rows ----------------------------------------------------------

def endpoint_statistic_job(spark, folder):
    return endpoint.endpoint_statistic(_snaps(spark, folder, "endpoint"),
                                       _t(spark, folder, "stat_counters"))


def endpoint_stat_class_job(spark, folder):
    return endpoint.endpoint_stat_class(_snaps(spark, folder, "endpoint"),
                                        _t(spark, folder, "stat_counters"),
                                        _t(spark, folder, "stat_names"))


def endpoint_event_job(spark, folder):
    return endpoint.endpoint_event(_snaps(spark, folder, "endpoint"),
                                   _t(spark, folder, "wait_counters"))


def endpoint_wait_class_job(spark, folder):
    return endpoint.endpoint_wait_class(_snaps(spark, folder, "endpoint"),
                                        _t(spark, folder, "wait_counters"),
                                        _t(spark, folder, "event_names"))


def endpoint_cpu_job(spark, folder):
    return endpoint.endpoint_cpu(_snaps(spark, folder, "endpoint"),
                                 _t(spark, folder, "time_counters"),
                                 _t(spark, folder, "time_names"))


def endpoint_populate_daily_job(spark, folder):
    m = _monitor(spark, folder, "endpoint", with_history=False)
    return m.store.write("daily", m.collect_days(None), daily.DAILY_COLUMNS)


# baselines and alerts -----------------------------------------------------------

def _hc(spark, folder):
    return _t(spark, folder, "metric_history"), _t(spark, folder, "metric_catalog")


def baselines_job(spark, folder):
    """Baselines as of the day after the latest history day."""
    h, c = _hc(spark, folder)
    return bl.baselines(h, c, _latest_history_day(spark, folder) + timedelta(days=1))


def endpoint_baselines_job(spark, folder):
    return bl.endpoint_baselines(*_hc(spark, folder))


def warmup_gate_job(spark, folder):
    return bl.warmup_gate(_t(spark, folder, "metric_history"))


def spike_score_job(spark, folder):
    return alerts.spike_score(_t(spark, folder, "metric_history"))


def total_alerts_job(spark, folder):
    return alerts.total_alerts(*_hc(spark, folder))


def daily_max_alerts_job(spark, folder):
    return alerts.daily_max_alerts(*_hc(spark, folder))


def spike_alerts_job(spark, folder):
    return alerts.spike_alerts(*_hc(spark, folder))


def check_daily_stats_job(spark, folder):
    """Warnings of every history day, stored in the warnings table."""
    m = _monitor(spark, folder)
    days = [r[0] for r in m.history().select("log_time").distinct().collect()]
    return m.store_warnings(m.history(), days)


def endpoint_alerts_job(spark, folder):
    m = _monitor(spark, folder, "endpoint")
    days = [r[0] for r in m.history().select("log_time").distinct().collect()]
    return m.store_warnings(m.history(), days)


def exceedance_job(spark, folder):
    return reports.exceedance(alerts.check_daily_stats(*_hc(spark, folder)))


def warning_lines_job(spark, folder):
    """Report lines of the warnings of every history day."""
    return reports.warning_lines(alerts.check_daily_stats(*_hc(spark, folder))).drop(
        "warning_type")


def endpoint_warning_lines_job(spark, folder):
    return reports.endpoint_warning_lines(alerts.endpoint_alerts(*_hc(spark, folder))).drop(
        "warning_type")


def export_warnings_job(spark, folder):
    return reports.export_warnings(alerts.check_daily_stats(*_hc(spark, folder)))


def warning_trend_job(spark, folder):
    """Weekly warning counts over every history day."""
    return reports.warning_trend(alerts.check_daily_stats(*_hc(spark, folder)))


def parse_exports_job(spark, folder):
    return reports.parse_exports(_t(spark, folder, "job_outputs"))


def write_report_job(spark, folder):
    """Report of the latest history day that has warnings; returns its warning count."""
    m = _monitor(spark, folder)
    warned = alerts.check_daily_stats(m.history(), m.catalog())
    day = warned.agg(F.max("log_time")).first()[0]
    days = [day] if day is not None else [_latest_history_day(spark, folder)]
    today = warned.where(F.col("log_time").isin(days))
    m.write_reports(today, days)
    return today.agg(F.count("*").alias("warnings"))


def alert_digest_job(spark, folder):
    """Outbox rows for every history day with warnings."""
    m = _monitor(spark, folder)
    return m.send_digest(alerts.check_daily_stats(m.history(), m.catalog()))


def fleet_incidents_job(spark, folder):
    """Incidents in the export records collected from the fleet."""
    return reports.fleet_incidents(_t(spark, folder, "job_outputs"))


def threshold_backtest_job(spark, folder):
    """Warnings over the whole history at other percent thresholds."""
    return alerts.threshold_backtest(*_hc(spark, folder))


def capacity_forecast_job(spark, folder):
    """Expected usage of every monitored metric for the coming 30 days."""
    return forecast.capacity_forecast(*_hc(spark, folder))


COUNTER_TABLES = ["stat_counters", "wait_counters", "time_counters"]


def load_counters_job(spark, folder):
    """Load all snapshots and counters into a fresh store."""
    return load_counters(Store.fresh(spark), {n: _t(spark, folder, n) for n in LOADED})


def compare_periods_job(spark, folder):
    """The latest seven days against the seven before, for every counter."""
    return hours.compare_periods(_snaps(spark, folder), *[_t(spark, folder, n) for n in COUNTER_TABLES])


def unusual_hours_job(spark, folder):
    """Hours in which a counter ran unlike the same hour of the days before."""
    return hours.unusual_hours(_snaps(spark, folder), *[_t(spark, folder, n) for n in COUNTER_TABLES])


def cluster_balance_job(spark, folder):
    """How the instances of each clustered database shared every day's load."""
    m = _monitor(spark, folder, with_history=False)
    rows = m.store.write("daily", m.collect_days(None), daily.DAILY_COLUMNS)
    snaps = m.snapshots()
    return clusters.cluster_balance(rows, snaps, clusters.databases(snaps, m.store))


def usage_levels_job(spark, folder):
    """Lasting levels of each monitored metric over its whole history."""
    m = _monitor(spark, folder)
    return levels.usage_levels(m.backfill(), m.catalog())


def counter_faults_job(spark, folder):
    """Every reading of the counter tables that distorts daily usage."""
    names = ["snapshots", "stat_counters", "wait_counters", "time_counters", "stat_names",
             "event_names", "time_names"]
    return feed.counter_faults(*[_t(spark, folder, n) for n in names])


# drill-downs ------------------------------------------------------------------

def bucket_delta_job(spark, folder):
    return drilldown.bucket_delta(_t(spark, folder, "snapshots"),
                                  _t(spark, folder, "stat_counters"))


def event_by_hour_job(spark, folder):
    return drilldown.event_by_hour(_t(spark, folder, "snapshots"),
                                   _t(spark, folder, "wait_counters"))


def event_by_day_job(spark, folder):
    return drilldown.event_by_day(_t(spark, folder, "snapshots"),
                                  _t(spark, folder, "wait_counters"))


def statistic_by_day_job(spark, folder):
    return drilldown.statistic_by_day(_t(spark, folder, "snapshots"),
                                      _t(spark, folder, "stat_counters"))


def wait_class_by_day_job(spark, folder):
    return drilldown.wait_class_by_day(_t(spark, folder, "snapshots"),
                                       _t(spark, folder, "wait_counters"))


def wait_class_events_by_day_job(spark, folder):
    return drilldown.wait_class_events_by_day(_t(spark, folder, "snapshots"),
                                              _t(spark, folder, "wait_counters"))


def top_timed_events_job(spark, folder):
    """The five entries that took most time, per instance and day."""
    return timed_events.top_timed_events(_snaps(spark, folder), _t(spark, folder, "wait_counters"),
                                         _t(spark, folder, "time_counters"))


def report_subtotals_job(spark, folder):
    return drilldown.report_subtotals(event_by_day_job(spark, folder))


# catalog --------------------------------------------------------------------

def select_metrics_job(spark, folder):
    """Catalog rows of the statistic families (type LIKE 'STAT%')."""
    return cat.select_metrics(_t(spark, folder, "metric_catalog"), "%", "STAT%")


def enable_metric_job(spark, folder):
    """Enable every wait event, load their history and return the stored catalog."""
    m = _monitor(spark, folder)
    m.s.who = EDITOR
    m.enable_metric("%", "EVENT", _edit_time(spark, folder))
    return m.catalog()


def disable_metric_job(spark, folder):
    """Disable every wait class and store the catalog."""
    m = _monitor(spark, folder, with_history=False)
    return m.disable_metric_as(EDITOR, "%", "WAIT CLASS", _edit_time(spark, folder))


def seed_catalog_job(spark, folder):
    """A fresh catalog; daily, history and warnings start empty."""
    m = _monitor(spark, folder, adopt=False)
    now = _edit_time(spark, folder)
    m.store.write("catalog", cat.seed_catalog(m.src.stat_names, m.src.event_names, now),
                  cat.CATALOG_COLUMNS)
    m.clear()
    return m.catalog()


# history curation --------------------------------------------------------------

def missing_days_job(spark, folder):
    return hist.missing_days(_t(spark, folder, "snapshots"), *_hc(spark, folder))


def fleet_daily_totals_job(spark, folder):
    """Fleet-wide daily usage per metric over the whole history."""
    return hist.fleet_daily_totals(_t(spark, folder, "metric_history"))


def metric_growth_job(spark, folder):
    """Trend of every counted daily series over the whole history."""
    return hist.metric_growth(_t(spark, folder, "metric_history"))


def validate_tables_job(spark, folder):
    h, c = _hc(spark, folder)
    return hist.validate_tables(c, h)


def populate_hist_job(spark, folder):
    """Collect every finished snapshot day into history."""
    m = _monitor(spark, folder)
    return m.collect(m.pending_days(), finished=True)


def replace_warnings_job(spark, folder):
    """Stored warnings (judged inclusively) replaced by freshly judged ones for
    the latest history day."""
    m = _monitor(spark, folder)
    h, c = m.history(), m.catalog()
    m.store.write("warnings", alerts.check_daily_stats(h, c, mode="inclusive"),
                  alerts.WARNING_COLUMNS)
    day = _latest_history_day(spark, folder)
    m.store_warnings(h, [day])
    return m.warnings().select("log_time", "metric_type", "name", "instance_number", "value",
                               "warning_type", "comments")


def purge_expired_job(spark, folder):
    """History with the endpoint retention (91 days) applied at the next run."""
    return _monitor(spark, folder).purge(_edit_time(spark, folder), 91)


def exclude_stats_job(spark, folder):
    """Exclude the latest history day of every metric from baselines."""
    return _monitor(spark, folder).exclude_day(_latest_history_day(spark, folder))


def include_stats_job(spark, folder):
    """Count the latest history day of every metric again."""
    return _monitor(spark, folder).include_day(_latest_history_day(spark, folder))


def delete_stats_job(spark, folder):
    """Delete the latest history day of every metric."""
    return _monitor(spark, folder).delete_day(_latest_history_day(spark, folder))


def correct_history_job(spark, folder):
    """Exclude the latest day with warnings; which warnings that changes."""
    m = _monitor(spark, folder)
    warned = m.store_warnings(m.history(), day_list(m.history()))
    day = warned.agg(F.max("log_time")).first()[0] or _latest_history_day(spark, folder)
    return m.correct_day("exclude", day)


# whole runs --------------------------------------------------------------------

def nightly_collection_job(spark, folder):
    """The nightly run over every finished day not yet in history."""
    return _monitor(spark, folder).nightly_collection()


def warning_causes_job(spark, folder):
    """What stands behind each warning of the nightly run."""
    m = _monitor(spark, folder)
    return m.warning_causes(m.nightly_collection(report=False, digest=False))


def endpoint_nightly_collection_job(spark, folder):
    return _monitor(spark, folder, "endpoint").nightly_collection()


def history_backfill_job(spark, folder):
    return _monitor(spark, folder).backfill()


def metric_enable_backfill_job(spark, folder):
    """Enable every wait event, then backfill their history."""
    m = _monitor(spark, folder)
    m.s.who = EDITOR
    return m.enable_metric("%", "EVENT", _edit_time(spark, folder))


def monitor_install_job(spark, folder):
    m = _monitor(spark, folder, adopt=False)
    return m.install(_edit_time(spark, folder))


def incremental_monitor_job(spark, folder):
    """Stream the snapshots through the monitor; returns the stored warnings."""
    m = _monitor(spark, folder)
    inc = IncrementalMonitor(m)
    q = inc.start(snapshot_stream(spark, folder), f"{m.store.root}/_stream_checkpoint")
    q.awaitTermination()
    return m.warnings()


def early_warnings_job(spark, folder):
    """Stream the snapshots, judging days while they run; returns when each total that
    is above its threshold passed it."""
    m = _monitor(spark, folder)
    early = EarlyWarnings(m)
    early.start(snapshot_stream(spark, folder), f"{m.store.root}/_stream_checkpoint").awaitTermination()
    return early.warnings()


def flagship(spark, folder):
    """Warnings of every history day judged against trailing baselines: the
    core question of the monitor, without touching any stored state."""
    return alerts.check_daily_stats(*_hc(spark, folder))
