"""What a user asks after a warning, each with a hand-worked case."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from counterwatch import schemas
from counterwatch.operators import alerts, causes, daily, feed, forecast, reports, segments, timed_events
from counterwatch.plans.monitor import Monitor, Settings, Sources
from counterwatch.sources.store import Store
from counterwatch.sources.tables import scan_snapshots

UP = datetime(2026, 8, 1)


def hourly(ids, day=1, instance=1, startup=UP):
    """One snapshot an hour from midnight of a September day."""
    start = datetime(2026, 9, day)
    hours = [start + timedelta(hours=i) for i in range(len(ids) + 1)]
    return [(i, instance, startup, b, e, e, e) for i, b, e in zip(ids, hours, hours[1:])]


def test_a_jump_of_a_billion_ids_changes_no_daily_usage(spark):
    def usage(ids):
        snaps = spark.createDataFrame(hourly(ids), schemas.SNAPSHOTS)
        readings = [(i, 1, 7, 7, "sorts", D(10 * n * n)) for n, i in enumerate(ids)]
        counters = spark.createDataFrame(readings, schemas.STAT_COUNTERS)
        found = daily.daily_statistic(scan_snapshots(snaps), counters)
        return [tuple(r) for r in found.select("log_time", "value", "daily_min", "daily_max").collect()]

    near, far = [1, 2, 3, 4], [1, 2, 10**9, 10**9 + 1]
    assert usage(far) == usage(near) == [(date(2026, 9, 1), D("90.00"), D("10.00"), D("50.00"))]


def test_top_timed_events_by_hand(spark):
    snaps = spark.createDataFrame(hourly([1, 2, 3]), schemas.SNAPSHOTS)
    second = 1000000
    waits = [(1, "read", "User I/O", 0, 0), (3, "read", "User I/O", 6 * second, 12),
             (1, "alpha", "Other", 0, 0), (2, "alpha", "Other", 2 * second, 0), (3, "alpha", "Other", None, None),
             (1, "Beta", "Other", 0, 5), (3, "Beta", "Other", 2 * second, 9),
             (1, "sleep", "Idle", 0, 0), (3, "sleep", "Idle", 99 * second, 1),
             (1, "quiet", "Other", 5, 5), (3, "quiet", "Other", 5, 5)]
    wait_counters = spark.createDataFrame(
        [(i, 1, n, c, None if t is None else D(t), None if w is None else D(w)) for i, n, c, t, w in waits + waits[:4]],
        schemas.WAIT_COUNTERS)
    times = [(1, 1, "DB CPU", 0), (3, 1, "DB CPU", 7 * second), (1, 2, "background cpu time", 0),
             (3, 2, "background cpu time", 3 * second), (1, 3, "DB time", 0), (3, 3, "DB time", 50 * second)]
    time_counters = spark.createDataFrame([(i, 1, s, n, D(v)) for i, s, n, v in times], schemas.TIME_COUNTERS)

    def top(k):
        found = timed_events.top_timed_events(scan_snapshots(snaps), wait_counters, time_counters, k)
        return [(r.position, r.name, r.time_sec, r.pct_of_total, r.waits, r.avg_wait_ms)
                for r in found.orderBy("position").collect()]

    # 20 seconds in all: 10 of CPU, 6 and twice 2 of waits; 'Beta' sorts before 'alpha'.
    assert top(9) == [(1, "CPU Used", D(10), 50.0, None, None), (2, "read", D(6), 30.0, D(12), 500.0),
                      (3, "Beta", D(2), 10.0, D(4), 500.0), (4, "alpha", D(2), 10.0, D(0), None)]
    assert top(2) == top(9)[:2]


@pytest.fixture()
def feed_of(spark):
    """Faults of one statistic, one event and one time counter over five snapshots."""
    def found(stats=(), waits=(), times=()):
        snaps = spark.createDataFrame(hourly([1, 2, 3]) + hourly([4, 5], 2, startup=datetime(2026, 9, 2)),
                                      schemas.SNAPSHOTS)
        d = lambda v: None if v is None else D(v)
        faults = feed.counter_faults(
            snaps, spark.createDataFrame([(i, 1, k, k, n, d(v)) for i, k, n, v in stats], schemas.STAT_COUNTERS),
            spark.createDataFrame([(i, 1, n, "Other", d(v), d(w)) for i, n, v, w in waits], schemas.WAIT_COUNTERS),
            spark.createDataFrame([(i, 1, k, n, d(v)) for i, k, n, v in times], schemas.TIME_COUNTERS),
            spark.createDataFrame([(7, 7, "sorts", 1), (8, 8, "session memory", 1)], schemas.STAT_NAMES),
            spark.createDataFrame([("read", "Other")], schemas.EVENT_NAMES),
            spark.createDataFrame([(1, "DB CPU")], schemas.TIME_NAMES))
        return sorted((r.family, r.snap_id, r.fault, r.value) for r in faults.collect())
    return found


def test_a_clean_feed_has_no_faults(feed_of):
    # The counter restarts with its instance at snapshot 4, and a gauge may fall.
    assert feed_of(stats=[(i, 7, "sorts", v) for i, v in enumerate([5, 6, 7, 0, 1], 1)]
                   + [(1, 8, "session memory", 9), (2, 8, "session memory", 3)] + [(1, 7, "sorts", 5)],
                   waits=[(2, "read", 1, 1), (3, "read", 1, 1)]) == []


def test_each_fault_is_found(feed_of):
    assert feed_of(waits=[(1, "read", 5, None)]) == [("wait", 1, "null", D(5))]
    assert feed_of(stats=[(9, 7, "sorts", 5)]) == [("statistic", 9, "no_snapshot", D(5))]
    assert feed_of(times=[(1, 2, "new", 5)]) == [("time", 1, "unknown_name", D(5))]
    assert feed_of(stats=[(1, 7, "sorts", 5), (2, 7, "sorts", None), (3, 7, "sorts", 4)]) == [
        ("statistic", 2, "null", None), ("statistic", 3, "fell", D(4))]
    assert feed_of(waits=[(1, "read", 5, 5), (2, "read", 6, 4)]) == [("wait", 2, "fell", D(6))]
    assert feed_of(times=[(1, 1, "DB CPU", 5), (3, 1, "DB CPU", 6), (5, 1, "DB CPU", 1)]) == [("time", 2, "gap", None)]


def test_incidents_follow_the_targets_own_export_days(spark):
    record = "@|TOTAL|EVENT|read|1|{}|6% above avg|3|2% above avg|"
    # The target has no export on the 3rd, and an export without the record on the 5th.
    texts = {1: record.format("5.255"), 2: record.format("70") + record.format("n/a"), 4: record.format("-1"),
             5: "nothing", 6: record.format("x")}
    outputs = spark.createDataFrame(
        [("db1", "database_instance", "CAPMON", "CAPACITY_EXPORT_1", "export_warnings", datetime(2026, 9, d, 1), t)
         for d, t in texts.items()], schemas.JOB_OUTPUTS)
    found = reports.fleet_incidents(outputs).orderBy("first_day").collect()
    assert [(r.first_day.day, r.last_day.day, r.days, r.records, r.peak_value, r.is_open) for r in found] == [
        (1, 4, 3, 4, D(70), False), (6, 6, 1, 1, None, True)]


def test_incidents_hold_every_export_record(spark, sf001):
    outputs = spark.read.parquet(f"{sf001}/job_outputs.parquet")
    held = reports.fleet_incidents(outputs).agg({"records": "sum"}).first()[0]
    assert held == reports.parse_exports(outputs).count() > 0


def history_of(spark, values):
    return spark.createDataFrame(
        [(date(2026, 9, 1) + timedelta(d), "STATISTIC", "x", 1, 1, 2, "Y", D(v), None, D(1), 1.0, D(2), None)
         for d, v in enumerate(values)], schemas.HISTORY)


def test_backtest_by_hand(spark):
    catalog = spark.createDataFrame(
        [("STATISTIC", n, "Y", "auto", None if p is None else D(p), D(10), D(20), UP) for n, p in [("x", 60), ("y", None)]],
        schemas.CATALOG)
    # After five days of 100: 170 is 70 % above their average, then 170 is 52 % above that of six.
    found = alerts.threshold_backtest(history_of(spark, [100] * 5 + [170, 170]), catalog, pcts=(50, 60, 80))
    got = {(r.name, float(r.pct)): tuple(r)[3:] for r in found.collect()}
    assert got == {("x", 50.0): (False, 3, 2, 2, 1), ("x", 60.0): (True, 3, 1, 1, 1), ("x", 80.0): (False, 3, 0, 0, 0),
                   ("y", 0.0): (True, 0, 0, 0, 0), **{("y", p): (False, 0, 0, 0, 0) for p in (50.0, 60.0, 80.0)}}


def test_backtest_at_present_thresholds_equals_the_warnings(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("metric_history", "metric_catalog")]
    rows = alerts.threshold_backtest(*tables).collect()
    assert sum(r.warnings for r in rows if r.is_current) == alerts.check_daily_stats(*tables).count() > 0
    judged = {}
    for r in sorted(rows, key=lambda r: r.pct):
        judged.setdefault((r.metric_type, r.name), []).append((r.judged, r.warnings))
    assert all(len({j for j, _ in m}) == 1 for m in judged.values())
    assert all(w == sorted(w, reverse=True) for w in ([w for _, w in m] for m in judged.values()))


def test_causes_of_a_wait_class_by_hand(spark):
    """Two days: the class usually waits for reads, but on the second day for writes,
    most of it in one hour."""
    snaps = spark.createDataFrame(hourly([1, 2, 3]) + hourly([4, 5, 6], 2), schemas.SNAPSHOTS)
    second = 1000000
    seconds = {"read": [0, 10, 20, 30, 40, None], "write": [None, None, None, 0, 90, 100], "sleep": [0, 50, 99, 150, 200, 250]}
    waits = [(i, 1, n, "Idle" if n == "sleep" else "User I/O", None if v is None else D(v * second), D(1))
             for n, values in seconds.items() for i, v in enumerate(values, 1) if v is not None or n == "read"]
    waits = spark.createDataFrame(waits + waits[:3], schemas.WAIT_COUNTERS)
    empty = [spark.createDataFrame([], s) for s in (schemas.STAT_COUNTERS, schemas.TIME_COUNTERS, schemas.STAT_NAMES)]
    days = [(date(2026, 9, d), "WAIT CLASS", "User I/O", 1, 1, 2, "Y", D(1), None, None, None, None, None) for d in (1, 2)]

    def found(warning_type):
        warned = spark.createDataFrame([(date(2026, 9, 2), "WAIT CLASS", "User I/O", 1, warning_type)],
                                       "log_time date, metric_type string, name string, instance_number int, warning_type string")
        rows = causes.warning_causes(warned, spark.createDataFrame(days, schemas.HISTORY),
                                     segments.day_bounds(scan_snapshots(snaps)), empty[0], waits, empty[1], empty[2])
        return [tuple(r)[5:] for r in rows.orderBy("cause_rank").collect()]

    # Day 1 runs from snapshot 1 to 4, the next day's first: reads waited 30 seconds.
    # Day 2: the class stands at 30, 130, then 100 as the last read has no value, so it closes at 5.
    assert found(alerts.TOTAL) == [("write", 4, 5, 90.0, 0.0, 1), ("read", 4, 5, 10.0, 30.0, 2)]
    # The largest interval: 10 seconds on day 1, between snapshots 1 and 2.
    assert found(alerts.DAILY_MAX) == [("write", 4, 5, 90.0, 0.0, 1), ("read", 4, 5, 10.0, 10.0, 2)]


def test_causes_add_up_to_the_exceeded_figure(spark, sf001):
    m = Monitor(Sources.from_folder(spark, sf001), Store.fresh(spark), Settings()).adopt()
    warned = m.nightly_collection(report=False, digest=False)
    parts = {}
    for r in m.warning_causes(warned).collect():
        parts[tuple(r[:4])] = parts.get(tuple(r[:4]), 0) + r.part
    figures = {tuple(r[:4]): float(r.value if r.warning_type == alerts.TOTAL else r.daily_max) for r in warned.collect()}
    assert parts.keys() == figures.keys() and parts
    assert all(abs(parts[k] - figures[k]) <= 0.02 for k in parts)


def test_forecast_repeats_a_steady_week(spark):
    catalog = spark.createDataFrame([("STATISTIC", "x", "Y", "auto", D(50), D(10), D(20), UP)], schemas.CATALOG)
    week = [100, 100, 100, 100, 100, 20, 20]
    rows = forecast.capacity_forecast(history_of(spark, week * 20), catalog, horizon=7).collect()
    assert {(r.kind, (r.log_time - date(2026, 9, 1)).days) for r in rows} == (
        {("test", d) for d in range(126, 140)} | {("future", d) for d in range(140, 147)})
    for r in rows:
        usual = week[(r.log_time - date(2026, 9, 1)).days % 7]
        assert r.actual == (usual if r.kind == "test" else None)
        assert r.low <= r.forecast <= r.high and abs(r.forecast - usual) < 6
    assert forecast.capacity_forecast(history_of(spark, [1, 2, 3, 4]), catalog).count() == 0


def test_forecast_holds_on_days_it_has_not_seen(spark, sf001):
    h, c = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("metric_history", "metric_catalog"))
    tested = [r for r in forecast.capacity_forecast(h, c).collect() if r.kind == "test" and r.actual is not None]
    inside = sum(r.low <= r.actual <= r.high for r in tested) / len(tested)
    assert 0.65 <= inside <= 0.95
    learned, key = {}, lambda r: (r.metric_type, r.name, r.instance_number)
    first = min(r.log_time for r in tested)
    for r in h.where("counted = 'Y' AND value IS NOT NULL").distinct().collect():
        if r.log_time < first:
            learned.setdefault(key(r), {})[r.log_time] = float(r.value)
    ours, repeated = [], []
    for r in tested:
        days = learned[key(r)]
        same = [d for d in days if d.weekday() == r.log_time.weekday()]
        mean = sum(days.values()) / len(days)
        if same and mean:
            ours.append(abs(r.forecast - float(r.actual)) / mean)
            repeated.append(abs(days[max(same)] - float(r.actual)) / mean)
    assert sum(ours) <= 0.9 * sum(repeated)
