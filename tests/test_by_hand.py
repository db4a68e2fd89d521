"""Rollups, drill-downs, baselines and catalog edits on a few rows, with results worked out by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from counterwatch import schemas
from counterwatch.operators import alerts, baselines, catalog as cat, daily, drilldown, endpoint, families, history, reports, segments
from counterwatch.sources.tables import scan_snapshots

UP = datetime(2026, 8, 1)
TEN = datetime(2026, 9, 1, 10)
DAY = TEN.date()


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def amounts(*texts):
    return tuple(None if t is None else D(str(t)) for t in texts)


@pytest.fixture(scope="module")
def t(spark):
    """Three hourly snapshots of instance 1, and one of instance 2, which has no counters."""
    hour = timedelta(hours=1)
    snaps = [(i + 1, n, UP, TEN + i * hour, TEN + (i + 1) * hour, TEN + (i + 1) * hour, TEN) for n, i in ((1, 0), (1, 1), (1, 2), (2, 0))]
    stats = {(1, 11, "sorts"): (10, 30, 60), (2, 12, "redo size"): (5, None, 9),
             (3, 13, "session memory"): (500, 400, 300), (9, 99, "unknown"): (1, 1, 1)}
    waits = {("read", "User I/O"): (1000000, 3000000, 6500000), ("write", "User I/O"): (0, 1005000, 1005000),
             ("sleep", "Idle"): (0, 9000000, 18000000)}
    times = {(21, "DB CPU"): (1000000, 2000000, 4000000), (22, "background cpu time"): (0, 500000, 1000000),
             (23, "elapsed"): (7000000, 8000000, 9000000), (24, "unknown cpu"): (1000000, 1000000, 2000000)}
    each = lambda series, more=lambda i: (): [(i + 1, 1, *key, None if v is None else D(v), *more(i))
                                              for key, values in series.items() for i, v in enumerate(values)]
    rows = {"snapshots": snaps, "stat_counters": each(stats), "time_counters": each(times),
            "wait_counters": each(waits, lambda i: (D(10 * i + 10),)),
            "stat_names": [(1, 11, "sorts", 65), (2, 12, "redo size", 2), (3, 13, "session memory", 1)],
            "event_names": [("read", "User I/O"), ("write", "Commit"), ("sleep", "Idle")],
            "time_names": [(21, "DB CPU"), (22, "background cpu time"), (23, "elapsed")]}
    # Every row twice: exact repeats count once.
    twice = lambda n: 1 if n.endswith("names") else 2
    return {n: spark.createDataFrame(r * twice(n), schemas.TABLES[n]) for n, r in rows.items()}


def test_rollups_per_snapshot(t):
    # A statistic counts for each of its classes; gauges and unknown ones drop out; a NULL is 0.
    assert found(families.stat_class_series(t["stat_counters"], t["stat_names"]), "name", "snap_id", "value") == [
        ("Redo", 1, D(5)), ("Redo", 2, D(0)), ("Redo", 3, D(9)), ("SQL", 1, D(10)), ("SQL", 2, D(30)), ("SQL", 3, D(60)),
        ("User", 1, D(10)), ("User", 2, D(30)), ("User", 3, D(60))]
    # Seconds are rounded after the members are summed: 4.005 and 7.505.
    assert found(families.wait_class_series(t["wait_counters"]), "name", "snap_id", "value") == [
        ("User I/O", 1, D("1.00")), ("User I/O", 2, D("4.01")), ("User I/O", 3, D("7.51"))]
    assert found(families.cpu_series(t["time_counters"]), "name", "snap_id", "value") == [
        ("CPU Used", 1, D("2.00")), ("CPU Used", 2, D("3.50")), ("CPU Used", 3, D("7.00"))]


def test_names_come_from_the_dictionaries(t):
    tables = [t[n] for n in ("stat_counters", "wait_counters", "time_counters", "stat_names", "event_names", "time_names")]
    first = families.resolve_names(*tables).where("snap_id = 1")
    assert found(first, "family", "name", "class_bits", "wait_class", "value") == sorted([
        ("statistic", "sorts", 65, None, D(10)), ("statistic", "redo size", 2, None, D(5)),
        ("statistic", "session memory", 1, None, D(500)), ("wait", "read", None, "User I/O", D(1000000)),
        ("wait", "write", None, "Commit", D(0)), ("wait", "sleep", None, "Idle", D(0)),
        ("time", "DB CPU", None, None, D(1000000)), ("time", "background cpu time", None, None, D(0)),
        ("time", "elapsed", None, None, D(7000000))], key=str)


def test_daily_usage_of_each_family(t):
    snaps = scan_snapshots(t["snapshots"])
    measures = ["name", "begin_snap_id", "end_snap_id", "value", "daily_min", "daily_avg", "daily_max"]
    assert found(daily.daily_stat_class(snaps, t["stat_counters"], t["stat_names"]), *measures) == [
        ("Redo", 1, 3, D(4), D(-5), 2.0, D(9)), ("SQL", 1, 3, D(50), D(20), 25.0, D(30)), ("User", 1, 3, D(50), D(20), 25.0, D(30))]
    assert found(daily.daily_event(snaps, t["wait_counters"]), *measures) == [
        ("read", 1, 3, D(5500000), D(2000000), 2750000.0, D(3500000)), ("sleep", 1, 3, D(18000000), D(9000000), 9000000.0, D(9000000)),
        ("write", 1, 3, D(1005000), D(0), 502500.0, D(1005000))]
    assert found(daily.daily_wait_class(snaps, t["wait_counters"]), *measures) == [
        ("User I/O", 1, 3, D("6.51"), D("3.01"), 3.255, D("3.50"))]
    assert found(daily.daily_cpu(snaps, t["time_counters"]), *measures) == [("CPU Used", 1, 3, D(5), D("1.50"), 2.5, D("3.50"))]


def test_endpoint_usage_of_each_family(t):
    snaps = scan_snapshots(t["snapshots"], "endpoint")
    of = lambda df: found(df, "instance_number", "name", "value")
    # Gauges count here, and a wait's class is the dictionary's.
    assert of(endpoint.endpoint_stat_class(snaps, t["stat_counters"], t["stat_names"])) == [
        (1, "Redo", D(4)), (1, "SQL", D(50)), (1, "User", D(-150))]
    assert of(endpoint.endpoint_event(snaps, t["wait_counters"])) == [
        (1, "read", D(5500000)), (1, "sleep", D(18000000)), (1, "write", D(1005000))]
    assert of(endpoint.endpoint_wait_class(snaps, t["wait_counters"], t["event_names"])) == [
        (1, "Commit", D("1.01")), (1, "User I/O", D("5.50"))]
    assert of(endpoint.endpoint_cpu(snaps, t["time_counters"], t["time_names"])) == [(1, "CPU Used", D(4)), (2, "CPU Used", None)]


def test_drilldowns(t):
    hours = drilldown.event_by_hour(t["snapshots"], t["wait_counters"], "read", 1)
    assert found(hours, "snap_time", "min_snap_id", "max_snap_id", "time_waited_sec", "avg_time_waited_ms") == [
        (TEN, None, 1, D(1), D(100)), (TEN + timedelta(hours=1), 1, 2, D(2), D(200)), (TEN + timedelta(hours=2), 2, 3, D("3.50"), D(350))]
    days = drilldown.event_by_day(t["snapshots"], t["wait_counters"], "read", 1)
    assert found(days, "min_snap_id", "max_snap_id", "time_waited_sec", "avg_time_waited_ms", "total_waits") == [
        (None, 3, D("6.50"), D("216.667"), D(30))]
    counts = drilldown.statistic_by_day(t["snapshots"], t["stat_counters"], "sorts", 1)
    assert found(counts, "min_snap_id", "max_snap_id", "total_count") == [(1, 3, D(50))]


def test_lifetimes(t):
    assert found(segments.instance_lifetimes(t["snapshots"]), "instance_number", "first_snap_id", "last_snap_id", "snapshots", "hours_up") == [
        (1, 1, 3, 3, 31 * 24 + 13.0), (2, 1, 1, 1, 31 * 24 + 11.0)]


@pytest.fixture(scope="module")
def kept(spark):
    """Four days of 'sorts', the second uncounted and the third without a total; 'redo size' has no history."""
    rows = [(date(2026, 9, d), "STATISTIC", "sorts", 1, d, d + 1, counted, *amounts(value), UP, D(d), avg, D(40 + 10 * d), None)
            for d, counted, value, avg in ((1, "Y", 100, 10.0), (2, "N", 900, 20.0), (3, "Y", None, None), (4, "Y", 400, 40.0))]
    metrics = [("STATISTIC", "sorts", "Y", "me", *amounts(50, 10, 20), UP), ("STATISTIC", "redo size", "Y", "me", *amounts(None, 1, 2), UP),
               ("STATISTIC", "Sorts", "N", "me", *amounts(None, 1, 2), UP)]
    return spark.createDataFrame(rows + rows[:1], schemas.HISTORY), spark.createDataFrame(metrics, schemas.CATALOG)


def test_baselines(kept):
    measures = ["name", "instance_number", "min_value", "avg_value", "max_value", "high_threshold", "min_daily_min", "avg_daily_avg",
                "max_daily_max", "daily_max_threshold"]
    of = lambda mode: found(baselines.baselines(*kept, "2026-09-04", mode=mode), *measures)
    assert of("prior") == [("sorts", 1, D(100), 100.0, D(100), 150.0, D(1), 10.0, D(70), 105.0)]
    assert of("inclusive") == [("sorts", 1, D(100), 250.0, D(400), 375.0, D(1), 25.0, D(80), 120.0)]
    assert found(baselines.endpoint_baselines(*kept), *measures) == [
        ("redo size", *[None] * 9), ("sorts", 1, D(100), 250.0, D(400), 375.0, *[None] * 4)]


def test_catalog_edits_match_case(kept):
    columns = ["name", "monitored", "who", "pct_threshold", "amt_threshold", "spike_threshold", "updated"]
    others = [("Sorts", "N", "me", *amounts(None, 1, 2), UP), ("redo size", "Y", "me", *amounts(None, 1, 2), UP)]
    off = cat.disable_metric(kept[1], "sort%", "STAT%", "you", TEN)
    assert found(off, *columns) == [*others, ("sorts", "N", "you", *amounts(None, 10, 20), TEN)]
    on = cat.enable_metric(off, "sort%", "STAT%", "you", TEN, amt=7, pct=8, spike=9)
    assert found(on, *columns) == [*others, ("sorts", "Y", "you", *amounts(8, 7, 9), TEN)]


def test_history_edits(kept):
    flags = lambda df: [(d.day, counted) for d, counted in found(df, "log_time", "counted")]
    second = date(2026, 9, 2)
    assert flags(history.include_stats(*kept, second)) == [(1, "Y"), (2, "Y"), (3, "Y"), (4, "Y")]
    assert flags(history.exclude_stats(*kept, date(2026, 9, 4), "sort%")) == [(1, "Y"), (2, "N"), (3, "Y"), (4, "N")]
    assert flags(history.delete_stats(*kept, second)) == [(1, "Y"), (3, "Y"), (4, "Y")]
    assert flags(history.delete_stats(*kept, second, "redo%")) == [(1, "Y"), (2, "N"), (3, "Y"), (4, "Y")]
    # Two days before 01:00 on the 4th: midnight of the 2nd is an hour too old.
    assert flags(history.purge_expired(kept[0], "2026-09-04 01:00:00", 2)) == [(3, "Y"), (4, "Y")]


def test_missing_days(t, kept):
    of = lambda **kw: found(history.missing_days(t["snapshots"], *kept, **kw), "log_time", "metric_type", "name")
    assert of() == []
    assert of(name_like="redo%") == [(DAY, None, None)]
    assert of(per_metric=True) == [(DAY, "STATISTIC", "redo size")]


def test_violations(spark, kept):
    rows, metrics = kept
    assert found(history.validate_tables(metrics, rows), "tbl", "rule", "detail") == [("history", "key", "2026-09-01|STATISTIC|sorts|1")]
    long = "é" * 32 + "x"  # 65 bytes
    bad_metrics = spark.createDataFrame([("STATISTIC", long, "y", None, *amounts(1, 1, 1), UP)] * 2, schemas.CATALOG)
    bad_rows = spark.createDataFrame([(DAY, "STATISTIC", "other", 1, None, 2, "", D(1), UP, D(1), 1.0, D(1), "c" * 4001)], schemas.HISTORY)
    of_metrics = [("catalog", "flag"), ("catalog", "length"), ("catalog", "not_null")]
    assert found(history.validate_tables(bad_metrics, bad_rows), "tbl", "rule") == sorted(
        [*of_metrics, *of_metrics, ("catalog", "key"), ("history", "flag"), ("history", "length"), ("history", "not_null"), ("history", "reference")], key=str)


def test_report_lines(spark):
    measured = (D("212.50"), 125.0, 187.5, D(90), D(60), 72.0, 25.0, D(20))
    warned = spark.createDataFrame(
        [(DAY, "STATISTIC", "sorts", 1, label, *measured) for label in (alerts.TOTAL, alerts.DAILY_MAX, alerts.SPIKE)],
        "log_time date, metric_type string, name string, instance_number int, warning_type string, value decimal(28,2), avg_value double, "
        "high_threshold double, daily_max decimal(28,2), max_daily_max decimal(28,2), daily_max_threshold double, spike_value double, spike_threshold decimal(28,2)")
    what = ":  # Type - STATISTIC # Name(Instance) - sorts(1) # Value - "
    total = "212.5 (70% above avg) # Threshold - 187.5 (50% above avg)"
    assert found(reports.warning_lines(warned), "line") == [
        (f"DAILY MAX THRESHOLD EXCEEDED  {what}90 (50% above max) # Threshold - 72 (20% above max)",),
        (f"SPIKE THRESHOLD EXCEEDED      {what}25 # Threshold - 20",), (f"TOTAL THRESHOLD EXCEEDED      {what}{total}",)]
    assert found(reports.endpoint_warning_lines(warned.limit(1)), "line") == [(f"WARNING{what}{total}",)]
