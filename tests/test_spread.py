"""Large tables get more tasks, with the same rows as a result."""

from datetime import date, datetime, timedelta

import pytest

from counterwatch.operators import daily, drilldown, families
from counterwatch.operators.catalog import CATALOG_COLUMNS
from counterwatch.operators.feed import counter_faults
from counterwatch.operators.segments import day_bounds, within_segments
from counterwatch.plans.monitor import Monitor, Sources
from counterwatch.sources import loading, tables
from counterwatch.sources.store import Store
from counterwatch.sources.tables import scan_snapshots, spread

START = datetime(2026, 9, 1)


@pytest.fixture()
def feed(spark):
    """Two days of hourly snapshots of three instances, and two wait events; some rows come twice."""
    hours = [(i, h, START + timedelta(hours=h)) for i in (1, 2, 3) for h in range(48)]
    snaps = [(h, i, START, t, t + timedelta(hours=1), t + timedelta(hours=1), t) for i, h, t in hours]
    waits = [(h, i, e, "Other", h * h * 1000 * i, h) for i, h, _ in hours for e in ("read", "write")]
    return (spark.createDataFrame(snaps + snaps[:9], tables.schemas.TABLES["snapshots"]),
            spark.createDataFrame(waits + waits[:9], "snap_id long, instance_number int, event_name string, wait_class string, "
                                  "time_waited_micro long, total_waits long"))


def test_tasks_grow_with_the_rows(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    assert spread(df, 100, "k") is df
    assert spread(df, 40 * tables.ROWS_PER_TASK + 1, "k").rdd.getNumPartitions() == 41


def test_tasks_grow_however_many_shuffle_partitions_there_are(spark, feed, monkeypatch):
    """Spark would merge these partitions again, and a task would hold ever more rows."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        snaps, waits = feed
        assert spread(spark.range(10), 7 * 41, "id").rdd.getNumPartitions() == 41
        assert scan_snapshots(snaps).rdd.getNumPartitions() == -(-snaps.count() // 7)
        assert daily.daily_event(scan_snapshots(snaps), waits).rdd.getNumPartitions() == -(-waits.count() // 7)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_readings_meet_their_segments_in_as_many_tasks_as_they_need(spark, feed, monkeypatch):
    snaps, waits = feed
    bounds = day_bounds(scan_snapshots(snaps))
    few = within_segments(families.event_series(waits), bounds, waits.count())
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 7)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = within_segments(families.event_series(waits), bounds, waits.count())
        assert many.rdd.getNumPartitions() == -(-waits.count() // 7)
        assert sorted(map(str, many.collect())) == sorted(map(str, few.collect())) != []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [
    lambda snaps, waits: drilldown.event_by_hour(snaps, waits),
    lambda snaps, waits: daily.daily_event(scan_snapshots(snaps), waits),
    lambda snaps, waits: daily.daily_wait_class(scan_snapshots(snaps), waits),
    lambda snaps, waits: families.wait_class_series(waits)])
def test_more_tasks_give_the_same_rows(feed, monkeypatch, job):
    few = job(*feed)
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 20)
    many = job(*feed)
    assert many.rdd.getNumPartitions() >= 15 > few.rdd.getNumPartitions()
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect())) != []


def shuffles(df, *columns):
    """How often the plan of `df` shuffles by these columns, among others."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum("Exchange hashpartitioning" in line and all(f"{c}#" in line for c in columns) for line in plan.splitlines())


def test_readings_are_checked_in_one_pass(spark, feed, monkeypatch):
    snaps, waits = feed
    waits = waits.where("NOT (snap_id = 7 AND instance_number = 2 AND event_name = 'read')")
    none = waits.limit(0).selectExpr("snap_id", "instance_number", "1L AS stat_id", "event_name AS stat_name",
                                     "1L AS statistic_no", "time_waited_micro AS value")
    events = waits.selectExpr("event_name AS name").distinct()
    faults = lambda: counter_faults(snaps, none, waits, none, none.select("statistic_no"), events, none.select("stat_id"))
    few = faults()
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 20)
    many = faults()
    assert [tuple(r) for r in few.collect()] == [tuple(r) for r in many.collect()] == [("wait", 2, 7, "read", "gap", None)]
    assert shuffles(many, "family", "startup_time") == 1


def test_large_counter_tables_are_shuffled_once_to_be_dated(feed, monkeypatch):
    snaps, waits = feed
    days = loading.moment_days(snaps.withColumn("log_time", tables.snapshot_day()), waits)
    few = loading.dated_once(waits, days)
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 20)
    many = loading.dated_once(waits, days)
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect())) != []
    assert shuffles(many, "time_waited_micro") == 0 < shuffles(few, "time_waited_micro")


def test_a_large_history_is_adopted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 5)
    days = [(date(2026, 5, 1) + timedelta(days=n), "EVENT", "read", i) for n in range(40) for i in (1, 2, 3)]
    rows = spark.createDataFrame(days + days[:7], "log_time date, metric_type string, name string, instance_number int")
    rows = rows.selectExpr("*", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in tables.schemas.HISTORY if f.name not in rows.columns])
    monitor = Monitor(Sources(spark, {}), Store.fresh(spark)).adopt(rows.selectExpr(*["name AS " + c for c in CATALOG_COLUMNS if c not in ("metric_type", "name")], "metric_type", "name"), rows)
    assert monitor.history().count() == 120
    assert len(monitor.history().inputFiles()) > 8
