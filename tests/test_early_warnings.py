"""Warnings of running days: stored early, withdrawn when undone, and in the end those of the daily run."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from counterwatch import schemas
from counterwatch.operators.alerts import TOTAL
from counterwatch.operators.segments import day_bounds
from counterwatch.plans.monitor import Monitor, Settings, Sources, day_list
from counterwatch.sources.store import Store
from counterwatch.streaming.incremental import EarlyWarnings, snapshot_stream

UP = datetime(2026, 8, 1)
TODAY = datetime(2026, 9, 10)


def snapshot(hour, startup=UP):
    begin = TODAY + timedelta(hours=hour)
    end = begin + timedelta(hours=1)
    return (100 + hour, 1, startup, begin, end, end, end)


@pytest.fixture()
def early(spark):
    """Early warnings of the statistic 'sorts', which used 100 on each of six earlier days and may use 150."""
    days = [date(2026, 9, 1) + timedelta(days=n) for n in range(6)]
    history = [(d, "STATISTIC", "sorts", 1, 1, 2, "Y", D(100), UP, D(1), 4.0, D(9), None) for d in days]
    catalog = [("STATISTIC", "sorts", "Y", "me", D(50), D(10), D(20), UP)]
    # The third reading is missing, and the one of hour 4 has no snapshot.
    values = {0: 1000, 1: 1060, 2: None, 3: 1140, 4: 1155, 5: 1170, 6: 1180, 7: 5, 8: 9}
    readings = [(100 + h, 1, 7, 7, "sorts", None if v is None else D(v)) for h, v in values.items()]
    made = {"metric_history": history, "metric_catalog": catalog, "stat_counters": readings}
    tables = {n: spark.createDataFrame(made.get(n, []), s) for n, s in schemas.TABLES.items()}
    return EarlyWarnings(Monitor(Sources(spark, tables), Store.fresh(spark), Settings()).adopt())


def test_a_running_day_warns_and_a_restart_takes_it_back(spark, early):
    arrive = lambda n, *rows: early.process(spark.createDataFrame(list(rows), schemas.SNAPSHOTS), n)
    assert early.warnings().count() == 0
    arrive(0, *[snapshot(h) for h in (0, 1, 2, 3)])
    assert early.warnings().count() == 0
    expected = [(TODAY.date(), "STATISTIC", "sorts", 1, 104, TODAY + timedelta(hours=6), D(155), 150.0)]
    for _ in range(2):  # the same rows again change nothing
        arrive(1, snapshot(5), snapshot(5))
        assert [tuple(r) for r in early.warnings().collect()] == expected
    later = TODAY + timedelta(hours=7)
    arrive(2, snapshot(6), snapshot(7, later), snapshot(8, later))
    assert early.warnings().count() == 0


def test_in_the_end_they_are_the_exceeded_totals_of_the_daily_run(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    new = lambda: Monitor(Sources.from_folder(spark, folder), Store.fresh(spark), Settings()).adopt()
    batch, early = new(), EarlyWarnings(new())
    warned = batch.nightly_collection(day_list(day_bounds(batch.snapshots())), report=False, digest=False)
    totals = {tuple(r)[:5]: r.value for r in warned.where(F.col("warning_type") == TOTAL).select(
        "log_time", "metric_type", "name", "instance_number", "high_threshold", "value").collect()}
    assert totals

    late = F.xxhash64("snap_id") % 50 == 0
    first = F.col("begin_interval_time") < F.lit(datetime(2026, 9, 20, 13))
    for part in (first & ~late, ~first | late):
        batch.src.snapshots.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    run = lambda: early.start(snapshot_stream(spark, str(tmp_path / "feed"), "*.parquet"),
                              f"{early.store.root}/_checkpoint").awaitTermination()
    run()
    found = early.warnings().collect()
    assert {(r.log_time, r.metric_type, r.name, r.instance_number, r.high_threshold) for r in found} == set(totals)
    for r in found:
        assert r.high_threshold < r.running_value <= totals[tuple(r)[:4] + (r.high_threshold,)]
    run()  # nothing new
    assert sorted(map(tuple, early.warnings().collect())) == sorted(map(tuple, found))
