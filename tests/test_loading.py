"""The loaded store: laws that hold however its rows arrive."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from counterwatch import schemas
from counterwatch.plans.monitor import Monitor, Sources
from counterwatch.sources.loading import LOADED, load_counters
from counterwatch.sources.store import Store

UP = datetime(2026, 8, 1)
NONE = {"snapshots": [], "stat_counters": [], "wait_counters": [], "time_counters": []}


def snapshot(snap_id, day, instance=1):
    begin = datetime(2026, 9, day)
    end = begin + timedelta(hours=1)
    return (snap_id, instance, UP, begin, end, end, end)


def stat(snap_id, value=1, instance=1):
    return (snap_id, instance, 7, 7, "sorts", None if value is None else D(value))


@pytest.fixture()
def load(spark):
    types = {"snapshots": schemas.SNAPSHOTS, "stat_counters": schemas.STAT_COUNTERS,
             "wait_counters": schemas.WAIT_COUNTERS, "time_counters": schemas.TIME_COUNTERS}

    def run(store, **rows):
        found = load_counters(store, {n: spark.createDataFrame(r, types[n]) for n, r in {**NONE, **rows}.items()})
        return {(r.source, r.log_time and r.log_time.day, r.instance_number): (r.received, r.stored)
                for r in found.collect()}
    return run


def held(store):
    """Snapshot id, value and day of every statistic in the store, those set aside included."""
    dated = [(r.snap_id, r.value, r.log_time.day) for r in store.read("stat_counters").collect()]
    return sorted(dated + [(r.snap_id, r.value, 0) for r in store.read("stat_counters_aside").collect()], key=str)


def test_each_row_is_stored_once_on_its_day(spark, load, tmp_path):
    store = Store(spark, str(tmp_path))
    found = load(store, snapshots=[snapshot(10, 1), snapshot(10, 1), snapshot(12, 2), snapshot(5, 3, 2)],
                 stat_counters=[stat(10), stat(10), stat(10, None), stat(11), stat(12), stat(9), stat(11, 1, 3)])
    # 11 has no snapshot and follows 10; nothing precedes 9, and instance 3 has no snapshot at all.
    assert found == {("snapshots", 1, 1): (2, 1), ("snapshots", 2, 1): (1, 1), ("snapshots", 3, 2): (1, 1),
                     ("stat_counters", 1, 1): (4, 3), ("stat_counters", 2, 1): (1, 1),
                     ("stat_counters", None, 1): (1, 1), ("stat_counters", None, 3): (1, 1)}


def test_parts_in_any_order_end_in_the_same_store(spark, load, tmp_path):
    snaps = [snapshot(10, 1), snapshot(12, 2), snapshot(14, 3)]
    stats = [stat(9), stat(10), stat(11), stat(12, None), stat(13), stat(14)]
    whole, parts = Store(spark, f"{tmp_path}/whole"), Store(spark, f"{tmp_path}/parts")
    load(whole, snapshots=snaps, stat_counters=stats)
    load(parts, stat_counters=stats[3:])
    assert [day for _, _, day in held(parts)] == [0, 0, 0]
    load(parts, snapshots=snaps[:1], stat_counters=stats[2:4])
    assert {day for _, _, day in held(parts)} == {1}
    load(parts, snapshots=snaps[1:])
    load(parts, stat_counters=stats[:3])
    assert held(parts) == held(whole)


def test_only_changed_days_are_written(spark, load, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = {"snapshots": [snapshot(10, 1), snapshot(12, 2)], "stat_counters": [stat(9), stat(10), stat(11), stat(12)]}
    load(store, **rows)
    before = {n: list(store.live(n)) for n in (*LOADED, "stat_counters_aside")}
    load(store, **rows)
    assert {n: list(store.live(n)) for n in before} == before
    load(store, stat_counters=[stat(12, 5)])
    assert store.live("stat_counters")[1:][0][2] == [date(2026, 9, 2)]
    assert len(held(store)) == 5


def test_daily_rows_from_the_store_equal_those_from_the_tables(spark, sf001, tmp_path):
    tables = Sources.from_folder(spark, sf001)
    store = Store(spark, f"{tmp_path}/loaded")
    load_counters(store, {n: tables.tables[n] for n in LOADED})
    days = [date(2026, 9, 8), date(2026, 9, 20)]

    def rows(src, name):
        m = Monitor(src, Store(spark, f"{tmp_path}/{name}")).adopt(with_history=False)
        return sorted(map(str, m.collect_days(days).collect()))

    assert rows(tables.with_loaded(store), "a") == rows(tables, "b") != []
