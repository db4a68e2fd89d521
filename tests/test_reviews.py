"""Reviews of hourly use, shared load and lasting levels, each with a hand-worked case."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest

from counterwatch import schemas
from counterwatch.operators import clusters, hours, levels
from counterwatch.sources.store import Store
from counterwatch.sources.tables import scan_snapshots

UP = datetime(2026, 8, 1)


def snapshot(snap_id, begin, instance=1, startup=UP, length=1):
    end = begin + timedelta(hours=length)
    return (snap_id, instance, startup, begin, end, end, end)


@pytest.fixture()
def feed(spark):
    """Snapshots with the readings of the statistic 'sorts', some of them twice."""
    def tables(snapshots, values, name="sorts"):
        rows = [(s[0], s[1], 7, 7, name, None if v is None else D(v)) for s, v in zip(snapshots, values)]
        return (scan_snapshots(spark.createDataFrame(snapshots + snapshots[:2], schemas.SNAPSHOTS)),
                spark.createDataFrame(rows + rows[:2], schemas.STAT_COUNTERS),
                spark.createDataFrame([], schemas.WAIT_COUNTERS), spark.createDataFrame([], schemas.TIME_COUNTERS))
    return tables


def test_use_needs_two_neighbouring_readings_of_one_lifetime(feed):
    start = datetime(2026, 9, 1)
    taken = [snapshot(i, start + timedelta(hours=i)) for i in range(6)]
    taken += [snapshot(i, start + timedelta(hours=i), startup=start + timedelta(hours=6)) for i in (6, 7)]
    snaps, stats, waits, times = feed(taken, [10, 15, None, 30, 20, 26, 40, 41])
    found = hours.use_between_snapshots(snaps, hours.counter_readings(stats, waits, times))
    # 2 and 3 lack a reading at one end, the counter fell at 4, and 6 follows a restart.
    assert sorted((r.snap_id, r.used) for r in found.collect()) == [(1, D(5)), (5, D(6)), (7, D(1))]


def test_compare_periods_by_hand(feed):
    first = datetime(2026, 9, 1)
    # One reading a day over 14 days: 24 a day in the first week, 48 in the second.
    taken = [snapshot(i, first + timedelta(days=i), length=24) for i in range(14)]
    values = [24 * i for i in range(7)] + [144 + 48 * i for i in range(1, 8)]
    found = hours.compare_periods(*feed(taken, values)).collect()
    assert [tuple(r) for r in found] == [("statistic", 1, "sorts", 1.0, 2.0, 100.0, 1)]
    one_day = (date(2026, 9, 1), date(2026, 9, 1))
    assert hours.compare_periods(*feed(taken, values), after=one_day).count() == 0
    assert hours.compare_periods(*feed(taken, values, "session memory")).count() == 0


def test_compare_periods_without_snapshots(feed):
    assert hours.compare_periods(*feed([], [])).count() == 0


def test_unusual_hours_by_hand(feed):
    # Noon and one o'clock of ten days; noon's use is 100 but for a burst on day 8 and a lull on day 9.
    used = [100] * 8 + [5000, 1]
    taken, values, total = [], [], 0
    for day, use in enumerate(used):
        noon = datetime(2026, 9, 1 + day, 11)
        taken += [snapshot(2 * day, noon), snapshot(2 * day + 1, noon + timedelta(hours=1))]
        values += [total, total + use]
        total += use
    found = hours.unusual_hours(*feed(taken, values)).orderBy("snap_id").collect()
    noon = [r for r in found if r.hour_start.hour == 12]
    assert [(r.snap_id, round(r.rate), round(r.usual), r.direction, r.compared) for r in noon] == [
        (17, 5000, 100, "high", 8), (19, 1, 100, "low", 9)]
    assert len(noon) == len(found)


def test_instances_are_one_database_through_others(spark, tmp_path):
    start = datetime(2026, 9, 1)
    shared = {1: (5,), 2: (4, 5), 3: (3, 4), 4: (2, 3), 5: (1, 2), 6: (6, 9), 7: (7, 8), 8: (6, 9), 9: (3, 1)}
    taken = [snapshot(i, start + timedelta(hours=i), instance=n) for i, members in shared.items() for n in members]
    snaps = scan_snapshots(spark.createDataFrame(taken, schemas.SNAPSHOTS))
    found = clusters.databases(snaps, Store(spark, str(tmp_path)))
    assert {r.instance_number: r.database for r in found.collect()} == {
        1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 9: 6, 7: 7, 8: 7}


def test_cluster_balance_by_hand(spark):
    start = datetime(2026, 9, 1)
    taken = [snapshot(i, start + timedelta(days=i), instance=n) for i in range(4) for n in (1, 2)]
    taken += [snapshot(90, start, instance=3)]
    values = {1: [30, 10, -1, 0], 2: [10, None, 5, 0], 3: [7]}
    rows = spark.createDataFrame(
        [(date(2026, 9, 1 + i), "EVENT", "read", n, None if v is None else D(v))
         for n, days in values.items() for i, v in enumerate(days)],
        "log_time date, metric_type string, name string, instance_number int, value decimal(28,2)")
    members = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "instance_number int, database int")
    found = clusters.cluster_balance(rows, scan_snapshots(spark.createDataFrame(taken, schemas.SNAPSHOTS)), members)
    assert [(r.instance_number, r.nodes, r.share_pct, r.usual_pct)
            for r in found.orderBy("instance_number", "log_time").collect()] == [
        (1, 2, 75.0, None), (1, 2, 100.0, 75.0), (1, 2, None, 87.5), (1, 2, None, 87.5),
        (2, 2, 25.0, None), (2, 2, None, 25.0), (2, 2, None, 25.0), (2, 2, None, 25.0)]


def cheapest_cut(values, least):
    """Every allowed cut tried: its cost, then fewer stretches, then earlier ones."""
    n = len(values)
    price = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    options = []
    for count in range(n // least):
        for inner in combinations(range(least, n), count):
            ends = (*inner, n)
            parts = [values[a:b] for a, b in zip((0, *inner), ends)]
            if min(map(len, parts)) >= least:
                cost = sum(((p - p.mean()) ** 2).sum() + price for p in parts)
                options.append((round(cost, 6), len(parts), (0, *inner)))
    return min(options)[2]


def test_stretches_equal_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(5)
    for case in range(60):
        jumps = np.repeat(rng.integers(0, 30, 4), 3)[:rng.integers(4, 13)]
        values = jumps + rng.integers(0, 3, len(jumps)).astype(float)
        if np.ptp(values):
            assert levels.stretch_starts(values, 2) == cheapest_cut(values, 2), values
            assert levels.stretch_starts(1e6 * values, 2) == levels.stretch_starts(values, 2)


def test_usage_levels_by_hand(spark):
    first = date(2026, 9, 1)
    series = {"jump": [10, 11] * 5 + [40, 41] * 5, "steady": [3] * 20, "new": [1, 90, 1]}
    rows = [(first + timedelta(days=i), "EVENT", n, 1, "Y", D(v)) for n, days in series.items() for i, v in enumerate(days)]
    rows += [(first + timedelta(days=20), "EVENT", "jump", 1, "N", D(9999)), rows[0]]
    history = spark.createDataFrame(rows, "log_time date, metric_type string, name string, instance_number int, "
                                          "counted string, value decimal(28,2)")
    catalog = spark.createDataFrame([("EVENT", n, "Y", None, None, None) for n in series],
                                    "metric_type string, name string, monitored string, pct_threshold int, "
                                    "amt_threshold int, spike_threshold int")
    found = levels.usage_levels(history, catalog).orderBy("name", "first_day").collect()
    assert [(r.name, r.first_day.day, r.last_day.day, r.days, r.level, r.change_pct, r.is_current) for r in found] == [
        ("jump", 1, 10, 10, 10.5, None, False), ("jump", 11, 20, 10, 40.5, pytest.approx(285.714286), True),
        ("new", 1, 3, 3, pytest.approx(92 / 3), None, True), ("steady", 1, 20, 20, 3.0, None, True)]
