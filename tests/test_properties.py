"""Properties of the daily kernels on generated counters."""

from datetime import datetime, timedelta
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from counterwatch import schemas
from counterwatch.operators import daily, endpoint, segments
from counterwatch.sources.tables import scan_snapshots

START = datetime(2026, 9, 1, 0, 30)
UP = datetime(2026, 8, 1)


def _tables(spark, increments):
    snaps, counters, value = [], [], D(0)
    for i, inc in enumerate(increments):
        end = START + timedelta(hours=i + 1)
        snaps.append((1000 + i, 1, UP, end - timedelta(hours=1), end, end, end))
        value += inc
        counters.append((1000 + i, 1, 5, 5, "logons", value))
    return (spark.createDataFrame(snaps, schemas.SNAPSHOTS),
            spark.createDataFrame(counters, schemas.STAT_COUNTERS), counters)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=0, max_value=10_000).map(D), min_size=30, max_size=70))
def test_daily_totals_add_up_to_last_minus_first(spark, increments):
    """Without restarts or gaps, consecutive days share their midnight
    snapshot, so their totals sum to the whole span in either profile."""
    snaps, counters, rows = _tables(spark, increments)
    span = rows[-1][5] - rows[0][5]
    interval = daily.daily_statistic(scan_snapshots(snaps), counters).collect()
    assert sum(r["value"] for r in interval) == span
    assert all(r["daily_min"] >= 0 for r in interval)
    ends = endpoint.endpoint_statistic(scan_snapshots(snaps, "endpoint"), counters)
    assert sum(r["value"] for r in ends.collect()) == span


DAY = datetime(2026, 9, 1)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=2 * 1440 - 1),
                          st.integers(min_value=1, max_value=300)),
                min_size=1, max_size=25))
def test_coverage_equals_minutes_counted_one_by_one(spark, intervals):
    """Intervals of random start and length (overlapping, crossing midnight,
    leaving gaps) over two days, plus one exact repeat; covered hours and the
    longest gap must equal a count over every minute of each day."""
    snaps = [(10 + i, 1, UP, DAY + timedelta(minutes=s), DAY + timedelta(minutes=s + n),
              DAY + timedelta(minutes=s + n), DAY + timedelta(minutes=s + n))
             for i, (s, n) in enumerate(intervals)]
    df = spark.createDataFrame(snaps + snaps[:1], schemas.SNAPSHOTS)
    got = {r["log_time"].day: r for r in segments.instance_coverage(scan_snapshots(df)).collect()}
    touched = {d for s, n in intervals for d in range(s // 1440, (s + n - 1) // 1440 + 1)}
    assert set(got) == {d + 1 for d in touched}
    for d in touched:
        lo = d * 1440
        covered = [False] * 1440
        for s, n in intervals:
            for m in range(max(s - lo, 0), min(s - lo + n, 1440)):
                covered[m] = True
        longest = run = 0
        for c in covered:
            run = 0 if c else run + 1
            longest = max(longest, run)
        r = got[d + 1]
        assert r["snapshots"] == sum(1 for s, _ in intervals if lo <= s < lo + 1440)
        assert abs(r["covered_hours"] - sum(covered) / 60) < 1e-9
        assert abs(r["missing_hours"] - (1440 - sum(covered)) / 60) < 1e-9
        assert abs(r["longest_gap_hours"] - longest / 60) < 1e-9
