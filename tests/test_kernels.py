"""Hand-built cases for the kernels: restarts, midnight, NULL readings, the
reset rule, exact thresholds, pattern matching and report text."""

from datetime import date, datetime
from decimal import Decimal as D

import numpy as np
import pytest

from counterwatch import schemas
from counterwatch.functions.columns import matches, micros_to_seconds, plain_number
from counterwatch.operators import (alerts, daily, drilldown, endpoint, families, history,
                                    reports, segments)
from counterwatch.sources.tables import scan_snapshots


def ts(day, hour, minute=0):
    return datetime(2026, 9, day, hour, minute)


def snapshot_rows(instance, start_id, start_day, hours, startup, begin_first=None):
    """Hourly snapshots of one instance; each interval begins at the previous end."""
    rows, prev = [], begin_first or ts(start_day, 0)
    for i in range(hours):
        end = datetime.fromtimestamp(prev.timestamp() + 3600)
        rows.append((start_id + i, instance, startup, prev, end, end, end))
        prev = end
    return rows


@pytest.fixture()
def two_days(spark):
    """Instance 1: 48 hourly snapshots from 1 Sep 00:00, no restart.
    Instance 2: restarts on 1 Sep at 10:00 (a fresh startup, counters reset)."""
    up1, up2a, up2b = ts(1, 0) .replace(month=8), ts(1, 0).replace(month=8), ts(1, 10)
    s = snapshot_rows(1, 100, 1, 48, up1)
    s2 = snapshot_rows(2, 100, 1, 10, up2a)
    s2 += [(110 + i, 2, up2b, r[3], r[4], r[5], r[6])
           for i, r in enumerate(snapshot_rows(2, 0, 1, 38, None, ts(1, 10)))]
    snaps = spark.createDataFrame(s + s2 + s[:3], schemas.SNAPSHOTS)  # three exact repeats
    stats = []
    for sid, inst, *_ in s:
        stats.append((sid, inst, 7, 7, "sorts (disk)", D(10 * (sid - 100))))
    for sid, inst, up, *_ in s2:
        base = 0 if up == up2b else 1000
        stats.append((sid, inst, 7, 7, "sorts (disk)", D(base + 5 * (sid - 100))))
    counters = spark.createDataFrame(stats + stats[:5], schemas.STAT_COUNTERS)
    return snaps, counters


def test_midnight_snapshot_closes_one_day_and_opens_the_next(spark, two_days):
    snaps, _ = two_days
    b = segments.day_bounds(scan_snapshots(snaps)).where("instance_number = 1")
    got = {r["log_time"]: (r["begin_snap_id"], r["end_snap_id"], r["extended"]) for r in b.collect()}
    assert got[date(2026, 9, 1)] == (100, 124, True)
    assert got[date(2026, 9, 2)] == (124, 147, False)


def test_restart_day_is_split_and_folded_uncounted(spark, two_days):
    snaps, counters = two_days
    s = scan_snapshots(snaps)
    census = {r["log_time"]: r["restarted"] for r in segments.day_census(s).collect()}
    assert census[date(2026, 9, 1)] is True and census[date(2026, 9, 2)] is False
    seg = daily.segment_usage(families.statistic_series(counters), segments.day_bounds(s))
    day = daily.merge_segments(seg).where("instance_number = 2 AND log_time = '2026-09-01'")
    r = day.collect()[0]
    assert r["counted"] == "N" and r["comments"]
    # Before the restart: ids 100..109, 9 deltas of 5; after: 110..124, 14 deltas of 5.
    assert r["value"] == D("115.00")
    assert r["daily_min"] == D("5.00") and r["daily_max"] == D("5.00")
    assert r["begin_snap_id"] == 100 and r["end_snap_id"] == 124


def test_repeated_rows_do_not_change_daily_usage(spark, two_days):
    snaps, counters = two_days
    rows = daily.daily_statistic(scan_snapshots(snaps), counters).where(
        "instance_number = 1").orderBy("log_time").collect()
    assert [r["value"] for r in rows] == [D("240.00"), D("230.00")]
    assert all(r["daily_min"] == r["daily_max"] == D("10.00") for r in rows)


def test_null_reading_voids_both_neighbouring_deltas(spark):
    up = ts(1, 0).replace(month=8)
    snaps = spark.createDataFrame(snapshot_rows(1, 1, 1, 5, up), schemas.SNAPSHOTS)
    vals = [D(0), D(10), None, D(40), D(50)]
    counters = spark.createDataFrame([(i + 1, 1, 3, 3, "x", v) for i, v in enumerate(vals)],
                                     schemas.STAT_COUNTERS)
    d = daily.counter_deltas(families.statistic_series(counters),
                             segments.day_bounds(scan_snapshots(snaps)))
    deltas = {r["snap_id"]: r["delta"] for r in d.collect()}
    assert deltas == {2: D("10.00"), 3: None, 4: None, 5: D("10.00")}
    r = daily.daily_statistic(scan_snapshots(snaps), counters).collect()[0]
    assert r["value"] == D("50.00") and r["daily_avg"] == 10.0


def test_endpoint_total_is_close_minus_open(spark, two_days):
    snaps, counters = two_days
    e = endpoint.endpoint_statistic(scan_snapshots(snaps, "endpoint"), counters)
    rows = e.where("instance_number = 1").orderBy("log_time").collect()
    # Dated by snap_time: day 1 holds ids 100..122, extended to 123 on day 2.
    assert rows[0]["value"] == D("230.00")


def test_reset_rule_in_bucket_deltas(spark):
    up = ts(1, 0).replace(month=8)
    snaps = spark.createDataFrame(snapshot_rows(1, 1, 1, 30, up), schemas.SNAPSHOTS)
    vals = {1: D(100), 23: D(900), 24: D(5), 30: D(40)}
    counters = spark.createDataFrame([(k, 1, 3, 3, "x", v) for k, v in vals.items()],
                                     schemas.STAT_COUNTERS)
    got = {r["snap_time"].day: (r["open_snap_id"], r["delta"]) for r in
           drilldown.bucket_delta(snaps, counters).collect()}
    # Day 1 spans ids 1..24; the closing reading (5) is below the opening one
    # (100), so the counter restarted and the closing reading is the usage.
    assert got[1] == (1, D("5.00"))
    # Day 2 opens at id 25, which has no reading: it counts as 0, id NULL.
    assert got[2] == (None, D("40.00"))


def test_wait_seconds_round_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(D("1234565000.00"),), (D("-1234565000.00"),), (D("4999.99"),)],
                               "m decimal(28,2)")
    assert [r[0] for r in df.select(micros_to_seconds("m")).collect()] == [
        D("1234.57"), D("-1234.57"), D("0.00")]


def test_plain_number_text(spark):
    df = spark.createDataFrame([(D("178155338.70"),), (D("1415.00"),), (D("0.05"),), (D("100.10"),)],
                               "x decimal(38,2)")
    assert [r[0] for r in df.select(plain_number("x")).collect()] == [
        "178155338.7", "1415", "0.05", "100.1"]


def test_like_patterns_are_case_sensitive_and_literal_elsewhere(spark):
    df = spark.createDataFrame([("sorts (disk)", "STATISTIC"), ("Sorts (disk)", "STATISTIC"),
                                ("a_b", "EVENT"), ("axb", "EVENT"), (None, "EVENT")],
                               "name string, metric_type string")

    def hit(n, t):
        return sorted(r[0] for r in df.where(matches("name", "metric_type", n, t)).collect())

    assert hit("sorts%", "%") == ["sorts (disk)"]
    assert hit("a_b", "EVENT") == ["a_b", "axb"]
    assert hit("%", "STAT%") == ["Sorts (disk)", "sorts (disk)"]


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.HISTORY)


def _catalog(spark, pct=50, amt=10):
    return spark.createDataFrame(
        [("STATISTIC", "x", "Y", "auto", D(pct), D(amt), D(20), datetime(2026, 1, 1))],
        schemas.CATALOG)


def test_total_threshold_is_strict_and_exact(spark):
    """Five counted days of 100 give a threshold of 150, which 150 does not
    pass; with that day added the threshold is 162.5, which 162.51 passes."""
    rows = [(date(2026, 9, d), "STATISTIC", "x", 1, 1, 2, "Y", D(100), None, D(1), 1.0, D(2), None)
            for d in range(1, 6)]
    rows += [(date(2026, 9, 6), "STATISTIC", "x", 1, 1, 2, "Y", D("150.00"), None, D(1), 1.0,
              D(2), None),
             (date(2026, 9, 7), "STATISTIC", "x", 1, 1, 2, "Y", D("162.51"), None, D(1), 1.0,
              D(2), None)]
    w = alerts.check_daily_stats(_history(spark, rows), _catalog(spark))
    got = {r["log_time"].day: r["warning_type"] for r in w.collect()}
    assert got == {7: alerts.TOTAL}


def test_warmup_gate_counts_distinct_counted_days(spark):
    rows = [(date(2026, 9, d), "STATISTIC", n, 1, 1, 2, c, D(1), None, None, None, None, None)
            for d, n, c in [(1, "x", "Y"), (1, "y", "Y"), (2, "x", "N"), (3, "x", "Y")]]
    g = {r["log_time"].day: r["counted_days"] for r in
         alerts.warmup_gate(_history(spark, rows)).collect()}
    assert g == {1: 1, 2: 1, 3: 2}


def test_spike_score_is_a_ratio_with_a_zero_guard(spark):
    rows = [(date(2026, 9, 1), "STATISTIC", "x", 1, 1, 2, "Y", D(1), None, D(1), 2.0, D(10), None),
            (date(2026, 9, 2), "STATISTIC", "x", 1, 1, 2, "Y", D(1), None, D(3), 3.0, D(10), None),
            (date(2026, 9, 3), "STATISTIC", "x", 1, 1, 2, "Y", D(1), None, None, None, D(10), None)]
    got = {r["log_time"].day: r["spike_value"] for r in
           alerts.spike_score(_history(spark, rows)).collect()}
    assert got == {1: 8.0, 2: 0.0, 3: 0.0}


def test_parse_exports_inverts_export_warnings(spark):
    """Made-up warnings for the test: export them, wrap them in a job output
    with padding and mixed line breaks, and parse them back."""
    w = spark.createDataFrame(
        [(date(2026, 9, 3), "STAT CLASS", "Debug", 1, D("9482191.67"), None, 4536250.0, None,
          6804375.0, None, None, None, None, None, None, None, None, None,
          alerts.TOTAL, None),
         (date(2026, 9, 3), "EVENT", "disk request", 2, D(5), None, None, None, None, None, None,
          D("812.50"), None, None, D(400), 600.0, 2.5, D(20), alerts.DAILY_MAX, None)],
        "log_time date, metric_type string, name string, instance_number int, "
        "value decimal(28,2), min_value decimal(28,2), avg_value double, max_value decimal(28,2), "
        "high_threshold double, daily_min decimal(28,2), daily_avg double, "
        "daily_max decimal(28,2), min_daily_min decimal(28,2), avg_daily_avg double, "
        "max_daily_max decimal(28,2), daily_max_threshold double, spike_value double, "
        "spike_threshold decimal(28,2), warning_type string, comments string")
    lines = [r["line"] for r in reports.export_warnings(w).orderBy("name").collect()]
    assert lines[0] == "@|TOTAL THRESHOLD EXCEEDED|STAT CLASS|Debug|1|9482191.67|109% above avg|6804375|50% above avg|"
    output = "noise line\r\n" + lines[0].replace("|", "|  ") + "\r\n" + lines[1]
    jobs_df = spark.createDataFrame(
        [("db1", "database_instance", "CAPMON", "CAPACITY_EXPORT_DAILY", "export_warnings",
          datetime(2026, 9, 4, 1, 2, 3), output)], schemas.JOB_OUTPUTS)
    parsed = reports.parse_exports(jobs_df).orderBy("statistic_name").collect()
    assert [r["statistic_name"] for r in parsed] == ["Debug", "disk request"]
    assert parsed[0]["error_value"] == "9482191.67" and parsed[0]["job_time"] == "04-SEP-2026 01:02:03"
    assert parsed[1]["error_percent"] == "103% above max"


def test_spike_rule_labels_a_burst_day(spark):
    """Six calm days, then a day whose peak delta stands far above its average."""
    calm = [(date(2026, 9, d), "STATISTIC", "x", 1, 1, 2, "Y", D(100), None, D(4), 5.0, D(6), None)
            for d in range(1, 7)]
    burst = [(date(2026, 9, 7), "STATISTIC", "x", 1, 1, 2, "Y", D(120), None, D(4), 5.0,
              D(40), None)]
    j = alerts.spike_alerts(_history(spark, calm + burst), _catalog(spark, pct=50, amt=10))
    got = [(r["log_time"].day, r["observed"]) for r in j.collect()]
    assert got == [(7, 35.0)]
    w = alerts.check_daily_stats(_history(spark, calm + burst), _catalog(spark, pct=50, amt=10))
    # The peak (40) also beats 1.5 x the earlier peaks (6), which ranks first.
    assert [r["warning_type"] for r in w.collect()] == [alerts.DAILY_MAX]
    dead = alerts.spike_alerts(_history(spark, calm + burst), _catalog(spark), spike="as_written")
    assert dead.count() == 0


def test_report_subtotals_average_and_grand_sum(spark):
    report = spark.createDataFrame(
        [(1, "a", datetime(2026, 9, 1), D("2.00")), (1, "a", datetime(2026, 9, 2), D("4.00")),
         (2, "b", datetime(2026, 9, 1), D("9.00"))],
        "instance_number int, name string, snap_time timestamp_ntz, total_count decimal(28,2)")
    avg = {(r["level"], r["instance_number"], r["name"]): r["total_count"] for r in
           drilldown.report_subtotals(report, measure="total_count").collect()
           if r["level"] != "detail"}
    assert avg == {("name", 1, "a"): 3.0, ("name", 2, "b"): 9.0, ("all", None, None): 5.0}
    total = [r["total_count"] for r in drilldown.report_subtotals(
        report, measure="total_count", fn="sum").collect() if r["level"] == "all"]
    assert total == [15.0]


def test_metric_growth_is_the_least_squares_slope_of_counted_days(spark):
    values = [100, 130, 90, 170, 160, 210]
    rows = [(date(2026, 9, 1 + i), "STATISTIC", "logons", 1, 1, 2, "Y", D(v), None,
             None, None, None, None) for i, v in enumerate(values)]
    skipped = (date(2026, 9, 10), "STATISTIC", "logons", 1, 1, 2, "N", D(99999), None,
               None, None, None, None)
    h = _history(spark, rows + rows[:2] + [skipped])  # two exact repeats, one uncounted day
    r = history.metric_growth(h).collect()
    assert len(r) == 1
    slope, _ = np.polyfit(np.arange(len(values)), np.array(values, float), 1)
    assert r[0]["days"] == len(values)
    assert abs(r[0]["slope_per_day"] - slope) < 1e-9
    assert abs(r[0]["growth_pct_30d"] - slope * 30 * 100 / np.mean(values)) < 1e-9
    assert r[0]["last_day"] == date(2026, 9, 6)
