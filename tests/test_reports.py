"""Reports and drill-downs with expected values written out."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

from counterwatch import schemas
from counterwatch.operators import drilldown, reports, segments
from counterwatch.sources.tables import scan_snapshots

DAY = date(2026, 9, 1)
NOON = datetime(2026, 9, 1, 12)


def snapshot(snap_id, begin, end):
    return (snap_id, 1, datetime(2026, 8, 1), begin, end, end, end)


def test_digest_mails_each_day_to_every_recipient(spark):
    key = "log_time date, metric_type string, name string, instance_number int, "
    lines = spark.createDataFrame(
        [(DAY, "EVENT", "b", 1, "TOTAL", "second"), (DAY, "EVENT", "a", 1, "TOTAL", "first"),
         (DAY + timedelta(1), "EVENT", "a", 2, "TOTAL", "other day")], key + "warning_type string, line string")
    banner = spark.createDataFrame([(1, "# end"), (0, "# begin")], "seq int, line string")
    # Addresses made up for the test.
    to = spark.createDataFrame([("ops@example.org",), ("dba@example.org",)], "email_address string")
    found = reports.alert_digest(lines, banner, to, "FLEET", "host1").orderBy("log_time").collect()
    assert [r.body for r in found] == ["# begin\n# end\nfirst\nsecond", "# begin\n# end\nother day"]
    assert {r.sender for r in found} == {"fleet@host1"}
    assert all(sorted(r.recipients.split(",")) == ["dba@example.org", "ops@example.org"] for r in found)
    assert reports.alert_digest(lines, banner, to.limit(0), "FLEET", "host1").count() == 0


def test_a_record_cut_short_has_no_last_field(spark):
    # The second record is cut short on purpose.
    output = "noise@|TOTAL|EVENT|a|1|5|6% above avg|3|2% above avg|@|TOTAL|EVENT|b|1|5"
    row = ("db1", "database_instance", "CAPMON", "CAPACITY_EXPORT_1", "export_warnings", NOON, output)
    found = reports.parse_exports(spark.createDataFrame([row], schemas.JOB_OUTPUTS)).collect()
    assert sorted((r.statistic_name, r.instance, r.error_value, r.threshold_value) for r in found) == [
        ("a", "1", "5", "3"), ("b", "1", None, None)]


def test_an_interval_across_midnight_covers_both_days(spark):
    snaps = spark.createDataFrame(
        [snapshot(1, NOON, datetime(2026, 9, 1, 23, 30)),
         snapshot(2, datetime(2026, 9, 1, 23, 30), datetime(2026, 9, 2, 0, 30))], schemas.SNAPSHOTS)
    found = segments.instance_coverage(scan_snapshots(snaps)).orderBy("log_time").collect()
    assert [(r.snapshots, float(r.covered_hours), float(r.longest_gap_hours)) for r in found] == [
        (2, 12.0, 12.0), (0, 0.5, 23.5)]


def test_a_wait_class_is_that_of_the_closing_reading(spark):
    snaps = spark.createDataFrame([snapshot(i, NOON + timedelta(hours=i), NOON + timedelta(hours=i + 1)) for i in (1, 2, 3)],
                                  schemas.SNAPSHOTS)
    second = D(1_000_000)
    waits = [(1, 1, "moved", "Old", second, D(1)), (2, 1, "moved", "Between", 2 * second, D(1)), (3, 1, "moved", "New", 5 * second, D(1)),
             (3, 1, "moved", "New", 5 * second, D(1)), (1, 1, "gone", "Old", second, D(1)), (3, 1, "came", "New", 3 * second, D(1))]
    counters = spark.createDataFrame(waits, schemas.WAIT_COUNTERS)
    found = drilldown.wait_class_events_by_day(snaps, counters).collect()
    assert sorted((r.name, r.wait_class, r.time_waited_sec) for r in found) == [
        ("came", "New", D(3)), ("gone", "Old", D(0)), ("moved", "New", D(4))]
    classes = drilldown.wait_class_by_day(snaps, counters).collect()
    assert sorted((r.wait_class, r.time_waited_sec) for r in classes) == [("New", D(7)), ("Old", D(0))]
