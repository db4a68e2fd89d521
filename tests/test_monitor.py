"""Whole runs: reruns change nothing, the stream equals the batch run, and the
plans stay inside Spark's own operators."""

import pytest
from pyspark.sql import functions as F

from counterwatch.operators import alerts, daily, history
from counterwatch.operators.alerts import WARNING_COLUMNS
from counterwatch.operators.daily import DAILY_COLUMNS
from counterwatch.operators.segments import day_bounds
from counterwatch.plans.monitor import Monitor, Settings, Sources, day_list
from counterwatch.sources.store import Store
from counterwatch.sources.tables import scan_snapshots
from counterwatch.streaming.incremental import IncrementalMonitor, snapshot_stream


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def monitor(spark, folder, profile="interval"):
    return Monitor(Sources.from_folder(spark, folder), Store.fresh(spark),
                   Settings(profile=profile)).adopt()


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("profile", ["interval", "endpoint"])
def test_nightly_rerun_changes_nothing(spark, small, profile):
    m = monitor(spark, small, profile)
    days = m.pending_days()[-4:]
    assert days
    first = rows_of(m.nightly_collection(days), WARNING_COLUMNS)
    h1, w1 = rows_of(m.history(), DAILY_COLUMNS), rows_of(m.warnings(), WARNING_COLUMNS)
    second = rows_of(m.nightly_collection(days), WARNING_COLUMNS)
    assert first == second
    assert h1 == rows_of(m.history(), DAILY_COLUMNS)
    assert w1 == rows_of(m.warnings(), WARNING_COLUMNS)


def test_day_by_day_equals_all_days_at_once(spark, small):
    m1, m2 = monitor(spark, small), monitor(spark, small)
    days = m1.pending_days()[:3]
    m1.nightly_collection(days)
    for d in days:
        m2.nightly_collection([d])
    assert rows_of(m1.history(), DAILY_COLUMNS) == rows_of(m2.history(), DAILY_COLUMNS)
    assert rows_of(m1.warnings(), WARNING_COLUMNS) == rows_of(m2.warnings(), WARNING_COLUMNS)


def all_finished_days(m):
    return day_list(daily.finished_days(day_bounds(m.snapshots())))


@pytest.mark.parametrize("profile", ["interval", "endpoint"])
def test_stream_equals_batch(spark, small, tmp_path, profile):
    """The stream recomputes every finished day it sees, so it matches a batch
    run over all finished days (including ones history already held), also when days
    come one batch after another, some of them late, and old history expires between."""
    batch = monitor(spark, small, profile)
    batch.nightly_collection(all_finished_days(batch))
    streamed = monitor(spark, small, profile)
    day = F.dayofmonth("begin_interval_time") + 31 * F.month("begin_interval_time")
    late = F.xxhash64("snap_id") % 50 == 0
    snapshots = streamed.src.snapshots.withColumn("part", F.when(late, 2).otherwise((day > 31 * 9 + 20).cast("int")))
    for part in range(3):
        rows = snapshots.where(F.col("part") == part).drop("part").coalesce(1)
        rows.write.mode("append").parquet(str(tmp_path / "feed"))
    inc = IncrementalMonitor(streamed)
    checkpoint = f"{streamed.store.root}/_checkpoint"
    stream = lambda: snapshot_stream(spark, str(tmp_path / "feed"), "*.parquet")
    inc.start(stream(), checkpoint).awaitTermination()
    # A restart from the checkpoint finds nothing new and changes nothing.
    before = rows_of(streamed.warnings(), WARNING_COLUMNS)
    inc.start(stream(), checkpoint).awaitTermination()
    assert rows_of(streamed.warnings(), WARNING_COLUMNS) == before
    assert rows_of(streamed.history(), DAILY_COLUMNS) == rows_of(batch.history(), DAILY_COLUMNS)
    assert before == rows_of(batch.warnings(), WARNING_COLUMNS)


def test_a_run_writes_only_its_own_days(spark, small):
    m = monitor(spark, small)
    days = m.pending_days()
    m.nightly_collection(days[:2], report=False, digest=False)

    def files(table, but=()):
        held = m.store.read(table).where(~F.col("log_time").isin(list(but)) if but else F.lit(True))
        return {(r[0], r[1]) for r in held.select("log_time", F.col("_metadata.file_path")).distinct().collect()}

    for table in ("history", "warnings"):
        before = files(table)
        m.nightly_collection(days[2:3], report=False, digest=False)
        assert files(table, days[2:3]) == {f for f in before if f[0] != days[2]}
    written = m.store.live("history")[-1]
    assert written[2] == days[2:3]
    assert spark.read.parquet(f"{m.store.root}/history/_write={written[0]}").select("log_time").distinct().count() == 1


def test_a_day_that_ends_up_empty_is_gone(spark, small):
    m = monitor(spark, small)
    day = m.history().agg(F.max("log_time")).first()[0]
    m.delete_day(day)
    again = Store(spark, m.store.root)  # as another session reads it
    assert again.read("history").where(F.col("log_time") == F.lit(day)).count() == 0
    assert again.read("history").count() == m.src.metric_history.distinct().where(F.col("log_time") != F.lit(day)).count()


def test_a_correction_shows_what_changes_and_repeating_it_nothing(spark, sf001):
    m = monitor(spark, sf001)
    day = m.store_warnings(m.history(), day_list(m.history())).agg(F.max("log_time")).first()[0]
    day = m.warnings().where(F.col("log_time") < F.lit(day)).agg(F.max("log_time")).first()[0]
    stored = {tuple(r[:4]): r.warning_type for r in m.warnings().collect()}
    changed = {tuple(r[:4]): (r.old_type, r.new_type) for r in m.correct_day("exclude", day).collect()}
    assert changed and min(k[0] for k in changed) == day
    after = {tuple(r[:4]): r.warning_type for r in m.warnings().collect()}
    assert changed == {k: (stored.get(k), after.get(k)) for k in stored | after if stored.get(k) != after.get(k)}
    assert not [k for k in after if k[0] == day]
    assert m.correct_day("exclude", day).count() == 0


def test_backfill_twice_adds_nothing(spark, small):
    m = monitor(spark, small)
    once = rows_of(m.backfill(), DAILY_COLUMNS)
    for counters in ("stat_counters", "wait_counters", "time_counters"):
        m.src.tables[counters] = None  # a second run that read them would fail
    assert once == rows_of(m.backfill(), DAILY_COLUMNS)


def test_install_seeds_monitored_defaults_and_backfills(spark, small):
    m = Monitor(Sources.from_folder(spark, small), Store.fresh(spark), Settings())
    h = m.install("2026-10-06 01:00:00")
    on = {(r[0], r[1]) for r in m.catalog().where("monitored = 'Y'").select(
        "metric_type", "name").collect()}
    assert ("OS STAT", "CPU Used") in on and ("STAT CLASS", "User") in on
    assert not [k for k in on if k[0] == "EVENT"]
    kinds = {r[0] for r in h.select("metric_type").distinct().collect()}
    assert {"STAT CLASS", "WAIT CLASS", "OS STAT"} <= kinds


def test_populate_hist_is_idempotent_and_replaces_only_its_days(spark, small):
    m = monitor(spark, small)
    days = m.pending_days()[:2]
    fresh = m.collect_days(days)
    h0 = m.history()
    once = history.populate_hist(h0, fresh, m.catalog(), days)
    twice = history.populate_hist(once, fresh, m.catalog(), days)
    assert rows_of(once, DAILY_COLUMNS) == rows_of(twice, DAILY_COLUMNS)
    outside = F.col("log_time").isin(days) == F.lit(False)
    assert rows_of(once.where(outside), DAILY_COLUMNS) == rows_of(h0.distinct().where(outside),
                                                            DAILY_COLUMNS)


def test_report_has_banner_and_one_line_per_warning(spark, small):
    m = monitor(spark, small)
    warned = alerts.check_daily_stats(m.history(), m.catalog())
    day = warned.agg(F.max("log_time")).first()[0]
    today = warned.where(F.col("log_time") == day)
    path = m.write_reports(today, [day])
    text = [r[0] for r in spark.read.text(path).collect()]
    assert text[0] == "#" * 80
    assert sum(1 for t in text if not t.startswith("#")) == today.count()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def test_core_plans_stay_in_the_jvm(spark, small):
    m = monitor(spark, small)
    plans = [m.collect_days(None), alerts.check_daily_stats(m.history(), m.catalog()),
             daily.daily_stat_class(scan_snapshots(m.src.snapshots), m.src.stat_counters,
                                    m.src.stat_names)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert not [f for f in FORBIDDEN if f in text], text


@pytest.mark.parametrize("profile", ["interval", "endpoint"])
def test_collecting_some_days_equals_collecting_all_then_filtering(spark, small, profile):
    """Chosen days read a narrowed id range and a pushed-down day filter, yet
    each day still closes at the next day's first snapshot."""
    m = monitor(spark, small, profile)
    days = m.pending_days()
    pick = [days[0], days[len(days) // 2], days[-1]]
    some = rows_of(m.collect_days(pick), DAILY_COLUMNS)
    every = rows_of(m.collect_days(None).where(F.col("log_time").isin(pick)), DAILY_COLUMNS)
    assert some and some == every


def test_continuous_stream_stops_on_request(spark, small):
    streamed = monitor(spark, small)
    inc = IncrementalMonitor(streamed)
    q = inc.start(snapshot_stream(spark, small), f"{streamed.store.root}/_cp",
                  available_now=False, every="1 second")
    q.processAllAvailable()
    inc.stop()
    assert not q.isActive
    batch = monitor(spark, small)
    batch.nightly_collection(all_finished_days(batch))
    assert rows_of(streamed.warnings(), WARNING_COLUMNS) == rows_of(batch.warnings(), WARNING_COLUMNS)


def test_excluding_a_day_clears_its_warnings(spark, small):
    m = monitor(spark, small)
    days = [r[0] for r in m.history().select("log_time").distinct().collect()]
    before = m.store_warnings(m.history(), days)
    day = before.agg(F.max("log_time")).first()[0]
    hist = m.store.write("history", history.exclude_stats(m.history(), m.catalog(), day), DAILY_COLUMNS)
    assert m.store_warnings(hist, [day]).count() == 0


def test_only_finished_days_are_collected_and_the_rest_follows(spark, small):
    src = Sources.from_folder(spark, small)
    snaps = scan_snapshots(src.snapshots, "interval")
    late = snaps.agg(F.min("instance_number")).first()[0]
    day = snaps.agg(F.date_sub(F.max("log_time"), 5)).first()[0]
    cut = src.snapshots.where((F.col("instance_number") != late) | (F.to_date("begin_interval_time") <= F.lit(day)))
    m = Monitor(src.with_snapshots(cut), Store.fresh(spark), Settings()).adopt()
    here = (F.col("log_time") == F.lit(day)) & (F.col("instance_number") == late)
    m.nightly_collection(report=False, digest=False)
    assert m.history().where(here).count() == 0
    m.src = src
    assert day in m.pending_days()
    m.nightly_collection([day], report=False, digest=False, finished=True)
    assert m.history().where(here).count() > 0


def test_an_unreadable_version_log_is_not_an_empty_store(spark, tmp_path):
    assert not Store(spark, str(tmp_path / "nothing")).has("warnings")
    log = tmp_path / "store" / "_versions"
    log.mkdir(parents=True)
    (log / "part-0.parquet").write_text("not a Parquet file; made up for this test")
    with pytest.raises(Exception, match="part-0"):
        Store(spark, str(tmp_path / "store")).has("warnings")


def test_unmonitored_counters_are_dropped_before_the_first_shuffle(spark, small):
    m = monitor(spark, small)
    plan = m.collect_days(None)._jdf.queryExecution().optimizedPlan().toString()
    copies = [part for part in plan.split("Aggregate [")[1:] if part.startswith("event_name#")]
    assert copies and all("LeftSemi" in part.split("Relation")[0] for part in copies)
