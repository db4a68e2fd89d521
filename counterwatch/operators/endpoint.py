"""Endpoint profile: a day's usage is the closing reading minus the opening one.

Only two snapshots per segment matter, so every other reading is dropped
(``at_ends``) before copies are removed or anything is rolled up.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterwatch.operators import families
from counterwatch.operators.daily import (
    DAILY_COLUMNS,
    monitored_keys,
    monitored_series,
    names_of,
    narrow_to,
    select_days,
)
from counterwatch.operators.segments import SEGMENT, day_bounds, endpoint_ids
from counterwatch.schemas import AMOUNT

ENDPOINT_COLUMNS = ["log_time", "metric_type", "name", "instance_number", "startup_time",
                    "begin_snap_id", "end_snap_id", "value"]


def at_ends(counters: DataFrame, bounds: DataFrame) -> DataFrame:
    """The counters read at a segment's opening or closing snapshot."""
    ids = endpoint_ids(bounds).select("instance_number", "snap_id")
    return counters.join(ids, ["instance_number", "snap_id"], "left_semi")


def endpoint_usage(series: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per series and segment: reading at ``end_snap_id`` minus reading at
    ``begin_snap_id``, NULL readings as 0, negatives kept. A series missing at
    either endpoint gives no row; a one-snapshot segment gives 0.

    Exact repeats need no extra pass: ``max`` over identical copies is the copy.
    """
    zero = F.lit(0).cast(AMOUNT)
    ends = series.join(endpoint_ids(bounds), ["instance_number", "snap_id"])
    is_open, is_close = F.col("role") == "open", F.col("role") == "close"
    g = (ends.groupBy("metric_type", "name", *SEGMENT, "begin_snap_id", "end_snap_id")
         .agg(F.max(F.when(is_open, F.coalesce("value", zero))).alias("opening"),
              F.max(F.when(is_close, F.coalesce("value", zero))).alias("closing"),
              F.max(is_open).alias("has_open"), F.max(is_close).alias("has_close")))
    return (g.where(F.col("has_open") & F.col("has_close"))
            .select(*ENDPOINT_COLUMNS[:4], "startup_time", "begin_snap_id", "end_snap_id",
                    (F.col("closing") - F.col("opening")).cast(AMOUNT).alias("value")))


def _bounds(snaps, days=None):
    """Endpoint bounds: ``snaps`` must be dated by snap_time (profile 'endpoint')."""
    b = day_bounds(snaps)
    return b if days is None else b.where(F.col("log_time").isin(list(days)))


def endpoint_statistic(snaps, stat_counters, days=None) -> DataFrame:
    """Daily total of each statistic per segment."""
    bounds = _bounds(snaps, days)
    return endpoint_usage(families.statistic_series(at_ends(stat_counters, bounds)),
                          bounds)


def endpoint_stat_class(snaps, stat_counters, stat_names, days=None) -> DataFrame:
    """Daily total of each statistic class per segment; members joined on
    statistic_no, memory statistics included."""
    bounds = _bounds(snaps, days)
    series = families.stat_class_series(at_ends(stat_counters, bounds), stat_names,
                                        exclude_like=None, key="statistic_no")
    return endpoint_usage(series, bounds)


def endpoint_event(snaps, wait_counters, days=None) -> DataFrame:
    """Daily wait time of each event per segment, in microseconds."""
    bounds = _bounds(snaps, days)
    return endpoint_usage(families.event_series(at_ends(wait_counters, bounds)), bounds)


def endpoint_wait_class(snaps, wait_counters, event_names, days=None) -> DataFrame:
    """Daily wait time of each non-idle wait class per segment, in seconds, the
    class taken from the event dictionary."""
    bounds = _bounds(snaps, days)
    return endpoint_usage(families.wait_class_series(at_ends(wait_counters, bounds), event_names),
                          bounds)


def endpoint_cpu_usage(series: DataFrame, bounds: DataFrame) -> DataFrame:
    """CPU Used per segment: every segment yields a row, with a NULL value when
    either endpoint has no cpu counter."""
    usage = endpoint_usage(series, bounds).select(*SEGMENT, "value")
    return (bounds.join(usage, SEGMENT, "left")
            .select("log_time", F.lit("OS STAT").alias("metric_type"),
                    F.lit("CPU Used").alias("name"), "instance_number", "startup_time",
                    "begin_snap_id", "end_snap_id", "value"))


def endpoint_cpu(snaps, time_counters, time_names, days=None) -> DataFrame:
    """Daily CPU Used per segment, in seconds."""
    bounds = _bounds(snaps, days)
    return endpoint_cpu_usage(families.cpu_series(at_ends(time_counters, bounds), time_names),
                              bounds)


def endpoint_segments(stat_counters, wait_counters, time_counters, stat_names, event_names,
                      time_names, bounds, catalog, name_like="%", type_like="%") -> DataFrame:
    """Segment rows of all five endpoint families, monitored metrics only."""
    keys = monitored_keys(catalog, name_like, type_like)
    stat_counters, wait_counters, time_counters = (
        at_ends(c, bounds) for c in (stat_counters, wait_counters, time_counters))
    fams = (families.statistic_series(stat_counters, names_of(keys, "STATISTIC"))
            .unionByName(families.stat_class_series(stat_counters, stat_names,
                                                    exclude_like=None, key="statistic_no",
                                                    names=names_of(keys, "STAT CLASS")))
            .unionByName(families.event_series(wait_counters, names_of(keys, "EVENT")))
            .unionByName(families.wait_class_series(wait_counters, event_names,
                                                    names_of(keys, "WAIT CLASS"))))
    usage = endpoint_usage(monitored_series(fams, catalog, name_like, type_like), bounds)
    cpu = monitored_series(
        endpoint_cpu_usage(families.cpu_series(time_counters, time_names), bounds),
        catalog, name_like, type_like)
    return usage.unionByName(cpu)


def endpoint_populate_daily(snaps, stat_counters, wait_counters, time_counters, stat_names,
                            event_names, time_names, catalog, days=None, name_like="%",
                            type_like="%", finished=False) -> DataFrame:
    """Endpoint-profile daily rows for the chosen days: a single segment is
    copied as counted, several are summed (NULL as 0) and flagged with a note.
    Interval-only measures are NULL."""
    bounds = select_days(day_bounds(snaps), days, finished)
    stat_counters, wait_counters, time_counters = narrow_to(
        bounds, days, stat_counters, wait_counters, time_counters)
    seg = endpoint_segments(stat_counters, wait_counters, time_counters, stat_names,
                            event_names, time_names, bounds, catalog, name_like, type_like)
    zero = F.lit(0).cast(AMOUNT)
    m = (seg.groupBy("log_time", "metric_type", "name", "instance_number")
         .agg(F.count("*").alias("segments"),
              F.sum(F.coalesce("value", zero)).alias("value_sum"),
              F.first("value").alias("one_value"),
              F.min("begin_snap_id").alias("begin_snap_id"),
              F.max_by("end_snap_id", "begin_snap_id").alias("end_snap_id"),
              F.max_by("startup_time", "begin_snap_id").alias("startup_time")))
    single = F.col("segments") == 1
    out = m.select(
        "log_time", "metric_type", "name", "instance_number", "begin_snap_id", "end_snap_id",
        F.when(single, "Y").otherwise("N").alias("counted"),
        F.when(single, F.col("one_value")).otherwise(F.col("value_sum")).cast(AMOUNT)
        .alias("value"),
        "startup_time",
        F.lit(None).cast(AMOUNT).alias("daily_min"), F.lit(None).cast("double").alias("daily_avg"),
        F.lit(None).cast(AMOUNT).alias("daily_max"),
        F.when(single, F.lit(None).cast("string"))
        .otherwise(F.format_string("instance restarted: %d segments summed", F.col("segments")))
        .alias("comments"))
    return out.select(*DAILY_COLUMNS)
