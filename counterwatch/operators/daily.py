"""Interval profile: daily usage per series from consecutive snapshot deltas.

One kernel serves all five families. Readings meet their segment through an
equi-join on slices of ids (see ``within_segments``), are
clustered once by series and day, and then the lag window, the per-segment
summary and the fold of a day's segments all reuse that one shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.functions.columns import matches
from counterwatch.operators import families
from counterwatch.operators.segments import day_bounds, within_segments
from counterwatch.schemas import AMOUNT
from counterwatch.sources.tables import clustered

SERIES_DAY = ["metric_type", "name", "instance_number", "log_time"]
SERIES_SEGMENT = SERIES_DAY + ["startup_time"]

DAILY_COLUMNS = ["log_time", "metric_type", "name", "instance_number", "begin_snap_id",
                 "end_snap_id", "counted", "value", "startup_time", "daily_min", "daily_avg",
                 "daily_max", "comments"]

SEGMENT_COLUMNS = ["log_time", "metric_type", "name", "instance_number", "startup_time",
                   "begin_snap_id", "end_snap_id", "value", "daily_min", "daily_avg", "daily_max"]


def _readings(series: DataFrame, bounds: DataFrame, rows: int = 0) -> DataFrame:
    """Series readings inside each segment's bounds, clustered by series and day,
    with exact repeats dropped.

    Copies of a reading are identical rows, so ``distinct`` drops them with a
    hash aggregate that reuses the clustering (no sort-based ``first``).
    The clustering leaves out ``metric_type``: it is often a literal, which
    the planner folds into the hash expression, and then neither the
    ``distinct``, the lag window nor the day fold could reuse it. Name,
    instance and day are a subset of all their keys, so each reuses it.
    ``rows``, the number of counter rows behind the series, sets the number of tasks.
    """
    inside = within_segments(series, bounds, rows).select(*SERIES_SEGMENT, "snap_id", "value")
    return clustered(inside, rows, "name", "instance_number", "log_time").distinct()


def _with_deltas(readings: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES_SEGMENT).orderBy("snap_id")
    return readings.withColumn("delta", (F.col("value") - F.lag("value").over(w)).cast(AMOUNT))


def readings_with_deltas(series: DataFrame, bounds: DataFrame, rows: int = 0) -> DataFrame:
    """Readings inside the bounds, each with its delta and the snap_id before it.
    ``rows``: see ``_readings``."""
    w = Window.partitionBy(*SERIES_SEGMENT).orderBy("snap_id")
    return _with_deltas(_readings(series, bounds, rows)).withColumn("previous_id", F.lag("snap_id").over(w))


def counter_deltas(series: DataFrame, bounds: DataFrame, rows: int = 0) -> DataFrame:
    """Each reading minus the previous one per series and segment, with the
    series' first reading and its first and last snap_id in the bounds.

    NULL readings void the deltas beside them; negative deltas stay; gaps are
    bridged without scaling by time. ``rows``: see ``_readings``.
    """
    whole = (Window.partitionBy(*SERIES_SEGMENT).orderBy("snap_id")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    d = _with_deltas(_readings(series, bounds, rows))
    d = d.select("*", F.first("value").over(whole).alias("first_reading"),
                 F.min("snap_id").over(whole).alias("first_snap_id"),
                 F.max("snap_id").over(whole).alias("last_snap_id"),
                 F.row_number().over(Window.partitionBy(*SERIES_SEGMENT).orderBy("snap_id"))
                 .alias("pos"))
    return d.where(F.col("pos") > 1).select(
        "instance_number", "log_time", "startup_time", "name", "snap_id",
        F.col("value").alias("reading"), "delta", "first_reading", "first_snap_id",
        "last_snap_id")


def segment_usage(series: DataFrame, bounds: DataFrame, rows: int = 0) -> DataFrame:
    """Per series and segment: the total, and min/avg/max of the interval deltas.

    The total is the largest reading that has a delta minus the first reading
    in the bounds. A segment without any non-NULL delta gives no row. The
    exact delta sum and count are kept so a day's segments can be pooled.
    ``rows``: see ``_readings``.
    """
    d = _with_deltas(_readings(series, bounds, rows))
    has_delta = F.col("delta").isNotNull()
    seg = (d.groupBy(*SERIES_SEGMENT)
           .agg(F.min_by("value", "snap_id").alias("first_reading"),
                F.max(F.when(has_delta, F.col("value"))).alias("top_reading"),
                F.min("snap_id").alias("begin_snap_id"), F.max("snap_id").alias("end_snap_id"),
                F.min("delta").alias("daily_min"), F.max("delta").alias("daily_max"),
                F.sum("delta").alias("delta_sum"), F.count("delta").alias("delta_count"))
           .where(F.col("delta_count") > 0))
    return seg.select(
        *SERIES_SEGMENT, "begin_snap_id", "end_snap_id",
        (F.col("top_reading") - F.col("first_reading")).cast(AMOUNT).alias("value"),
        F.col("daily_min").cast(AMOUNT), F.col("daily_max").cast(AMOUNT),
        (F.col("delta_sum").cast("double") / F.col("delta_count")).alias("daily_avg"),
        "delta_sum", "delta_count")


def _segment_rows(segments: DataFrame) -> DataFrame:
    return segments.select(*SEGMENT_COLUMNS)


def _bounds(snaps: DataFrame, days=None) -> DataFrame:
    b = day_bounds(snaps)
    return b if days is None else b.where(F.col("log_time").isin(list(days)))


def daily_statistic(snaps, stat_counters, days=None) -> DataFrame:
    """Segment rows of each raw statistic."""
    return _segment_rows(segment_usage(families.statistic_series(stat_counters),
                                       _bounds(snaps, days), stat_counters.count()))


def daily_stat_class(snaps, stat_counters, stat_names, days=None) -> DataFrame:
    """Segment rows of each statistic class (members summed per snapshot first)."""
    return _segment_rows(segment_usage(families.stat_class_series(stat_counters, stat_names),
                                       _bounds(snaps, days), stat_counters.count()))


def daily_event(snaps, wait_counters, days=None) -> DataFrame:
    """Segment rows of each wait event, in microseconds, Idle events included."""
    return _segment_rows(segment_usage(families.event_series(wait_counters),
                                       _bounds(snaps, days), wait_counters.count()))


def daily_wait_class(snaps, wait_counters, days=None) -> DataFrame:
    """Segment rows of each non-idle wait class, in seconds."""
    return _segment_rows(segment_usage(families.wait_class_series(wait_counters),
                                       _bounds(snaps, days), wait_counters.count()))


def daily_cpu(snaps, time_counters, days=None) -> DataFrame:
    """Segment rows of CPU Used, in seconds."""
    return _segment_rows(segment_usage(families.cpu_series(time_counters),
                                       _bounds(snaps, days), time_counters.count()))


def merge_segments(segments: DataFrame, restart_stats: str = "pooled") -> DataFrame:
    """Fold a day's segment rows of one series and instance into one daily row.

    One segment passes through as counted. Several mean the instance
    restarted that day: values are summed (NULL as 0), the ids span from the
    earliest segment to the latest, ``startup_time`` is the latest's, the row
    is marked uncounted and carries a note. ``restart_stats='pooled'`` takes
    min/avg/max over all the day's deltas (needs ``delta_sum`` and
    ``delta_count`` from ``segment_usage``); ``'as_written'`` combines P, the
    sum of earlier segment totals, with L, the last one's, as least(P, L),
    (P + L) / 2 and greatest(P, L).
    """
    zero = F.lit(0).cast(AMOUNT)
    aggs = [F.count("*").alias("segments"),
            F.sum(F.coalesce("value", zero)).alias("value_sum"),
            F.min_by("value", "begin_snap_id").alias("first_value"),
            F.max_by("value", "begin_snap_id").alias("last_value"),
            F.min("begin_snap_id").alias("begin_snap_id"),
            F.max_by("end_snap_id", "begin_snap_id").alias("end_snap_id"),
            F.max_by("startup_time", "begin_snap_id").alias("startup_time"),
            F.min("daily_min").alias("pool_min"), F.max("daily_max").alias("pool_max"),
            F.first("daily_min").alias("one_min"), F.first("daily_max").alias("one_max"),
            F.first("daily_avg").alias("one_avg")]
    pooled = "delta_sum" in segments.columns
    if pooled:
        aggs += [F.sum("delta_sum").alias("pool_sum"), F.sum("delta_count").alias("pool_count")]
    m = segments.groupBy(*SERIES_DAY).agg(*aggs)
    single = F.col("segments") == 1
    if restart_stats == "as_written":
        last = F.coalesce("last_value", zero)
        earlier = (F.col("value_sum") - last).cast(AMOUNT)
        many_min, many_max = F.least(earlier, last), F.greatest(earlier, last)
        many_avg = (earlier + last).cast("double") / 2
    elif pooled:
        many_min, many_max = F.col("pool_min"), F.col("pool_max")
        many_avg = F.col("pool_sum").cast("double") / F.col("pool_count")
    else:
        many_min = many_max = F.lit(None).cast(AMOUNT)
        many_avg = F.lit(None).cast("double")
    return m.select(
        "log_time", "metric_type", "name", "instance_number", "begin_snap_id", "end_snap_id",
        F.when(single, "Y").otherwise("N").alias("counted"),
        F.when(single, F.col("first_value")).otherwise(F.col("value_sum")).cast(AMOUNT)
        .alias("value"),
        "startup_time",
        F.when(single, F.col("one_min")).otherwise(many_min).cast(AMOUNT).alias("daily_min"),
        F.when(single, F.col("one_avg")).otherwise(many_avg).cast("double").alias("daily_avg"),
        F.when(single, F.col("one_max")).otherwise(many_max).cast(AMOUNT).alias("daily_max"),
        F.when(single, F.lit(None).cast("string"))
        .otherwise(F.format_string("instance restarted: %d segments summed", F.col("segments")))
        .alias("comments"))


def monitored_keys(catalog: DataFrame, name_like: str = "%", type_like: str = "%",
                   monitored_only: bool = True) -> DataFrame:
    """Distinct ``(metric_type, name)`` of catalog rows selected by the patterns."""
    c = catalog.where(matches("name", "metric_type", name_like, type_like))
    if monitored_only:
        c = c.where(F.col("monitored") == "Y")
    return c.select("metric_type", "name").distinct()


def monitored_series(rows: DataFrame, catalog: DataFrame, name_like: str = "%",
                     type_like: str = "%", monitored_only: bool = True) -> DataFrame:
    """Keep rows whose (metric_type, name) is selected in the catalog.

    An inner join with the distinct selected keys (a bounded dimension
    table), so it filters like a semi-join without being pushed
    into union branches whose keys are constants, where it would lose its
    equi-key. Applied after class rollups, so unmonitored members still feed
    their classes.
    """
    keys = monitored_keys(catalog, name_like, type_like, monitored_only)
    return rows.join(keys, ["metric_type", "name"]).select(*rows.columns)


def names_of(keys: DataFrame, metric_type: str) -> DataFrame:
    """The names of one metric type among ``(metric_type, name)`` keys."""
    return keys.where(F.col("metric_type") == metric_type).select("name")


def interval_series(stat_counters, wait_counters, time_counters, stat_names,
                    keys: DataFrame) -> DataFrame:
    """The interval-profile families in one long table: the metrics of ``keys``,
    and CPU Used in any case."""
    return (families.statistic_series(stat_counters, names_of(keys, "STATISTIC"))
            .unionByName(families.stat_class_series(stat_counters, stat_names,
                                                    names=names_of(keys, "STAT CLASS")))
            .unionByName(families.event_series(wait_counters, names_of(keys, "EVENT")))
            .unionByName(families.wait_class_series(wait_counters,
                                                    names=names_of(keys, "WAIT CLASS")))
            .unionByName(families.cpu_series(time_counters)))


def last_days(dated: DataFrame) -> DataFrame:
    """The latest day of each instance."""
    return dated.groupBy("instance_number").agg(F.max("log_time").alias("last_day"))


def finished_days(bounds: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Segments of days that are over: their instance has a snapshot on a later day.
    ``last`` (see ``last_days``) is needed where the bounds leave out later days."""
    return (bounds.join(last_days(bounds) if last is None else last, "instance_number")
            .where(F.col("log_time") < F.col("last_day")).drop("last_day"))


def select_days(bounds: DataFrame, days, finished: bool | DataFrame = False) -> DataFrame:
    """Bounds of the chosen days: ``None`` means finished days, ``'all'`` every
    snapshot day, otherwise an iterable of dates. ``finished`` leaves out
    instances whose day isn't over yet, by their last day in the bounds or, as a
    DataFrame, in ``last_days``."""
    if isinstance(finished, DataFrame):
        bounds = finished_days(bounds, finished)
    elif finished or days is None:
        bounds = finished_days(bounds)
    if days is None:
        return bounds
    if isinstance(days, str) and days == "all":
        return bounds
    return bounds.where(F.col("log_time").isin(list(days)))


def id_range(bounds: DataFrame):
    """The overall (lowest, highest) snap_id of some bounds, or None if empty.

    Two numbers from an aggregate over the small bounds table; pushed to the
    counter scans so a run for a few days reads only their row groups.
    """
    r = bounds.agg(F.min("begin_snap_id").alias("lo"), F.max("end_snap_id").alias("hi")).first()
    return None if r is None or r["lo"] is None else (r["lo"], r["hi"])


def within_ids(counters: DataFrame, rng) -> DataFrame:
    """Counters whose snap_id lies in ``rng``; no rows when ``rng`` is None.

    A coarse pre-filter that Parquet can push down; the segment join then
    keeps exactly the ids of each instance's segments.
    """
    if rng is None:
        return counters.where(F.lit(False))
    return counters.where(F.col("snap_id").between(rng[0], rng[1]))


def narrow_to(bounds: DataFrame, days, *counters):
    """Counter tables restricted to the id range of explicitly chosen days.

    With ``days`` None or 'all' most ids are needed anyway, so the tables are
    returned unchanged and no extra job runs.
    """
    if days is None or (isinstance(days, str) and days == "all"):
        return counters
    rng = id_range(bounds)
    return tuple(within_ids(c, rng) for c in counters)


def populate_daily(snaps, stat_counters, wait_counters, time_counters, stat_names, catalog,
                   days=None, name_like="%", type_like="%",
                   restart_stats="pooled", finished=False) -> DataFrame:
    """Daily rows of all five families for the chosen days, monitored metrics
    only, restart days folded and flagged.

    Bounds come from all snapshots, so a requested last day still closes at
    the next day's first snapshot. Counters that feed no monitored metric are
    dropped as they are read; since the kernel works per series this equals
    filtering its output.
    """
    bounds = select_days(day_bounds(snaps), days, finished)
    stat_counters, wait_counters, time_counters = narrow_to(
        bounds, days, stat_counters, wait_counters, time_counters)
    series = monitored_series(
        interval_series(stat_counters, wait_counters, time_counters, stat_names,
                        monitored_keys(catalog, name_like, type_like)),
        catalog, name_like, type_like)
    rows = sum(c.count() for c in (stat_counters, wait_counters, time_counters))
    return merge_segments(segment_usage(series, bounds, rows), restart_stats).select(*DAILY_COLUMNS)
