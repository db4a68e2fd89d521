"""The five metric families as per-snapshot series in one long form.

Each family yields ``(metric_type, name, instance_number, snap_id, value)``.
Rollups (statistic classes, wait classes, CPU) are summed per snapshot
*before* any differencing, which is also a map-side pre-aggregation: the
shuffle that follows carries one row per class, not one per member.
Dictionaries and lists of wanted metrics are small files, so Spark broadcasts
them by their measured size and the fact tables never shuffle to meet them.

``names`` limits a family to some metrics (one column, ``name``). The counters
are filtered as they are read, before copies are dropped or anything is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterwatch.functions.columns import CLASS_BITS, micros_to_seconds
from counterwatch.schemas import AMOUNT
from counterwatch.sources.tables import spread

SERIES = ["metric_type", "name", "instance_number", "snap_id", "value"]


def only_named(counters: DataFrame, column: str, names: DataFrame | None) -> DataFrame:
    """The counters whose ``column`` is one of ``names``; all of them without names."""
    if names is None:
        return counters
    return counters.join(names.select(F.col("name").alias(column)), column, "left_semi")


def _without_copies(counters: DataFrame, *columns: str) -> DataFrame:
    """The kept columns with exact repeats dropped. Copies are identical rows,
    so ``distinct`` over the kept columns drops them; its partial aggregate
    runs map-side, so a reading copied many times collapses before any
    shuffle instead of landing whole in one task. A large table is clustered by
    snapshot first, as a file's worth of readings, nearly all distinct, would fill
    the memory of a task; the sums per snapshot reuse that clustering."""
    kept = counters.select(*columns)
    return spread(kept, counters.count(), "instance_number", "snap_id").distinct()


def class_members(stat_names: DataFrame, key: str = "stat_id") -> DataFrame:
    """``(key, class_name)`` for every class bit a statistic carries.

    The bit masks are expanded on the 150-row dictionary, so the fact table
    meets it through an equi-join instead of a bitwise theta join.
    """
    bits = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(n).alias("cls")) for b, n in CLASS_BITS])
    return (stat_names.select(key, F.explode(bits).alias("c"), "class")
            .where(F.col("class").bitwiseAND(F.col("c.bit")) != 0)
            .select(key, F.col("c.cls").alias("class_name"))
            .distinct())


def statistic_series(stat_counters: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Raw statistics named by the counter row's stat_name.

    Exact repeats are dropped here, map-side, before the daily kernels
    shuffle the readings.
    """
    return _without_copies(
        only_named(stat_counters, "stat_name", names), F.lit("STATISTIC").alias("metric_type"), F.col("stat_name").alias("name"),
        "instance_number", "snap_id", F.col("value").cast(AMOUNT))


def stat_class_series(stat_counters: DataFrame, stat_names: DataFrame,
                      exclude_like: str | None = "%memory%", key: str = "stat_id",
                      names: DataFrame | None = None) -> DataFrame:
    """Per snapshot and statistic class, the exact sum of member counters.

    A statistic with several bits feeds each of its classes; unknown ids drop
    out. Names matching ``exclude_like`` (gauges that can fall) are left out
    of the interval profile; the endpoint profile passes ``None``.
    """
    members = only_named(class_members(stat_names, key), "class_name", names)
    if names is not None:
        stat_counters = stat_counters.join(members.select(key), key, "left_semi")
    c = _without_copies(stat_counters, "instance_number", "snap_id", "stat_id", "statistic_no",
                        "stat_name", "value")
    if exclude_like is not None:
        c = c.where(~F.col("stat_name").like(exclude_like))
    return (c.join(members, key)
            .groupBy("instance_number", "snap_id", "class_name")
            .agg(F.sum(F.coalesce("value", F.lit(0).cast(AMOUNT))).alias("value"))
            .select(F.lit("STAT CLASS").alias("metric_type"), F.col("class_name").alias("name"),
                    "instance_number", "snap_id", F.col("value").cast(AMOUNT)))


def event_series(wait_counters: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Each wait event's cumulative wait time in microseconds, Idle included.

    Exact repeats are dropped map-side (see above).
    """
    return _without_copies(
        only_named(wait_counters, "event_name", names), F.lit("EVENT").alias("metric_type"), F.col("event_name").alias("name"),
        "instance_number", "snap_id", F.col("time_waited_micro").cast(AMOUNT).alias("value"))


def wait_class_series(wait_counters: DataFrame, event_names: DataFrame | None = None,
                      names: DataFrame | None = None) -> DataFrame:
    """Per snapshot and non-idle wait class, the summed wait in seconds (2 places).

    The class is the counter row's own unless ``event_names`` is given, in
    which case the dictionary's class is used and unknown events drop out.
    Rounding happens per snapshot, before differencing.
    """
    if event_names is None:
        wait_counters = only_named(wait_counters, "wait_class", names)
    else:
        event_names = only_named(event_names, "wait_class", names)
        wait_counters = only_named(wait_counters, "event_name", event_names)
    w = _without_copies(wait_counters, "instance_number", "snap_id", "event_name", "wait_class",
                        "time_waited_micro")
    if event_names is not None:
        d = (event_names.select(F.col("name").alias("event_name"),
                                           F.col("wait_class").alias("dict_class")))
        w = w.join(d, "event_name").withColumn("wait_class", F.col("dict_class"))
    return (w.where(F.col("wait_class") != "Idle")
            .groupBy("instance_number", "snap_id", "wait_class")
            .agg(F.sum(F.coalesce("time_waited_micro", F.lit(0).cast(AMOUNT))).alias("micros"))
            .select(F.lit("WAIT CLASS").alias("metric_type"), F.col("wait_class").alias("name"),
                    "instance_number", "snap_id", micros_to_seconds("micros").alias("value")))


def cpu_series(time_counters: DataFrame, time_names: DataFrame | None = None) -> DataFrame:
    """``CPU Used`` per snapshot: rounded seconds of time counters naming cpu.

    With ``time_names`` the names come from the dictionary (joined on
    stat_id, unknown ids dropping out) instead of the counter rows.
    """
    t = _without_copies(time_counters, "instance_number", "snap_id", "stat_id", "stat_name",
                        "value")
    if time_names is not None:
        t = (t.drop("stat_name")
             .join(time_names.select("stat_id", "stat_name"), "stat_id"))
    return (t.where(F.lower("stat_name").contains("cpu"))
            .groupBy("instance_number", "snap_id")
            .agg(F.sum(F.coalesce("value", F.lit(0).cast(AMOUNT))).alias("micros"))
            .select(F.lit("OS STAT").alias("metric_type"), F.lit("CPU Used").alias("name"),
                    "instance_number", "snap_id", micros_to_seconds("micros").alias("value")))


def resolve_names(stat_counters: DataFrame, wait_counters: DataFrame, time_counters: DataFrame,
                  stat_names: DataFrame, event_names: DataFrame,
                  time_names: DataFrame) -> DataFrame:
    """Counters with their dictionary attributes; unknown keys drop out.

    Statistics join on statistic_no and take the dictionary's name and class
    bits; events take the dictionary's wait class; time counters take the
    dictionary's name.
    """
    s = (stat_counters.dropDuplicates(["instance_number", "snap_id", "stat_id"])
         .select("instance_number", "snap_id", "statistic_no", "value")
         .join(stat_names.select("statistic_no", "stat_name", "class"), "statistic_no")
         .select(F.lit("statistic").alias("family"), "instance_number", "snap_id",
                 F.col("stat_name").alias("name"), F.col("class").cast("int").alias("class_bits"),
                 F.lit(None).cast("string").alias("wait_class"), F.col("value").cast(AMOUNT)))
    w = (wait_counters.dropDuplicates(["instance_number", "snap_id", "event_name"])
         .select("instance_number", "snap_id", "event_name", "time_waited_micro")
         .join(event_names.select(F.col("name").alias("event_name"), "wait_class"),
               "event_name")
         .select(F.lit("wait").alias("family"), "instance_number", "snap_id",
                 F.col("event_name").alias("name"), F.lit(None).cast("int").alias("class_bits"),
                 "wait_class", F.col("time_waited_micro").cast(AMOUNT).alias("value")))
    t = (time_counters.dropDuplicates(["instance_number", "snap_id", "stat_id"])
         .select("instance_number", "snap_id", "stat_id", "value")
         .join(time_names.select("stat_id", "stat_name"), "stat_id")
         .select(F.lit("time").alias("family"), "instance_number", "snap_id",
                 F.col("stat_name").alias("name"), F.lit(None).cast("int").alias("class_bits"),
                 F.lit(None).cast("string").alias("wait_class"), F.col("value").cast(AMOUNT)))
    return s.unionByName(w).unionByName(t)
