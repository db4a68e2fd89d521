"""Use of every counter from snapshot to snapshot: what changed between two periods,
and hours unlike the same hour of other days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.schemas import AMOUNT
from counterwatch.sources.tables import scan_counters

COUNTER = ["family", "instance_number", "name"]
MICROS_PER_HOUR = 3.6e9
LEAST_COMPARED = 7  # earlier days that an hour needs before it is judged


def counter_readings(stat_counters: DataFrame, wait_counters: DataFrame, time_counters: DataFrame,
                     waits: bool = False) -> DataFrame:
    """Statistics, wait times and time counters in one long form, copies once.

    Statistics naming memory are gauges, not cumulative, and are left out. With
    ``waits`` the number of waits of each event is a family of its own.
    """
    kinds = {"statistic": stat_counters.where(~F.col("stat_name").contains("memory")),
             "wait": wait_counters, "time": time_counters}
    if waits:
        kinds["waits"] = wait_counters
    families = [scan_counters(c, kind).withColumn("family", F.lit(kind)) for kind, c in kinds.items()]
    readings = families[0]
    for family in families[1:]:
        readings = readings.unionByName(family)
    return readings


def use_between_snapshots(snaps: DataFrame, readings: DataFrame, wanted=None) -> DataFrame:
    """``used`` and ``micros``, the time it took, of each counter at each snapshot since
    the instance's previous one.

    There is none where either reading is missing or NULL, the instance restarted in
    between, the counter fell, or the clock didn't advance. ``wanted``, a condition on
    ``log_time``, limits the snapshots; readings that neither end nor begin a wanted
    interval are dropped before the series are put in order.
    """
    instance = Window.partitionBy("instance_number").orderBy("snap_id")
    steps = snaps.select(
        "instance_number", "snap_id", "log_time", "begin_interval_time", "end_interval_time",
        F.lag("snap_id").over(instance).alias("previous_id"),
        F.when(F.lag("startup_time").over(instance) == F.col("startup_time"),
               F.lag("end_interval_time").over(instance)).alias("previous_end"),
        F.lead("log_time").over(instance).alias("next_day"))
    if wanted is not None:
        steps = steps.where(wanted("log_time") | F.coalesce(wanted("next_day"), F.lit(False)))
    steps = steps.withColumn("micros", F.expr("timestampdiff(MICROSECOND, previous_end, end_interval_time)"))
    series = Window.partitionBy(*COUNTER).orderBy("snap_id")
    before = F.when(F.lag("snap_id").over(series) == F.col("previous_id"), F.lag("value").over(series))
    used = (readings.join(steps.drop("end_interval_time", "previous_end", "next_day"), ["instance_number", "snap_id"])
            .withColumn("used", (F.col("value") - before).cast(AMOUNT))
            .where("used >= 0 AND micros > 0"))
    return (used if wanted is None else used.where(wanted("log_time"))).select(
        *COUNTER, "snap_id", "log_time", "begin_interval_time", "used", "micros")


def compare_periods(snaps: DataFrame, stat_counters: DataFrame, wait_counters: DataFrame,
                    time_counters: DataFrame, after=None, before=None) -> DataFrame:
    """Use per hour of every counter in two periods, the largest changes first.

    ``after`` and ``before`` are inclusive pairs of days; by default the latest seven
    days and the seven before the other period. A counter used in neither is left out.
    """
    day = lambda d: F.lit(d).cast("date")
    if after is None:
        latest = day(snaps.agg(F.max("log_time")).first()[0])
        after = (F.date_sub(latest, 6), latest)
    else:
        after = tuple(map(day, after))
    before = (F.date_sub(after[0], 7), F.date_sub(after[0], 1)) if before is None else tuple(map(day, before))
    inside = lambda c, period: F.col(c).between(*period)

    uses = use_between_snapshots(snaps, counter_readings(stat_counters, wait_counters, time_counters, waits=True),
                                 lambda c: inside(c, after) | inside(c, before))

    def per_hour(period):
        part = lambda c: F.sum(F.when(inside("log_time", period), F.col(c))).cast("double")
        return part("used") / (part("micros") / MICROS_PER_HOUR)

    found = (uses.groupBy(*COUNTER)
             .agg(per_hour(before).alias("before_per_hour"), per_hour(after).alias("after_per_hour")))
    change = F.coalesce(F.abs(F.col("after_per_hour") - F.col("before_per_hour")), F.lit(0.0))
    largest = Window.partitionBy("family", "instance_number").orderBy(F.desc("change"), "name")
    return (found.withColumn("change", change).select(
        *COUNTER, "before_per_hour", "after_per_hour",
        (100 * (F.col("after_per_hour") / F.nullif("before_per_hour", F.lit(0.0)) - 1)).alias("change_pct"),
        F.row_number().over(largest).alias("change_rank")))


def _middle(ordered):
    """Median of a sorted array; the middle two are averaged."""
    n = F.size(ordered)
    at = lambda i: F.get(ordered, F.floor(i).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def _with(value, body):
    """``body(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _normal(levels):
    """Number, median and median deviation of an array's values."""
    deviation = lambda seen, usual: _middle(F.array_sort(F.transform(seen, lambda x: F.abs(x - usual))))
    return _with(F.array_sort(levels), lambda seen: _with(_middle(seen), lambda usual: F.struct(
        F.size(seen).alias("compared"), usual.alias("usual"), deviation(seen, usual).alias("deviation"))))


def unusual_hours(snaps: DataFrame, stat_counters: DataFrame, wait_counters: DataFrame,
                  time_counters: DataFrame, k: float = 8.0) -> DataFrame:
    """Hours in which a counter ran far above or below its usual rate at that hour.

    A rate is compared with those of the same hour on the 28 days before, on a
    logarithmic scale: it is unusual if it lies more than ``k`` times their median
    deviation from their median. Only earlier days count, so a row never changes
    later. A group of compared rates spans one counter's hour of day.
    """
    uses = use_between_snapshots(snaps, counter_readings(stat_counters, wait_counters, time_counters))
    rate = F.col("used").cast("double") / (F.col("micros") / MICROS_PER_HOUR)
    rates = uses.withColumn("rate", rate).withColumn("level", F.log1p("rate"))
    month = (Window.partitionBy(*COUNTER, F.hour("begin_interval_time"))
             .orderBy(F.unix_date("log_time")).rangeBetween(-28, -1))
    judged = (rates.withColumn("normal", _normal(F.collect_list("level").over(month)))
              .where((F.col("normal.compared") >= LEAST_COMPARED)
                     & (F.abs(F.col("level") - F.col("normal.usual")) > k * F.col("normal.deviation"))))
    return judged.select(
        *COUNTER, "snap_id", F.col("begin_interval_time").alias("hour_start"), "rate",
        F.expm1("normal.usual").alias("usual"),
        F.when(F.col("level") > F.col("normal.usual"), "high").otherwise("low").alias("direction"),
        F.col("normal.compared").cast("bigint").alias("compared"))
