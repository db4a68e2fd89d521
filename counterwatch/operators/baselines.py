"""Baselines learnt from history, and the warm-up gate.

A fixed ``as_of`` baseline is a plain aggregate. Judging many days at once
uses a trailing range window per series instead, so each day sees exactly the
history before it whatever order days were loaded in; the window is
partitioned by series, whose length is bounded by the retention period.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.schemas import AMOUNT

SERIES = ["metric_type", "name", "instance_number"]
HISTORY_KEY = ["log_time", "metric_type", "name", "instance_number"]

BASELINE_COLUMNS = ["metric_type", "name", "instance_number", "pct_threshold", "amt_threshold",
                    "spike_threshold", "min_value", "avg_value", "max_value", "high_threshold",
                    "min_daily_min", "avg_daily_avg", "max_daily_max", "daily_max_threshold"]


def distinct_history(history: DataFrame) -> DataFrame:
    """History with exact repeats dropped (copies share the history key)."""
    return history.dropDuplicates(HISTORY_KEY)


def monitored_catalog(catalog: DataFrame) -> DataFrame:
    """Monitored catalog rows with their thresholds; a bounded dimension table."""
    return (catalog.where(F.col("monitored") == "Y")
                       .dropDuplicates(["metric_type", "name"])
                       .select("metric_type", "name", "pct_threshold", "amt_threshold",
                               "spike_threshold"))


def _factor():
    return 1 + F.coalesce(F.col("pct_threshold"), F.lit(0)).cast("double") / 100


def _measures(agg):
    """Aggregates of a baseline; the exact sums and counts are kept alongside
    the double averages so threshold tests can be decided exactly."""
    return [agg(F.min, "value").alias("min_value"),
            agg(F.sum, "value").alias("value_sum"),
            agg(F.count, "value").alias("value_count"),
            agg(F.max, "value").alias("max_value"),
            agg(F.min, "daily_min").alias("min_daily_min"),
            agg(F.sum, "daily_avg").alias("daily_avg_sum"),
            agg(F.count, "daily_avg").alias("daily_avg_count"),
            agg(F.max, "daily_max").alias("max_daily_max"),
            agg(F.count, "counted_flag").alias("counted_rows")]


def _derive(df: DataFrame) -> DataFrame:
    f = _factor()
    avg = F.when(F.col("value_count") > 0,
                 F.col("value_sum").cast("double") / F.col("value_count"))
    return (df.withColumn("avg_value", avg)
            .withColumn("high_threshold", F.col("avg_value") * f)
            .withColumn("avg_daily_avg", F.when(F.col("daily_avg_count") > 0,
                                                F.col("daily_avg_sum") / F.col("daily_avg_count")))
            .withColumn("daily_max_threshold", F.col("max_daily_max").cast("double") * f))


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        "metric_type", "name", "instance_number", "pct_threshold", "amt_threshold",
        "spike_threshold", F.col("min_value").cast(AMOUNT), "avg_value",
        F.col("max_value").cast(AMOUNT), "high_threshold", F.col("min_daily_min").cast(AMOUNT),
        "avg_daily_avg", F.col("max_daily_max").cast(AMOUNT), "daily_max_threshold")


def window_bounds(keep_days: int = 367, mode: str = "prior"):
    """Day offsets of the baseline frame relative to the judged day.

    A run for day D purges at D+1, so its oldest day is D - (keep_days - 2).
    'prior' ends the day before, 'inclusive' on the judged day itself.
    """
    return -(keep_days - 2), (-1 if mode == "prior" else 0)


def baselines(history: DataFrame, catalog: DataFrame, as_of, keep_days: int = 367,
              mode: str = "prior", exact: bool = False) -> DataFrame:
    """Per monitored metric and instance, aggregates of counted history in the
    frame ending at ``as_of`` and the thresholds derived from them."""
    lo, hi = window_bounds(keep_days, mode)
    d = as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of))
    h = (distinct_history(history)
         .where((F.col("counted") == "Y")
                & F.col("log_time").between(d + timedelta(days=lo), d + timedelta(days=hi)))
         .withColumn("counted_flag", F.lit(1))
         .join(monitored_catalog(catalog), ["metric_type", "name"]))
    b = _derive(h.groupBy(*SERIES, "pct_threshold", "amt_threshold", "spike_threshold")
                .agg(*_measures(lambda fn, c: fn(c))))
    return b if exact else _typed(b)


def endpoint_baselines(history: DataFrame, catalog: DataFrame, exact: bool = False) -> DataFrame:
    """Endpoint baseline over all counted history, no date cut-off. A monitored
    metric without counted history keeps one row with NULL instance and
    measures (an outer join from the catalog)."""
    counted = (distinct_history(history).where(F.col("counted") == "Y")
               .withColumn("counted_flag", F.lit(1))
               .select("metric_type", "name", "instance_number", "value", "counted_flag"))
    agg = (counted.groupBy(*SERIES)
           .agg(F.min("value").alias("min_value"), F.sum("value").alias("value_sum"),
                F.count("value").alias("value_count"), F.max("value").alias("max_value"),
                F.count("counted_flag").alias("counted_rows")))
    b = (monitored_catalog(catalog).join(agg, ["metric_type", "name"], "left")
         .withColumn("min_daily_min", F.lit(None).cast(AMOUNT))
         .withColumn("daily_avg_sum", F.lit(None).cast("double"))
         .withColumn("daily_avg_count", F.lit(0).cast("bigint"))
         .withColumn("max_daily_max", F.lit(None).cast(AMOUNT)))
    b = _derive(b).withColumn("avg_daily_avg", F.lit(None).cast("double")) \
        .withColumn("daily_max_threshold", F.lit(None).cast("double"))
    return b if exact else _typed(b)


def trailing_baselines(history: DataFrame, catalog: DataFrame, keep_days: int = 367,
                       mode: str = "prior") -> DataFrame:
    """Every history row of a monitored metric with the baseline of its own day.

    A range window over ``unix_date(log_time)`` per series masks uncounted
    rows instead of dropping them, so uncounted days can still be judged.
    Rows without any counted day in their frame get ``counted_rows = 0``.
    """
    lo, hi = window_bounds(keep_days, mode)
    w = Window.partitionBy(*SERIES).orderBy(F.unix_date("log_time")).rangeBetween(lo, hi)
    counted = F.col("counted") == "Y"
    h = (distinct_history(history).join(monitored_catalog(catalog), ["metric_type", "name"])
         .withColumn("counted_flag", F.when(counted, F.lit(1))))

    def masked(fn, c):
        return fn(F.when(counted, F.col(c))).over(w)

    return _derive(h.select("*", *_measures(masked)).drop("counted_flag"))


def warmup_gate(history: DataFrame, min_days: int = 5) -> DataFrame:
    """Per instance and history day: distinct counted days so far (including
    that day, over all metrics) and whether that reaches ``min_days``.

    The window runs over one row per instance and day, so its partitions are
    bounded by the number of retained days.
    """
    days = (history.groupBy("instance_number", "log_time")
            .agg(F.max(F.col("counted") == "Y").alias("any_counted")))
    w = (Window.partitionBy("instance_number").orderBy("log_time")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (days.withColumn("counted_days",
                            F.sum(F.col("any_counted").cast("bigint")).over(w).cast("bigint"))
            .select("instance_number", "log_time", "counted_days",
                    (F.col("counted_days") >= min_days).alias("eligible")))
