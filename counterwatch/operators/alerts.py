"""Alert rules: judge daily rows against their baselines.

All comparisons are strict and exact (decimals cross-multiplied, never
compared through a double), and a NULL operand means no alert.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterwatch.functions.columns import scaled_greater, spike_value
from counterwatch.operators.baselines import (
    HISTORY_KEY,
    window_bounds,
    distinct_history,
    endpoint_baselines,
    monitored_catalog,
    trailing_baselines,
    warmup_gate,
)
from counterwatch.schemas import AMOUNT

# Warning labels, by rule priority, as they appear in stored warnings and reports.
TOTAL = "TOTAL THRESHOLD EXCEEDED"
DAILY_MAX = "DAILY MAX THRESHOLD EXCEEDED"
SPIKE = "SPIKE THRESHOLD EXCEEDED"

WARNING_COLUMNS = ["log_time", "metric_type", "name", "instance_number", "value", "min_value",
                   "avg_value", "max_value", "high_threshold", "daily_min", "daily_avg",
                   "daily_max", "min_daily_min", "avg_daily_avg", "max_daily_max",
                   "daily_max_threshold", "spike_value", "spike_threshold", "warning_type",
                   "comments"]


def spike_score(history: DataFrame) -> DataFrame:
    """Spike score of each distinct history row."""
    return (distinct_history(history)
            .select(*HISTORY_KEY, spike_value().alias("spike_value")))


def _day_filter(df: DataFrame, days) -> DataFrame:
    return df if days is None else df.where(F.col("log_time").isin(list(days)))


def judged_rows(history: DataFrame, catalog: DataFrame, days=None, instances=None,
                keep_days: int = 367, mode: str = "prior", counted_only: bool = True,
                min_days: int = 5) -> DataFrame:
    """History rows to judge, each with the baseline of its own day.

    Rows of monitored metrics on the judged days, of instances past the
    warm-up gate that day, that have a baseline (at least one counted day in
    the frame). Only counted rows unless ``counted_only`` is false.
    """
    h = history
    if days is not None:
        # Only rows inside the frames of the judged days can matter, so the
        # window never runs over older history (and day-sorted files prune).
        days = list(days)
        lo, _ = window_bounds(keep_days, mode)
        h = history.where(F.col("log_time").between(min(days) + timedelta(days=lo), max(days)))
    b = trailing_baselines(h, catalog, keep_days, mode)
    b = _day_filter(b, days)
    if instances is not None:
        b = b.where(F.col("instance_number").isin(list(instances)))
    if counted_only:
        b = b.where(F.col("counted") == "Y")
    gate = warmup_gate(history, min_days).where("eligible").select("instance_number", "log_time")
    return (b.where(F.col("counted_rows") > 0)
            .join(gate, ["instance_number", "log_time"], "left_semi")
            .withColumn("spike_value", spike_value()))


def _gt(a, b):
    return F.coalesce(F.col(a) > F.col(b), F.lit(False))


def total_rule(pct="pct_threshold"):
    return (scaled_greater("value", "value_sum", "value_count", pct)
            & _gt("value", "amt_threshold"))


def daily_max_rule(pct="pct_threshold"):
    return (scaled_greater("daily_max", "max_daily_max", F.lit(1), pct)
            & _gt("daily_max", "amt_threshold"))


def spike_rule(spike: str = "intended"):
    if spike == "as_written":
        spread = F.col("daily_avg") - F.col("daily_min").cast("double")
        ratio = ((F.col("daily_max").cast("double") - F.col("daily_avg"))
                 / F.least(spread, F.lit(-1.0)))
        return F.coalesce((F.coalesce(spread, F.lit(0.0)) <= 0)
                          & (ratio > F.col("spike_threshold").cast("double")), F.lit(False))
    return F.coalesce((F.col("daily_avg") > F.col("daily_min").cast("double"))
                      & (F.col("spike_value") > F.col("spike_threshold").cast("double"))
                      & (F.col("daily_max") > F.col("amt_threshold")), F.lit(False))


def _rule_rows(judged: DataFrame, rule, observed, threshold) -> DataFrame:
    return judged.where(rule).select(*HISTORY_KEY, F.col(observed).cast("double").alias("observed"),
                                     F.col(threshold).cast("double").alias("threshold"))


def total_alerts(history, catalog, days=None, **kw) -> DataFrame:
    """Judged rows whose total beats both the high threshold and the amount floor."""
    return _rule_rows(judged_rows(history, catalog, days, **kw), total_rule(), "value",
                      "high_threshold")


def daily_max_alerts(history, catalog, days=None, **kw) -> DataFrame:
    """Judged rows whose largest delta beats the peak threshold and the amount floor."""
    return _rule_rows(judged_rows(history, catalog, days, **kw), daily_max_rule(), "daily_max",
                      "daily_max_threshold")


def spike_alerts(history, catalog, days=None, spike: str = "intended", **kw) -> DataFrame:
    """Judged rows whose spike score beats the spike threshold."""
    return _rule_rows(judged_rows(history, catalog, days, **kw), spike_rule(spike),
                      "spike_value", "spike_threshold")


def label(spike: str = "intended"):
    """The first rule that holds, by priority; NULL when none does."""
    return (F.when(total_rule(), TOTAL).when(daily_max_rule(), DAILY_MAX)
            .when(spike_rule(spike), SPIKE))


def warning_rows(judged: DataFrame, warning_type) -> DataFrame:
    """Warnings in the stored layout, with a frozen copy of the baseline."""
    return judged.select(
        "log_time", "metric_type", "name", "instance_number", F.col("value").cast(AMOUNT),
        F.col("min_value").cast(AMOUNT), "avg_value", F.col("max_value").cast(AMOUNT),
        "high_threshold", F.col("daily_min").cast(AMOUNT), "daily_avg",
        F.col("daily_max").cast(AMOUNT), F.col("min_daily_min").cast(AMOUNT), "avg_daily_avg",
        F.col("max_daily_max").cast(AMOUNT), "daily_max_threshold",
        F.col("spike_value").cast("double"), F.col("spike_threshold").cast(AMOUNT),
        warning_type.cast("string").alias("warning_type"), "comments")


def check_daily_stats(history: DataFrame, catalog: DataFrame, days=None, instances=None,
                      mode: str = "prior", spike: str = "intended",
                      keep_days: int = 367) -> DataFrame:
    """At most one labelled warning per judged row, by rule priority."""
    j = judged_rows(history, catalog, days, instances, keep_days, mode)
    j = j.withColumn("warning_type", label(spike)).where(F.col("warning_type").isNotNull())
    return warning_rows(j, F.col("warning_type"))


def threshold_backtest(history: DataFrame, catalog: DataFrame,
                       pcts=(10, 25, 50, 75, 100, 150, 200), spike: str = "intended",
                       keep_days: int = 367) -> DataFrame:
    """How many warnings every monitored metric would have had at other percent
    thresholds, its own among them (marked ``is_current``, NULL taken as 0).

    Baselines don't depend on the percent, so history is judged in one pass; only rows
    with a warning are then counted once for each percent that gives one. Metrics
    without judged rows keep their percents, with zeros.
    """
    metric = ["metric_type", "name"]
    own = F.coalesce("pct_threshold", F.lit(0)).cast(AMOUNT)
    tried = [*[F.lit(p).cast(AMOUNT) for p in pcts], own]
    judged = judged_rows(history, catalog, keep_days=keep_days)
    warned = [F.when(total_rule(p) | daily_max_rule(p) | spike_rule(spike), p) for p in tried]
    counts = judged.groupBy(*metric).agg(F.count("*").alias("judged"))
    found = (judged.select(*metric, "log_time", "instance_number",
                           F.explode(F.array_distinct(F.array_compact(F.array(*warned)))).alias("pct"))
             .groupBy(*metric, "pct")
             .agg(F.count("*").alias("warnings"), F.count_distinct("log_time").alias("warned_days"),
                  F.count_distinct("instance_number").alias("warned_instances")))
    metrics = monitored_catalog(catalog).select(
        *metric, own.alias("own"), F.explode(F.array_distinct(F.array(*tried))).alias("pct"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (metrics.join(counts, metric, "left").join(found, [*metric, "pct"], "left")
            .select(*metric, "pct", (F.col("pct") == F.col("own")).alias("is_current"), zero("judged"),
                    zero("warnings"), zero("warned_days"), zero("warned_instances")))


def changed_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Warnings that came, went or have another label in ``after`` than in ``before``.
    Endpoint warnings carry no label; they count as exceeded totals."""
    old, new = (w.select(*HISTORY_KEY, F.coalesce("warning_type", F.lit(TOTAL)).alias(c))
                for w, c in ((before, "old_type"), (after, "new_type")))
    return (old.join(new, HISTORY_KEY, "full")
            .where(~F.col("old_type").eqNullSafe(F.col("new_type"))))


def endpoint_alerts(history: DataFrame, catalog: DataFrame, days=None, instances=None,
                    mode: str = "prior", keep_days: int = 91) -> DataFrame:
    """Endpoint warnings: totals above the high threshold, no amount floor and
    no label; uncounted days are judged too. ``mode='as_of'`` uses the
    endpoint baseline over all history."""
    if mode == "as_of":
        b = endpoint_baselines(history, catalog, exact=True).where(
            F.col("instance_number").isNotNull())
        h = _day_filter(distinct_history(history), days)
        if instances is not None:
            h = h.where(F.col("instance_number").isin(list(instances)))
        gate = warmup_gate(history).where("eligible").select("instance_number", "log_time")
        j = (h.join(b.drop("min_daily_min", "max_daily_max"),
                    ["metric_type", "name", "instance_number"])
             .join(gate, ["instance_number", "log_time"], "left_semi"))
    else:
        j = judged_rows(history, catalog, days, instances, keep_days, mode, counted_only=False)
    j = j.where(scaled_greater("value", "value_sum", "value_count", "pct_threshold"))
    none_d = F.lit(None).cast("double")
    none_a = F.lit(None).cast(AMOUNT)
    j = j.select("log_time", "metric_type", "name", "instance_number", "value", "min_value",
                 "avg_value", "max_value", "high_threshold", none_a.alias("daily_min"),
                 none_d.alias("daily_avg"), none_a.alias("daily_max"),
                 none_a.alias("min_daily_min"), none_d.alias("avg_daily_avg"),
                 none_a.alias("max_daily_max"), none_d.alias("daily_max_threshold"),
                 none_d.alias("spike_value"), none_a.alias("spike_threshold"), "comments")
    return warning_rows(j, F.lit(None))
