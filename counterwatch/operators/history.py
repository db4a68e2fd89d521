"""Curating the history of daily rows and the stored warnings.

Parquet has no UPDATE or DELETE, so every edit computes new rows from the old
ones: anti-joins to drop, ``when`` to change, ``unionByName`` to add. Given only
the rows of some days, an edit yields what those days hold afterwards.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterwatch.functions.columns import matches
from counterwatch.operators.baselines import HISTORY_KEY
from counterwatch.operators.daily import DAILY_COLUMNS, monitored_keys

HISTORY_COLUMNS = DAILY_COLUMNS


def matching_keys(catalog: DataFrame, name_like: str = "%", type_like: str = "%") -> DataFrame:
    """``(metric_type, name)`` of catalog rows matching the patterns, monitored or not."""
    return (catalog.where(matches("name", "metric_type", name_like, type_like))
                       .select("metric_type", "name").distinct()
                       .withColumn("_hit", F.lit(True)))


def _flag_scope(history: DataFrame, catalog: DataFrame, days, name_like, type_like):
    """History (exact repeats once) with ``_in`` marking rows of the days that match."""
    h = history.select(*HISTORY_COLUMNS).distinct()
    day = F.col("log_time").isin(list(days))
    return (h.join(matching_keys(catalog, name_like, type_like), ["metric_type", "name"], "left")
            .withColumn("_in", day & F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_hit"))


def populate_hist(history: DataFrame, fresh: DataFrame, catalog: DataFrame, days,
                  name_like: str = "%", type_like: str = "%") -> DataFrame:
    """Replace the chosen days' matching history rows with freshly collected
    ones. Idempotent: running it twice equals running it once."""
    kept = _flag_scope(history, catalog, days, name_like, type_like).where(~F.col("_in"))
    return kept.select(*HISTORY_COLUMNS).unionByName(fresh.select(*HISTORY_COLUMNS)).distinct()


def replace_warnings(stored: DataFrame, fresh: DataFrame, scope: DataFrame) -> DataFrame:
    """Stored warnings outside the judged (day, instance) scope, plus the fresh
    ones; a judged scope without fresh warnings keeps none."""
    s = scope.select("log_time", "instance_number").distinct()
    kept = stored.join(s, ["log_time", "instance_number"], "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def has_expired(now, keep_days: int):
    """Whether a row's day, taken as midnight, is before ``now - keep_days``."""
    t = now if isinstance(now, datetime) else datetime.fromisoformat(str(now))
    cutoff = F.lit(t).cast("timestamp_ntz") - F.make_dt_interval(F.lit(keep_days))
    return F.col("log_time").cast("timestamp_ntz") < cutoff


def purge_expired(history: DataFrame, now, keep_days: int) -> DataFrame:
    """Drop the rows that have expired, and repeats."""
    return history.distinct().where(~has_expired(now, keep_days))


def exclude_stats(history, catalog, day, name_like="%", type_like="%") -> DataFrame:
    """Mark the day's matching rows as not counted, so baselines ignore them."""
    f = _flag_scope(history, catalog, [day], name_like, type_like)
    return f.withColumn("counted", F.when(F.col("_in"), "N").otherwise(F.col("counted"))) \
        .select(*HISTORY_COLUMNS)


def include_stats(history, catalog, day, name_like="%", type_like="%") -> DataFrame:
    """Mark the day's matching rows as counted again, restart days included."""
    f = _flag_scope(history, catalog, [day], name_like, type_like)
    return f.withColumn("counted", F.when(F.col("_in"), "Y").otherwise(F.col("counted"))) \
        .select(*HISTORY_COLUMNS)


def delete_stats(history, catalog, day, name_like="%", type_like="%") -> DataFrame:
    """Remove the day's matching rows."""
    f = _flag_scope(history, catalog, [day], name_like, type_like)
    return f.where(~F.col("_in")).select(*HISTORY_COLUMNS)


def snapshot_days(snapshots: DataFrame) -> DataFrame:
    """Distinct dates of begin_interval_time, the latest partial day included."""
    return snapshots.select(F.to_date("begin_interval_time").alias("log_time")).distinct()


def missing_days(snapshots: DataFrame, history: DataFrame, catalog: DataFrame,
                 name_like: str = "%", type_like: str = "%",
                 per_metric: bool = False) -> DataFrame:
    """Snapshot days lacking history for the selected metrics.

    By default a day counts as loaded when any matching metric has a row on
    it. With ``per_metric`` every (day, monitored matching metric) pair
    without a row is listed: the metric list is a bounded slice of the
    catalog and is broadcast to the days.
    """
    days = snapshot_days(snapshots)
    hit = matches("name", "metric_type", name_like, type_like)
    if not per_metric:
        loaded = history.where(hit).select("log_time").distinct()
        return (days.join(loaded, "log_time", "left_anti")
                .select("log_time", F.lit(None).cast("string").alias("metric_type"),
                        F.lit(None).cast("string").alias("name")))
    return missing_pairs(days, history, catalog, name_like, type_like)


def missing_pairs(days: DataFrame, history: DataFrame, catalog: DataFrame,
                  name_like: str = "%", type_like: str = "%") -> DataFrame:
    """The rows of ``days`` with every monitored matching metric that has no history
    row on that day."""
    metrics = F.broadcast(monitored_keys(catalog, name_like, type_like).withColumn("_k", F.lit(0)))
    have = history.select("log_time", "metric_type", "name").distinct()
    return (days.withColumn("_k", F.lit(0)).join(metrics, "_k").drop("_k")
            .join(have, ["log_time", "metric_type", "name"], "left_anti"))


def _violations(df: DataFrame, tbl: str, rules) -> DataFrame:
    """One row per row and broken rule, all found in one pass. rules: (rule, condition, detail)."""
    broken = [F.when(cond, F.struct(F.lit(rule).alias("rule"), detail.cast("string").alias("detail")))
              for rule, cond, detail in rules]
    return (df.select(F.explode(F.array_compact(F.array(*broken))).alias("broken"))
            .select(F.lit(tbl).alias("tbl"), "broken.rule", "broken.detail"))


def _row_rules(required, flag, limits) -> list:
    """Rules that a row breaks by itself: columns without NULL, a flag, and lengths in bytes."""
    named = lambda c, sep: F.concat(F.lit(c + sep), F.col(c))
    return ([("not_null", F.col(c).isNull(), F.lit(c)) for c in required]
            + [("flag", ~F.col(flag).isin("Y", "N"), named(flag, "="))]
            + [("length", F.octet_length(c) > n, named(c, ": ")) for c, n in limits.items()])


def validate_tables(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """One row per constraint violation: repeated keys, NULLs in required
    columns, flags other than Y/N, over-long text, history metrics missing
    from the catalog."""
    out = []
    ck = catalog.groupBy("metric_type", "name").count().where("count > 1")
    out.append(ck.select(F.lit("catalog").alias("tbl"), F.lit("key").alias("rule"),
                         F.concat_ws("|", F.coalesce("metric_type", F.lit("")),
                                     F.coalesce("name", F.lit(""))).alias("detail")))
    hk = history.groupBy(*HISTORY_KEY).count().where("count > 1")
    out.append(hk.select(F.lit("history").alias("tbl"), F.lit("key").alias("rule"),
                         F.concat_ws("|", F.col("log_time").cast("string"), "metric_type", "name",
                                     F.col("instance_number").cast("string")).alias("detail")))
    out.append(_violations(catalog, "catalog", _row_rules(
        ["name", "metric_type", "monitored", "who"], "monitored",
        {"name": 64, "metric_type": 10, "who": 30})))
    out.append(_violations(history, "history", _row_rules(
        ["log_time", "begin_snap_id", "end_snap_id", "name", "instance_number", "counted"], "counted",
        {"name": 64, "metric_type": 10, "comments": 4000})))
    keys = catalog.select("metric_type", "name").distinct()
    orphans = history.join(keys, ["metric_type", "name"], "left_anti")
    out.append(orphans.select(F.lit("history").alias("tbl"), F.lit("reference").alias("rule"),
                              F.concat_ws("|", F.col("log_time").cast("string"), "metric_type",
                                          "name", F.col("instance_number").cast("string"))
                              .alias("detail")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def fleet_daily_totals(history: DataFrame) -> DataFrame:
    """Per day and metric, usage summed over the fleet, with how many instances
    reported it and how many of those days were counted (no restart or
    exclusion); shows fleet-wide trends behind single-instance warnings."""
    # Copies are whole-row repeats, so the columns used here tell them apart;
    # the partial distinct drops them map-side, before the shuffle.
    h = history.select("log_time", "metric_type", "name", "instance_number", "value",
                       "counted").distinct()
    return (h.groupBy("log_time", "metric_type", "name")
            .agg(F.sum("value").cast("decimal(38,2)").alias("total_value"),
                 F.count_distinct("instance_number").alias("instances"),
                 F.count_distinct(F.when(F.col("counted") == "Y", F.col("instance_number")))
                 .alias("counted_instances")))


def metric_growth(history: DataFrame) -> DataFrame:
    """Per metric and instance, the least-squares trend of counted daily totals
    over the retained history: slope per day, fit quality (r squared), and the
    trend over 30 days as a percentage of the average, to see which baselines
    are being outgrown and how fast.

    Uncounted days (restarts, exclusions) are left out, as baselines leave
    them out. The regression sums are a built-in aggregate, combined map-side,
    so a series with many days never gathers in one task.
    """
    # Copies are whole-row repeats, so the columns used here tell them apart;
    # the partial distinct drops them map-side, before the shuffle.
    h = (history.where(F.col("counted") == "Y")
         .select("metric_type", "name", "instance_number", "log_time", "value").distinct())
    x = F.datediff("log_time", F.lit("1970-01-01").cast("date")).cast("double")
    y = F.col("value").cast("double")
    g = (h.groupBy("metric_type", "name", "instance_number")
         .agg(F.count("log_time").alias("days"),
              F.min("log_time").alias("first_day"), F.max("log_time").alias("last_day"),
              F.avg(y).alias("avg_value"),
              F.regr_slope(y, x).alias("slope_per_day"),
              F.regr_r2(y, x).alias("r2")))
    return g.withColumn("growth_pct_30d",
                        F.when(F.col("avg_value") > 0,
                               F.col("slope_per_day") * 30 * 100 / F.col("avg_value")))
