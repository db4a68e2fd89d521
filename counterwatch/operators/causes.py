"""What stands behind a warning: the counters that make up the exceeded figure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.operators.alerts import TOTAL
from counterwatch.operators.daily import interval_series, readings_with_deltas
from counterwatch.operators.families import class_members
from counterwatch.schemas import AMOUNT

METRIC = ["metric_type", "name", "instance_number"]
DAY = [*METRIC, "log_time"]
MICROS = 1000000


def reading_windows(series: DataFrame, bounds: DataFrame, rows: int = 0) -> DataFrame:
    """Per series and day, the two readings that the day's total stands between (kind
    ``total``) and those of its largest interval (``peak``), the earliest on ties.

    Days on which the instance restarted have no such pair and are left out.
    ``rows``: the number of counter rows behind the series.
    """
    d = readings_with_deltas(series, bounds, rows)
    has_delta = F.col("delta").isNotNull()
    first = lambda by: F.max_by(F.struct("previous_id", "snap_id"), F.when(has_delta, F.struct(by, -F.col("snap_id"))))
    ends = (d.groupBy(*DAY, "startup_time")
            .agg(F.min("snap_id").alias("begin"), first("value").alias("top"), first("delta").alias("peak"))
            .where("top IS NOT NULL")
            .withColumn("segments", F.count("*").over(Window.partitionBy(*DAY))).where("segments = 1"))
    kinds = F.array(F.struct(F.lit("total").alias("kind"), F.col("begin").alias("open_snap_id"),
                             F.col("top.snap_id").alias("close_snap_id")),
                    F.struct(F.lit("peak").alias("kind"), F.col("peak.previous_id").alias("open_snap_id"),
                             F.col("peak.snap_id").alias("close_snap_id")))
    return ends.select(*DAY, F.inline(kinds))


def member_readings(stat_counters: DataFrame, wait_counters: DataFrame, time_counters: DataFrame,
                    stat_names: DataFrame) -> DataFrame:
    """Counters under each metric that they are part of, itself for plain ones, with how
    many of the counter's units make one of the metric's."""
    def rows(df, metric_type, name, member, value, unit=1):
        return df.select(F.lit(metric_type).alias("metric_type"), name.alias("name"), F.col(member).alias("member"),
                         "instance_number", "snap_id", F.col(value).cast(AMOUNT).alias("value"), F.lit(unit).alias("unit"))

    classed = stat_counters.where(~F.col("stat_name").like("%memory%")).join(class_members(stat_names), "stat_id")
    cpu = time_counters.where(F.lower("stat_name").contains("cpu"))
    parts = [rows(stat_counters, "STATISTIC", F.col("stat_name"), "stat_name", "value"),
             rows(classed, "STAT CLASS", F.col("class_name"), "stat_name", "value"),
             rows(wait_counters, "EVENT", F.col("event_name"), "event_name", "time_waited_micro"),
             rows(wait_counters.where("wait_class <> 'Idle'"), "WAIT CLASS", F.col("wait_class"), "event_name",
                  "time_waited_micro", MICROS),
             rows(cpu, "OS STAT", F.lit("CPU Used"), "stat_name", "value", MICROS)]
    whole = parts[0]
    for p in parts[1:]:
        whole = whole.unionByName(p)
    return whole


def warning_causes(warnings: DataFrame, history: DataFrame, bounds: DataFrame, stat_counters: DataFrame,
                   wait_counters: DataFrame, time_counters: DataFrame, stat_names: DataFrame) -> DataFrame:
    """Per warning and member of its metric, the member's part in the exceeded figure.

    The figure is the difference of two readings (see ``reading_windows``), so the
    members' differences between the same readings add up to it, but for the rounding of
    classes and CPU time. ``usual`` is a member's average part over the instance's earlier
    counted days with counters, 0 on those where it has no reading; NULL without such
    days. Causes are ranked by how far they ran above it.

    Members are read only at the two ends of each window, and only for metrics of
    instances that have a warning.
    """
    metrics = warnings.select(*METRIC).distinct()
    series = interval_series(stat_counters, wait_counters, time_counters, stat_names,
                             metrics.select("metric_type", "name").distinct()).join(metrics, METRIC, "left_semi")
    counted = history.where("counted = 'Y'").select(*DAY).distinct()
    order = Window.partitionBy(*METRIC, "kind").orderBy("log_time")
    rows = sum(c.count() for c in (stat_counters, wait_counters, time_counters))
    windows = (reading_windows(series, bounds, rows).join(counted, DAY, "left_semi")
               .withColumn("earlier", F.row_number().over(order) - 1))
    ends = windows.select(*DAY, "kind", "open_snap_id", "close_snap_id", "earlier", F.inline(F.array(
        F.struct(F.col("open_snap_id").alias("snap_id"), F.lit(-1).alias("sign")),
        F.struct(F.col("close_snap_id").alias("snap_id"), F.lit(1).alias("sign")))))

    readings = member_readings(stat_counters, wait_counters, time_counters, stat_names)
    at_ends = readings.join(ends, [*METRIC, "snap_id"]).distinct()
    part = F.sum(F.coalesce("value", F.lit(0)) * F.col("sign")).cast("double") / F.first("unit")
    parts = (at_ends.groupBy(*DAY, "kind", "open_snap_id", "close_snap_id", "earlier", "member")
             .agg(part.alias("part")))
    before = (Window.partitionBy(*METRIC, "kind", "member").orderBy("log_time")
              .rowsBetween(Window.unboundedPreceding, -1))
    usual = F.coalesce(F.sum("part").over(before), F.lit(0.0)) / F.nullif("earlier", F.lit(0))
    kind = F.when(F.col("warning_type") == TOTAL, "total").otherwise("peak")
    found = (parts.withColumn("usual", usual)
             .join(warnings.select(*DAY, "warning_type", kind.alias("kind")), [*DAY, "kind"]))
    above = F.col("part") - F.coalesce("usual", F.lit(0.0))
    rank = F.row_number().over(Window.partitionBy(*DAY).orderBy(above.desc(), "member"))
    return found.select("log_time", *METRIC, "warning_type", "member", "open_snap_id", "close_snap_id",
                        "part", "usual", rank.alias("cause_rank"))
