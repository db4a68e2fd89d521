"""When a day's total passed its threshold: warnings for days that are still running."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.functions.columns import scaled_greater
from counterwatch.operators.alerts import judged_rows, total_rule
from counterwatch.operators.baselines import HISTORY_KEY
from counterwatch.operators.daily import SERIES_SEGMENT, readings_with_deltas
from counterwatch.schemas import AMOUNT, CROSSINGS

LIMITS = ["value_sum", "value_count", "pct_threshold", "amt_threshold", "high_threshold"]


def exceeded_totals(history: DataFrame, catalog: DataFrame, days, **kw) -> DataFrame:
    """Daily rows whose total is above its limits, with what decides that exactly."""
    return judged_rows(history, catalog, days, **kw).where(total_rule()).select(*HISTORY_KEY, *LIMITS)


def threshold_crossings(exceeded: DataFrame, series: DataFrame, bounds: DataFrame,
                        snaps: DataFrame) -> DataFrame:
    """The reading at which each exceeded total passed its limits, and when that was.

    The running value is a reading minus the first one of its segment; readings
    without a delta don't count, as they don't for the daily total. So a total above
    its limits always has such a reading. ``crossed_at`` is the end of the instance's
    first snapshot from there on, as a reading's own snapshot can be missing.
    """
    metrics = exceeded.select("metric_type", "name", "instance_number").distinct()
    wanted = series.join(metrics, ["metric_type", "name", "instance_number"]).select(*series.columns)
    first = F.first("value").over(Window.partitionBy(*SERIES_SEGMENT).orderBy("snap_id"))
    running = (readings_with_deltas(wanted, bounds)
               .withColumn("running_value", (F.col("value") - first).cast(AMOUNT))
               .where("delta IS NOT NULL"))
    above = (scaled_greater("running_value", "value_sum", "value_count", "pct_threshold")
             & (F.col("running_value") > F.col("amt_threshold")))
    crossed = (running.join(exceeded, HISTORY_KEY).where(above)
               .groupBy(*HISTORY_KEY, "high_threshold")
               .agg(F.min("snap_id").alias("snap_id"),
                    F.min_by("running_value", "snap_id").alias("running_value")))
    # A day's readings end with a snapshot of that day or of the next.
    ends = snaps.select("instance_number", F.col("snap_id").alias("_id"), "end_interval_time",
                        F.explode(F.array("log_time", F.date_sub("log_time", 1))).alias("log_time"))
    return (crossed.join(ends, ["instance_number", "log_time"]).where("_id >= snap_id")
            .groupBy(*HISTORY_KEY, "snap_id", "running_value", "high_threshold")
            .agg(F.min_by("end_interval_time", "_id").alias("crossed_at"))
            .select(*CROSSINGS.names))
