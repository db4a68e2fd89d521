"""The metric catalog: which metrics are monitored and their thresholds.

The catalog has one row per metric name of the dictionaries, so it is a
bounded dimension table; edits are column expressions over it, never
row-by-row updates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterwatch.functions.columns import CLASS_BITS, matches
from counterwatch.schemas import AMOUNT

CATALOG_COLUMNS = ["metric_type", "name", "monitored", "who", "pct_threshold", "amt_threshold",
                   "spike_threshold", "updated"]

# Statistics monitored by default, with percent/amount/spike thresholds 50/50/20.
DEFAULT_STATISTICS = [
    "table scans (long tables)",
    "table scans (short tables)",
    "index fast full scans (full)",
    "sorts (disk)",
]

# Default thresholds (percent, amount, spike) of the families monitored as a whole.
FAMILY_DEFAULTS = {
    "STAT CLASS": (50, 10000, 20),
    "WAIT CLASS": (50, 500, 20),
    "OS STAT": (50, 20, 20),
}
STATISTIC_DEFAULTS = (50, 50, 20)


def select_metrics(catalog: DataFrame, name_like: str = "%", type_like: str = "%",
                   monitored_only: bool = False) -> DataFrame:
    """Catalog rows whose name and type match case-sensitive LIKE patterns."""
    c = catalog.dropDuplicates(["metric_type", "name"]).where(
        matches("name", "metric_type", name_like, type_like))
    if monitored_only:
        c = c.where(F.col("monitored") == "Y")
    return c.select(*CATALOG_COLUMNS)


def _edit(catalog, name_like, type_like, changes):
    hit = matches("name", "metric_type", name_like, type_like)
    c = catalog.dropDuplicates(["metric_type", "name"])
    return c.select(*[F.when(hit, changes[k]).otherwise(F.col(k)).alias(k) if k in changes
                      else F.col(k) for k in CATALOG_COLUMNS])


def enable_metric(catalog: DataFrame, name_like: str, type_like: str, who: str, now,
                  amt=10000, pct=50, spike=20) -> DataFrame:
    """Turn monitoring on for matching rows, setting thresholds, author and time."""
    return _edit(catalog, name_like, type_like, {
        "monitored": F.lit("Y"), "pct_threshold": F.lit(pct).cast(AMOUNT),
        "amt_threshold": F.lit(amt).cast(AMOUNT), "spike_threshold": F.lit(spike).cast(AMOUNT),
        "who": F.lit(who), "updated": F.lit(now).cast("timestamp_ntz")})


def disable_metric(catalog: DataFrame, name_like: str, type_like: str, who: str,
                   now) -> DataFrame:
    """Turn monitoring off for matching rows, clearing only the percent
    threshold; amount and spike thresholds and the history stay."""
    return _edit(catalog, name_like, type_like, {
        "monitored": F.lit("N"), "pct_threshold": F.lit(None).cast(AMOUNT),
        "who": F.lit(who), "updated": F.lit(now).cast("timestamp_ntz")})


def seed_catalog(stat_names: DataFrame, event_names: DataFrame, now,
                 profile: str = "interval", wait_counters: DataFrame | None = None) -> DataFrame:
    """A fresh catalog from the dictionaries with each family's defaults.

    The endpoint profile keeps only the percent threshold and, when
    ``wait_counters`` is given, takes event names from the events actually
    reported there instead of the dictionary.
    """
    spark = stat_names.sparkSession
    stats = stat_names.select(F.lit("STATISTIC").alias("metric_type"),
                              F.col("stat_name").alias("name")).distinct()
    classes = spark.createDataFrame([("STAT CLASS", n) for _, n in CLASS_BITS],
                                    "metric_type string, name string")
    if profile == "endpoint" and wait_counters is not None:
        events = wait_counters.select(F.lit("EVENT").alias("metric_type"),
                                      F.col("event_name").alias("name")).distinct()
    else:
        events = event_names.select(F.lit("EVENT").alias("metric_type"),
                                    F.col("name")).distinct()
    waits = (event_names.where(F.col("wait_class") != "Idle")
             .select(F.lit("WAIT CLASS").alias("metric_type"), F.col("wait_class").alias("name"))
             .distinct())
    cpu = spark.createDataFrame([("OS STAT", "CPU Used")], "metric_type string, name string")
    rows = stats.unionByName(classes).unionByName(events).unionByName(waits).unionByName(cpu)

    def pick(i):
        expr = F.when((F.col("metric_type") == "STATISTIC")
                      & F.col("name").isin(DEFAULT_STATISTICS),
                      F.lit(STATISTIC_DEFAULTS[i]))
        for family, values in FAMILY_DEFAULTS.items():
            expr = expr.when(F.col("metric_type") == family, F.lit(values[i]))
        return expr.cast(AMOUNT)

    pct = pick(0)
    interval = profile == "interval"
    none = F.lit(None).cast(AMOUNT)
    return rows.select(
        "metric_type", "name",
        F.when(pct.isNotNull(), "Y").otherwise("N").alias("monitored"),
        F.lit("auto").alias("who"), pct.alias("pct_threshold"),
        (pick(1) if interval else none).alias("amt_threshold"),
        (pick(2) if interval else none).alias("spike_threshold"),
        F.lit(now).cast("timestamp_ntz").alias("updated"))
