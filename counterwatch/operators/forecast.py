"""Expected daily usage of every monitored metric, with a likely range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.operators.baselines import SERIES, monitored_catalog

HALF_LIFE = 60.0  # days after which a value counts half
PRIOR = 0.5  # days of average usage that each weekday starts with
LEAST_DAYS = 5  # to learn from
TESTED = 14  # latest days, forecast from those before them
INSIDE = 0.8  # share of days that should lie in the range


def capacity_forecast(history: DataFrame, catalog: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecasts of each series for the coming days (kind ``future``) and, to show how
    far they can be trusted, for the latest two weeks from the days before (``test``).

    A day's forecast is the average of its weekday, recent days weighing more and
    weekdays with few values drawn towards the series' average. The range spans the
    middle 80 % of how far learned days lay from their own forecast, in proportion to
    it. Only counted days are learned; a series with under five of them has no forecast.
    A series holds at most the retained days, so its windows stay small, and all of them
    share one shuffle.
    """
    latest = F.lit(history.agg(F.max("log_time")).first()[0]).cast("date")
    values = (history.where("counted = 'Y' AND value IS NOT NULL").select(*SERIES, "log_time", "value").distinct()
              .join(monitored_catalog(catalog).select("metric_type", "name"), ["metric_type", "name"], "left_semi"))
    spans = F.array(F.struct(F.lit("test").alias("kind"), F.date_sub(latest, TESTED - 1).alias("first"), latest.alias("last")),
                    F.struct(F.lit("future").alias("kind"), F.date_add(latest, 1).alias("first"),
                             F.date_add(latest, horizon).alias("last")))
    learned = (values.repartition(*SERIES).select("*", F.inline(spans)).where(F.col("log_time") < F.col("first"))
               .withColumn("weekday", F.weekday("log_time")).withColumn("v", F.col("value").cast("double"))
               .withColumn("w", F.pow(F.lit(0.5), F.datediff("first", "log_time") / HALF_LIFE)))
    series = Window.partitionBy(*SERIES, "kind")
    weekday = Window.partitionBy(*SERIES, "kind", "weekday")
    total = lambda x, over: F.sum(x).over(over)
    level = total(F.col("v") * F.col("w"), series) / total("w", series)
    learned = learned.withColumn("level", level).withColumn(
        "fit", (total(F.col("v") * F.col("w"), weekday) + PRIOR * F.col("level")) / (total("w", weekday) + PRIOR))
    off = (F.col("v") - F.col("fit")) / F.nullif(F.abs("fit"), F.lit(0.0))
    edge = lambda q: F.coalesce(F.percentile(off, F.lit(q)), F.lit(0.0))
    models = (learned.groupBy(*SERIES, "kind", "first", "last")
              .agg(F.count("*").alias("days"), F.first("level").alias("level"),
                   F.least(edge((1 - INSIDE) / 2), F.lit(0.0)).alias("below"),
                   F.greatest(edge((1 + INSIDE) / 2), F.lit(0.0)).alias("above"),
                   F.map_from_entries(F.collect_set(F.struct("weekday", "fit"))).alias("fits"))
              .where(F.col("days") >= LEAST_DAYS))
    days = models.withColumn("log_time", F.explode(F.sequence("first", "last")))
    forecast = F.coalesce(F.element_at("fits", F.weekday("log_time")), F.col("level"))
    days = days.withColumn("forecast", forecast)
    edge_of = lambda c: F.col("forecast") + F.col(c) * F.abs("forecast")
    return (days.join(values.withColumnRenamed("value", "actual"), [*SERIES, "log_time"], "left")
            .select(*SERIES, "log_time", "kind", "actual", "forecast", edge_of("below").alias("low"),
                    edge_of("above").alias("high")))
