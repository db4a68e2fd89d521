"""Instances that form one database, and how they share its load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.operators.baselines import SERIES


def databases(snaps: DataFrame, store) -> DataFrame:
    """``(instance_number, database)``: instances with a snap_id in common belong to
    one database, directly or through others; it is named by its smallest instance.

    Each id links its instances to the smallest of them, so there are a few links per
    instance. Names then pass along the links until both ends of each agree, which the
    first pass nearly always reaches. ``store`` keeps the names between passes.
    """
    ids = snaps.select("instance_number", "snap_id")
    links = store.write("instance_links", ids.join(
        ids.groupBy("snap_id").agg(F.min("instance_number").alias("other")), "snap_id")
        .select("instance_number", "other").distinct())
    named = store.write("databases", links.groupBy("instance_number").agg(F.min("other").alias("database")))
    while True:
        others = named.select(F.col("instance_number").alias("other"), F.col("database").alias("other_database"))
        apart = (links.join(named, "instance_number").join(others, "other")
                 .where("database <> other_database"))
        if apart.isEmpty():
            return named
        reached = F.explode(F.array("instance_number", "other", "database", "other_database"))
        lower = apart.select(reached.alias("instance_number"), F.least("database", "other_database").alias("database"))
        named = store.write("databases", named.unionByName(lower).groupBy("instance_number")
                            .agg(F.min("database").alias("database")))


def cluster_balance(rows: DataFrame, snaps: DataFrame, members: DataFrame) -> DataFrame:
    """Each daily row of a clustered database with its instance's share of the
    database's usage, and its usual share: the mean over the 28 days before.

    ``members`` is the output of ``databases``; databases of one instance are left
    out. A share is NULL where the value is, where any instance's value is negative,
    or where all are 0. ``nodes`` counts the instances with a snapshot that day.
    """
    clustered = members.join(members.groupBy("database").count().where("count > 1"), "database", "left_semi")
    nodes = (snaps.select("instance_number", "log_time").distinct().join(clustered, "instance_number")
             .groupBy("database", "log_time").agg(F.count("*").alias("nodes")))
    together = Window.partitionBy("database", "metric_type", "name", "log_time")
    total = F.sum("value").over(together)
    valid = (F.min("value").over(together) >= 0) & (total > 0)
    month = Window.partitionBy(*SERIES).orderBy(F.unix_date("log_time")).rangeBetween(-28, -1)
    return (rows.join(clustered, "instance_number").join(nodes, ["database", "log_time"])
            .withColumn("share_pct", F.when(valid, 100 * F.col("value").cast("double") / total.cast("double")))
            .withColumn("usual_pct", F.avg("share_pct").over(month))
            .select("log_time", *SERIES, "database", "nodes", "value", "share_pct", "usual_pct"))
