"""Distributed union-find: connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from counterwatch.llm.tables import stored, stored_alone


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches.

    links: (a, b), in either direction, repeated or not. In every round each node
    points to its smallest neighbour, pointers are followed twice, and links are
    redrawn between what their ends now point to, until none is left between
    different nodes. Links at least halve per round in practice; each round is a
    few joins and is written out, so a lost executor repeats one round at most.
    """
    return stored_alone(lambda: _smallest_reached(links), "components")


def _smallest_reached(links: DataFrame) -> DataFrame:
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        point = both.groupBy(F.col("a").alias("at")).agg(F.least("at", F.min("b")).alias("to"))
        further = point.select(F.col("at").alias("to"), F.col("to").alias("next"))
        point = stored(point.join(further, "to").select("at", F.col("next").alias("to")), "pointers")
        labels = stored(labels.join(point, labels["component"] == point["at"], "left")
                        .select("node", F.coalesce("to", "component").alias("component")), "labels")
        for end in ("a", "b"):
            links = links.join(point, links[end] == point["at"]).select(
                *[F.col("to").alias(c) if c == end else F.col(c) for c in ("a", "b")])
        links = stored(links.where("a <> b").distinct(), "links")
    return labels
