"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents stand in order of size,
every one is expected target / source size times, and the running sum of these
expectations, moved by one random offset, emits a document once for each whole
number it passes. Neighbours in size stand in for each other, so the words taken
come within about one document of the target, and no document is taken more often
than its expectation rounded up.

Defined results: a null text counts 0 words; a null source is a source of its own,
after the others; repeated rows are mixed as separate documents; an empty table
gives an empty mix. A column of the input that has the name of a result is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from counterwatch.llm.tables import WORD, bucket_of

WEIGHTS = (5, 2, 1)  # of the sources by name, repeating
SHARE = 1.5  # of all words, to take in total
MOST = 2.0  # times a source's words, to take from it at most
RESULTS = ("size", "source_size", "target", "copies", "taken")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add target to (_source, source_size): by weight, at most `most` times the size.

    What one source can't take goes to the others by weight. In order of
    most * size / weight, the sources before some point are full and the rest
    share what is left at one level per weight; that point is the first whose own
    limit isn't below the level. One row per source, so these windows are small.
    """
    name = Window.orderBy("_source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("_weight", weight).withColumn("_limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "_source")
    everything = Window.partitionBy(F.lit(1))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("_level", level)
    first = F.first(F.when(F.col("_level") <= F.col("_limit") / F.col("_weight"), F.col("_level")), ignorenulls=True)
    shared = first.over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (ranked.withColumn("_shared", shared)
            .withColumn("target", F.least(F.col("_limit"), F.coalesce(F.col("_shared") * F.col("_weight"), F.col("_limit"))))
            .select("_source", "source_size", "target"))


def mix_sources(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add size, source_size, target (its source's), copies and taken (size * copies) to every document."""
    # '' < '0...': a prefix keeps sources apart from null, and null last
    source: Column = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    sized = docs.drop(*[c for c in docs.columns if c.lower() in RESULTS]).withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_source": source, "_bucket": bucket_of("doc_id")})

    # where each (source, size, bucket) begins in the order of its source
    counts = sized.groupBy("_source", "size", "_bucket").agg(F.count("*").alias("_n"))
    bysize = counts.groupBy("_source", "size").agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("_source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    bysize = bysize.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    sizes = bysize.groupBy("_source").agg(F.sum(F.col("_n") * F.col("size")).alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    within = Window.partitionBy("_source", "size").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = (counts.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).drop("_n")
              .join(bysize.drop("_n").join(targets, "_source"), ["_source", "size"])
              .withColumn("_before", F.col("_before") + F.col("_within")).drop("_within"))

    row = F.row_number().over(Window.partitionBy("_source", "size", "_bucket").orderBy("doc_id"))
    expected = F.when(F.col("source_size") > 0, F.least(F.lit(most), F.col("target") / F.col("source_size"))).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    passed = lambda rank: F.floor(rank * F.col("_expected") + F.col("_offset"))
    return (sized.withColumn("_row", row).join(begins, ["_source", "size", "_bucket"])
            .withColumns({"_rank": F.col("_before") + F.col("_row"), "_expected": expected, "_offset": offset})
            .withColumn("copies", (passed(F.col("_rank")) - passed(F.col("_rank") - 1)).cast("long"))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .drop("_source", "_bucket", "_row", "_before", "_rank", "_expected", "_offset"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of `docs`."""
    mixed = mix_sources(docs.select("*", *[F.col(c).alias(f"_own_{c}") for c in docs.columns if c.lower() in RESULTS]), seed)
    own = [F.col(f"_own_{c}").alias(c) if c.lower() in RESULTS else F.col(f"`{c}`") for c in docs.columns]
    return (mixed.where(F.col("copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*own))
