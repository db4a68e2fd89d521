"""Dealing documents over shards of nearly equal size, by sampled splitters.

Documents are ordered by a hash of their text, so copies lie side by side. A sample drawn
by size gives the hashes that cut this order into many ranges of about equal size. Each
range is then measured; one that holds more than its share (a text with very many copies,
or an unlucky sample) is subdivided at random. Ranges go to shards in order, by the middle of
the bytes they hold, so a shard misses its share by at most the size of a range or two, and
copies of a text lie in one shard, or in as many neighbouring ones as they fill.

Only counts per range are gathered; rows are numbered within ranges, so no shard, text or
key has to fit into one task.

Defined results: a null text has no bytes; each row counts, repeated ones too; an empty
table gives an empty result. A column of the input that has the name of a result is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from counterwatch.llm.tables import stored

OVERHEAD = 16  # bytes a document takes besides its text
RANGES = 64  # for each shard
DRAWS = 16  # for each range
ROWS = 1 << 20  # in a range, at most about
RESULTS = ("size", "text_crc32", "shard", "slot")


def splitters(rows: DataFrame, ranges: int, total: int, seed: int) -> list[int]:
    """Hashes that cut `rows` (_key, size) into about equal sizes; fewer if a key is drawn very often.

    A row is drawn size * draws / total times, rounded up or down at random.
    """
    expected = F.col("size") * F.lit(ranges * DRAWS / total)
    drawn = rows.withColumn("_times", F.floor(expected + F.rand(seed)).cast("int")).where("_times > 0")
    cuts = [i / ranges for i in range(1, ranges)]
    found = (drawn.select("_key", F.explode(F.sequence(F.lit(1), "_times")))
             .agg(F.percentile_approx("_key", cuts, ranges * DRAWS)).first()[0])
    return sorted(set(found or []))


def range_of(key: str, cuts: list[int]) -> Column:
    """How many of the cuts are not above the key, by binary search."""
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    sorted_cuts = F.array(*[F.lit(c).cast("long") for c in cuts])
    passes = lambda at: F.coalesce(F.get(sorted_cuts, at - 1) <= F.col(key), F.lit(False))
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(passes(at + step), at + step).otherwise(at))


def shard_documents(docs: DataFrame, shards: int = 40, text_too: bool = True, seed: int = 0) -> DataFrame:
    """Add size, text_crc32, shard (from 0) and slot (place in the shard, from 0) to every document,
    without its text unless `text_too`."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop(*[c for c in docs.columns if c.lower() in RESULTS]).withColumns({
        "size": (F.octet_length(text) + OVERHEAD).cast("long"), "text_crc32": F.crc32(text), "_key": F.xxhash64("text"),
        "_salt": F.floor(F.rand(seed) * (1 << 30))})
    rows = rows if text_too else rows.drop("text")
    return place(stored(rows, "sized"), shards, seed).drop("_key", "_salt")


def place(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add shard and slot to stored rows with size, _key and _salt."""
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    share = total / (shards * RANGES)
    ranged = rows.withColumn("_range", range_of("_key", splitters(rows, shards * RANGES, total, seed)))

    whole = ranged.groupBy("_range").agg(F.sum("size").alias("_size"), F.count("*").alias("_n"))
    parts = F.greatest(F.ceil(F.col("_size") / (2 * share)), F.ceil(F.col("_n") / ROWS)).cast("int")
    divided = ranged.join(F.broadcast(whole.select("_range", parts.alias("_parts"))), "_range")  # a row for each range
    divided = divided.withColumn("_part", F.col("_salt") % F.col("_parts")).drop("_parts")

    # One row for each part of a range: their order gives the shards and where slots begin.
    held = divided.groupBy("_range", "_part").agg(F.sum("size").alias("_size"), F.count("*").alias("_n"))
    order = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.sum("_size").over(order) - F.col("_size") / 2
    held = held.withColumn("shard", F.floor(middle * shards / total).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("_range", "_part", "shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_begin"))
    number = F.row_number().over(Window.partitionBy("_range", "_part").orderBy("_key", "_salt")) - 1
    return (divided.withColumn("_row", number).join(held, ["_range", "_part"])
            .withColumn("slot", (F.col("_begin") + F.col("_row")).cast("long"))
            .drop("_range", "_part", "_begin", "_row"))


def write_shards(docs: DataFrame, folder: str, shards: int = 40, files: int = 8) -> None:
    """Write the documents to a new folder, a subfolder for each shard with about `files` files in order of slots."""
    placed = shard_documents(docs, shards)
    placed = placed.repartition(shards * files, "shard", F.col("slot") % files).sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(folder)
