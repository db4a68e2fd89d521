"""Storing intermediate tables and ranking rows without gathering a key in one task."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, Window, functions as F

from counterwatch.sources.store import new_version, shared_folder

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 64
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_passing: ContextVar[list | None] = ContextVar("passing", default=None)  # folders made by the running `stored_alone`


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet to a new folder under the cluster's shared one and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what came
    before, so Spark's shuffle files behind it are freed at once. The folder stays until
    the shared folder is cleaned, unless it is made within `stored_alone`.
    """
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/llm-{new_version()}"
    path = f"{folder}/{name}"
    if _passing.get() is not None:
        _passing.get().append(folder)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")  # texts take less room than by default
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(work: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what `work` returns, then remove the tables that it stored on the way.

    Only folders made during this call go, after the result that replaces them is written.
    """
    made: list[str] = []
    outer = _passing.set(made)
    try:
        result = work()
    finally:
        _passing.reset(outer)
    kept = stored(result, name)
    spark = kept.sparkSession
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    return kept


def bucket_of(*columns: str):
    """One of BUCKETS shares of the rows, by a hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS))


def rank_within(df: DataFrame, key: str, by: list[str], into: str) -> DataFrame:
    """Add the 0-based rank of each row among those with the same key (not null), in no meaningful order.

    Each key is dealt over BUCKETS groups by a hash of `by`; rows are numbered in
    their group, and groups of a key follow one another by their counts.
    """
    dealt = df.withColumn("_bucket", bucket_of(*by))
    counts = dealt.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*by))
    return (dealt.withColumn("_row", inside).join(counts, [key, "_bucket"])
            .withColumn(into, F.col("_before") + F.col("_row") - 1).drop("_bucket", "_row", "_before"))
