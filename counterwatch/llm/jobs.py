"""Ready-made jobs over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from counterwatch.llm import language, lines, mixing, nearest, packing, personal, quality, repeats, sharding, similarity, urls, whitening
from counterwatch.llm.tables import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return quality.quality_rules(docs, model, keep=["doc_id"])


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that state one."""
    docs = table(spark, folder, "documents")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language(docs.where(~held))
    found = language.identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, similarity of at least 0.85."""
    return similarity.similar_documents(table(spark, folder, "documents"), words=4, percent=85)


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 100 bytes or more are kept only where they come first."""
    return repeats.remove_repeats(table(spark, folder, "documents"), text_too=False)


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", *mixing.RESULTS)


def packing_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of every document goes in sequences of 1,024 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), vocabulary or default_vocabulary())
    digests = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(stored(digests, "pieces"))


def default_vocabulary() -> str:
    """The byte-pair vocabulary in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner product, for every hundredth vector."""
    return nearest.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers in every document."""
    return personal.find_personal_data(table(spark, folder, "documents"))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its URL alone."""
    return urls.judge_urls(table(spark, folder, "pages"))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when nearly equal lines are kept only where they come first."""
    return lines.drop_similar_lines(table(spark, folder, "documents").select("doc_id", "text"))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, and its place there; each of the 40 holds about as many bytes."""
    placed = sharding.shard_documents(table(spark, folder, "documents").select("doc_id", "text"), text_too=False)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every vector. A deviation too large for a long is null."""
    found = whitening.whiten(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
