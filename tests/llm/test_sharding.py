"""Shards hold every document once, in nearly equal sizes, whatever is copied how often."""

import random
import zlib
from collections import defaultdict

from counterwatch.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


def check(rows, found, shards):
    assert sorted((r.doc_id or -1, r.text or "") for r in found) == sorted((r[0] or -1, r[1] or "") for r in rows)
    held = defaultdict(list)
    for r in found:
        text = (r.text or "").encode()
        assert r.size == len(text) + 16 and r.text_crc32 == zlib.crc32(text) and 0 <= r.shard < shards
        held[r.shard].append(r)
    assert all(sorted(r.slot for r in h) == list(range(len(h))) for h in held.values())
    return {s: sum(r.size for r in h) for s, h in held.items()}


def test_sizes_are_nearly_equal(spark):
    rng = random.Random(6)
    rows = [(i, "né" * rng.choice([0, 3, 20, 90]), "x") for i in range(6000)]
    rows += [(10000 + i, "one text in very many documents " * 3, "x") for i in range(4000)]
    rows += [(7, "and one row in very many copies " * 3, "x")] * 3000 + [(None, None, None), (1, None, "x")]
    found = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(6), shards=8).collect()
    sizes = check(rows, found, 8)
    mean = sum(sizes.values()) / 8
    assert len(sizes) == 8 and all(abs(s - mean) < 0.05 * mean for s in sizes.values())
    spread = defaultdict(set)
    for r in found:
        if r.text and len(r.text) == 180 and r.text.startswith("né"):
            spread[r.text].add(r.shard)
    assert all(len(s) <= 3 for s in spread.values())  # copies stay together as far as they fit


def test_few_long_or_no_documents(spark):
    rows = [(1, "w" * 100000, "x"), (2, "", "x"), (3, "short", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    check(rows, sharding.shard_documents(table).collect(), 40)
    empty = sharding.shard_documents(table.limit(0))
    assert empty.count() == 0 and empty.columns == ["doc_id", "text", "size", "text_crc32", "shard", "slot"]


def test_written_shards_can_be_read_again(spark, tmp_path):
    rows = [(i, f"text {i % 50}", "x") for i in range(500)]
    sharding.write_shards(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"), shards=4, files=2)
    check(rows, spark.read.parquet(str(tmp_path / "out")).collect(), 4)
