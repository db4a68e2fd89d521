"""Top-k search against scoring every pair."""

import math
import random

from pyspark.sql import functions as F

from counterwatch.llm import nearest, vectors


def expected(rows, k):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in whole:
        if q % 7 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES", 20)  # several blocks of each kind
    monkeypatch.setattr(vectors, "CANDIDATES", 100)
    monkeypatch.setattr(nearest, "STEP", 8)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [[x + rng.gauss(0, 0.1) for x in rng.choice(centres)] for _ in range(400)]
    rows += [[0.5] * 6] * 30 + [None, [], [1.0, None, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0], [3e6] * 6, [0.0] * 6]
    rows = list(enumerate(rows))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = nearest.top_k(table, F.col("vec_id") % 7 == 0, k=10)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_a_repeated_query_is_one_query(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.top_k(table, F.col("vec_id") == 0, k=2).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 1), (2, 2)]


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest.top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 3 * 1024 * 1024)]
    assert nearest.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0
