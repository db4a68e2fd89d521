"""Hard negatives against looking at every row for each positive."""

import math
import random

from pyspark.sql import functions as F

from counterwatch.llm import negatives, vectors

SCHEMA = "vec_id long, embedding array<double>, label string"


def expected(rows):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor in (i for i in whole if i % 5 == 0):
        vector, label = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (v, other) in whole.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus]
            out += [(anchor, positive, rank, s[1], -minus, -s[0]) for rank, s in enumerate(fits[:3], 1)]
    return sorted(out)


def test_equals_looking_at_every_row(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES", 20)  # several blocks of each kind
    monkeypatch.setattr(vectors, "CANDIDATES", 60)
    rng = random.Random(5)
    centres = [[abs(rng.gauss(0, 1)) for _ in range(4)] for _ in range(6)]
    rows = [([x * rng.uniform(0.3, 1.2) for x in rng.choice(centres)], rng.choice("aaabc")) for _ in range(300)]
    rows += [([0.5, 0.5, 0.5, 0.5], label) for label in "ab" * 15]  # copies, so many ties
    rows += [([0.4, 0.4, 0.4, 0.4], "b")] * 10 + [([-1.0, -1.0, -1.0, -1.0], label) for label in "aab"]
    rows += [(None, "a"), ([], "a"), ([1.0, None], "a"), ([float("nan")], "b"), ([float("inf")], "b"), ([1.0], None), ([1.0], "b"),
             ([3e7, 1.0, 2.0, 3.0], "c"), ([0.0] * 4, "a"), ([1.0, 1.0, 1.0, 1.0], "only one")]
    rows = [(i, *r) for i, r in enumerate(rows)]
    table = spark.createDataFrame(rows + rows[:40], SCHEMA).withColumn("score", F.lit("x"))  # some rows twice
    found = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = sorted(map(tuple, found.collect()))
    assert found == expected(rows) and len(found) > 200


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0], "a"), (1, [1.0], "a"), (2, [0.6], "b"), (3, [0.99], "b")], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 39168)]
    assert negatives.hard_negatives(table.where("label = 'a'"), F.col("vec_id") == 0).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
