"""Source mixing against targets worked out one source after another."""

import random
from collections import defaultdict

from counterwatch.llm.mixing import mix_sources, mixed_documents


def expected_targets(sizes):
    """Share 150 % of all words by weight; what exceeds twice a source goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def test_takes_what_the_targets_ask(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40, 200]), rng.choice(["a", "b", "b", "b", "c", "", None])) for i in range(600)]
    rows += [(600, None, "a"), (601, None, None), (7, rows[7][1], rows[7][2]), (602, "w " * 3000, "c"), (603, "", "only empty")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")
    found = mix_sources(docs.repartition(7)).collect()
    assert len(found) == len(rows)
    size, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r["size"] == len((r.text or "").split()) and r.taken == r["size"] * r.copies and 0 <= r.copies <= 2
        size[r.source] += r["size"]
        taken[r.source] += r.taken
    targets = expected_targets(size)
    for r in found:
        assert r.source_size == size[r.source] and abs(r.target - targets[r.source]) < 1e-6
        longest = max(x["size"] for x in found if x.source == r.source)
        assert abs(taken[r.source] - r.target) <= 2 * longest
    again = {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(2)).collect()}
    assert again == {(r.doc_id, r.copies) for r in found}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
