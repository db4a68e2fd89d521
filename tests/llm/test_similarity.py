"""Similar documents against a comparison of every pair."""

import random
import re

import numpy as np
import pytest

from counterwatch.llm import similarity
from counterwatch.llm.similarity import similar_documents


def expected(rows, words, percent):
    """doc_id -> (size, smallest reachable doc_id), by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i:i + rng.choice([0, 1, 1, 2])] = [f"w{rng.randrange(400)}"] * rng.choice([0, 0, 1, 1, 2])
    return words


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, words, percent):
    rng = random.Random(percent)
    passage = [f"p{i}" for i in range(40)]  # shared by documents that are otherwise different
    texts = []
    for size in (3, 8, 25, 60, 150, 150, 400):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        texts += [" ".join(changed(rng, base, rng.randrange(max(2, size // 12)))) for _ in range(40)]
        texts += [" ".join(base[rng.randrange(1 + size // 4):size - rng.randrange(1 + size // 8)]) for _ in range(10)]
        texts += [" ".join(base).upper(), "\n".join(base)]
    texts += [" ".join(passage + [f"q{rng.randrange(10_000)}" for _ in range(rng.randrange(20))]) for _ in range(40)]
    texts += [None, "", " \n\t", None, "one", "One", "ä b", "Ä b", "x " * 30_000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, component_id int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect()}
    assert found == expected(rows, words, percent)


def test_an_empty_table_gives_an_empty_result(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_table_of_shingles_is_stored(spark, monkeypatch):
    """Sets of shingles take several times the room of their texts."""
    stored, columns = similarity.stored, []
    monkeypatch.setattr(similarity, "stored", lambda df, name: (columns.extend(df.columns), stored(df, name))[1])
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " x"), (3, "other")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert columns and "shingles" not in columns


def test_texts_of_few_pairs_are_shuffled_at_a_time(spark, monkeypatch):
    """A pair takes whole texts along, so all pairs at once would fill the disk."""
    pairs, verified = [], similarity._verified
    monkeypatch.setattr(similarity, "second_pairs", lambda *_: spark.range(40).selectExpr("id AS a", "id + 1 AS b"))
    monkeypatch.setattr(similarity, "_verified", lambda some, *rest: (pairs.append(some.count()), verified(some, *rest))[1])
    assert similar_documents(spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")).count() == 1
    assert sum(pairs) == 40 and max(pairs) <= 20


@pytest.mark.parametrize("share", [0.0, 0.1, 0.5, 1.0])
def test_similar_sets_share_a_signature_whatever_counts_as_frequent(share):
    rng, bands = np.random.default_rng(7), similarity.Bands(85)
    for size in (3, 7, 20, 60, 300, 2000):
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            b = np.sort(rng.permutation(a)[:max(1, -(-len(a) * 85 // 100))])
            frequent = a[rng.random(len(a)) < share]
            assert np.intersect1d(*(similarity.signatures(s, bands, frequent) for s in (a, b))).size
