"""Removed passages against a search of every string."""

import hashlib
import random

from counterwatch.llm import repeats, tables


def expected(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            piece = data[i:i + length]
            if piece in seen:
                gone[i:i + length] = [True] * length
            seen.add(piece)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(rest).hexdigest())
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, start string").repartition(7)
    found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, text_too=False).collect()}
    assert found == expected(rows, repeats.LENGTH)


def test_removes_what_starts_earlier(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (20, 24, 40, 200)]
    texts = [prose(rng.randrange(60)) + rng.choice(["", "\n"]) + rng.choice(shared) + prose(rng.randrange(30)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4][:150], "", None, "short", "a" * 5000, "a" * 99, "a" * 100, "ab" * 400, "b" * 101 + "a" * 200]
    texts += [shared[3][7:], shared[3] * 3, "\x00" * 150 + shared[1]]
    rng.shuffle(texts)
    check(spark, [(3 * i - 50, t) for i, t in enumerate(texts)])


def test_splits_hot_passages(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT", 3)
    rng = random.Random(6)
    line = " ".join(str(rng.randrange(1000)) for _ in range(45))
    check(spark, [(i, f"{rng.random()} {line[:rng.randrange(100, 180)]} {rng.random()}") for i in range(40)])


def test_repeated_rows_count_as_one_document(spark):
    rng = random.Random(7)
    prose = lambda n: " ".join(str(rng.randrange(10_000)) for _ in range(n))
    shared = prose(40)
    rows = [(1, prose(40)), (2, f"{prose(9)} {shared}"), (3, f"{shared} {prose(30)}"), (4, prose(5))]
    docs = spark.createDataFrame(rows + rows[:3] + rows[:1], "doc_id long, text string").repartition(5)
    found = sorted(tuple(r) for r in repeats.remove_repeats(docs, text_too=False).collect())
    whole = expected(rows, repeats.LENGTH)
    assert found == [(i, *whole[i]) for i in (1, 1, 1, 2, 2, 3, 3, 4)]


def test_an_empty_table_gives_an_empty_result(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shards_are_dealt_out_after_the_texts_are_gone(spark, monkeypatch):
    """Else the shuffle files of the texts lie on disk together with those of the shards."""
    plans = {}

    def explained(df, name, store=tables.stored):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(repeats, "stored", explained)
    monkeypatch.setattr(tables, "stored", explained)
    text = " ".join(map(str, range(60)))
    check(spark, [(1, text), (2, f"x {text}")])
    assert "Join" in plans["pieces"] and "Join" not in plans["kept"]
