"""Quality counts against their definition, and both classifiers on texts they haven't seen.
All texts are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from counterwatch.llm import language, quality
from counterwatch.llm.linear import Sample


def by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_counts_follow_their_definition():
    rng = random.Random(8)
    parts = ["a", "b", "é#", "日本", "x|y", "\n", " \n", "\t", "\x0b", "\x85", "　"]
    texts = [None, "", "\n\n", "a " * 5, "a " * 4, "one two three four five\n" * 3]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(60))) for _ in range(500)]
    found = quality.measure(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert {k: int(v[i]) for k, v in found.items()} == by_definition(text), repr(text)


def prose(rng, syllables, n=40):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(9)
    make = lambda good: prose(rng, ["ma", "lo", "ri", "ten"] if good else ["zx", "qk", "!!", "ww"])
    docs = spark.createDataFrame([(i, make(i % 2)) for i in range(400)] + [(400, None), (401, "too short")], "doc_id long, text string").withColumn("kept", F.lit(7))
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.quality_rules(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(found) == 402 and all(found[i].kept == bool(i % 2) for i in range(300, 400))
    assert found[400].base_failed and found[401].base_failed and not found[400].kept
    assert quality.fit_quality(docs, labels.where("quality = 1")) is None
    assert quality.quality_rules(docs, None).where("kept").count() == 400
    assert quality.quality_rules(docs.limit(0), None).count() == 0


def test_fitting_takes_little_more_room_than_the_sample():
    rows, each = 2000, 3000
    bucket = np.random.default_rng(12).integers(0, quality.GRAMS.size, rows * each).astype(np.int32)
    lists = lambda values: pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * each, pa.int32()), pa.array(values))
    table = pa.table({"doc_id": np.arange(rows)[::-1], "label": np.arange(rows) % 2, "weight": np.ones(rows),
                      "buckets": lists(bucket), "shares": lists(np.full(len(bucket), 1 / each, np.float32))})
    sample = Sample(table)
    assert (sample.bucket[:each] == bucket[-each:]).all()
    tracemalloc.start()
    try:
        quality._fit_weights(sample, (sample.label == 1).astype(float), np.arange(rows) % 3 > 0, steps=1)
        assert tracemalloc.get_traced_memory()[1] < table.nbytes
    finally:
        tracemalloc.stop()


def test_language_is_learned_from_texts(spark):
    rng = random.Random(10)
    tongues = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "lh", "é"]}
    rows = [(i, prose(rng, tongues[x]), x) for i, x in enumerate(rng.choice(list(tongues)) for _ in range(450))]
    docs = spark.createDataFrame(rows + [(450, None, "aa"), (451, "12 34 !", "bb"), (452, "", None)], "doc_id long, text string, lang string")
    model = language.fit_language(docs.where("doc_id < 300"))
    found = {r.doc_id: r for r in language.identify_language(docs.withColumn("score", F.lit("x")), model).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[300:])
    assert [(found[i].lang_pred, found[i].score) for i in (450, 451, 452)] == [("und", 0.0)] * 3
    assert language.fit_language(docs.where("lang is null")) is None
    assert {r.lang_pred for r in language.identify_language(docs, None).collect()} == {"und"}


def test_signs_of_numbers_are_no_letters():
    assert not any(map(language.has_letter, ["", "½ ² ①", "12_3 Ⅷ", "!?"]))
    assert all(map(language.has_letter, ["½a", "é", "中", "ʰ"]))
