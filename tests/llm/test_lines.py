"""Fuzzy line deduplication on built texts."""

import random

from pyspark.sql import functions as F

from counterwatch.llm import lines, similarity
from counterwatch.llm.lines import drop_similar_lines


def test_keeps_the_first_of_similar_lines(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghijklmnopé") for _ in range(rng.randrange(2, 9)))
    lines = [" ".join(word() for _ in range(rng.choice([3, 20, 60, 300]))) for _ in range(150)]
    near = [x[:-1] + "?" if len(x) > 60 else x for x in lines]
    rows = [(2 * i, "\n".join(lines[3 * i:3 * i + 3])) for i in range(50)]
    rows += [(1001 + i, "\n \n".join([near[i], f"own line {word()} {word()} {word()}", f" {near[(i * 7) % 150]}\r"])) for i in range(150)]
    rows += [(5000, None), (5001, ""), (5002, "\n\n"), (5003, "a"), (5004, "b\na\na"), (5005, "x" * 50_000), (5006, "x" * 50_001)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_lines int").repartition(6)
    found = {r.doc_id: r for r in drop_similar_lines(docs).collect()}
    assert len(found) == len(rows)
    texts = dict(rows)
    assert all(found[2 * i].text == texts[2 * i] for i in range(50))
    for i in range(150):
        parts = texts[1001 + i].split("\n")
        assert found[1001 + i].text == "\n".join(parts[1:-1]) and found[1001 + i].n_removed == 2 and found[1001 + i].n_lines == 5
    assert [found[5000 + i].text for i in range(5)] == [None, "", "\n\n", "a", "b"]
    assert found[5005].text and found[5006].text == ""


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "the same line\nanother one"), (1, "the same line\nanother one"), (None, "the same line"), (2, "another one")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text) for r in drop_similar_lines(docs.where("doc_id is not null")).collect())
    assert found == [(1, "the same line\nanother one"), (1, "the same line\nanother one"), (2, "")]
    assert drop_similar_lines(docs).count() == 4
    assert drop_similar_lines(docs.where(F.lit(False))).count() == 0


def test_differently_changed_copies_leave_one_line(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    original = [word() for _ in range(60)]
    lines = [" ".join(original)]
    for _ in range(2000):
        changed = list(original)
        for at in rng.sample(range(60), 3):
            changed[at] = word()
        lines.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(6)
    assert [r.doc_id for r in drop_similar_lines(docs).where("n_removed = 0").collect()] == [0]


def test_short_lines_are_compared_by_their_characters(spark):
    pairs = [("the committee will publish its annual report tomorrow", "the committee will publish its annual report tomorrov"),
             ("click here to subscribe to our newsletter", "click here to subscribe to our newsletters"),
             ("read more about this", "read more about this!"),
             ("incomprehensibilities-of-counterrevolutionaries", "incomprehensibilities-of counterrevolutionaries and")]
    shingles = lambda x: {x[i:i + 5] for i in range(len(x) - 4)}
    similar = [len(shingles(a) & shingles(b)) >= 0.8 * len(shingles(a) | shingles(b)) for a, b in pairs]
    assert similar == [True, True, True, False]
    rows = [(2 * i + j, line) for i, pair in enumerate(pairs) for j, line in enumerate(pair)]
    found = {r.doc_id: r.n_removed for r in drop_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[2 * i + 1] == 1 for i in range(4)] == similar and not any(found[2 * i] for i in range(4))


def test_lines_of_one_template_make_few_pairs(spark, monkeypatch):
    """Lines that share much of their text without being similar: pairs grow with the lines, not with their square."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12))
    rows = [(i, f"Posted by {word()} {word()} in the forum of the town library on {word()}") for i in range(2000)]
    made, compare = [], lines.similar_pairs
    monkeypatch.setattr(lines, "similar_pairs", lambda pairs, near: made.append(pairs.count()) or compare(pairs, near))
    assert lines.line_components(spark.createDataFrame(rows, "line_id long, line string")).count() == 0
    assert made[0] <= 2000


def test_common_additions_are_matched_slice_by_slice(spark, monkeypatch):
    """Sets meet by the rarest shingles that they add to their centre; the shuffle files of one slice lie on disk at a time."""
    rng = random.Random(5)
    sets = {}
    for centre in range(1, 9):
        for i in range(0, 16, 2):
            sets[100 * centre + i] = {0, 1, *rng.sample(range(2, 400), 10)}  # 0 and 1 are common to all
            sets[100 * centre + i + 1] = {*sorted(sets[100 * centre + i])[:9], *rng.sample(range(1000, 9000), 3)}
    compared = spark.createDataFrame([(i // 100, i, 20, 20, 12, 12, 4, False, sorted(s), None) for i, s in sets.items()],
                                     "centre long, set_id long, n_centre int, n_set int, n_added int, n_missing int, prefix int, linked boolean, "
                                     "added array<int>, missing array<int>")
    names, keep = [], similarity.stored
    monkeypatch.setattr(similarity, "stored", lambda df, name: names.append(name) or keep(df, name))
    found = {(r.a, r.b) for r in similarity.second_pairs(compared, spark.createDataFrame([], "node long, component long"), 80).collect()}
    pairs = [(a, b) for a in sets for b in sets if a < b and a // 100 == b // 100]
    assert {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 9} <= found
    assert not {(a, b) for a, b in found if (a, b) not in pairs or sets[a] & sets[b] <= {0, 1}}
    assert names.count("second-pairs") == similarity.SLICES
