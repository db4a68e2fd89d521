"""Personal data: plain patterns against their definition, and discovery from context.
All addresses and numbers are made up for the tests."""

import hashlib
import random
import re
import time

from counterwatch.llm.personal import find_personal_data, luhn, plain_spans


def by_definition(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(out)


def test_plain_patterns_follow_their_definition():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@@", "x_y", ".", "1", "25", "300", "0007", ".9", " ", "+", "+1", "-", "(", ") ", "é", "4111 1111-1111 1111", "d@e.fr", "\n", "12.3.4.5"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert plain_spans(text) == by_definition(text), text


def test_very_long_words_take_no_longer():
    began = time.time()
    for text in ("a" * 500_000, "1" * 500_000, "+1(" * 150_000, "@a.b " * 100_000, "1." * 200_000, "a." * 200_000 + "@"):
        plain_spans(text)
    assert time.time() - began < 20


def test_context_finds_what_plain_patterns_miss(spark):
    texts = [f"please dial +49 30 55512{i:03} now" for i in range(40)] + ["please dial 030-555-99-12 now", "room 030-555-99-13 is free"]
    texts += [None, "", "write to ann@example.org"] + ["please dial 030-555-99-12 now"] * 3
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(4)
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(found) == len(texts)
    assert found[0].n_phone == 1 and found[0].spans == "phone:12:27"
    assert found[40].n_phone == 0 and found[40].spans == "phone:12:25"
    assert found[41].spans == found[42].spans == found[43].spans == ""
    assert found[44].spans == "email:9:24" and found[44].base_sha256 == hashlib.sha256(b"email:9:24").hexdigest()
    assert found[42].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert find_personal_data(docs.limit(0)).count() == 0


def test_context_finds_values_of_several_words_and_without_digits(spark):
    texts = [f"please call +49 30 55512{i:03} now" for i in range(40)] + [f"write to ann{chr(97 + i)}@example.org today" for i in range(20)]
    texts += ["please call 555 123 4567 now", "please call (555) 123-4567 now", "write to ann(at)example.org today", "ask (555) 123-4567 later"]
    # ordinary phrases in a pattern that also holds addresses
    texts += [f"go from 10.0.0.{i} to there" for i in range(10)] + [f"go from {a} {b} to there" for a in ("old", "new", "big") for b in ("town", "house", "road")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert [found[i] for i in range(60, 64)] == ["phone:12:24", "phone:12:26", "email:9:27", ""]
    assert found[0] == "phone:12:27" and found[40] == "email:9:25"
    assert not any(found[i] for i in range(74, 83))


def test_long_neighbouring_words_and_gaps_are_context_too(spark):
    left, gap = "please-" * 40 + "call", " " * 200
    texts = [f"{left}{gap}+49 30 55512{i:03}{gap}{'now-' * 40}" for i in range(40)]
    texts.append(f"{left}{gap}555 123 4567{gap}{'now-' * 40}")
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    at = len(left) + 200
    assert found[0] == f"phone:{at}:{at + 15}" and found[40] == f"phone:{at}:{at + 12}"
