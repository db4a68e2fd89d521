"""Personal data in texts: plain patterns, and identifiers found by the words around them.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual form are
found by pattern. They then serve as seeds: the words before and after them become
lexical patterns, and patterns and values form a graph. In each round a pattern is worth
the share of its values that are trusted, and a value is trusted as much as its best
pattern. Values that no plain pattern knows are reported where a pattern of high
confidence holds them; they only add to the plain results.

Single words with a digit are values from the start. Patterns with a word on both sides
that prove trusted then choose further ones: whatever one to MAX_WORDS words stand between
these two, with digits or without. They join the graph, so a pattern that also holds
ordinary phrases loses its confidence for them. Of findings inside one another the
longest is reported.

Defined results: a null or empty text has no personal data; repeated rows are searched
alike; values count once for a pattern, however many copies of a text there are; an
empty table gives an empty result. Positions are in code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from counterwatch.llm.tables import stored
from counterwatch.llm.textarrays import map_texts

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
MIN_VALUES = 5  # trusted values that a pattern needs
MIN_CONFIDENCE = 0.8
CONTEXT = 80  # code points of a longer neighbouring word that count, those nearest to the value
MAX_WORDS = 4  # of a value between two context words
FILTER = 1 << 20

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
NUMERIC = re.compile(r"[+0-9][0-9 ().+-]+")  # holds every match of the next three
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word with a digit, looked for from the beginnings of words only.
NUMBERED = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+")
WORD = re.compile(r"\S+")
EDGES = ".,;:!?\"'()[]<>"
ENDS = ".,;:!?"

SPAN = "struct<start:int,kind:int,end:int>"
MENTION = "struct<start:int,end:int,kind:int,value:string,patterns:array<string>>"


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the plain patterns find, in order."""
    out, last, at = [], 0, 0
    for m in DOMAIN.finditer(text):
        before = text[max(last, at):m.start()]
        size = len(before) - len(before.rstrip(LOCAL))
        at = m.start() + 1
        if size:
            last = m.end()
            out.append((m.start() - size, 0, last))
    for run in NUMERIC.finditer(text):
        a, part = run.start(), run[0]
        for m in IP.finditer(part):
            if all(len(x) < 4 and int(x or 0) < 256 for x in (p.lstrip("0") for p in m[0].split("."))):
                out.append((a + m.start(), 1, a + m.end()))
        for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
            for m in pattern.finditer(part):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    out.append((a + m.start(), kind, a + m.end()))
    return sorted(out)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def context_patterns(text: str, start: int, end: int, starts: list[int], ends: list[int]) -> list[str]:
    """The word before, the word after, and both. starts, ends: the places of all words."""
    i, j = bisect_left(starts, start) - 1, bisect_right(ends, end)
    left = text[max(starts[i], min(ends[i], start) - CONTEXT):min(ends[i], start)].lower() if i >= 0 else ""
    right = text[max(starts[j], end):min(ends[j], max(starts[j], end) + CONTEXT)].lower() if j < len(ends) else ""
    return [x for x, there in ((f"{left} _", left), (f"_ {right}", right), (f"{left} _ {right}", left and right)) if there]


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """Seeds, and other words with digits that could be identifiers (kind null)."""
    found = [(a, b, k) for a, k, b in spans]
    busy = iter(sorted((a, b) for a, _, b in spans))
    a, b = next(busy, (len(text), len(text)))
    for m in NUMBERED.finditer(text):
        word = m[0].strip(EDGES)
        start = m.start() + m[0].find(word)
        while b <= start and a < len(text):
            a, b = next(busy, (len(text), len(text)))
        if len(word) >= 5 and start + len(word) <= a:
            found.append((start, start + len(word), None))
    words = [m.span() for m in WORD.finditer(text)] if found else []
    starts, ends = [a for a, _ in words], [b for _, b in words]
    return [(s, e, k, hashlib.md5(text[s:e].lower().encode()).hexdigest(), context_patterns(text, s, e, starts, ends)) for s, e, k in found]


def search(column) -> dict[str, pa.Array]:
    out: dict[str, list] = {k: [] for k in (*(f"n_{k}" for k in KINDS), "base_sha256", "base", "mentions")}
    for value in column:
        text = value.as_py() or ""
        spans = plain_spans(text)
        for i, k in enumerate(KINDS):
            out[f"n_{k}"].append(sum(s[1] == i for s in spans))
        out["base_sha256"].append(hashlib.sha256(joined(spans).encode()).hexdigest())
        out["base"].append([dict(zip(("start", "kind", "end"), s)) for s in spans])
        out["mentions"].append([dict(zip(("start", "end", "kind", "value", "patterns"), m)) for m in mentions(text, spans)])
    i32, text = pa.int32(), pa.string()
    kinds = {"base": pa.list_(pa.struct([("start", i32), ("kind", i32), ("end", i32)])), "base_sha256": text,
             "mentions": pa.list_(pa.struct([("start", i32), ("end", i32), ("kind", i32), ("value", text), ("patterns", pa.list_(text))]))}
    return {k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()}


def score_patterns(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, kind, confidence) of patterns worth trusting.

    edges: distinct (pattern, value, seed), seed being the kind that a plain pattern
    gave the value, or null. A pattern's confidence is the trusted share of its values,
    smoothed by one value that isn't.
    """
    size = edges.groupBy("pattern").agg(F.countDistinct("value").alias("size"))
    trusted = edges.where("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    unknown = edges.where("seed is null").select("pattern", "value")
    seeds = trusted
    for _ in range(rounds):
        known = edges.select("pattern", "value").distinct().join(trusted, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("trusted"))
        scored = stored(known.where(F.col("trusted") >= MIN_VALUES).join(size, "pattern")
                        .select("pattern", "kind", (F.col("trusted") / (F.col("size") + 1)).alias("confidence")), "patterns")
        good = scored.where(F.col("confidence") >= MIN_CONFIDENCE)
        trusted = seeds.union(unknown.join(good, "pattern").groupBy("value", "kind").agg(F.max("confidence").alias("trust")))
    return good


def enclosed(text: str, lefts: np.ndarray, patterns: np.ndarray) -> list[tuple[int, int, str, str]]:
    """(start, end, value, pattern) of the words between two context words, outside of what plain patterns find.

    lefts, patterns: whether a left word or a pattern with this checksum is worth a look.
    """
    slot = lambda x: crc32(x.encode()) % FILTER
    words = [m.span() for m in WORD.finditer(text)]
    lower = [text[max(a, b - CONTEXT):b].lower() for a, b in words]
    seen: dict[str, bool] = {}
    out = []
    for i, left in enumerate(lower):
        if left not in seen:
            seen[left] = bool(lefts[slot(left)])
        if not seen[left]:
            continue
        for last in range(i + 1, min(i + 1 + MAX_WORDS, len(words))):
            start, (a, b) = words[i + 1][0], words[last]
            end = a + len(text[a:b].rstrip(ENDS))
            after, stop = (end, b) if end < b else words[last + 1] if last + 1 < len(words) else (b, b)
            right = text[after:min(stop, after + CONTEXT)].lower()
            pattern = f"{left} _ {right}"
            if end > a and right and patterns[slot(pattern)]:
                out.append((start, end, pattern))
    busy = plain_spans(text) if out else []
    starts, ends = np.array([a for a, _, _ in busy], int), np.maximum.accumulate(np.array([b for _, _, b in busy], int))
    free = lambda a, b: (n := int(np.searchsorted(starts, b))) == 0 or ends[n - 1] <= a
    return [(a, b, hashlib.md5(text[a:b].lower().encode()).hexdigest(), p) for a, b, p in out if free(a, b)]


def enclosed_values(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, start, end, value, pattern) of what stands in trusted patterns with a word on both sides."""
    chosen = trusted.where(F.contains("pattern", F.lit(" _ "))).select("pattern").distinct()

    def slots(text: Column) -> np.ndarray:
        """At most FILTER numbers, however many patterns there are."""
        found = np.zeros(FILTER, bool)
        found[chosen.select((F.crc32(text) % FILTER).alias("slot")).distinct().toArrow().column("slot").to_numpy()] = True
        return found

    context = docs.sparkSession.sparkContext.broadcast((slots(F.substring_index("pattern", " _ ", 1)), slots(F.col("pattern"))))

    def run(column):
        names = ("start", "end", "value", "pattern")
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("pattern", pa.string())]))
        return {"v": pa.array([[dict(zip(names, v)) for v in enclosed(x.as_py() or "", *context.value)] for x in column], kind)}

    found = map_texts(docs.select("doc_id", "text"), "text", run, "v array<struct<start:int,end:int,value:string,pattern:string>>", ["doc_id"])
    return stored(found.select("doc_id", F.explode("v").alias("v")).select("doc_id", "v.*").join(chosen, "pattern", "left_semi"), "enclosed")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every document.

    The counts and base_sha256 (a digest of the spans) cover what plain patterns find.
    spans lists all findings as kind:start:end.
    """
    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, " + f"base array<{SPAN}>, mentions array<{MENTION}>"
    found = stored(map_texts(docs.select("doc_id", "text"), "text", search, schema, ["doc_id"]), "found")
    each = found.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*")
    edges = stored(each.select(F.explode("patterns").alias("pattern"), "value", F.col("kind").alias("seed")).distinct(), "edges")
    trusted = score_patterns(edges)
    more = enclosed_values(docs, trusted)
    wider = edges.union(more.join(edges.where("seed is not null").select("value"), "value", "left_anti").select("pattern", "value", F.lit(None).cast("int")))
    numbered = each.where("kind is null").select("doc_id", "start", "end", F.explode("patterns").alias("pattern")).join(trusted, "pattern")
    between = more.select("doc_id", "start", "end", "pattern").join(score_patterns(stored(wider.distinct(), "edges")), "pattern")
    best = F.max(F.struct("confidence", "kind"))["kind"]
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    new = (numbered.unionByName(between).groupBy("doc_id", "start", "end").agg(best.alias("kind"))
           .withColumn("_reached", F.max("end").over(before)).where("_reached is null or end > _reached")
           .groupBy("doc_id").agg(F.collect_set(F.struct("start", "kind", "end")).alias("new")))
    names = F.array(*map(F.lit, KINDS))
    spans = F.array_sort(F.concat("base", F.coalesce("new", F.array().cast(f"array<{SPAN}>"))))
    text = F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return found.join(new, "doc_id", "left").select("doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", text.alias("spans"))
