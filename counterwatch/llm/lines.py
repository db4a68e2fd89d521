"""Fuzzy line deduplication: of all lines in the corpus that are nearly equal, the first stays.

A line is the set of its character shingles, each with one hash. The range of hashes is
cut into bands, and the few smallest values of a line in each band are the signature
under which similar lines meet. Lines under a band are compared exactly with the one
that has most company under its bands, so copies that were each changed in their own way
find the line that they come from. Lines of a band that are still apart are then compared
with each other wherever the ways in which they differ from that one leave a similarity
possible. Links join lines to components by distributed union-find, and one line of each
component is kept.

Lines of up to 35 shingles have more bands than similar ones can have differences, so they
always meet; longer ones of the least similarity do with a probability of about 98 percent.
Shingles are made and compared in Arrow batches; what is shuffled are lines and signatures,
never shingles, which take many times the room of the text.

Defined results: lines without a word always stay; null texts stay null; rows that
repeat a document are treated as one; "first" is the smallest doc_id, then the first
line in it; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from counterwatch.llm.candidates import centred_pairs, in_pairs
from counterwatch.llm.components import components
from counterwatch.llm.similarity import second_pairs
from counterwatch.llm.tables import stored, stored_alone
from counterwatch.llm.textarrays import map_texts, mix, span_hashes, text_slices

CHARACTERS = 5  # in a shingle; a shorter line is one shingle
PERCENT = 80  # least similarity
# (bits, values, least, most): sizes of sets that are cut into 2 ** bits bands, each signed by so many values.
# They overlap by as much as similar sets differ in size. Long lines need more values, as unlike ones share many shingles.
BANDS = ((1, 4, 1, 8), (2, 4, 8, 17), (3, 4, 15, 100), (4, 6, 80, 1 << 30))
BITS = 44  # of a shingle's hash; the others hold the number of its line in a slice, so both are sorted at once


def _with(value: Column, make) -> Column:
    """make(value), with value computed once and not copied for each use."""
    return F.get(F.transform(F.array(value), make), F.lit(0))


def shingles(column) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, bounds) of runs of lines: the sorted distinct hashes of each line's shingles."""
    for _, data, bounds in text_slices(column):
        start = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of each character
        first = np.searchsorted(start, bounds)
        count = np.maximum(np.diff(first) - CHARACTERS + 1, np.diff(first) > 0)
        line = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(line)) + (first[:-1] - np.cumsum(count) + count)[line]
        found = span_hashes(data, start[at], start[np.minimum(at + CHARACTERS, first[line + 1])])
        found = np.sort((line.astype(np.uint64) << np.uint64(BITS)) | (found >> np.uint64(64 - BITS)))
        found = found[np.r_[True, found[1:] != found[:-1]][:len(found)]]
        numbers = np.arange(len(bounds), dtype=np.uint64) << np.uint64(BITS)
        yield found & np.uint64((1 << BITS) - 1), np.searchsorted(found, numbers)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """One hash per band of each line that has values: of the smallest from its beginning on."""
    size = np.diff(bounds)
    line = np.repeat(np.arange(len(size)), size)
    lines, signed = [], []
    for bits, values, least, most in BANDS:
        chosen = ((size >= least) & (size <= most))[line]
        value, owner = hashes[chosen], line[chosen]
        band = (owner.astype(np.uint64) << np.uint64(bits)) | (value >> np.uint64(BITS - bits))
        begin = np.flatnonzero(np.r_[True, band[1:] != band[:-1]][:len(band)])
        end = np.append(begin[1:], len(band))[:len(begin)]
        total = (band[begin] & np.uint64((1 << bits) - 1)) + np.uint64(bits << 8)
        for i in range(values):
            there = begin + i < end
            total[there] = mix(total[there] + value[begin[there] + i] * np.uint64(8) + np.uint64(i))
        lines.append(owner[begin])
        signed.append(total)
    order = np.argsort(np.concatenate(lines), kind="stable")
    at = np.searchsorted(np.concatenate(lines)[order], np.arange(len(size) + 1))
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(signed)[order].view(np.int64)))


def line_sets(column) -> list[np.ndarray]:
    return [hashes[a:b] for hashes, bounds in shingles(column) for a, b in zip(bounds[:-1], bounds[1:])]


def short(hashes: np.ndarray) -> np.ndarray:
    """Hashes cut to positive 32-bit numbers, as they only lead to pairs that are compared in full."""
    return (hashes >> np.uint64(BITS - 31)).astype(np.int32)


def compared_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line of (centre, set_id) against its centre: linked, and how it differs (see `similarity.second_pairs`)."""
    names = ["n_centre", "n_set", "n_added", "n_missing", "prefix", "linked", "added", "missing"]
    share = PERCENT / 100

    def run(batches):
        for batch in batches:
            rows = []
            for centre, own in zip(line_sets(batch.column(2)), line_sets(batch.column(3))):
                added, missing = np.setdiff1d(own, centre, True), np.setdiff1d(centre, own, True)
                both = len(centre) - len(missing)
                prefix = len(own) - int(np.ceil(share * len(own) - 1e-9)) + 1
                rows.append((len(centre), len(own), len(added), len(missing), prefix, 100 * both >= PERCENT * (len(centre) + len(added)),
                             short(added), short(missing) if both >= share * len(own) - 1e-9 else None))
            kinds = [pa.int32()] * 5 + [pa.bool_()] + [pa.list_(pa.int32())] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))],
                                             names=["centre", "set_id", *names])

    texts = pairs.join(lines.toDF("centre", "_centre"), "centre").join(lines.toDF("set_id", "_line"), "set_id")
    return texts.select("centre", "set_id", "_centre", "_line").mapInArrow(
        run, "centre long, set_id long, n_centre int, n_set int, n_added int, n_missing int, prefix int, linked boolean, added array<int>, missing array<int>")


def similar_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs (a, b) of lines that reach the similarity."""
    def run(batches):
        for batch in batches:
            sets = zip(line_sets(batch.column(2)), line_sets(batch.column(3)))
            both = [(len(np.intersect1d(a, b, True)), len(a) + len(b)) for a, b in sets]
            yield batch.select([0, 1]).filter(pa.array([100 * n >= PERCENT * (total - n) for n, total in both], pa.bool_()))

    texts = pairs.join(lines.toDF("a", "_a"), "a").join(lines.toDF("b", "_b"), "b")
    return texts.select("a", "b", "_a", "_b").mapInArrow(run, "a long, b long")


def line_components(lines: DataFrame) -> DataFrame:
    """(node, component) of the lines (line_id, line) that are similar to others."""
    return stored_alone(lambda: _components(lines), "similar-lines")


def _components(lines: DataFrame) -> DataFrame:
    lines = stored(lines.select(F.col("line_id").alias("set_id"), "line").distinct(), "lines")
    sign = lambda column: {"signatures": pa.concat_arrays([signatures(*s) for s in shingles(column)] or [pa.array([], pa.list_(pa.int64()))])}
    pairs = stored_alone(lambda: centred_pairs(stored(map_texts(lines, "line", sign, "signatures array<long>", ["set_id"]), "bands")), "pairs")
    near = stored(lines.join(in_pairs(pairs), "set_id", "left_semi"), "near")
    compared = stored(compared_lines(pairs, near), "compared")
    links = compared.where("linked").select(F.col("centre").alias("a"), F.col("set_id").alias("b"))
    more = stored(similar_pairs(second_pairs(compared, components(links), PERCENT), near), "verified")
    return components(links.union(more))


def drop_similar_lines(docs: DataFrame) -> DataFrame:
    """`docs` with the remaining lines as text, and n_lines and n_removed added."""
    docs = docs.drop("n_lines", "n_removed").withColumn("_doc", F.xxhash64("doc_id", "text"))
    split = docs.select("_doc", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    line = F.trim(F.col("line"), F.lit(" \t\r\x0b\x0c"))
    split = split.select("_doc", "doc_id", "at", F.when(line != "", line).alias("line")).withColumn("line_id", F.when(F.col("line").isNotNull(), F.xxhash64("line")))
    found = line_components(split.where("line is not null").select("line_id", "line"))

    places = split.drop("line").join(found, F.col("line_id") == found["node"], "left").select(
        "_doc", "doc_id", "at", F.coalesce("component", "line_id").alias("component"))
    places = stored(places, "places")
    first = places.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "_doc", "at")).alias("_first"), F.count("*").alias("_n"))
    later = places.join(first.where("_n > 1"), "component").where("_doc <> _first._doc or at <> _first.at").select("_doc", "at").distinct()
    gone = later.groupBy("_doc").agg(F.collect_list("at").alias("_gone"))
    lines = F.split("text", "\n")
    return (docs.join(gone, "_doc", "left")
            .withColumns({"n_lines": F.coalesce(F.size(lines), F.lit(0)), "n_removed": F.coalesce(F.size("_gone"), F.lit(0)),
                          "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(_without(lines, F.col("_gone")), "\n"))})
            .drop("_doc", "_gone"))


def _without(lines: Column, gone: Column) -> Column:
    """The lines whose positions aren't in `gone`: pieces between these, one after another."""
    edges = F.concat(F.array(F.lit(-1)), F.array_sort(gone), F.array(F.size(lines)))
    return _with(lines, lambda all_: F.flatten(_with(edges, lambda at: F.transform(
        F.sequence(F.lit(1), F.size(at) - 1), lambda i: F.slice(all_, F.get(at, i - 1) + 2, F.get(at, i) - F.get(at, i - 1) - 1)))))
