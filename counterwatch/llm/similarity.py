"""Documents whose sets of word n-grams are similar, found exactly by PartEnum signatures.

Two sets that reach the Jaccard similarity differ in at most k shingles, where k
follows from the largest size in their band of sizes. The domain of shingles is cut
into groups of two partitions, and of each group the subsets of one partition are
enumerated: more partitions than differences, so some partition holds the same
shingles in both sets, and its content is a signature that they share. Passages
that many documents share would make common signatures, so partitions hold only
shingles that are rare in a sample of the documents. Sets with too few partitions
that aren't empty also sign their first rare shingles, and those with too few of
these the partitions of all their shingles. Which shingles count as rare changes
the number of candidates, never the result.

Sets with equal content are one set from the start. Sets under one signature are
compared with the one that has most company first. What is then linked needs no
more comparisons; the others are compared only where the ways in which they differ
from that centre leave a similarity possible.

Defined results: a null or wordless text has no shingles and no links; a text with
fewer words than a shingle is one shingle; repeated rows and equal texts share a
component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from counterwatch.llm.candidates import SLICES, centred_pairs, in_pairs
from counterwatch.llm.components import components
from counterwatch.llm.tables import stored, stored_alone
from counterwatch.llm.textarrays import Words, lowered, map_texts, mix, text_slices

SPARE = 2
FILTER = 1 << 20


def shingle_sets(column, words: int):
    """The sorted distinct shingle hashes of each text, in A-Z lower case."""
    for _, data, bounds in text_slices(column):
        found = Words(data, bounds)
        each = found.hashes(lowered(data))
        document, window = found.windows(each, words)
        for r, n in enumerate(found.count):
            at = found.first[r]
            if n >= words:
                yield np.unique(window[at:at + n - words + 1])
            elif n:
                total = np.uint64(n)
                for h in each[at:at + n]:
                    total = mix(total * np.uint64(31) + h)
                yield np.array([total], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


class Bands:
    """Bands of set sizes, and in each the thresholds that cut the domain of hashes into partitions."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.tops = [1]

    def of(self, size: int) -> list[int]:
        """The band of a size, and the next one if similar sets can lie in it."""
        while self.tops[-1] * self.percent < 100 * size:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 120 // self.percent))
        band = int(np.searchsorted(self.tops, size))
        return [band, band + 1] if 100 * size // self.percent > self.tops[band] else [band]

    def differences(self, band: int) -> int:
        """The most shingles by which two similar sets of a band can differ."""
        return 2 * self.tops[band] * (100 - self.percent) // (100 + self.percent)

    @lru_cache(maxsize=None)
    def cuts(self, band: int) -> np.ndarray:
        """Lower ends of the partitions of a band, more of them than its sets can have differences."""
        n = 2 * (self.differences(band) // 2 + 1) + SPARE if self.differences(band) else 1
        return np.array([(j << 64) // n for j in range(n)], np.uint64)


def signatures(shingles: np.ndarray, bands: Bands, frequent: np.ndarray) -> np.ndarray:
    """Signatures of one set: similar sets share at least one. frequent: sorted shingles to avoid."""
    rare = shingles[is_rare(shingles, frequent)]
    first = len(shingles) - -(-len(shingles) * bands.percent // 100) + 1
    out = []
    for band in bands.of(len(shingles)):
        for kind, part in enumerate((rare, shingles)):
            tag = np.uint64(2 * band + kind)
            found = _partitions(part, bands.cuts(band), tag)
            out.append(found)
            if len(found) > bands.differences(band):
                break
            out.append(mix(part[:first] + mix(tag[None])))
            if len(part) >= first:
                break
    return np.concatenate(out)


def is_rare(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.ones(len(shingles), bool)
    return frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] != shingles


def _partitions(shingles: np.ndarray, cuts: np.ndarray, tag: np.uint64) -> np.ndarray:
    """One hash for the content of each partition that isn't empty."""
    at = np.append(np.searchsorted(shingles, cuts), len(shingles))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    tags = mix((np.arange(len(cuts), dtype=np.uint64) << np.uint64(16)) + tag)
    return mix(total[at[1:]] - total[at[:-1]] + tags)[at[1:] > at[:-1]]


def frequent_shingles(docs: DataFrame, words: int, rows: int = 20_000, share: float = 0.001) -> np.ndarray:
    """Shingles in at least `share` of a sample of about `rows` documents: at most the mean set size / share."""
    rate = min(1.0, rows / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < rate * (1 << 30)).select("doc_id", "text")

    def run(column):
        return {"shingles": pa.array([s.view(np.int64) for s in shingle_sets(column, words)], pa.list_(pa.int64()))}

    counts = map_texts(chosen, "text", run, "shingles array<long>", []).select(F.explode("shingles").alias("s")).groupBy("s").count()
    found = counts.where(F.col("count") >= max(5, share * rows)).select("s").toArrow()
    return np.sort(found.column("s").to_numpy().view(np.uint64))


def sign(docs: DataFrame, words: int, percent: int, frequent, keep: list[str]) -> DataFrame:
    """Add n_shingles, set_id (a hash of the whole set; null if empty) and signatures."""

    def run(column):
        bands, size, ids, signed = Bands(percent), [], [], []
        for shingles in shingle_sets(column, words):
            size.append(len(shingles))
            ids.append(set_id(shingles) if len(shingles) else None)
            signed.append(signatures(shingles, bands, frequent.value).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
        return {"n_shingles": pa.array(size, pa.int64()), "set_id": pa.array(ids, pa.int64()),
                "signatures": pa.array(signed, pa.list_(pa.int64()))}

    return map_texts(docs, "text", run, "n_shingles long, set_id long, signatures array<long>", keep)


def set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))]))[0].astype(np.int64))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id that each document reaches by links.

    Two documents are linked when the Jaccard similarity of their sets of
    `words`-word shingles is at least `percent` hundredths.
    """
    return stored_alone(lambda: _similar_documents(docs, words, percent), "similar-documents")


def _similar_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words))
    signed = stored(sign(docs.select("doc_id", "text"), words, percent, frequent, ["doc_id"]), "signed")
    one = signed.groupBy("set_id").agg(F.min("doc_id").alias("first_doc")).where("set_id is not null")
    pairs = centred_pairs(signed.select("set_id", "signatures"))
    texts = _texts(docs, one.join(in_pairs(pairs), "set_id"))
    compared = _in_slices(pairs, "set_id", "compared", lambda some: _compared(some, texts, words, percent, frequent))
    links = compared.where("linked").select(F.col("centre").alias("a"), F.col("set_id").alias("b"))
    second = stored_alone(lambda: second_pairs(compared, components(links), percent), "second-pairs")
    more = _in_slices(second, "b", "verified", lambda some: _verified(some, texts, words, percent))
    found = components(links.union(more))

    grouped = one.join(found, one["set_id"] == found["node"], "left").withColumn("_component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("_component").agg(F.min("first_doc").alias("component_id"))
    ids = grouped.join(least, "_component").select("set_id", "component_id")
    return (signed.select("doc_id", "n_shingles", "set_id").join(ids, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _in_slices(pairs: DataFrame, key: str, name: str, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `compare` returns for the pairs, stored slice by slice: every pair takes a whole text through
    a shuffle, whose files are freed after each slice."""
    return reduce(DataFrame.union, [stored(compare(pairs.where(F.pmod(key, F.lit(SLICES)) == i)), name) for i in range(SLICES)])


def _texts(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """(set_id, text) of the needed sets (set_id, first_doc), one document each.

    Before documents are shuffled to meet the needed ones, most others go by a
    filter of at most FILTER hashes, which fits every executor.
    """
    hashed = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER)).alias("_hash")
    filtered = docs.select("doc_id", "text", hashed("doc_id")).join(F.broadcast(needed.select(hashed("first_doc")).distinct()), "_hash", "left_semi")
    texts = needed.join(filtered, needed["first_doc"] == filtered["doc_id"]).select("set_id", "text")
    return stored(texts.dropDuplicates(["set_id"]), "texts")


def _compared(pairs: DataFrame, texts: DataFrame, words: int, percent: int, frequent) -> DataFrame:
    """Each set against the centre of its signature: linked, and how it differs.

    added: the rarest shingles that it has over the centre, as many as similar sets
    need to meet, missing: those it lacks, if it lies mostly inside the centre, n_centre:
    the centre's size. Both are cut to 32 bits, as they only lead to pairs that are
    compared in full. Shingles are made where texts meet, as they take several times
    the room of compressed text.
    """
    q = percent / 100

    def short(shingles):
        rare = is_rare(shingles, frequent.value)
        return (np.concatenate([shingles[rare], shingles[~rare]]).view(np.int64) >> 33).astype(np.int32)

    def run(batches):
        for batch in batches:
            rows = []
            for centre, own in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words)):
                added, missing = np.setdiff1d(own, centre, True), np.setdiff1d(centre, own, True)
                both = len(centre) - len(missing)
                prefix = len(own) - int(np.ceil(q * len(own) - 1e-9)) + 1
                rows.append((len(centre), len(own), len(added), len(missing), 100 * both >= percent * (len(centre) + len(added)),
                             short(added)[:prefix], short(missing) if both >= q * len(own) - 1e-9 else None))
            kinds = [pa.int32()] * 4 + [pa.bool_()] + [pa.list_(pa.int32())] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))],
                                             names=["centre", "set_id", "n_centre", "n_set", "n_added", "n_missing", "linked", "added", "missing"])

    both = pairs.join(texts.toDF("centre", "_centre"), "centre").join(texts.toDF("set_id", "_text"), "set_id")
    return both.select("centre", "set_id", "_centre", "_text").mapInArrow(
        run, "centre long, set_id long, n_centre int, n_set int, n_added int, n_missing int, linked boolean, added array<int>, missing array<int>")


def second_pairs(compared: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that can be similar though not both are linked to their centre.

    Say y isn't linked to the centre and x is similar to y. Then either both add a
    common shingle to the centre's; the usual prefix of the rarest ones finds it. Or
    x mostly lacks shingles, y lacks them too, and y misses its link to the centre by
    less than x is shorter. So copies that were each changed in their own way make no pairs.

    With a column `prefix`, `added` holds all shingles over the centre's, and the `prefix`
    rarest among the sets of that centre are taken here. Centres are taken slice by slice,
    so that the shuffle files of only one slice lie on disk at a time.
    """
    q = percent / 100
    placed = compared.drop("added", "missing").join(found.toDF("set_id", "component"), "set_id", "left").select(
        "centre", "set_id", F.coalesce("component", "set_id").alias("component"), (q * (F.col("n_missing") - F.col("n_added"))).alias("shorter"),
        (q * (F.col("n_centre") + F.col("n_added")) - (F.col("n_centre") - F.col("n_missing"))).alias("short_of"), "linked", "n_missing", "n_added",
        *["prefix"] * ("prefix" in compared.columns))
    own = placed.groupBy("centre").agg(F.min("component").alias("_low"), F.max("component").alias("_high"), F.max("shorter").alias("_shorter"))
    several = placed.join(own.where("_low < _high"), "centre").drop("_low", "_high")
    several = stored(several.withColumn("_row", F.monotonically_increasing_id()), "placed")
    arrays = compared.select("centre", "set_id", "added", "missing")
    of_slice = lambda df, i: df.where(F.pmod("centre", F.lit(SLICES)) == i)
    parts = [stored(_may_be_similar(of_slice(several, i), of_slice(arrays, i), q), "second-pairs") for i in range(SLICES)]
    return reduce(DataFrame.union, parts).distinct()


def _may_be_similar(placed: DataFrame, arrays: DataFrame, q: float) -> DataFrame:
    """The pairs of `second_pairs` for some centres. arrays: (centre, set_id, added, missing)."""
    whole = placed.join(arrays, ["centre", "set_id"])
    if "prefix" in placed.columns:
        adds = _rarest(whole, placed)
    else:
        adds = whole.select("centre", "set_id", "component", "linked", F.explode("added").alias("shingle"))
    left, right = (adds.toDF("centre", c, f"_{c}", f"_linked_{c}", "shingle") for c in ("a", "b"))
    both_add = left.join(right, ["centre", "shingle"]).where("a < b and _a <> _b and not (_linked_a and _linked_b)").select("a", "b")

    least = F.ceil((F.col("n_missing") + q * F.col("n_added")) / (1 + q) - 1e-9)
    lacks = whole.where("shorter > 0").select(
        "centre", F.col("set_id").alias("a"), F.col("component").alias("_a"), "shorter",
        F.explode(F.slice("missing", F.lit(1), (F.col("n_missing") - least + 1).cast("int"))).alias("shingle"))
    near = whole.where("not linked and short_of <= _shorter + 1e-6").select(
        "centre", F.col("set_id").alias("b"), F.col("component").alias("_b"), "short_of", F.explode("missing").alias("shingle"))
    both_lack = lacks.join(near, ["centre", "shingle"]).where("_a <> _b and short_of <= shorter + 1e-6").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return both_add.union(both_lack).distinct()


def _rarest(whole: DataFrame, placed: DataFrame) -> DataFrame:
    """(centre, set_id, component, linked, shingle): of the `prefix` rarest shingles that each set adds, those that others add too.

    Most shingles are added by one set alone. They come first in the order of rarity and meet
    nothing, so they are only counted, and all are shuffled as two numbers: their row and a
    hash of centre and shingle. Where two hashes are equal, a pair more is compared.
    """
    each = whole.select("_row", F.explode("added").alias("shingle"), "centre").select("_row", F.xxhash64("centre", "shingle").alias("shingle"))
    times = each.groupBy("shingle").agg(F.count("*").alias("_times")).where("_times > 1")
    row = Window.partitionBy("_row")
    ranked = each.join(times, "shingle").select(
        "_row", "shingle", F.row_number().over(row.orderBy("_times", "shingle")).alias("_rank"), F.count("*").over(row).alias("_shared"))
    return ranked.join(placed, "_row").where("n_added - _shared + _rank <= prefix").select("centre", "set_id", "component", "linked", "shingle")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    def run(batches):
        for batch in batches:
            sets = zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words))
            both = [(len(np.intersect1d(a, b, True)), len(a) + len(b)) for a, b in sets]
            yield batch.select([0, 1]).filter(pa.array([100 * n >= percent * (total - n) for n, total in both], pa.bool_()))

    found = pairs.join(texts.toDF("a", "_a"), "a").join(texts.toDF("b", "_b"), "b")
    return found.select("a", "b", "_a", "_b").mapInArrow(run, "a long, b long")
