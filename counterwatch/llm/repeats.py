"""Removing passages that repeat anywhere in the corpus, with suffix arrays built in shards.

A passage is removed where any `LENGTH` bytes of it also start earlier: in a smaller
doc_id, or earlier in the same document. The first occurrence stays.

How the work is dealt out: every string of LENGTH bytes names the smallest hash among
its runs of GRAM bytes. Equal strings name the same hash, so neighbouring strings with
one hash travel as one short piece of text to that hash's shard, and no repeat is cut.
Hashes found only once in the corpus are left out, and equal pieces become one, so a
passage that a third of all documents share is sorted once. Each shard builds the
suffix array of its pieces; suffixes that share LENGTH bytes stand next to each other,
and the earliest of them is kept.

Defined results: a null or empty text has no bytes and loses none; repeated rows with
one doc_id count as one document; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from counterwatch.llm.suffixes import common_prefixes, suffix_array
from counterwatch.llm.tables import stored, stored_alone
from counterwatch.llm.textarrays import map_texts, mix, powers, span_hashes, text_slices

LENGTH = 100  # bytes that must repeat
GRAM = 40
HOT = 10_000  # occurrences from which a hash is split into single strings
SHARD_BYTES = 1 << 20

# A run in one number: start, a bit for hot hashes, and length (below 64, as runs end with their gram).
RUNS = "hashes array<long>, places array<long>"
START, IS_HOT, LENGTHS = 7, 64, 63


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes from each position on; the last ones are cut short."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + size + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=total[1:len(data) + 1])
    total[len(data) + 1:] = total[len(data)]
    return mix((total[size:size + len(data)] - total[:len(data)]) * down[:len(data)])


def fingerprints(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, hash, start, end) of runs of strings of LENGTH bytes that name the same gram.

    start and end are the first string's start and the one after the last, in `data`.
    """
    gram = run_hashes(data, GRAM)
    least, width, across = gram, 1, LENGTH - GRAM + 1
    while 2 * width <= across:
        least = np.minimum(least, np.append(least[width:], least[-width:]))
        width *= 2
    least = np.minimum(least[:len(data) - LENGTH + 1], least[across - width:][:max(0, len(data) - LENGTH + 1)])
    n = len(least)
    if not n:
        return (np.zeros(0, np.int64),) * 4
    size = np.diff(bounds)
    whole = np.zeros(len(data) + 1, np.int8)  # strings that don't leave their document
    long = size >= LENGTH
    np.add.at(whole, bounds[:-1][long], 1)
    np.add.at(whole, bounds[1:][long] - LENGTH + 1, -1)
    whole = np.cumsum(whole[:n], dtype=np.int8) > 0
    begins = np.r_[True, (least[1:] != least[:-1]) | (gram[:n - 1] == least[:-1])]
    begins[bounds[(bounds < n)]] = True
    start = np.flatnonzero(begins & whole)
    ends = np.append(np.flatnonzero(begins | ~whole), n)
    end = ends[np.searchsorted(ends, start, "right")]
    return np.searchsorted(bounds, start, "right") - 1, least[start], start, end


def _runs(column) -> dict[str, pa.Array]:
    parts = {"hashes": [], "places": []}
    for _, data, bounds in text_slices(column):
        document, named, start, end = fingerprints(data, bounds)
        at = pa.array(np.searchsorted(document, np.arange(len(bounds))), pa.int32())
        for name, values in (("hashes", named.view(np.int64)), ("places", ((start - bounds[document]) << START) + end - start)):
            parts[name].append(pa.ListArray.from_arrays(at, pa.array(values)))
    return {k: pa.concat_arrays(v) if v else pa.array([], pa.list_(pa.int64())) for k, v in parts.items()}


def _pieces(batches):
    """Pieces of text to compare, of documents with their repeated runs."""
    for batch in batches:
        runs = batch.column(2).flatten()
        named, place = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(2))
        start, end, hot = place >> START, (place >> START) + (place & LENGTHS), (place & IS_HOT) > 0
        sizes = batch.column(2).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.cumsum(sizes)])
        row = 0
        for _, data, bounds in text_slices(batch.column(1)):
            rows = len(bounds) - 1
            chosen = slice(first[row], first[row + rows])
            document = np.repeat(np.arange(rows), sizes[row:row + rows])
            a, b, key, single = start[chosen] + bounds[document], end[chosen] + bounds[document], named[chosen].view(np.uint64), hot[chosen]
            if single.any():  # each string on its own, under its own hash
                n = (b - a)[single]
                at = np.repeat(a[single] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                document = np.concatenate([document[~single], np.repeat(document[single], n)])
                key = np.concatenate([key[~single], run_hashes(data, LENGTH)[at]])
                a, b = np.concatenate([a[~single], at]), np.concatenate([b[~single], at + 1])
            # equal pieces of one document: the first is enough
            same = mix(key ^ mix(document.astype(np.uint64))) + span_hashes(data, a, b + LENGTH - 1)
            order = np.lexsort([a, same])
            keep = np.sort(order[np.r_[True, same[order][1:] != same[order][:-1]][:len(order)]])
            a, b, key, document = a[keep], b[keep] + LENGTH - 1, key[keep], document[keep]
            n = b - a
            ends = np.cumsum(n)
            content = data[np.repeat(a - (ends - n), n) + np.arange(n.sum())]
            buffers = [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(content)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.Array.from_buffers(pa.binary(), len(n), buffers),
                 batch.column(0).take(pa.array(row + document)), pa.array((a - bounds[document]).astype(np.int32))],
                names=["shard", "piece", "doc_id", "start"])
            row += rows


def _first_strings(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, from, to): the strings of the shard's pieces that don't start earlier anywhere."""
    pieces = shard.column("piece").combine_chunks()
    size = pa.compute.binary_length(pieces).to_numpy().astype(np.int64)
    content = np.frombuffer(b"\xfd".join([*pieces.to_pylist(), b"\xfe"]), np.uint8)
    text = np.uint8(254) - content  # UTF-8 has no byte above 244, so 0 ends the text and 1 a piece
    suffixes = suffix_array(text)
    shared = common_prefixes(text, suffixes)
    begin = np.concatenate([[0], np.cumsum(size + 1)])
    piece = np.repeat(np.arange(len(size) + 1), np.append(size + 1, 1))[suffixes]
    offset = suffixes - begin[piece]
    whole = offset + LENGTH <= np.append(size, 0)[piece]
    group = np.cumsum(shared[suffixes] < LENGTH)[whole]
    piece, offset = piece[whole], offset[whole]
    document = np.unique(shard.column("doc_id").to_numpy(), return_inverse=True)[1]  # only the order of ids counts
    place = shard.column("start").to_numpy()[piece] + offset
    by = np.lexsort([place, document[piece], group])
    kept = by[np.r_[True, group[by][1:] != group[by][:-1]][:len(by)]]
    piece, offset = piece[kept], offset[kept]
    by = np.lexsort([offset, piece])
    piece, offset = piece[by], offset[by]
    begins = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)][:len(piece)])
    last = np.append(begins[1:], len(piece)) - 1
    return piece[begins], offset[begins], offset[last[:len(begins)]] + 1


def _sort_shards(batches):
    """Kept strings of pieces that arrive in order of their shard."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) < SHARD_BYTES:
            continue
        table = pa.Table.from_batches(waiting)
        shard = table.column("shard").to_numpy()
        edge = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on
        if edge:
            yield _kept(table.slice(0, edge))
            waiting = table.slice(edge).combine_chunks().to_batches()
    if waiting:
        yield _kept(pa.Table.from_batches(waiting))


def _kept(table: pa.Table) -> pa.RecordBatch:
    piece, first, last = _first_strings(table)
    start = table.column("start").to_numpy()[piece]
    return pa.RecordBatch.from_arrays(
        [table.column("doc_id").combine_chunks().take(pa.array(piece)), pa.array((start + first).astype(np.int32)), pa.array((start + last).astype(np.int32))],
        names=["doc_id", "first", "last"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, repeated, kept): starts of strings that occur elsewhere too, and those of them that come first.

    Both are arrays of (first start, start after the last). Documents without such strings are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    runs = map_texts(texts, "text", _runs, RUNS, ["doc_id"])
    times = runs.select(F.explode("hashes").alias("hash")).groupBy("hash").count().where("count > 1")
    each = runs.select("doc_id", F.explode(F.arrays_zip("hashes", "places")).alias("r")).select("doc_id", F.col("r.hashes").alias("hash"), F.col("r.places").alias("place"))
    run = F.struct("hash", (F.col("place") + F.when(F.col("count") >= HOT, IS_HOT).otherwise(0)).alias("place"))
    # a set, as every row of a repeated document brings the same runs
    repeated = stored(each.join(times, "hash").groupBy("doc_id").agg(F.collect_set(run).alias("runs")), "repeated")

    pieces = texts.join(repeated, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        lambda batches: _pieces(pa.RecordBatch.from_arrays([b.column(0), b.column(1), b.column(2)], names=["d", "t", "r"]) for b in batches),
        f"shard long, piece binary, doc_id {id_type}, start int")
    one = pieces.groupBy("shard", "piece").agg(F.min_by("start", "doc_id").alias("start"), F.min("doc_id").alias("doc_id"))
    kept = stored_alone(lambda: _kept_spans(one, id_type), "kept")
    start = lambda r: F.shiftright(r["place"], START).cast("int")
    spans = F.transform("runs", lambda r: F.struct(start(r).alias("first"), (start(r) + r["place"].bitwiseAND(F.lit(LENGTHS).cast("long")).cast("int")).alias("last")))
    return repeated.select("doc_id", spans.alias("repeated")).join(kept, "doc_id", "left")


def _kept_spans(pieces: DataFrame, id_type: str) -> DataFrame:
    """(doc_id, kept) of distinct pieces.

    They are stored first, so that the shuffle files of the texts they come from are gone
    before they are dealt out to shards.
    """
    dealt = stored(pieces.select("shard", "piece", "doc_id", "start"), "pieces").repartition("shard").sortWithinPartitions("shard")
    kept = dealt.mapInArrow(_sort_shards, f"doc_id {id_type}, first int, last int")
    return kept.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("kept"))


def removed_bytes(size: int, repeated: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Whether each byte of a text lies in a string that starts in `repeated` but not in `kept`."""
    change = np.zeros(size + 1, np.int64)
    for spans, step in ((repeated, 1), (kept, -1)):
        np.add.at(change, spans[:, 0], step)
        np.add.at(change, spans[:, 1], -step)
    at = np.flatnonzero(np.cumsum(change) > 0)
    cover = np.zeros(size + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + LENGTH, -1)
    return np.cumsum(cover)[:size] > 0


def remove_repeats(docs: DataFrame, text_too: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text) of every document.

    n_spans: runs of removed bytes. kept_text: the rest; a cut inside a character
    leaves the replacement character. text_too: whether to return it.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(repeated_spans(docs), "doc_id", "left")

    def cut(batches):
        spans = lambda x: np.array([(s["first"], s["last"]) for s in x.as_py() or []], np.int64).reshape(-1, 2)
        for batch in batches:
            out = []
            for text, repeated, kept in zip(*(batch.column(i) for i in (1, 2, 3))):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                gone = removed_bytes(len(data), spans(repeated), spans(kept)) if repeated.is_valid else np.zeros(len(data), bool)
                rest = data[~gone].tobytes()
                out.append((len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(data) else 0,
                            hashlib.sha256(rest).hexdigest(), rest.decode(errors="replace") if text_too else None))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x[i] for x in out], kind) for i, kind in enumerate([pa.int64()] * 3 + [pa.string()] * 2))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    found = texts.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    return found if text_too else found.drop("kept_text")
