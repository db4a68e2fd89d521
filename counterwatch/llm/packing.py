"""Best-fit packing of token sequences, planned on the histogram of lengths.

Documents are tokenised and cut into pieces of at most one sequence. Only the
number of pieces of each length goes to the driver (at most one count per length).
There, lengths are placed from long to short into the open sequences they fill
best, whole groups of equal sequences at a time. The plan is a short table of
ranges; every piece takes the slot of its rank among the pieces of its length.

Defined results: a null or empty text is the end token alone; repeated rows are
packed as separate documents; an empty table gives an empty result. A column of
the input that has the name of a result is replaced.
"""

from __future__ import annotations

import base64
import bisect
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from counterwatch.llm.tables import rank_within, stored

CAPACITY = 1024
END = 2  # token that ends a document
SPECIAL = {"<|endoftext|>": 50256}  # one token wherever it stands in a text
# How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(vocabulary: str):
    """The byte-pair encoding of a vocabulary's ranks, with the special tokens that it has."""
    import tiktoken

    with open(f"{vocabulary}.tiktoken", "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def tokenizer(vocabulary: str):
    """The vocabulary's own tokenizer: the same ids, in four times the time."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{vocabulary}.json")


def token_ids(text: str, vocabulary: str) -> list[int]:
    """The ids of a text. The fast encoder gives up on about a million spaces in a row."""
    try:
        return encoding(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start, length and tokens (little-endian 32-bit ids).

    vocabulary: path of the files with its ranks (.tiktoken) and its tokenizer (.json), without these endings.
    Longer documents are cut from the end, so only their first piece can be short.
    """

    def cut(batches):
        for batch in batches:
            rows, piece, start, length, tokens = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*token_ids(text.as_py() or "", vocabulary), END], "<u4")
                at = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    tokens.append(ids[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(tokens, pa.binary())], names=["doc_id", "piece", "start", "length", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, tokens binary")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for `counts` pieces of each length: rows (length, from_rank, to_rank, per_sequence, sequence, offset).

    The pieces of ranks from_rank to to_rank - 1 fill consecutive sequences, from
    `sequence` on, with per_sequence pieces each, from `offset` on.
    """
    slots, used = [], 0
    open_by_room: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, number)
    rooms: list[int] = []  # its keys, in order
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                room, first = capacity, used
                number = -(-left // (capacity // length))
                used += number
            else:
                room = rooms[at]
                first, number = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            per = room // length
            full = min(number, left // per)
            runs = [(first, full, per)]  # sequences that take as many as fit
            if full < number and left % per and left < number * per:
                runs.append((first + full, 1, left - full * per))
            taken = 0
            for sequence, n, each in runs:
                if n:
                    slots.append((length, rank, rank + n * each, each, sequence, capacity - room))
                    rank, left, taken = rank + n * each, left - n * each, taken + n
                    _open(open_by_room, rooms, room - each * length, sequence, n)
            if taken < number:
                _open(open_by_room, rooms, room, first + taken, number - taken)
    return slots


def _open(open_by_room: dict, rooms: list[int], room: int, first: int, number: int) -> None:
    if room:
        if room not in open_by_room:
            open_by_room[room] = []
            bisect.insort(rooms, room)
        open_by_room[room].append((first, number))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length and any others).

    `pieces` is read twice, so it is best a stored table.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    slots = spark.createDataFrame(plan(counts, capacity), "length long, _from long, _to long, _per long, _sequence long, _offset long")
    ranked = rank_within(pieces, "length", ["doc_id", "piece"], "_rank")
    at = F.col("_rank") - F.col("_from")
    # the plan has a few rows per length, whatever the number of documents
    return (ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .select(*[ranked[c] for c in pieces.columns],
                    (F.col("_sequence") + F.floor(at / F.col("_per"))).alias("sequence_id"),
                    (F.col("_offset") + at % F.col("_per") * ranked["length"]).alias("offset")))


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their tokens and their places in the sequences."""
    return pack(stored(token_pieces(docs, vocabulary, capacity), "pieces"), capacity)
