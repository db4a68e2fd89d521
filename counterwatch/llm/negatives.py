"""Hard negatives: vectors of other labels that score close below an anchor's positives.

An anchor's positives are its best rows of the same label. Each of them asks for the best
rows of other labels in a window of scores below its own, and these windows overlap. Their
upper limits cut the scores into disjoint slots, so a negative is looked at once: every
block of rows keeps only the best few of each slot, blocks are merged slot by slot, and a
positive's answer is the best of its own slot and all lower ones, down to its lower limit.
That is exact, as no answer needs more rows of a slot than there are places.

Anchors meet rows in cells of bounded size (`vectors.in_cells`); after that, an anchor has
at most places times slots rows, whatever the size of the table or of a label.

Defined results: rows whose id, label or vector is null, or whose vector holds a null, NaN
or infinite component, take no part; shorter vectors count as filled up with zeros; ties go
to the smaller id; rows that share an id count once, with the smallest label and vector; a
positive with a negative score has no window; an anchor without positives or negatives
gives no row, nor does an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from counterwatch.llm.tables import stored
from counterwatch.llm.vectors import in_cells, matrix, whole_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
WINDOW = (50, 95)  # percent of the positive's score


def scores_of(anchors: pa.Table, rows: pa.Table) -> np.ndarray:
    """Inner products of every anchor with every row, exact."""
    a, b = (matrix(t.column("vector").combine_chunks()) for t in (anchors, rows))
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, [(0, 0), (0, width - x.shape[1])]) for x in (a, b))
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)  # sums stay exact
    return a @ b.T


def best(score: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, row) of the k highest fitting scores of each anchor; ties go to earlier rows."""
    masked = np.where(fits, score, np.iinfo(np.int64).min)
    if masked.shape[1] > k:
        least = np.partition(masked, masked.shape[1] - k, axis=1)[:, masked.shape[1] - k]
        fits = fits & (score >= least[:, None])
    anchor, row = np.nonzero(fits)
    order = np.lexsort([row, -score[anchor, row], anchor])
    anchor, row = anchor[order], row[order]
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[place < k], row[place < k]


def found_rows(anchors: pa.Table, rows: pa.Table, pairs: list[tuple], score: np.ndarray) -> pa.Table:
    """(anchor_id, vec_id, score, slot) of (anchor, row, slot) index pairs."""
    anchor, row, slot = (np.concatenate([p[i] for p in pairs]) for i in range(3))
    return pa.table([anchors.column("vec_id").take(pa.array(anchor)), rows.column("vec_id").take(pa.array(row)),
                     pa.array(score[anchor, row]), pa.array(slot.astype(np.int32))], names=["anchor_id", "vec_id", "score", "slot"])


def nothing(anchors: pa.Table, rows: pa.Table) -> bool:
    return not len(anchors) or not len(rows)


def positives_of(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows of each anchor's own label."""
    rows, score, same = ordered(anchors, rows)
    fits = same & (anchors.column("vec_id").to_numpy()[:, None] != rows.column("vec_id").to_numpy())
    anchor, row = best(score, fits, k)
    return found_rows(anchors, rows, [(anchor, row, np.zeros(len(row)))], score)


def negatives_of(anchors: pa.Table, rows: pa.Table, k: int, window: tuple[int, int]) -> pa.Table:
    """The k best rows of other labels in each slot between an anchor's upper limits."""
    rows, score, same = ordered(anchors, rows)
    limits = matrix(anchors.column("positives").combine_chunks())  # scores, falling, filled up with zeros
    count = anchors.column("positives").combine_chunks().value_lengths().to_numpy()
    lowest = limits[np.arange(len(limits)), count - 1]
    wanted = ~same & (100 * score >= window[0] * lowest[:, None])
    pairs = []
    for slot in range(limits.shape[1]):
        below = 100 * score <= window[1] * limits[:, slot, None]
        if slot + 1 < limits.shape[1]:  # and above the next limit, if the anchor has one
            below &= (100 * score > window[1] * limits[:, slot + 1, None]) | (count <= slot + 1)[:, None]
        pairs.append((*best(score, wanted & below & (count > slot)[:, None], k), slot))
    return found_rows(anchors, rows, [(a, r, np.full(len(r), s)) for a, r, s in pairs], score)


def ordered(anchors: pa.Table, rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Rows in order of their id, their scores, and where they have the anchor's label."""
    rows = rows.sort_by("vec_id")
    labels = [t.column("label").combine_chunks().dictionary_encode() for t in (anchors, rows)]
    names = {v: i for i, v in enumerate(labels[1].dictionary.to_pylist())}
    theirs = np.array([names.get(v, -1) for v in labels[0].dictionary.to_pylist()], int)[labels[0].indices.to_numpy()]
    return rows, scores_of(anchors, rows), theirs[:, None] == labels[1].indices.to_numpy()


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    vectors: vec_id, embedding, label. For each anchor and each of its `positives` best
    rows of the same label, the `negatives` best rows of other labels whose score lies
    within `window` percent of the positive's, both included.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"anchor_id {kind}, vec_id {kind}, score long, slot int"
    named = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
    rows = whole_vectors(named, SCALE, ("vec_id", "label")).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row"))
    rows = stored(rows.select("vec_id", "_row.*"), "labelled")
    anchors = rows.where(is_anchor)

    def search(of, *settings):
        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            if nothing(left, right):
                return pa.table([left.column("vec_id").slice(0, 0), right.column("vec_id").slice(0, 0), pa.array([], pa.int64()),
                                 pa.array([], pa.int32())], names=["anchor_id", "vec_id", "score", "slot"])
            return of(left, right, *settings)
        return run

    def best_of(found: DataFrame, k: int, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = stored(best_of(in_cells(anchors, rows, search(positives_of, positives), schema), positives, "anchor_id")
                  .where("score >= 0"), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list("score"), asc=False).alias("positives"))
    asking = stored(anchors.join(limits, "vec_id"), "anchors")
    slots = best_of(in_cells(asking, rows, search(negatives_of, negatives, window), schema), negatives, "anchor_id", "slot")

    pairs = (near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
             .join(slots.drop("rank", "slot"), "anchor_id")
             .where(f"100 * score BETWEEN {window[0]} * positive_score AND {window[1]} * positive_score"))
    return best_of(pairs, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
