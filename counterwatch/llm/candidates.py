"""Pairs to compare, from signatures that several items share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from counterwatch.llm.tables import stored, stored_alone

SLICES = 4


def centred_pairs(signed: DataFrame) -> DataFrame:
    """(centre, set_id): each item with the one that has most company under a signature of its own.

    signed: (set_id, signatures), stored, repeated or not. Copies that were each changed
    in their own way so meet the item that they come from, and a group of n items makes
    n pairs. Signatures are matched slice by slice, so that the shuffle files of only one
    slice lie on disk at a time; they are counted before they are dealt out, so one that a
    third of all items share stays small.
    """
    return stored_alone(lambda: _with_most_company(signed), "pairs")


def _with_most_company(signed: DataFrame) -> DataFrame:
    parts = []
    for i in range(SLICES):
        own = F.filter("signatures", lambda s: F.pmod(s, F.lit(SLICES)) == i)
        each = signed.select("set_id", F.explode(own).alias("signature"))
        common = (each.groupBy("signature").agg(F.min("set_id").alias("_low"), F.max("set_id").alias("_high"), F.count("*").alias("_n"))
                  .where("_low < _high").select("signature", "_n"))
        parts.append(stored(each.join(common, "signature").distinct(), "shared"))
    shared = reduce(DataFrame.union, parts)
    company = shared.groupBy("set_id").agg(F.sum("_n").alias("_company"))
    centres = shared.join(company, "set_id").groupBy("signature").agg(F.max_by("set_id", F.struct("_company", "set_id")).alias("centre"))
    return shared.join(centres, "signature").where("set_id <> centre").select("centre", "set_id").distinct()


def in_pairs(pairs: DataFrame) -> DataFrame:
    """(set_id): every item that is in a pair."""
    return pairs.select(F.explode(F.array("centre", "set_id")).alias("set_id")).distinct()
