"""Joining a skewed fact table to a keyed table without sending a hot key to one task.

A change feed can hold a key that is rewritten constantly, a third of all rows in the worst
case. In a shuffle join, all of that key's rows land in one task. ``split_hot_join`` first
finds the hot keys with a partially aggregated count. Every key holding more than ``hot_share``
of the rows is hot, so there are at most ``1 / hot_share`` of them. It joins their rows against
a broadcast of just those keys' rows of the keyed side, which has one row per key, so at most
``1 / hot_share`` rows are broadcast. All other keys go through an ordinary shuffle join. The
two parts are disjoint, and their union is the whole join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.cursor import typed_literal


def hot_keys(df: DataFrame, key: str, hot_share: float) -> list:
    """Key values holding more than ``hot_share`` of the rows (at most ``1 / hot_share`` of them)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    limit = int(1 / hot_share) + 1
    hot = counts.where(F.col("_n") > total * F.lit(hot_share)).orderBy(F.col("_n").desc()).limit(limit)
    return [r[key] for r in hot.collect()]


def split_hot_join(
    facts: DataFrame, keyed: DataFrame, key: str, how: str = "inner", hot_share: float = 0.001
) -> DataFrame:
    """``facts.join(keyed, key, how)`` with hot keys joined against a broadcast of their rows.

    ``keyed`` must hold at most one row per key. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    hot = hot_keys(facts, key, hot_share)
    if not hot:
        return facts.join(keyed, key, how)
    kind = facts.schema[key].dataType
    is_hot = F.col(key).isin([typed_literal(value, kind) for value in hot])
    hot_part = facts.where(is_hot).join(F.broadcast(keyed.where(is_hot)), key, how)
    cold_part = facts.where(~is_hot | F.col(key).isNull()).join(keyed.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
