"""Every version of a changing row, with the time span in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.quality import valid_rows
from rowtide.operators.ranking import number_rows
from rowtide.operators.skew import split_hot_join


def version_history(stored: DataFrame, changes: DataFrame, key: str, watermark: str) -> DataFrame:
    """The versions of each key, numbered from 1, with ``valid_from``, ``valid_to`` and ``is_current``.

    Versions are the rows of ``stored`` and the complete rows of ``changes``; of several with one
    watermark a change row is taken. All versions are numbered in one global order, so the history of
    a key that changes constantly is spread over many tasks and not sorted in one.
    """
    others = [c for c in stored.columns if c not in (key, watermark)]
    rows = stored.select("*", F.lit(0).alias("_change")).unionByName(
        valid_rows(changes.select(*stored.columns), stored.columns).withColumn("_change", F.lit(1))
    )
    versions = rows.groupBy(key, watermark).agg(F.max_by(F.struct(*others), "_change").alias("_row"))
    numbered, _ = number_rows(versions, [F.col(key).asc(), F.col(watermark).asc()], "_rn")
    following = numbered.select((F.col("_rn") - 1).alias("_rn"), F.col(key).alias("_key"), F.col(watermark).alias("_next"))
    first = numbered.groupBy(key).agg(F.min("_rn").alias("_first"))
    spans = split_hot_join(numbered.join(following, "_rn", "left"), first, key)
    followed = F.col(key).eqNullSafe(F.col("_key"))
    return spans.select(
        key,
        (F.col("_rn") - F.col("_first") + 1).alias("version"),
        *[F.col(f"_row.{c}").alias(c) for c in others],
        F.col(watermark).alias("valid_from"),
        F.when(followed, F.col("_next")).alias("valid_to"),
        (~followed).alias("is_current"),
    )
