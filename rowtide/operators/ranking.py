"""Numbering rows in a global order without funnelling them through one task.

``row_number()`` over a window with no ``PARTITION BY`` moves every row into a single partition.
``global_row_number`` gives the same numbers with the work spread over the cluster:

1. range-partition the rows on the full sort order (Spark samples the bounds, and because the
   order ends in a unique column, one hot value of the leading column is still split across
   partitions) and sort inside each partition;
2. checkpoint that layout in the shared folder, so the counts and the numbers below see the very
   same partitions even if an executor is lost and work is recomputed;
3. count the rows of each partition and turn the counts into running offsets (one row per
   partition, so the offsets are bounded by the partition count and safe to broadcast);
4. number each row by its position inside its partition plus its partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.sources.storage import materialize

_PID = "__rowtide_pid"
_POS = "__rowtide_pos"
_OFF = "__rowtide_off"


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rn",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """``df`` with ``name`` = 1, 2, ... in ``order``, computed in parallel, and the row count.

    ``order`` must be a total order (end it with a unique column) for the numbers to be
    deterministic, exactly as for ``row_number()``.
    """
    spark = df.sparkSession
    # Without an explicit count, adaptive execution may merge neighbouring ranges that are
    # small, which keeps the ranges in order and sizes partitions to the data.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    laid_out = materialize(ranged.sortWithinPartitions(*order))
    # One small row per non-empty partition comes back to the driver: the partition count bounds it.
    counts = sorted(
        (r[_PID], r["_n"])
        for r in laid_out.groupBy(F.spark_partition_id().alias(_PID)).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, total = [], 0
    for pid, rows in counts:
        offsets.append((pid, total))
        total += rows
    offsets_df = spark.createDataFrame(offsets, f"{_PID} int, {_OFF} long")
    # Position inside the partition: monotonically_increasing_id() is the partition index in the
    # upper bits and the row's position in the lower 33 bits.
    indexed = laid_out.withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    numbered = indexed.join(F.broadcast(offsets_df), _PID, "inner")
    out = numbered.withColumn(name, (F.col(_OFF) + F.col(_POS) + 1).cast("long")).drop(_PID, _POS, _OFF)
    return out, total


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rn",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order``, computed in parallel (see ``number_rows``)."""
    return number_rows(df, order, name, num_partitions)[0]
