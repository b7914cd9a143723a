"""What a drain does, computed without running it: batch plans and watermark-only losses.

A **composite-cursor drain** cuts the backlog after a cursor into consecutive batches of
``batch_size`` rows in ``(watermark, key)`` order. Its plan follows from one global numbering of
the backlog: row ``rn`` belongs to batch ``(rn - 1) div batch_size + 1``.

A **watermark-only drain** saves only the greatest watermark of each batch and restarts strictly
after it. When a batch ends inside a tie of equal watermarks, the rest of the tie is never read.
Where each batch starts depends on where the previous one ended, so the batches form a chain.
``watermark_only_losses`` numbers the rows once and turns "the batch that starts at rank s" into a
jump table ``next(s)`` over watermark groups. It then doubles the jumps (``next``, ``next∘next``,
...), so the whole chain is known after about log2(batches) rounds of joins instead of one pass per
batch. Every round is checkpointed, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.cursor import cursor_order
from rowtide.operators.ranking import number_rows
from rowtide.operators.skew import split_hot_join
from rowtide.sources.storage import materialize


def drain_plan(backlog: DataFrame, batch_size: int, watermark: str, key: str) -> DataFrame:
    """Per batch of a composite-cursor drain: batch_no, row_count and the cursor saved after it."""
    numbered, _ = number_rows(backlog.select(key, watermark), cursor_order(watermark, key), "rn")
    batch_no = (F.floor((F.col("rn") - 1) / batch_size) + 1).cast("long").alias("batch_no")
    plan = numbered.groupBy(batch_no).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(F.struct(F.col(watermark).alias("w"), F.col(key).alias("k"))).alias("_m"),
    )
    return plan.select("batch_no", "row_count", F.col("_m.w").alias("last_watermark"), F.col("_m.k").alias("last_key"))


def drain_tie_cuts(backlog: DataFrame, batch_size: int, watermark: str, key: str) -> DataFrame:
    """Per batch of a composite-cursor drain: does its end cut a tie of equal watermarks?

    ``tie_rows`` is the number of backlog rows sharing the batch's last watermark and
    ``rows_after_cut`` how many of them fall into later batches. A watermark-only cursor would
    lose exactly those rows; the composite cursor resumes inside the tie. From one global
    numbering: a tie spans ranks [first, last], and a batch ending at rank r leaves last - r.
    """
    numbered, total = number_rows(backlog.select(key, watermark), cursor_order(watermark, key), "rn")
    ends = numbered.where((F.col("rn") % batch_size == 0) | (F.col("rn") == total)).select(
        (F.floor((F.col("rn") - 1) / batch_size) + 1).cast("long").alias("batch_no"),
        F.col(watermark).alias("last_watermark"),
        F.col(key).alias("last_key"),
        "rn",
    )
    ties = numbered.groupBy(watermark).agg(F.min("rn").alias("_first"), F.max("rn").alias("_last"))
    joined = ends.join(ties, ends["last_watermark"] == ties[watermark], "inner")
    return joined.select(
        "batch_no",
        "last_watermark",
        "last_key",
        (F.col("_last") - F.col("_first") + 1).alias("tie_rows"),
        (F.col("_last") - F.col("rn")).alias("rows_after_cut"),
        (F.col("_last") > F.col("rn")).alias("cuts_tie"),
    )


def _losses_by_jumping(src: DataFrame, batch_size: int, watermark: str, key: str) -> DataFrame:
    ranked, total = number_rows(src, cursor_order(watermark, key), "rn")
    if total == 0:
        return src.where(F.lit(False))
    # Each watermark group spans ranks [start, end]; a batch always starts at a group's start.
    groups = materialize(ranked.groupBy(watermark).agg(F.min("rn").alias("start"), F.max("rn").alias("end")))
    last_rank = F.col("start") + batch_size - 1
    # For each possible start: the rank where the batch ends (capped at the last row), the
    # watermark of that row, the end of its group, and so where the next batch starts.
    probes = groups.select(F.col("start").alias("s"), F.least(last_rank, F.lit(total)).alias("p"))
    at_cut = probes.join(ranked.select(F.col("rn").alias("p"), F.col(watermark).alias("cut_w")), "p")
    with_end = at_cut.join(groups.select(F.col(watermark).alias("cut_w"), F.col("end").alias("cut_end")), "cut_w")
    steps = materialize(
        with_end.select(
            "s",
            "p",
            "cut_w",
            "cut_end",
            F.when(F.col("cut_end") < total, F.col("cut_end") + 1).alias("nxt"),
        )
    )
    # Doubling: jump maps a start to the start 2^i batches later (null past the end); reached
    # holds every start reachable from rank 1 in fewer than 2^i batches.
    jump = steps.select("s", "nxt")
    reached = materialize(steps.where(F.col("s") == 1).select("s"))
    while True:
        landed = reached.join(jump, "s").where(F.col("nxt").isNotNull()).select(F.col("nxt").alias("s"))
        grown = materialize(reached.unionByName(landed).distinct())
        first_jump = jump.where(F.col("s") == 1).select("nxt").first()
        reached = grown
        if first_jump is None or first_jump["nxt"] is None:
            break
        j2 = jump.select(F.col("s").alias("mid"), F.col("nxt").alias("nxt2"))
        jump = materialize(
            jump.join(j2, jump["nxt"] == j2["mid"], "left").select("s", F.col("nxt2").alias("nxt"))
        )
    # Batches that end before the last row cut their last group at rank p.
    # A mass update can put a large share of all rows on one watermark, so hot watermarks are
    # joined against a broadcast of their cuts.
    cuts = steps.join(reached, "s").where(F.col("p") < F.col("cut_end")).select(F.col("cut_w").alias(watermark), "p")
    lost = split_hot_join(ranked, cuts, watermark, "inner").where(F.col("rn") > F.col("p"))
    return lost.select(key, watermark)


def watermark_only_losses(src: DataFrame, batch_size: int, watermark: str, key: str) -> DataFrame:
    """Rows a watermark-only drain from the start would never load: ``(key, watermark)``.

    The source is expected to hold no null key or watermark (rows with one are left out).
    """
    rows = src.select(key, watermark).where(F.col(key).isNotNull() & F.col(watermark).isNotNull())
    return _losses_by_jumping(rows, batch_size, watermark, key)
