"""Keeping a client split balanced while clients come and go, moving as few clients as possible.

Dealing everyone anew would move five of six clients to another group and spoil a running experiment. Here
every group keeps its clients up to its new size. Sizes differ by at most one, and the groups that hold
the most clients get the larger size, which leaves the fewest to move: exactly those above their group's
size. They and the new clients are dealt in rank order to the groups that have room.

Only group counts reach the driver. Clients are numbered by ``number_rows``, so no task holds a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.ranking import number_rows
from rowtide.operators.split import DEFAULT_CONTACT_SPLITS, DEFAULT_SPLITS, contact_flag, score_order


def balanced_sizes(held: Sequence[int], total: int) -> list[int]:
    """Sizes that differ by at most one and leave the fewest of the ``held`` clients over."""
    size, larger = divmod(total, len(held))
    most = sorted(range(len(held)), key=lambda g: (-held[g], g))[:larger]
    return [size + (g in most) for g in range(len(held))]


def dealt_to(number: Column, room: Sequence[int]) -> Column:
    """The group of the ``number``-th client (from 1) dealt in turn to the groups with ``room`` left.

    Between two moments at which groups fill up, the same groups take turns, so a group follows from the
    number by arithmetic.
    """
    group, given, rounds = F.lit(None).cast("long"), 0, 0
    for full in sorted({r for r in room if r > 0}):
        open_groups = [g + 1 for g, r in enumerate(room) if r >= full]
        here = given + len(open_groups) * (full - rounds)
        turn = F.pmod(number - 1 - given, F.lit(len(open_groups))).cast("int")
        names = F.array(*[F.lit(g).cast("long") for g in open_groups])
        group = F.when((number > given) & (number <= here), F.get(names, turn)).otherwise(group)
        given, rounds = here, full
    return group


def update_split(
    clients: DataFrame,
    old_split: DataFrame,
    n_splits: int = DEFAULT_SPLITS,
    contact_splits: Iterable[int] = DEFAULT_CONTACT_SPLITS,
    score: str = "client_score",
    client: str = "client_id",
) -> DataFrame:
    """``clients`` with ``old_split_id`` (null for new ones), ``split_id`` and ``is_contact``.

    ``old_split`` gives earlier clients their ``split_id``. Those no longer among ``clients`` have left.
    Groups beyond ``n_splits`` are given up, and their clients count as moved.
    """
    old = old_split.select(client, F.col("split_id").alias("old_split_id"))
    known = clients.join(old, client, "left")
    stays = F.col("old_split_id").between(1, n_splits)
    # Numbered group by group, so that a client's place within its group is a subtraction away.
    place = F.when(stays, F.col("old_split_id")).otherwise(n_splits + 1)
    order = [F.col("_group").asc(), *score_order(score, client)]
    numbered, total = number_rows(known.withColumn("_group", place), order, "_rn")
    counts = dict(numbered.groupBy("_group").count().collect())
    held = [counts.get(g, 0) for g in range(1, n_splits + 1)]
    sizes = balanced_sizes(held, total)
    last_kept = F.lit(0)
    for g in range(n_splits):
        last_kept = F.when(F.col("_group") == g + 1, sum(held[:g]) + sizes[g]).otherwise(last_kept)
    stay = numbered.where(F.col("_rn") <= last_kept).withColumn("split_id", F.col("old_split_id"))
    moving, _ = number_rows(numbered.where(F.col("_rn") > last_kept).drop("_rn"), score_order(score, client), "_rn")
    room = [max(size - had, 0) for size, had in zip(sizes, held, strict=True)]
    moved = moving.withColumn("split_id", dealt_to(F.col("_rn"), room))
    return stay.unionByName(moved).select(
        *clients.columns, "old_split_id", F.col("split_id").cast("long").alias("split_id"),
        contact_flag(F.col("split_id"), contact_splits).alias("is_contact"),
    )
