"""Deterministic, score-balanced client split.

Clients are ranked by score (highest first, a null score above every score, ties broken by
client id) and dealt round-robin into ``n_splits`` groups: ranks 1..n go to groups 1..n, rank
n+1 to group 1 again. This is not NTILE, which makes contiguous bands. Some groups are flagged
for contact.

The rank is computed with ``global_row_number`` (range partitioning plus offsets), never with a
window that holds every client in one task. The contact-list position follows from the rank by
arithmetic, so it costs no second sort: inside contacts, and inside non-contacts, the contact
order is the rank order, and the number of contacts up to rank ``rn`` is a closed form.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.ranking import global_row_number, number_rows

# The standard split: six groups, of which groups 1, 4 and 6 are contacted.
DEFAULT_SPLITS = 6
DEFAULT_CONTACT_SPLITS = (1, 4, 6)


def score_order(score: str = "client_score", client: str = "client_id") -> list[Column]:
    return [F.col(score).desc_nulls_first(), F.col(client).asc()]


def rank_clients(
    clients: DataFrame,
    score: str = "client_score",
    client: str = "client_id",
    name: str = "rn",
    num_partitions: int | None = None,
) -> DataFrame:
    """Every client numbered from 1 by score descending (nulls first), then id ascending."""
    return global_row_number(clients, score_order(score, client), name, num_partitions)


def round_robin(rn: Column, n_splits: int = DEFAULT_SPLITS) -> Column:
    """Group of a rank: ((rn - 1) mod n) + 1."""
    return (((rn - 1) % n_splits) + 1).cast("long")


def contact_flag(split_id: Column, contact_splits: Iterable[int] = DEFAULT_CONTACT_SPLITS) -> Column:
    """True for the contact groups, false otherwise; never null."""
    return F.coalesce(split_id.isin(*list(contact_splits)), F.lit(False))


def _contacts_up_to(rn: Column, n_splits: int, contact_splits: Iterable[int]) -> Column:
    """Number of contact ranks among 1..rn, in closed form (groups outside 1..n never occur)."""
    groups = sorted({g for g in contact_splits if 1 <= g <= n_splits})
    full_cycles = F.floor((rn - 1) / n_splits).cast("long")
    in_cycle = ((rn - 1) % n_splits) + 1
    partial = F.lit(0).cast("long")
    for g in groups:
        partial = partial + F.when(in_cycle >= g, 1).otherwise(0)
    return full_cycles * len(groups) + partial


def client_split(
    clients: DataFrame,
    n_splits: int = DEFAULT_SPLITS,
    contact_splits: Iterable[int] = DEFAULT_CONTACT_SPLITS,
    score: str = "client_score",
    client: str = "client_id",
    keep_rank: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Clients with ``split_id``, ``is_contact`` and ``position`` in the contact list.

    ``position`` numbers contacts first, then by score descending (nulls first), then id.
    ``num_partitions`` fixes the number of rank ranges; by default adaptive execution sizes them.
    """
    contact_splits = tuple(contact_splits)
    ranked, total = number_rows(clients, score_order(score, client), "rn", num_partitions)
    rn = F.col("rn")
    all_contacts = _contacts_up_to(F.lit(total).cast("long"), n_splits, contact_splits)
    before = _contacts_up_to(rn, n_splits, contact_splits)
    split_id = round_robin(rn, n_splits)
    is_contact = contact_flag(split_id, contact_splits)
    position = F.when(is_contact, before).otherwise(all_contacts + (rn - before)).cast("long")
    out = ranked.select(
        *clients.columns,
        split_id.alias("split_id"),
        is_contact.alias("is_contact"),
        position.alias("position"),
        rn,
    )
    return out if keep_rank else out.drop("rn")


def split_sizes(split: DataFrame, score: str = "client_score") -> DataFrame:
    """Per group: size, null scores and the sum, minimum and maximum of the known scores."""
    s = F.col(score)
    return split.groupBy("split_id", "is_contact").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(s.isNull()).alias("null_scores"),
        F.sum(s).cast("decimal(20,2)").alias("sum_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
    )


def score_ties(ranked: DataFrame, score: str = "client_score") -> DataFrame:
    """Scores held by several clients (nulls as one group) with the rank span they occupy."""
    return (
        ranked.groupBy(score)
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.min("rn").alias("first_rank"),
            F.max("rn").alias("last_rank"),
        )
        .where(F.col("clients") > 1)
    )


def contacts_by_label(split: DataFrame, label: str = "time_zone") -> DataFrame:
    """Clients per exact label value (nulls as one group) and contact flag."""
    return split.groupBy(label, "is_contact").agg(F.count(F.lit(1)).alias("clients"))


def score_quantiles(
    clients: DataFrame, probabilities: Iterable[float], score: str = "client_score", accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the known scores, each one of the actual values.

    ``percentile_approx`` keeps a bounded sketch per partition; with ``accuracy`` 10,000 the
    rank error is at most 1/10,000 of the rows.
    """
    probs = [float(p) for p in probabilities]
    s = F.col(score)
    picked = clients.where(s.isNotNull()).agg(
        F.percentile_approx(s, probs, accuracy).alias("_scores")
    )
    zipped = picked.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_scores").alias("score"))).alias("_z")
    )
    return zipped.select(F.col("_z.q").alias("q"), F.col("_z.score").cast(clients.schema[score].dataType).alias("score"))
