"""Jobs of the client split: ranking, round-robin groups, contact flags and delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.common import source
from rowtide.operators import split
from rowtide.operators.contact_times import contact_times
from rowtide.operators.outcome import client_events, outcome_by_group
from rowtide.sources.storage import shared_dir
from rowtide.sources.tables import read_table
from rowtide.sources.versioned import VersionedTable

# Quantile levels reported for choosing score thresholds.
QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "client_scores").select("client_id", "client_score", "time_zone")


def global_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client numbered from 1 by score (highest first, nulls first), then id."""
    return split.rank_clients(clients(spark, tables_dir)).select("client_id", "client_score", "rn")


_RANK_SQL = "row_number() OVER (ORDER BY client_score DESC NULLS FIRST, client_id)"

GLOBAL_RANK_SQL = f"SELECT client_id, client_score, {_RANK_SQL}::BIGINT AS rn FROM client_scores"


def round_robin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's group when ranks are dealt round-robin into six groups."""
    return split.client_split(clients(spark, tables_dir)).select("client_id", "split_id")


ROUND_ROBIN_SQL = f"SELECT client_id, (({_RANK_SQL} - 1) % 6 + 1)::BIGINT AS split_id FROM client_scores"


def contact_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's group and whether the group (1, 4 or 6) is contacted."""
    return split.client_split(clients(spark, tables_dir)).select("client_id", "split_id", "is_contact")


def _split_sql(n_splits: int, contacts: tuple[int, ...]) -> str:
    groups = ", ".join(str(g) for g in contacts)
    return f"""
WITH r AS (SELECT *, {_RANK_SQL} AS rn FROM client_scores),
s AS (SELECT client_id, client_score, time_zone, ((rn - 1) % {n_splits} + 1)::BIGINT AS split_id FROM r),
f AS (SELECT *, split_id IN ({groups}) AS is_contact FROM s)
SELECT *, row_number() OVER (ORDER BY is_contact DESC, client_score DESC NULLS FIRST, client_id)::BIGINT AS position
FROM f
"""


CLIENT_SPLIT_SQL = _split_sql(6, (1, 4, 6))
CONTACT_FLAG_SQL = f"SELECT client_id, split_id, is_contact FROM ({CLIENT_SPLIT_SQL})"


def contact_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's position in the contact list: contacts first, then score, then id."""
    return split.client_split(clients(spark, tables_dir)).select("client_id", "position")


CONTACT_ORDER_SQL = f"SELECT client_id, position FROM ({CLIENT_SPLIT_SQL})"


def client_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full split: group, contact flag and contact-list position of every client."""
    return split.client_split(clients(spark, tables_dir))


def split_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split with ten groups, contacting groups 2, 5 and 9."""
    return split.client_split(clients(spark, tables_dir), n_splits=10, contact_splits=(2, 5, 9))


SPLIT_CUSTOM_SQL = _split_sql(10, (2, 5, 9))


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and score range of each of the six groups."""
    return split.split_sizes(split.client_split(clients(spark, tables_dir)))


SPLIT_SIZES_SQL = f"""
SELECT split_id, is_contact, count(*)::BIGINT AS clients, count_if(client_score IS NULL)::BIGINT AS null_scores,
       CAST(sum(client_score) AS DECIMAL(20, 2)) AS sum_score, min(client_score) AS min_score,
       max(client_score) AS max_score
FROM ({CLIENT_SPLIT_SQL}) GROUP BY split_id, is_contact
"""


def split_by_time_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts and non-contacts per exact time-zone label."""
    return split.contacts_by_label(split.client_split(clients(spark, tables_dir)), "time_zone")


SPLIT_BY_TIME_ZONE_SQL = f"""
SELECT time_zone, is_contact, count(*)::BIGINT AS clients FROM ({CLIENT_SPLIT_SQL}) GROUP BY time_zone, is_contact
"""


def score_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores shared by several clients and the span of ranks the id tie-break gives them."""
    return split.score_ties(split.rank_clients(clients(spark, tables_dir)))


SCORE_TIES_SQL = f"""
SELECT client_score, count(*)::BIGINT AS clients, min(rn)::BIGINT AS first_rank, max(rn)::BIGINT AS last_rank
FROM (SELECT client_score, {_RANK_SQL} AS rn FROM client_scores)
GROUP BY client_score HAVING count(*) > 1
"""


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score quantiles (rank error well under 1%), each an actual score."""
    return split.score_quantiles(clients(spark, tables_dir), QUANTILE_LEVELS)


def contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clients to contact, in contact order, delivered as a new version at one place, replacing earlier lists."""
    picked = split.client_split(clients(spark, tables_dir)).where("is_contact")
    listing = picked.select("client_id", "client_score", "time_zone", "split_id", "position")
    delivered = VersionedTable(spark, f"{shared_dir(spark)}/rowtide/contact_list")
    # Another run may deliver its own list at the same time.
    return delivered.read(delivered.commit(listing, tag="contact_list").version)


CONTACT_LIST_SQL = f"""
SELECT client_id, client_score, time_zone, split_id, position FROM ({CLIENT_SPLIT_SQL}) WHERE is_contact
"""


def split_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the clients of each group did, by event type, to compare contacted with other groups."""
    return outcome_by_group(split.client_split(clients(spark, tables_dir)), client_events(source(spark, tables_dir)))


def contact_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clients to contact on 2026-04-15, in order of time, each at 10:00 by the client's own clock."""
    picked = split.client_split(clients(spark, tables_dir)).where("is_contact")
    return contact_times(picked.select("client_id", "client_score", "time_zone"), dt.datetime(2026, 4, 15, 10))


# The ready-made jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "global_rank",
    "round_robin",
    "contact_flag",
    "contact_order",
    "client_split",
    "split_custom",
    "split_sizes",
    "split_by_time_zone",
    "score_ties",
    "approx_score_quantiles",
    "contact_list",
    "split_outcome",
    "contact_schedule",
)
