"""What the clients of each group of a split did afterwards, read from JSON event bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.payload import with_event_fields

def client_events(events: DataFrame, payload: str = "payload") -> DataFrame:
    """``client_id`` and ``event_type`` of the events whose body is a JSON object with a whole client id.

    ``event_type`` is null unless it is a string. Bodies that are cut off or no JSON are left out.
    """
    return with_event_fields(events.select(payload), payload).select("client_id", "event_type").where("client_id IS NOT NULL")


def outcome_by_group(split: DataFrame, events: DataFrame) -> DataFrame:
    """Events and active clients of each group and event type, against the size of the group.

    Events are counted for each client and type before they meet the clients, so a client with a large
    share of all events is one row for each type by then.
    """
    sizes = split.groupBy("split_id", "is_contact").agg(F.count(F.lit(1)).alias("group_clients"))
    counted = events.groupBy("client_id", "event_type").agg(F.count(F.lit(1)).alias("_n"))
    done = counted.join(split.select("client_id", "split_id"), "client_id").groupBy("split_id", "event_type").agg(
        F.sum("_n").alias("events"), F.count(F.lit(1)).alias("active_clients")
    )
    # One row for each group of the split.
    return done.join(F.broadcast(sizes), "split_id").select(
        "split_id", "is_contact", "event_type", "events", "active_clients", "group_clients",
        (F.col("events") / F.col("group_clients")).alias("events_per_client"),
    )
