"""When to contact clients, by the clock of their own time zone."""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.cursor import typed_literal
from rowtide.operators.ranking import global_row_number
from rowtide.operators.split import score_order


def zone_times(local: dt.datetime) -> list[tuple[str, dt.datetime]]:
    """Every zone of the time zone database (lower case) and the UTC time at which its clocks show ``local``."""
    found = []
    for name in sorted(zoneinfo.available_timezones()):
        moment = local.replace(tzinfo=zoneinfo.ZoneInfo(name)).astimezone(dt.timezone.utc)
        found.append((name.lower(), moment.replace(tzinfo=None)))
    return found


def contact_times(clients: DataFrame, local: dt.datetime, zone: str = "time_zone") -> DataFrame:
    """``clients`` with ``contact_at``, the UTC time at which it is ``local`` where they are, and ``position``.

    A label counts if it names a zone, or is an offset such as +05:30 of up to 14 hours; case and spaces
    around it don't matter. Other labels give no time. Clients are numbered by time, those without one last,
    then by score (highest first, nulls first) and id. Neither the session's nor the machine's zone matters.
    """
    label = F.lower(F.trim(zone))
    # A few hundred zones, whatever the number of clients.
    zones = F.broadcast(clients.sparkSession.createDataFrame(zone_times(local), "_label string, _named timestamp_ntz"))
    valid = label.rlike(r"^[+-](0[0-9]|1[0-3]):[0-5][0-9]$|^[+-]14:00$")
    minutes = F.substring(label, 2, 2).try_cast("int") * 60 + F.substring(label, 5, 2).try_cast("int")
    ahead = F.make_dt_interval(mins=F.when(label.startswith("-"), -minutes).otherwise(minutes))
    by_offset = F.when(valid, typed_literal(local, "timestamp_ntz") - ahead)
    timed = clients.withColumn("_label", label).join(zones, "_label", "left").select(
        *[clients[c] for c in clients.columns], F.coalesce("_named", by_offset).alias("contact_at")
    )
    return global_row_number(timed, [F.asc_nulls_last("contact_at"), *score_order()], "position")
