"""Schedules replayed run by run, and contact times by local clocks."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from rowtide.operators.contact_times import contact_times
from rowtide.operators.schedule import replay_schedule

START, EVERY = dt.datetime(2026, 3, 28, 22, 30), dt.timedelta(minutes=20)


def simulate(rows, batch):
    rows, runs, cursor, run = sorted(rows), [], (None, None), 0
    left = list(rows)
    while left:
        at = START + run * EVERY
        seen = [r for r in left if r[0] <= at]
        taken, waiting = seen[:batch], seen[batch:]
        cursor = taken[-1] if taken else cursor
        left = left[len(taken):]
        run += 1
        runs.append((run, at, len(taken), len(waiting), waiting[0][0] if waiting else None, *cursor))
    return runs


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])  # whose clocks change during the replay
def test_replay_equals_a_simulation(spark, zone):
    draw = random.Random(1)
    rows = [(START + dt.timedelta(seconds=draw.choice([-9000, 0, 1200, 3000, draw.randint(-999, 30_000)]), microseconds=draw.choice([0, 1])), i) for i in range(200)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        table = spark.createDataFrame(rows, "w timestamp_ntz, k long")
        for batch in (7, 500):
            found = replay_schedule(table, START, EVERY, batch, "w", "k")
            assert sorted(tuple(r) for r in found.collect()) == simulate(rows, batch)
        assert replay_schedule(table.limit(0), START, EVERY, 7, "w", "k").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_contacts_by_local_clock(spark):
    local = dt.datetime(2026, 4, 15, 10)
    hours = {
        " europe/MOSCOW ": 7, "Asia/Kolkata": 4.5, "+05:30": 4.5, "-03:00": 13, "+14:00": -4, "-14:00": 24, "UTC": 10, "America/New_York": 14,
        "+14:30": None, "+5:30": None, "+05:60": None, "Mars/Base": None, "": None, None: None, "GMT+3": None, "+0530": None,
    }
    rows = [(i, Decimal(i % 3) if i % 4 else None, z) for i, z in enumerate(hours)]
    found = contact_times(spark.createDataFrame(rows, "client_id long, client_score decimal(10,2), time_zone string"), local).collect()
    midnight = dt.datetime(2026, 4, 15)
    expected = {z: None if h is None else midnight + dt.timedelta(hours=h) for z, h in hours.items()}
    assert {r.time_zone: r.contact_at for r in found} == expected
    order = sorted(found, key=lambda r: (r.contact_at is None, r.contact_at or midnight, r.client_score is not None, -(r.client_score or 0), r.client_id))
    assert [r.position for r in order] == list(range(1, len(rows) + 1))
