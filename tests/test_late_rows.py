"""Digests of key ranges, and the sync that loads rows from behind the cursor."""

import datetime as dt
from rowtide.functions.cursor import Cursor
from rowtide.functions.schema import EVENT_SCHEMA, column_names
from rowtide.jobs import sync
from rowtide.jobs.common import source
from rowtide.plans.late_rows import sync_late_rows

COLUMNS = column_names(EVENT_SCHEMA)


def test_a_second_run_loads_nothing(spark, sf01):
    rep = sync.replicator(spark, sf01, "late_rows_twice")
    before = rep.cursors.load("events_sync")
    loaded = sync_late_rows(rep)
    assert loaded.where("late").count() > 0 and loaded.where("NOT late").count() > 0
    after = rep.cursors.load("events_sync")
    assert (after.watermark, after.key) > (before.watermark, before.key)
    assert sync_late_rows(rep).isEmpty() and rep.cursors.load("events_sync") == after
    missing = source(spark, sf01).exceptAll(rep.target.read())
    assert missing.isEmpty()


def test_late_rows_alone_leave_the_cursor(spark, sf01):
    rep = sync.replicator(spark, sf01, "late_rows_only")
    end = Cursor(dt.datetime(2030, 1, 1), 1)
    rep.cursors.save("events_sync", end, 0)
    assert sync_late_rows(rep).where("NOT late").isEmpty() and rep.cursors.load("events_sync") == end
