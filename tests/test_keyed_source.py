"""A keyed table followed as a stream while it changes."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from conftest import EVENT_DDL
from rowtide.functions.cursor import Cursor
from rowtide.functions.schema import EVENT_SCHEMA, struct_type
from rowtide.plans.replication import Replicator, ReplicationSpec, open_target
from rowtide.sources.cursor_store import CursorStore
from rowtide.streaming.keyed_source import SourceFollower

START = dt.datetime(2026, 1, 1)


def at(minute):
    return START + dt.timedelta(minutes=minute, microseconds=7)


@pytest.fixture()
def follower(spark, scratch):
    spec = ReplicationSpec(batch_size=100, cursor_name="live")
    source = open_target(spark, f"{scratch}/source", spec)
    target = open_target(spark, f"{scratch}/target", spec)
    target.create_if_absent(struct_type(EVENT_SCHEMA))
    staging = open_target(spark, f"{scratch}/staging", spec)
    empty = spark.createDataFrame([], EVENT_DDL)
    return SourceFollower(Replicator(spark, empty, target, staging, CursorStore(spark, f"{scratch}/cursors"), spec), source)


def commit(spark, follower, rows):
    follower.source.commit(spark.createDataFrame([(k, START, p, at(m)) for k, (p, m) in rows.items()], EVENT_DDL))


def loaded(follower):
    return {r.event_id: r.payload for r in follower.replicator.target.read().collect()}


def test_resumes_inside_a_tie_and_sees_every_change(spark, scratch, follower):
    rows = {k: (f"a{k}", 5) for k in range(1, 8)} | {8: ("a8", 6)}
    commit(spark, follower, rows)
    query = follower.start(f"{scratch}/first", batch_rows=3)
    while len(loaded(follower)) < 3:
        query.processAllAvailable()
    query.stop()
    # Take the target back to the middle of the tie, as after a stop.
    follower.replicator.cursors.save("live", Cursor(at(5), 3), 3)
    rows |= {2: ("b2", 7), 9: ("a9", 7)}
    commit(spark, follower, rows)
    query = follower.start(f"{scratch}/second", batch_rows=2)
    query.processAllAvailable()
    rows |= {2: ("c2", 9), 5: ("c5", 9)}  # changes while the stream runs
    commit(spark, follower, rows)
    query.processAllAvailable()
    query.stop()
    assert loaded(follower) == {k: p for k, (p, _) in rows.items()}
    assert follower.replicator.cursors.load("live") == Cursor(at(9), 5)
    counts = [r.row_count for r in follower.replicator.cursors.rows().orderBy("run_id").collect()]
    assert max(counts) == 3 and counts[0] == 3


def test_a_failed_check_saves_no_position(spark, scratch, follower):
    commit(spark, follower, {1: ("a", 1), 2: (None, 2)})
    query = follower.start(f"{scratch}/checkpoint", batch_rows=1)
    with pytest.raises(StreamingQueryException, match="null_payload"):
        query.processAllAvailable()
    assert follower.replicator.cursors.load("live") == Cursor(at(1), 1) and loaded(follower) == {1: "a"}
    commit(spark, follower, {1: ("a", 1), 2: ("mended", 2)})
    query = follower.start(f"{scratch}/again")
    query.processAllAvailable()
    query.stop()
    assert loaded(follower) == {1: "a", 2: "mended"}


def test_all_waiting_rows_are_loaded_in_checked_batches_of_one_micro_batch(spark, scratch, follower):
    commit(spark, follower, {k: (f"a{k}", k // 3) for k in range(250)})
    query = follower.start(f"{scratch}/first", until=Cursor(at(80), 241))
    query.processAllAvailable()
    assert len(query.recentProgress) and sum(p.numInputRows > 0 for p in query.recentProgress) == 1
    query.stop()
    # The stop lies between rows of equal watermarks: 240 and 241 are loaded, 242 is not.
    assert follower.replicator.cursors.load("live") == Cursor(at(80), 241) and sorted(loaded(follower)) == list(range(242))
    # Only the last batch writes the target anew.
    assert [v.key is None for v in follower.replicator.target.versions()] == [True, False, False, True]
    query = follower.start(f"{scratch}/second")
    query.processAllAvailable()
    query.stop()
    assert sorted(loaded(follower)) == list(range(250))
    assert [r.row_count for r in follower.replicator.cursors.rows().orderBy("run_id").collect()] == [100, 100, 42, 8]
