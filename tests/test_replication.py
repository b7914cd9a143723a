import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import EVENT_DDL, SEED_EVENTS, t
from rowtide.functions.cursor import Cursor
from rowtide.functions.schema import EVENT_SCHEMA, struct_type
from rowtide.operators.quality import ConstraintError, QualityGateError
from rowtide.plans.replication import Replicator, ReplicationSpec, open_target
from rowtide.plans.sweep import sweep_deleted
from rowtide.sources.cursor_store import CursorStore
from rowtide.sources.versioned import VersionedTable, create_parquet_if_absent

KEY, WM = "event_id", "updated_ts"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def make(spark, root, source, batch_size=10_000, target_rows=None, name="events_sync"):
    spec = ReplicationSpec(batch_size=batch_size, cursor_name=name)
    target = open_target(spark, f"{root}/target", spec)
    if target_rows is None:
        target.create_if_absent(struct_type(EVENT_SCHEMA))
    else:
        target.commit(spark.createDataFrame(target_rows, EVENT_DDL))
    staging = open_target(spark, f"{root}/staging", spec)
    cursors = CursorStore(spark, f"{root}/cursors")
    return Replicator(spark, source, target, staging, cursors, spec)


def test_first_run_loads_the_seed_and_saves_the_golden_cursor(spark, seed_events, scratch):
    rep = make(spark, scratch, seed_events)
    result, saved = rep.gated_run()
    assert result.row_count == 5 and result.cursor == Cursor(t(9, 40), 5)
    assert rows(rep.target.read()) == sorted(SEED_EVENTS)
    row = saved.first()
    assert (row.cursor_name, row.last_watermark, row.last_key, row.row_count) == ("events_sync", t(9, 40), 5, 5)


def test_small_batches_cut_inside_a_tie_without_loss(spark, seed_events, scratch):
    rep = make(spark, scratch, seed_events, batch_size=3)
    first, _ = rep.gated_run()
    assert first.cursor == Cursor(t(9, 20), 3) and first.row_count == 3
    results = rep.drain()
    assert [r.row_count for r in results] == [2, 0]
    assert rows(rep.target.read()) == sorted(SEED_EVENTS)
    assert rep.cursors.load("events_sync") == Cursor(t(9, 40), 5)


def test_empty_batch_saves_the_old_cursor_and_writes_nothing(spark, seed_events, scratch):
    rep = make(spark, scratch, seed_events)
    rep.gated_run()
    versions = len(rep.target.versions())
    result, saved = rep.gated_run()
    assert result.row_count == 0 and result.cursor == Cursor(t(9, 40), 5)
    assert len(rep.target.versions()) == versions
    assert saved.first().row_count == 0 and saved.first().last_key == 5


def test_repeated_key_in_batch_is_rejected_before_writing(spark, seed_events, scratch):
    dup = seed_events.unionByName(spark.createDataFrame([(2, t(9, 10), "again", t(9, 16))], EVENT_DDL))
    rep = make(spark, scratch, dup)
    versions = len(rep.target.versions())
    with pytest.raises(ConstraintError):
        rep.gated_run()
    assert len(rep.target.versions()) == versions
    assert rep.cursors.load("events_sync") == Cursor()


def test_null_watermark_in_first_batch_is_rejected(spark, seed_events, scratch):
    bad = seed_events.unionByName(spark.createDataFrame([(9, t(9, 0), "x", None)], EVENT_DDL))
    rep = make(spark, scratch, bad)
    # Null watermarks sort last, so the whole table forms the batch and the check rejects it.
    with pytest.raises(ConstraintError):
        rep.gated_run()


def test_gate_failure_keeps_data_but_holds_the_cursor(spark, seed_events, scratch):
    # The target already holds a repeated key outside the batch.
    rep = make(spark, scratch, seed_events, target_rows=[(50, t(8, 0), "a", t(8, 0)), (50, t(8, 0), "b", t(8, 0))])
    with pytest.raises(QualityGateError):
        rep.gated_run()
    assert rep.target.read().count() == 7
    assert rep.cursors.load("events_sync") == Cursor()


@pytest.mark.parametrize("batch_size", [3, 4])
def test_drain_equals_backfill_for_any_batch_size(spark, scratch, batch_size):
    target_rows = [(1, t(8, 0), "old", t(8, 0)), (99, t(8, 0), "orphan", t(8, 0))]
    source = spark.createDataFrame(
        [(i, t(9, 0), f"p{i}", t(9, i % 3)) for i in range(1, 11)], EVENT_DDL
    )
    drained = make(spark, f"{scratch}/d", source, batch_size=batch_size, target_rows=target_rows)
    drained.drain()
    back = make(spark, f"{scratch}/b", source, target_rows=target_rows)
    back.backfill()
    assert rows(drained.target.read()) == rows(back.target.read())
    assert drained.cursors.load("events_sync") == back.cursors.load("events_sync") == Cursor(t(9, 2), 8)
    # The saved cursor never moves backwards.
    saved = [(r.last_watermark, r.last_key) for r in drained.cursors.rows().orderBy("run_id").collect()]
    assert saved == sorted(saved)


@pytest.mark.parametrize("stop_after", ["stage", "merge", "gate"])
def test_rerun_after_a_stop_converges_to_a_clean_run(spark, seed_events, scratch, stop_after):
    clean = make(spark, f"{scratch}/clean", seed_events, batch_size=3)
    clean.gated_run()
    crashed = make(spark, f"{scratch}/crash", seed_events, batch_size=3)
    cursor = crashed.cursors.load("events_sync")
    if stop_after == "stage":
        crashed.stage(crashed.source.where(F.col(KEY) <= 3))
    else:
        crashed.step(cursor)
        if stop_after == "gate":
            crashed.gate()
    crashed.gated_run()
    assert rows(crashed.target.read()) == rows(clean.target.read())
    assert crashed.cursors.load("events_sync") == clean.cursors.load("events_sync") == Cursor(t(9, 20), 3)


def test_versioned_table_keeps_the_old_version_until_a_new_one_is_published(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", struct_type(EVENT_SCHEMA))
    assert table.create_if_absent(struct_type(EVENT_SCHEMA)) is True
    assert table.create_if_absent(struct_type(EVENT_SCHEMA)) is False
    v1 = spark.createDataFrame([(1, t(9, 0), "a", t(9, 0))], EVENT_DDL)
    table.commit(v1)
    # Files written but never published (an interrupted write) stay invisible.
    table.write_files(spark.createDataFrame([(2, t(9, 0), "b", t(9, 0))], EVENT_DDL))
    assert rows(table.read()) == rows(v1)
    assert [v.version for v in table.versions()] == [0, 1]


def test_create_if_absent_leaves_existing_data_alone(spark, scratch, seed_events):
    path = f"{scratch}/existing"
    seed_events.write.parquet(path)
    schema = struct_type(EVENT_SCHEMA)
    assert rows(create_parquet_if_absent(spark, path, schema)) == sorted(SEED_EVENTS)
    fresh = create_parquet_if_absent(spark, f"{scratch}/new", schema)
    fresh = create_parquet_if_absent(spark, f"{scratch}/new", schema)
    assert fresh.count() == 0 and fresh.columns == ["event_id", "event_ts", "payload", "updated_ts"]


def test_cursor_store_reads_history_and_appends(spark, scratch):
    history = spark.createDataFrame(
        [("a", 5, t(9, 0), 1, 10, t(10, 0)), ("a", 3, t(9, 30), 9, 10, t(11, 0)), ("b", 4, None, None, 0, t(9, 0))],
        "cursor_name string, run_id bigint, last_watermark timestamp_ntz, last_key bigint, row_count bigint, saved_at timestamp_ntz",
    )
    store = CursorStore(spark, f"{scratch}/cursors", history=history)
    assert store.load("a") == Cursor(t(9, 0), 1)
    assert store.load("b") == Cursor()
    assert store.load("never saved") == Cursor()
    saved = store.save("a", Cursor(t(9, 45), 2), 7).first()
    assert saved.run_id == 6 and saved.row_count == 7
    assert store.load("a") == Cursor(t(9, 45), 2)


def test_day_partitioned_source_prunes_days_before_the_cursor(spark, scratch):
    src = spark.createDataFrame(
        [(i, t(9, 0), f"p{i}", t(9, 0) + dt.timedelta(days=i)) for i in range(1, 8)], EVENT_DDL
    ).withColumn("day", F.to_date("updated_ts"))
    src.write.partitionBy("day").parquet(f"{scratch}/src")
    stored = spark.read.parquet(f"{scratch}/src")
    spec = ReplicationSpec(batch_size=2, day_column="day")
    target = open_target(spark, f"{scratch}/target", spec)
    target.create_if_absent(struct_type(EVENT_SCHEMA))
    rep = Replicator(spark, stored, target, open_target(spark, f"{scratch}/staging", spec), CursorStore(spark, f"{scratch}/c"), spec)
    rep.drain()
    assert sorted(r[KEY] for r in target.read().collect()) == list(range(1, 8))
    from rowtide.functions.cursor import after

    plan = stored.where(after(stored, Cursor(t(9, 0) + dt.timedelta(days=4), 4), WM, KEY, "day"))
    assert "PartitionFilters: [isnotnull(day" in plan._jdf.queryExecution().executedPlan().toString()


class InMemory:
    """A keyed store that is no file at all."""

    def __init__(self, spark):
        self.spark, self.rows = spark, {}

    def read(self):
        return self.spark.createDataFrame(list(self.rows.values()), EVENT_DDL)

    def upsert(self, batch, key, rows):
        self.rows.update({r[key]: tuple(r) for r in batch.collect()})


def test_drain_reads_the_source_as_often_for_many_batches_as_for_few(spark, seed_events, scratch, monkeypatch):
    planned = []
    stage = Replicator._stage_backlog
    monkeypatch.setattr(Replicator, "_stage_backlog", lambda self, *a: planned.append(a) or stage(self, *a))
    monkeypatch.setattr(Replicator, "step", None)
    for size, batches in ((1, 5), (3, 2)):
        planned.clear()
        results = make(spark, f"{scratch}/{size}", seed_events, batch_size=size).drain()
        assert len(planned) == 2 and len(results) == batches + 1


def test_sweep_moves_deleted_rows_once(spark, seed_events, scratch):
    target, archive = open_target(spark, f"{scratch}/t"), open_target(spark, f"{scratch}/a")
    target.commit(seed_events)
    source = seed_events.where("event_id <> 2")
    assert [sweep_deleted(target, source, archive, KEY) for _ in range(2)] == [1, 0]
    assert rows(target.read()) == sorted(r for r in SEED_EVENTS if r[0] != 2)
    assert rows(archive.read()) == [SEED_EVENTS[1]]


def test_drain_stopped_and_restarted_from_storage_ends_the_same(spark, scratch):
    source = spark.createDataFrame([(i, t(9, 0), f"p{i}", t(9, i % 4)) for i in range(1, 12)], EVENT_DDL)
    target_rows = [(1, t(8, 0), "old", t(8, 0)), (50, t(8, 0), "orphan", t(8, 0))]
    clean = make(spark, f"{scratch}/clean", source, batch_size=3, target_rows=target_rows)
    clean.drain()
    first = make(spark, f"{scratch}/run", source, batch_size=3, target_rows=target_rows)
    first.drain(max_runs=2)
    # A new process: fresh objects over the same target, staging and cursor locations.
    spec = ReplicationSpec(batch_size=3)
    again = Replicator(
        spark, source, open_target(spark, f"{scratch}/run/target", spec),
        open_target(spark, f"{scratch}/run/staging", spec), CursorStore(spark, f"{scratch}/run/cursors"), spec,
    )
    assert again.cursors.load("events_sync") == first.cursors.load("events_sync")
    again.drain()
    assert rows(again.target.read()) == rows(clean.target.read())
    assert again.cursors.load("events_sync") == clean.cursors.load("events_sync")


def test_past_versions_stay_readable(spark, scratch, seed_events):
    rep = make(spark, scratch, seed_events, batch_size=2)
    rep.drain()
    versions = rep.target.versions()
    assert [v.version for v in versions] == list(range(len(versions)))
    # Version 0 is the empty table; each later version adds one batch of two rows (one at the end).
    assert [rep.target.read(v.version).count() for v in versions] == [0, 2, 4, 5]


def test_cursor_history_orders_nulls_lowest(spark):
    from rowtide.sources.cursor_store import cursor_history

    history = spark.createDataFrame(
        [
            ("a", 1, None, None, 0, t(9, 0)),       # first run, nothing saved: not a move
            ("a", 2, t(9, 0), None, 5, t(9, 1)),    # a watermark beats none
            ("a", 3, t(9, 0), None, 0, t(9, 2)),    # same cursor again
            ("a", 4, t(9, 0), 3, 5, t(9, 3)),       # a key beats no key
            ("a", 5, t(8, 0), 9, 5, t(9, 4)),       # backwards
            ("b", 7, t(9, 0), 1, 5, t(9, 5)),       # first run with a watermark: a move
        ],
        "cursor_name string, run_id bigint, last_watermark timestamp_ntz, last_key bigint, row_count bigint, saved_at timestamp_ntz",
    )
    out = {r.run_id: (r.seq, r.advanced) for r in cursor_history(history).collect()}
    assert out == {1: (1, False), 2: (2, True), 3: (3, False), 4: (4, True), 5: (5, False), 7: (1, True)}


def test_two_table_objects_lose_nothing(spark, scratch):
    from rowtide.sources.versioned import StaleVersionError, VersionedTable

    one, two = (VersionedTable(spark, f"{scratch}/shared") for _ in range(2))
    one.commit(spark.range(1))
    two.commit(two.read().union(spark.range(1, 2)))
    with pytest.raises(StaleVersionError):
        one.commit(spark.range(5))
    one.commit(one.read().union(spark.range(2, 3)))
    assert sorted(r.id for r in two.read().collect()) == [0, 1, 2]
    assert [v.version for v in two.versions()] == [0, 1, 2]


def test_two_cursor_stores_see_each_other(spark, scratch):
    from rowtide.functions.cursor import Cursor
    from rowtide.sources.cursor_store import CursorStore

    one, two = (CursorStore(spark, f"{scratch}/cursors") for _ in range(2))
    one.save("sync", Cursor(t(9, 0), 1), 1)
    two.save("sync", Cursor(t(9, 1), 2), 1)
    assert one.load("sync") == Cursor(t(9, 1), 2)
    one.save("sync", Cursor(t(9, 2), 3), 1)
    assert sorted(r.run_id for r in two.rows().collect()) == [1, 2, 3]


@pytest.mark.parametrize("tied", [False, True])
def test_end_of_batch_is_searched_among_few_rows(spark, tied, monkeypatch):
    from pyspark.sql import functions as F

    from rowtide.functions.cursor import Cursor
    from rowtide.operators import extract

    seen = []
    search = extract._around_cut

    def counted(*args):
        near, before = search(*args)
        seen.append(near.count())
        return near, before

    monkeypatch.setattr(extract, "_around_cut", counted)
    second = F.lit(0) if tied else F.col("id") % 500
    rows = spark.range(0, 20_000, numPartitions=40).select(
        F.col("id").alias("event_id"), F.timestamp_seconds(second).cast("timestamp_ntz").alias("updated_ts")
    )
    upper, size = extract.batch_upper_bound(rows, Cursor(), 50, "updated_ts", "event_id")
    expected = rows.orderBy("updated_ts", "event_id").limit(50).collect()[-1]
    assert (upper.watermark, upper.key, size) == (expected.updated_ts, expected.event_id, 50)
    assert seen[0] <= extract.SORTED_BATCHES * 50


def test_a_drain_rewrites_the_target_once(spark, seed_events, scratch, monkeypatch):
    old = [(2, t(1, 0), "old", t(1, 0)), (70, t(1, 0), "kept", t(1, 0))]
    rep = make(spark, scratch, seed_events, batch_size=1, target_rows=old)
    written = []
    write = VersionedTable.write_files
    monkeypatch.setattr(VersionedTable, "write_files", lambda self, *a, **k: written.append(self.location) or write(self, *a, **k))
    results = rep.drain()
    assert [r.row_count for r in results] == [1, 1, 1, 1, 1, 0]
    assert written.count(rep.target.location) == 1
    # Every batch has its version and its cursor all the same.
    assert [rep.target.read(v.version).count() for v in rep.target.versions()] == [2, 3, 3, 4, 5, 6]
    saved = rep.cursors.rows().orderBy("run_id").collect()
    assert [(r.run_id, r.last_key) for r in saved] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5)]
    assert rows(rep.target.read()) == sorted([*SEED_EVENTS, old[1]])


def test_a_drain_stops_at_the_first_batch_after_which_the_gate_fails(spark, seed_events, scratch):
    # The first batch replaces one repeated key; the other one stays.
    twice = [(k, t(8, 0), p, t(8, 0)) for k in (1, 4) for p in "ab"]
    rep = make(spark, scratch, seed_events, batch_size=2, target_rows=twice)
    with pytest.raises(QualityGateError, match="1 repeated event_id"):
        rep.drain()
    assert rows(rep.target.read()) == sorted([*SEED_EVENTS[:2], *twice[2:]])
    assert rep.cursors.load("events_sync") == Cursor()


def test_gate_after_merges_equals_the_gate_run_after_each(spark):
    from rowtide.operators.merge import merge_batch_wins
    from rowtide.operators.quality import gate_after_merges, gate_report

    stored = [(1, t(1, 0)), (1, t(1, 0)), (2, None), (3, t(1, 0)), (None, t(1, 0)), (4, None), (4, None)]
    batches = [[(2, t(2, 0)), (9, t(2, 0))], [(1, t(2, 0))], [(4, t(2, 0)), (2, t(3, 0))]]
    ddl = f"{KEY} bigint, {WM} timestamp_ntz"
    table = spark.createDataFrame(stored, ddl)
    numbered = spark.createDataFrame([(*r, n) for n, batch in enumerate(batches) for r in batch], f"{ddl}, n bigint")
    found = {r.n: (r.dup_groups, r.null_rows) for r in gate_after_merges(table, numbered, "n", KEY, WM).collect()}
    for n in range(-1, len(batches)):
        if n >= 0:
            table = merge_batch_wins(table, spark.createDataFrame(batches[n], ddl), KEY)
        report = gate_report(table, KEY, WM).first()
        assert found[n] == (report.dup_groups, report.null_rows)


def test_a_first_load_writes_its_new_target_once(spark, seed_events, scratch):
    rep = make(spark, scratch, seed_events, batch_size=2, name="first_load")
    rep.drain()
    # The empty table and the last batch are complete versions; the others name staged files.
    assert [v.key for v in rep.target.versions()] == [None, KEY, KEY, None]
    assert rows(rep.target.read()) == sorted(SEED_EVENTS)
    assert [r.last_key for r in rep.cursors.rows().orderBy("run_id").collect()] == [2, 4, 5, 5]


def test_saving_a_cursor_again_runs_no_job(spark, scratch):
    from rowtide.functions.cursor import Cursor
    from rowtide.sources.cursor_store import CursorStore

    store = CursorStore(spark, f"{scratch}/cursors")
    assert [store.append("sync", Cursor(t(9, n), n), 1) for n in (0, 1)] == [1, 2]
    spark.sparkContext.setJobGroup("save", "the third save")
    try:
        assert store.append("sync", Cursor(t(9, 2), 2), 1) == 3
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("save")
    finally:
        for name in ("spark.jobGroup.id", "spark.job.description"):
            spark.sparkContext.setLocalProperty(name, None)
    assert store.load("sync") == Cursor(t(9, 2), 2)
