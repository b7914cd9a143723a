"""Every job against its plain-SQL statement (run in DuckDB), and the rest against brute force."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from oracle import assert_same, duck
from rowtide.jobs import checks, clients, extraction, feed, merging, reconcile, sync

WITH_SQL = [
    (extraction, "drain_cursors"), (extraction, "drain_tie_cuts"), (extraction, "watermark_ties"), (extraction, "sync_backlog"),
    (extraction, "conform_schema"), (extraction, "extract_initial"), (extraction, "extract_watermark"),
    (extraction, "extract_composite"), (extraction, "max_cursor"), (extraction, "batch_row_count"),
    (extraction, "cursor_latest"), (extraction, "cursor_history"), (extraction, "cursor_run_stats"),
    (reconcile, "late_rows"), (reconcile, "source_target_diff"), (reconcile, "reconcile_counts"),
    (feed, "change_volume_daily"), (feed, "change_duplicates"), (feed, "late_changes"), (feed, "change_hot_keys"),
    (merging, "merge_upsert"), (merging, "merge_replay"), (merging, "upsert_on_conflict"),
    (merging, "merge_newer_wins"), (merging, "latest_change_per_key"), (merging, "merge_summary"), (merging, "merge_preview"),
    (checks, "constraint_report"), (checks, "duplicate_keys"), (checks, "duplicate_sample"), (checks, "null_count"),
    (checks, "quality_gate"), (checks, "quality_gate_dirty"), (checks, "quarantine_bad_changes"),
    (checks, "quarantine_summary"),
    (clients, "global_rank"), (clients, "round_robin"), (clients, "contact_flag"), (clients, "contact_order"),
    (clients, "client_split"), (clients, "split_custom"), (clients, "split_sizes"), (clients, "split_by_time_zone"),
    (clients, "score_ties"), (clients, "contact_list"),
    (sync, "create_if_absent"), (sync, "stage_batch"), (sync, "incremental_step"), (sync, "upsert_sink_parquet"),
    (sync, "sync_drain"), (sync, "backfill_load"), (sync, "initial_load"), (sync, "sync_stream"),
    (sync, "sync_all_jobs"), (sync, "sweep_deleted_events"), (feed, "event_history"),
    (checks, "gate_by_load_window"), (sync, "sync_with_late_rows"), (sync, "migrate_target"), (sync, "refresh_daily_summary"),
]


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("module, name", WITH_SQL, ids=[n for _, n in WITH_SQL])
def test_job_matches_its_sql(spark, sf01, con, module, name):
    df = getattr(module, name)(spark, sf01)
    assert_same(df, con, getattr(module, f"{name.upper()}_SQL"))


ODD = [
    "sync_drain", "merge_upsert", "client_split", "quality_gate_dirty", "sync_stream", "change_volume_daily",
    "change_duplicates", "late_changes", "change_hot_keys", "latest_change_per_key", "upsert_on_conflict",
    "constraint_report", "duplicate_keys", "duplicate_sample", "null_count", "quarantine_bad_changes",
    "conform_schema", "quarantine_summary", "gate_by_load_window",
]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, data_root, name):
    import os

    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    module = next(m for m, n in WITH_SQL if n == name)
    assert_same(getattr(module, name)(spark, odd), duck(odd), getattr(module, f"{name.upper()}_SQL"))


def test_approx_daily_events_within_bound(spark, sf01, con):
    got = {r["day"]: (r["approx_events"], r["rows"]) for r in feed.approx_daily_events(spark, sf01).collect()}
    exact = dict(
        ((d, (n, r)) for d, n, r in con.execute(
            "SELECT CAST(updated_ts AS DATE), count(DISTINCT event_id), count(*) FROM event_changes GROUP BY 1").fetchall())
    )
    assert got.keys() == exact.keys()
    for day, (n, r) in exact.items():
        approx, rows = got[day]
        assert rows == r and abs(approx - n) <= max(1, 0.05 * n)


def test_approx_score_quantiles_within_one_percent(spark, sf01, con):
    values = sorted(float(v) for (v,) in con.execute(
        "SELECT client_score FROM client_scores WHERE client_score IS NOT NULL").fetchall())
    n = len(values)
    out = clients.approx_score_quantiles(spark, sf01).collect()
    assert [r.q for r in out] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in out:
        s = float(r.score)
        lo, hi = sum(v < s for v in values), sum(v <= s for v in values)
        assert s in values and hi >= n * (r.q - 0.01) and lo <= n * (r.q + 0.01)


def _brute_drain(rows, size):
    """A watermark-only drain, simulated in plain Python."""
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    loaded, w = set(), None
    while True:
        batch = [r for r in rows if w is None or r[1] > w][:size]
        if not batch:
            return [r for r in rows if r[0] not in loaded]
        loaded.update(r[0] for r in batch)
        w = max(r[1] for r in batch)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_watermark_only_loss_matches_a_plain_simulation(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/src_events.parquet").select("event_id", "updated_ts").collect()]
    want = sorted(_brute_drain(rows, 10_000))
    got = sorted(tuple(r) for r in extraction.watermark_only_loss(spark, tables).collect())
    assert got == want


def test_next_batch_from_saved_cursor_matches_brute_force(spark, sf01, con):
    got = sorted(tuple(r) for r in extraction.next_batch_from_saved_cursor(spark, sf01).collect())
    cursors = con.execute(
        "SELECT cursor_name, arg_max(last_watermark, run_id), arg_max(last_key, run_id) FROM sync_cursors GROUP BY 1"
    ).fetchall()
    src = sorted(con.execute("SELECT updated_ts, event_id FROM src_events").fetchall())
    want = []
    for name, w, k in cursors:
        if w is None:
            picked = src
        elif k is None:
            picked = [r for r in src if r[0] > w]
        else:
            picked = [r for r in src if r[0] > w or (r[0] == w and r[1] > k)]
        want += [(name, e, u, i) for i, (u, e) in enumerate(picked[:10_000], start=1)]
    assert got == sorted(want)


def test_extract_changes_composite_matches_brute_force(spark, sf01, con):
    got = extraction.extract_changes_composite(spark, sf01).collect()
    w = dt.datetime(2026, 2, 14, 9)
    rows = con.execute("SELECT event_id, event_ts, payload, updated_ts FROM event_changes").fetchall()
    ok = [r for r in rows if r[3] is not None and (r[3] > w or (r[3] == w and r[0] is not None and r[0] > 6))]
    ok.sort(key=lambda r: (r[3], r[0] is None, r[0] or 0))
    key = lambda r: (r[3], r[0] is None, r[0] or 0, r[2] or "", r[1] or dt.datetime.min)
    assert sorted((tuple(r) for r in got), key=key) == sorted(ok[:10_000], key=key)


def test_split_outcome_matches_brute_force(spark, sf01, con):
    group = {r.client_id: (r.split_id, r.is_contact) for r in clients.client_split(spark, sf01).collect()}
    sizes, rows, active = Counter(group.values()), Counter(), defaultdict(set)
    for (payload,) in con.execute("SELECT payload FROM src_events").fetchall():
        try:
            body = json.loads(payload)
        except ValueError:
            continue
        client = body.get("client_id") if isinstance(body, dict) else None
        if type(client) is int and client in group:
            kind = body.get("type") if isinstance(body.get("type"), str) else None
            rows[*group[client], kind] += 1
            active[*group[client], kind].add(client)
    want = {(*k, n, len(active[k]), sizes[k[:2]], n / sizes[k[:2]]) for k, n in rows.items()}
    assert rows and {tuple(r) for r in clients.split_outcome(spark, sf01).collect()} == want


def test_schema_check_reports_declared_types(spark, sf01):
    out = {(r.table_name, r.column_name): (r.ordinal, r.found_type, r.ok) for r in extraction.schema_check(spark, sf01).collect()}
    assert out[("src_events", "event_id")] == (1, "bigint", True)
    assert out[("event_changes", "updated_ts")] == (4, "timestamp_ntz", True)
    assert len(out) == 12


def test_gated_load_appends_the_batch_cursor(spark, sf01, con):
    row = sync.gated_load(spark, sf01).first()
    w, k, n = con.execute(sync.STAGE_BATCH_SQL.replace("SELECT * FROM b", "SELECT arg_max(updated_ts, (updated_ts, event_id)), max(event_id) FILTER (WHERE updated_ts = (SELECT max(updated_ts) FROM b)), count(*) FROM b")).fetchone()
    assert (row.cursor_name, row.last_watermark, row.last_key, row.row_count) == ("events_sync", w, k, n)
    assert row.run_id > con.execute("SELECT max(run_id) FROM sync_cursors").fetchone()[0]


def test_quality_gate_dirty_raises_with_a_key_sample(spark, sf01):
    from rowtide.jobs.common import changes
    from rowtide.operators.quality import QualityGateError, enforce_gate

    with pytest.raises(QualityGateError, match="repeated event_id values; first 10"):
        enforce_gate(changes(spark, sf01), "event_id", "updated_ts")


def test_change_batch_is_rejected_before_any_merge(spark, sf01):
    from rowtide.operators.quality import ConstraintError, enforce_constraints

    batch = extraction.extract_changes_composite(spark, sf01)
    with pytest.raises(ConstraintError):
        enforce_constraints(batch, ["event_id", "event_ts", "payload", "updated_ts"], "event_id")


def test_command_line_lists_every_job():
    from rowtide.__main__ import available_jobs

    jobs = available_jobs()
    assert len(jobs) == 71 and "client_split" in jobs and "sync_stream" in jobs
    assert all(callable(f) for f in jobs.values())


def test_command_line_list_and_unknown_job(capsys):
    from rowtide.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert any(line.startswith("client_split ") for line in listed)
    assert main(["run", "no_such_job", "/nowhere"]) == 2
