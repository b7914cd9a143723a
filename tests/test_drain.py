import pytest

from conftest import t
from rowtide.operators.drain import drain_plan, drain_tie_cuts, watermark_only_losses

KEY, WM = "event_id", "updated_ts"


def brute_losses(rows, size):
    """A watermark-only drain, simulated in plain Python."""
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    loaded, w = set(), None
    while True:
        batch = [r for r in rows if w is None or r[1] > w][:size]
        if not batch:
            return sorted(r for r in rows if r[0] not in loaded)
        loaded.update(r[0] for r in batch)
        w = max(r[1] for r in batch)


def tied_rows():
    # Watermark ties of many sizes, with keys out of watermark order.
    rows, k = [], 0
    for minute, size in enumerate([1, 3, 7, 2, 1, 12, 4, 4, 1, 9, 2, 5, 1, 1, 6]):
        for _ in range(size):
            k += 1
            rows.append(((k * 37) % 1000, t(9, minute)))
    return rows


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13, 100])
def test_watermark_only_losses_match_a_plain_simulation(spark, size):
    rows = tied_rows()
    df = spark.createDataFrame(rows, "event_id bigint, updated_ts timestamp_ntz")
    got = sorted(tuple(r) for r in watermark_only_losses(df, size, WM, KEY).collect())
    assert got == brute_losses(rows, size)


def test_watermark_only_losses_on_stored_events(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/src_events.parquet").select(KEY, WM)
    got = sorted(tuple(r) for r in watermark_only_losses(df, 1000, WM, KEY).collect())
    assert got == brute_losses([tuple(r) for r in df.collect()], 1000) and got


def test_drain_plan_batches(spark):
    rows = [(k, t(9, k % 4)) for k in range(1, 24)]
    df = spark.createDataFrame(rows, "event_id bigint, updated_ts timestamp_ntz")
    plan = [tuple(r) for r in drain_plan(df, 10, WM, KEY).orderBy("batch_no").collect()]
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [(b, n) for b, n, _, _ in plan] == [(1, 10), (2, 10), (3, 3)]
    assert [(w, k) for _, _, w, k in plan] == [(ordered[i][1], ordered[i][0]) for i in (9, 19, 22)]


def test_tie_cuts_count_the_rows_left_for_later_batches(spark):
    rows = tied_rows()
    df = spark.createDataFrame(rows, "event_id bigint, updated_ts timestamp_ntz")
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    for size in (4, 10):
        out = {r.batch_no: r for r in drain_tie_cuts(df, size, WM, KEY).collect()}
        ends = list(range(size, len(ordered) + 1, size)) + ([len(ordered)] if len(ordered) % size else [])
        assert sorted(out) == list(range(1, len(ends) + 1))
        for b, end in enumerate(ends, start=1):
            w = ordered[end - 1][1]
            tie = [i for i, r in enumerate(ordered, start=1) if r[1] == w]
            r = out[b]
            assert (r.last_watermark, r.last_key) == (w, ordered[end - 1][0])
            assert r.tie_rows == len(tie) and r.rows_after_cut == max(tie) - end and r.cuts_tie == (max(tie) > end)
