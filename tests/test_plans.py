"""The physical plans have the shape the operators promise."""

from decimal import Decimal

from conftest import EVENT_DDL, t
from rowtide.operators.merge import merge_batch_wins, merge_newer_wins
from rowtide.operators.quality import gate_report
from rowtide.operators.split import client_split


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_batch_merge_is_broadcast_and_never_shuffles_the_target(spark):
    target = spark.createDataFrame([(i, t(9, 0), "x", t(9, 0)) for i in range(100)], EVENT_DDL)
    batch = spark.createDataFrame([(1, t(9, 0), "y", t(9, 1))], EVENT_DDL)
    for df in (merge_batch_wins(target, batch, "event_id", batch_rows=1),
               merge_newer_wins(target, batch, "event_id", "updated_ts", batch_rows=1)):
        p = plan(df)
        assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_unbounded_batch_merge_shuffles_on_the_key(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        target = spark.createDataFrame([(i, t(9, 0), "x", t(9, 0)) for i in range(100)], EVENT_DDL)
        batch = spark.createDataFrame([(1, t(9, 0), "y", t(9, 1))], EVENT_DDL)
        p = plan(merge_newer_wins(target, batch, "event_id", "updated_ts"))
        assert "SortMergeJoin" in p and "FullOuter" in p
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_gate_aggregates_partially_before_the_shuffle(spark, seed_events):
    p = plan(gate_report(seed_events, "event_id", "updated_ts"))
    assert "partial_count" in p


def test_client_split_has_no_single_partition_window(spark):
    rows = [(i, Decimal(i % 13)) for i in range(500)]
    df = spark.createDataFrame(rows, "client_id bigint, client_score decimal(10,2)")
    p = plan(client_split(df))
    assert "Window" not in p and "SinglePartition" not in p
