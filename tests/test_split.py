from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.operators.ranking import global_row_number
from rowtide.operators.split import client_split, score_order, score_quantiles, split_sizes


def test_seed_split_matches_the_worked_example(seed_clients):
    out = client_split(seed_clients).orderBy("position").collect()
    assert [(r.client_id, r.split_id, r.is_contact) for r in out] == [
        (101, 1, True), (104, 4, True), (106, 6, True), (107, 1, True),
        (102, 2, False), (103, 3, False), (105, 5, False), (108, 2, False),
    ]
    assert [r.position for r in out] == list(range(1, 9))


def test_null_score_ranks_first_and_labels_pass_through(spark):
    # Made-up labels with odd spacing and case, for the test.
    rows = [(1, Decimal("5.00"), " europe/moscow "), (2, None, ""), (3, Decimal("5.00"), None), (4, Decimal("-1.00"), "+03:00")]
    df = spark.createDataFrame(rows, "client_id bigint, client_score decimal(10,2), time_zone string")
    out = {r.client_id: r for r in client_split(df, keep_rank=True).collect()}
    assert [out[i].rn for i in (2, 1, 3, 4)] == [1, 2, 3, 4]
    assert out[1].time_zone == " europe/moscow " and out[2].time_zone == "" and out[3].time_zone is None


def _single_window_split(df, n, contacts):
    w = Window.orderBy(*score_order())
    ranked = df.withColumn("rn", F.row_number().over(w))
    flagged = ranked.withColumn("split_id", ((F.col("rn") - 1) % n + 1).cast("long")).withColumn(
        "is_contact", F.col("split_id").isin(*contacts)
    )
    pos = Window.orderBy(F.col("is_contact").desc(), *score_order())
    return flagged.withColumn("position", F.row_number().over(pos).cast("long"))


scores = st.one_of(st.none(), st.sampled_from([Decimal("0.00"), Decimal("25.00"), Decimal("-3.50"), Decimal("1000000.00")]),
                   st.decimals(min_value=-100, max_value=100, places=2))


@settings(max_examples=6, deadline=None)
@given(
    score_list=st.lists(scores, min_size=0, max_size=60),
    n=st.integers(min_value=1, max_value=11),
    parts=st.integers(min_value=1, max_value=7),
)
def test_split_equals_single_window_for_any_layout(spark, score_list, n, parts):
    rows = [(i * 3 + 1, s, "z") for i, s in enumerate(score_list)]
    df = spark.createDataFrame(rows, "client_id bigint, client_score decimal(10,2), time_zone string").repartition(parts)
    contacts = (1, 4, 6)
    got = sorted(tuple(r) for r in client_split(df, n, contacts, num_partitions=parts).collect())
    ref = _single_window_split(df, n, contacts).select("client_id", "client_score", "time_zone", "split_id", "is_contact", "position")
    assert got == sorted(tuple(r) for r in ref.collect())
    if rows:
        sizes = [r.clients for r in split_sizes(client_split(df, n, contacts)).collect()]
        assert max(sizes) - min(sizes) <= 1


def test_distributed_numbering_handles_a_hot_value(spark):
    # A third of the rows share one score; the numbering must still match row_number().
    rows = [(i, Decimal("0.00") if i % 3 == 0 else Decimal(i % 97)) for i in range(3000)]
    df = spark.createDataFrame(rows, "client_id bigint, client_score decimal(10,2)")
    got = global_row_number(df, score_order(), "rn", num_partitions=7)
    ref = df.withColumn("ref", F.row_number().over(Window.orderBy(*score_order())))
    joined = got.join(ref, ["client_id", "client_score"])
    assert joined.where("rn != ref").count() == 0 and joined.count() == 3000


def test_score_quantiles_are_actual_values_within_one_percent(spark):
    rows = [(i, Decimal(i % 250) if i % 7 else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "client_id bigint, client_score decimal(10,2)")
    values = sorted(float(s) for _, s in rows if s is not None)
    n = len(values)
    for r in score_quantiles(df, [0.01, 0.25, 0.5, 0.99]).collect():
        s = float(r.score)
        lo = sum(v < s for v in values)
        hi = sum(v <= s for v in values)
        assert hi >= n * (r.q - 0.01) and lo <= n * (r.q + 0.01)
