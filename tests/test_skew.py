from rowtide.operators.skew import hot_keys, split_hot_join


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, v or 0) for v in r))


def test_hot_key_join_equals_plain_join(spark):
    # One key holds a third of the rows; a null key and keys missing on the keyed side too.
    facts = spark.createDataFrame(
        [(3 if i % 3 == 0 else (None if i % 101 == 0 else i % 50), i) for i in range(3000)], "k bigint, v bigint"
    )
    keyed = spark.createDataFrame([(k, k * 10) for k in range(0, 40)], "k bigint, w bigint")
    assert hot_keys(facts, "k", 0.05) == [3]
    for how in ("inner", "left"):
        got = ordered(split_hot_join(facts, keyed, "k", how, 0.05).collect())
        want = ordered(facts.join(keyed, "k", how).collect())
        assert got == want


def test_hot_part_is_broadcast(spark):
    facts = spark.createDataFrame([(1, i) for i in range(100)] + [(2, 0)], "k bigint, v bigint")
    keyed = spark.createDataFrame([(1, 1), (2, 2)], "k bigint, w bigint")
    plan = split_hot_join(facts, keyed, "k", "inner", 0.1)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
