from pyspark.sql import functions as F

from rowtide.operators.ranking import number_rows


def test_empty_and_single_row_inputs(spark):
    empty = spark.createDataFrame([], "id bigint, v bigint")
    out, total = number_rows(empty, [F.col("v"), F.col("id")], "rn")
    assert total == 0 and out.count() == 0 and "rn" in out.columns
    one = spark.createDataFrame([(7, None)], "id bigint, v bigint")
    out, total = number_rows(one, [F.col("v").desc_nulls_first(), F.col("id")], "rn")
    assert total == 1 and [tuple(r) for r in out.collect()] == [(7, None, 1)]


def test_many_partitions_all_equal_leading_value(spark):
    # Every row shares the leading value, so only the id spreads rows over partitions.
    df = spark.createDataFrame([(i, 5) for i in range(400)], "id bigint, v bigint").repartition(9)
    out, total = number_rows(df, [F.col("v"), F.col("id").desc()], "rn", num_partitions=6)
    got = {r.id: r.rn for r in out.collect()}
    assert total == 400 and got == {i: 400 - i for i in range(400)}
