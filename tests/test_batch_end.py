"""Finding the end of a batch: exact at any size, with few reads of the source."""

import datetime as dt
import random

import pytest

from rowtide.functions.cursor import Cursor
from rowtide.operators.extract import batch_upper_bound, next_batch

START = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("seconds", [1, 40, 100_000])  # one tie, some ties, hardly any
def test_the_source_is_read_a_fixed_number_of_times(spark, seconds):
    draw = random.Random(7)
    rows = [(START + dt.timedelta(seconds=draw.randrange(seconds)), k) for k in range(20_000)]
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    source = spark.createDataFrame(rows, "w timestamp_ntz, k long").mapInArrow(counted, "w timestamp_ntz, k long")
    ordered = sorted(rows)
    for size in (3, 900):
        before = reads.value
        upper, n = batch_upper_bound(source, Cursor(), size, "w", "k")
        assert (upper.watermark, upper.key) == ordered[size - 1] and n == size
        assert reads.value - before <= 3 * len(rows)
    assert sorted(tuple(r) for r in next_batch(source, Cursor(*ordered[99]), 50, "w", "k").collect()) == ordered[100:150]
