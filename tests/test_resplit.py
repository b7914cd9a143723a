"""Updating a split: balance, the fewest moves, and dealing in turn."""

import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.operators.resplit import balanced_sizes, dealt_to, update_split


def test_sizes_leave_the_fewest_clients_to_move():
    for held in itertools.product(range(5), repeat=3):
        for joined in (0, 1, 4):
            total = sum(held) + joined
            allowed = [s for s in itertools.product(range(total + 1), repeat=3) if sum(s) == total and max(s) - min(s) <= 1]
            fewest = min(sum(max(h - x, 0) for h, x in zip(held, s)) for s in allowed)
            sizes = balanced_sizes(held, total)
            assert tuple(sizes) in allowed and sum(max(h - x, 0) for h, x in zip(held, sizes)) == fewest


@pytest.mark.parametrize("room", [[3, 0, 1, 5], [0, 0], [2, 2, 2], [1, 7]])
def test_dealing_skips_full_groups(spark, room):
    left, expected = list(room), []
    while any(left):
        for g, r in enumerate(left):
            if r:
                left[g] -= 1
                expected.append(g + 1)
    found = spark.range(1, len(expected) + 1).select(dealt_to(F.col("id"), room).alias("g"), "id").orderBy("id").collect()
    assert [r.g for r in found] == expected


def test_update_moves_only_what_balance_needs(spark):
    draw = random.Random(3)
    schema = "client_id long, client_score decimal(10,2), time_zone string"
    people = [(i, None if i % 9 == 0 else Decimal(draw.randint(0, 20)), "x") for i in range(100)]
    old = [(i, draw.choice([1, 1, 2, 3, 4, 9])) for i in range(70)]  # group 9 is given up
    now = [p for p in people if p[0] % 7]
    found = update_split(spark.createDataFrame(now, schema), spark.createDataFrame(old, "client_id long, split_id long"), 4, (2, 3)).collect()
    assert sorted(r.client_id for r in found) == [p[0] for p in now]
    sizes = [sum(r.split_id == g for r in found) for g in (1, 2, 3, 4)]
    assert sum(sizes) == len(now) and max(sizes) - min(sizes) <= 1
    held = [sum(r.old_split_id == g for r in found) for g in (1, 2, 3, 4)]
    stayed = sum(r.split_id == r.old_split_id for r in found)
    assert stayed == sum(min(h, s) for h, s in zip(held, balanced_sizes(held, len(now))))
    assert all(r.is_contact == (r.split_id in (2, 3)) and r.old_split_id == dict(old).get(r.client_id) for r in found)
    same = [(r.client_id, r.split_id) for r in found]
    again = update_split(spark.createDataFrame(now, schema), spark.createDataFrame(same, "client_id long, split_id long"), 4, (2, 3))
    assert {(r.client_id, r.split_id) for r in again.collect()} == set(same)


def test_no_clients(spark):
    none = spark.createDataFrame([], "client_id long, client_score decimal(10,2), split_id long")
    assert update_split(none.drop("split_id"), none).count() == 0
