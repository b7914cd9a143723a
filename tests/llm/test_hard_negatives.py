"""Hard negatives against a search of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from rowtide.llm.hard_negatives import cover_tree, mine_hard_negatives, on_sphere

COLUMNS = "vec_id long, embedding array<double>, label int, RANK string"


def brute_force(rows, anchors, positives, negatives):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    points = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    found = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fits = (labels[order] != labels[a]) & (30 * scores[p] <= 100 * scores[order]) & (100 * scores[order] <= 90 * scores[p])
            for rank, i in enumerate(order[fits][:negatives], start=1):
                found.add((int(ids[a]), int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i])))
    return found


def test_equals_a_search_of_all_pairs_and_leaves_out_unusable_rows(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 8))
    points = centres[np.arange(900) % 12] * random.uniform(0.3, 2, (900, 1)) + random.normal(size=(900, 8)) * 0.05
    points[300:420] = points[300]  # many equal vectors: ties
    points[500] = 0
    rows = [(i, p.tolist(), int(i % 5 > 2), "x") for i, p in enumerate(points)]
    unusable = [
        (None, [1.0] * 8, 1, "x"), (9001, None, 1, "x"), (9002, [1.0] * 8, None, "x"), (9003, [], 1, "x"),
        (9004, [1.0, None] * 4, 1, "x"), (9005, [float("nan")] * 8, 0, "x"), (9006, [float("inf")] * 8, 0, "x"),
        (9007, [1.0, 2.0], 0, "x"),  # nothing is as short
    ]
    table = spark.createDataFrame(rows + rows[:50] + unusable, COLUMNS)
    anchors = [*range(0, 900, 60), 301, 9001, 9005, 9007]
    found = mine_hard_negatives(table, F.col("id").isin(anchors), positives=3, negatives=4)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute_force(rows, anchors, 3, 4)
    rows = [tuple(r) for r in found.collect()]
    assert expected and len(rows) == len(expected) and set(rows) == expected


def test_no_rows_no_anchors_and_one_label(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], 1, "") for i in range(9)], COLUMNS)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0


def test_each_tree_node_covers_its_rows():
    random = np.random.default_rng(1)
    vectors = (np.repeat(random.normal(size=(20, 5)), 50, axis=0) * 900 + random.normal(size=(1000, 5)) * 9).astype(np.int32)
    tree = cover_tree(vectors)
    assert sorted(tree["order"]) == list(range(1000)) and len(tree["spans"]) > 20
    points, _ = on_sphere(vectors)
    for (start, end, first, last), centre, angle in zip(tree["spans"], tree["centres"], tree["angles"], strict=True):
        middle = points[np.flatnonzero((vectors == centre).all(axis=1))[0]]
        assert np.arccos(np.clip(points[tree["order"][start:end]] @ middle, -1, 1)).max() <= angle + 1e-9
        if last:
            assert tree["spans"][first][0] == start and tree["spans"][last - 1][1] == end
