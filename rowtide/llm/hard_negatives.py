"""Hard negatives for contrastive training, found with cover trees over norm-augmented vectors.

For every anchor, its best rows of the same label are its positives. A hard negative of a positive is
a row of another label whose score lies within a window below the positive's own. Scores are inner
products of vectors rounded down to fixed-point numbers, so they are whole numbers and ties are exact.

Inner products are no distance. But when every candidate gets one more component that brings it to the
length of the longest, all candidates lie on one sphere, and the inner product with an anchor falls as
the angle grows. A cover tree over these angles divides the candidates level by level; each node keeps
the angle that covers everything below it, which bounds the scores there from both sides. A search
visits the node with the best bound first, skips nodes outside the window or below the results it has,
and computes the scores of the leaves it reaches exactly.

Spark sorts the candidates by label and by the nearest of a few centres, and every run of ``TREE_ROWS``
becomes one tree; a label or vector that holds most rows only makes more trees. Anchors travel in
blocks. Both are dealt over shards, where every block meets every tree of a fitting label. The centres
come from a sample of ``SAMPLE`` rows and affect only how much can be skipped, never the result.

Defined cases: rows without an id or a label, and vectors that are null, hold a null or non-finite
component or one of 65,536 or more (its scores might not fit 64 bits) take no part. Of different rows
with one id, the first by label and vector counts. Vectors of different lengths are never compared. Equal
scores are ordered by id. An anchor without positives, or a positive without negatives, gives no rows.
Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.sources.storage import materialize

TREE_ROWS = 2048
LEAF_ROWS = 32
ANCHOR_ROWS = 256
SAMPLE = 2048
CENTRES = 64
COMPONENT_LIMIT = 65_536

_ROW = "id long, label string, size int, vector array<int>"
_RESULT = "anchor_id long, positive_id long, found_id long, positive_score long, found_score long"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def on_sphere(vectors: np.ndarray, length: float | None = None) -> tuple[np.ndarray, float]:
    """Unit vectors whose angles order inner products, and the length all had before."""
    vectors = vectors.astype(np.float64)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    length = max(float(np.sqrt(squares.max(initial=0.0))) if length is None else length, 1e-9)
    rest = np.sqrt(np.maximum(length * length - squares, 0.0))
    raised = np.column_stack([vectors, rest])
    return raised / np.maximum(np.linalg.norm(raised, axis=1, keepdims=True), 1e-9), length


def _angles(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(points @ centre, -1.0, 1.0))


def cover_tree(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Rows reordered so that each node is an interval, and its centre, covering angle and children.

    Each level halves the covering angle: a child takes the rows within half its parent's angle of
    its centre. A node whose rows are too far apart for that stays a leaf.
    """
    points, _ = on_sphere(vectors)
    order = np.arange(len(points))
    nodes: list[list] = [[0, len(points), 0, 0.0, 0, 0]]
    at = 0
    while at < len(nodes):
        start, end = nodes[at][:2]
        rows = order[start:end]
        centre = rows[0]
        away = _angles(points[rows], points[centre])
        nodes[at][2:4] = centre, float(away.max())
        if len(rows) > LEAF_ROWS and away.max() > 1e-7:
            reach, groups = away.max() / 2, [rows[away <= away.max() / 2]]
            left = rows[away > reach]
            while len(left) and len(groups) <= len(rows) // 8:
                near = _angles(points[left], points[left[0]]) <= reach
                near[0] = True
                groups.append(left[near])
                left = left[~near]
            if not len(left):
                nodes[at][4:6] = len(nodes), len(nodes) + len(groups)
                order[start:end] = np.concatenate(groups)
                for group in groups:
                    nodes.append([start, start + len(group), 0, 0.0, 0, 0])
                    start += len(group)
        at += 1
    starts, ends, centres, angles, first, last = zip(*nodes, strict=True)
    return {
        "order": order, "spans": np.array([starts, ends, first, last], np.int32).T.copy(),
        "centres": vectors[np.array(centres)], "angles": np.array(angles),
    }


def score_bounds(anchors: np.ndarray, centres: np.ndarray, angles: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor (rows) can have below each node (columns)."""
    top = np.linalg.norm(anchors.astype(np.float64), axis=1)[:, None] * length
    between = np.arccos(np.clip(anchors.astype(np.float64) @ centres.T.astype(np.float64) / np.maximum(top, 1e-9), -1.0, 1.0))
    slack = top * 1e-6 + 1e-6
    low = top * np.cos(np.minimum(between + angles, np.pi)) - slack
    return low, top * np.cos(np.maximum(between - angles, 0.0)) + slack


class _Best:
    """The best ``size`` scores so far: the highest, and of equal ones the smallest ids."""

    def __init__(self, size: int):
        self.size = size
        self.scores = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.size else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            kept = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[kept], ids[kept]


def search(
    best: _Best, scores_of: Callable[[int, int], np.ndarray], ids: np.ndarray, spans: np.ndarray,
    low: np.ndarray, high: np.ndarray, inside: Callable[[np.ndarray, np.ndarray], np.ndarray], floor: float, ceiling: float,
) -> None:
    """Best-first descent of one tree for one anchor and one window of scores."""
    waiting = [(-min(high[0], ceiling), 0)]
    while waiting:
        bound, node = heapq.heappop(waiting)
        if -bound < max(best.least, floor):
            return
        if low[node] > ceiling:
            continue
        start, end, first, last = spans[node]
        if last:
            for child in range(first, last):
                heapq.heappush(waiting, (-min(high[child], ceiling), child))
            continue
        scores, there = scores_of(start, end), ids[start:end]
        fits = inside(scores, there)
        best.add(scores[fits], there[fits])


def _runs(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Consecutive rows of one label and vector size, ``most`` at a time."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        while held.num_rows:
            same = np.ones(held.num_rows, bool)
            for name in ("label", "size"):
                column = held[name].to_numpy()
                same &= column == column[0]
            run = int(np.argmin(same)) or held.num_rows
            if run == held.num_rows and run < most:
                break
            yield held.slice(0, min(run, most)).combine_chunks()
            held = held.slice(min(run, most))
    if held is not None and held.num_rows:
        yield held.combine_chunks()


def _usable_rows(df: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float(COMPONENT_LIMIT), F.lit(False)))
    rows = df.where(
        F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(sound & (F.size(vector) > 0), F.lit(False))
    ).select(
        F.col(key).cast("long").alias("id"),
        F.struct(
            F.col(label).cast("string").alias("label"),
            F.size(vector).alias("size"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"),
        ).alias("row"),
    )
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _centres(rows: DataFrame) -> dict[int, tuple[np.ndarray, float]]:
    """For each vector size, up to ``CENTRES`` rows of a bounded sample that lie far apart."""
    sample = rows.select("size", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    found = {}
    for size in {r["size"] for r in sample}:
        points, length = on_sphere(np.array([r["vector"] for r in sample if r["size"] == size]))
        chosen, away = [0], _angles(points, points[0])
        while len(chosen) < CENTRES and away.max() > 1e-6:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, _angles(points, points[chosen[-1]]))
        found[size] = points[chosen], length
    return found


def plant_trees(rows: DataFrame) -> DataFrame:
    """One row for each cover tree: label, vector size, and its ids, vectors and nodes as bytes."""
    centres = _centres(rows)

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            near, away = np.zeros(len(sizes), np.int32), np.zeros(len(sizes))
            for size in np.unique(sizes):
                if int(size) in centres:
                    known, length = centres[int(size)]
                    where = np.flatnonzero(sizes == size)
                    likeness = on_sphere(_matrix(batch.column("vector").take(pa.array(where)), size), length)[0] @ known.T
                    near[where], away[where] = likeness.argmax(axis=1), -likeness.max(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(away)], names=[*batch.schema.names, "near", "away"])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, TREE_ROWS):
            size = run["size"][0].as_py()
            vectors = _matrix(run["vector"].combine_chunks(), size).astype(np.int32)
            tree = cover_tree(vectors)
            ids = run["id"].to_numpy()[tree["order"]]
            yield pa.RecordBatch.from_pylist([{
                "tree": int(ids[0]), "label": run["label"][0].as_py(), "size": size, "ids": ids.tobytes(),
                "vectors": vectors[tree["order"]].tobytes(), "spans": tree["spans"].tobytes(),
                "centres": tree["centres"].tobytes(), "angles": tree["angles"].tobytes(),
            }], schema=schema)

    parts = ["ids", "vectors", "spans", "centres", "angles"]
    schema = pa.schema([("tree", pa.int64()), ("label", pa.string()), ("size", pa.int32()), *((p, pa.binary()) for p in parts)])
    order = ["label", "size", "near", "away", "id"]
    placed = rows.mapInArrow(nearest, f"{_ROW}, near int, away double").repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.mapInArrow(build, "tree long, label string, size int, " + ", ".join(f"{p} binary" for p in parts))


def _anchor_blocks(anchors: DataFrame) -> DataFrame:
    """Blocks of anchors with one label; each has windows: a positive's id and score (none: no window)."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ANCHOR_ROWS):
            yield pa.RecordBatch.from_pylist([{
                "block": run["id"][0].as_py(), "of": run["label"][0].as_py(), "size": run["size"][0].as_py(),
                "anchors": run["id"].to_pylist(), "points": _matrix(run["vector"].combine_chunks(), run["size"][0].as_py()).astype(np.int32).tobytes(),
                "positives": run["positives"].to_pylist(), "scores": run["scores"].to_pylist(),
            }], schema=schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([
        ("block", pa.int64()), ("of", pa.string()), ("size", pa.int32()), ("anchors", longs), ("points", pa.binary()),
        ("positives", pa.list_(longs)), ("scores", pa.list_(longs)),
    ])
    order = ["label", "size", "id"]
    return anchors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack,
        "block long, of string, size int, anchors array<long>, points binary, positives array<array<long>>, scores array<array<long>>",
    )


def _search_trees(blocks: DataFrame, trees: DataFrame, fits: Column, most: int, low: int, high: int) -> DataFrame:
    """For each anchor and window, the best ``most`` rows of the trees whose label fits."""
    # Twice as many shards as cores keep them busy; every shard gets all anchors and its own trees.
    shards = 2 * blocks.sparkSession.sparkContext.defaultParallelism
    dealt = trees.withColumn("shard", F.pmod(F.xxhash64("tree"), F.lit(shards)).cast("int")).repartition(shards, "shard")
    everywhere = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumnRenamed("size", "length")
    pairs = everywhere.repartition(shards, "shard").join(dealt, "shard").where(fits & (F.col("length") == F.col("size")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, anchors, points, windows = None, [], np.zeros((0, 0)), []

        def results() -> pa.RecordBatch:
            rows = [
                (anchor, positive, int(i), score, int(s))
                for anchor, own in zip(anchors, windows, strict=True)
                for positive, score, best in own
                for i, s in zip(best.ids, best.scores, strict=True)
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=names)

        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: batch.column(n)[k].as_py() for n in wanted}
                if row["block"] != block:
                    if block is not None:
                        yield results()
                    block, anchors = row["block"], batch.column("anchors")[k].as_py()
                    points = np.frombuffer(batch.column("points")[k].as_py(), np.int32).reshape(len(anchors), -1)
                    given = zip(batch.column("positives")[k].as_py(), batch.column("scores")[k].as_py(), strict=True)
                    windows = [[(p, s, _Best(most)) for p, s in zip(ps, ss, strict=True)] for ps, ss in given]
                size = row["size"]
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, size)
                spans = np.frombuffer(row["spans"], np.int32).reshape(-1, 4)
                centres = np.frombuffer(row["centres"], np.int32).reshape(-1, size)
                # Scores below 2**53 are exact in double precision, which is much faster.
                exact = np.float64 if float(np.abs(vectors).max()) * float(np.abs(points).max()) * size < 2**53 else np.int64
                vectors, sought = vectors.astype(exact), points.astype(exact)
                length = on_sphere(vectors)[1]
                lows, highs = score_bounds(points, centres, np.frombuffer(row["angles"]), length)
                for number, anchor in enumerate(anchors):
                    known: dict[int, np.ndarray] = {}

                    def scores_of(start: int, end: int, number: int = number, known: dict = known) -> np.ndarray:
                        if start not in known:
                            known[start] = (vectors[start:end] @ sought[number]).astype(np.int64)
                        return known[start]

                    for positive, score, best in windows[number]:
                        floor, ceiling = -np.inf, np.inf
                        if positive is not None:
                            floor, ceiling = -(-low * score // 100), high * score // 100

                        def inside(found: np.ndarray, there: np.ndarray, floor: float = floor, ceiling: float = ceiling, own: int = anchor) -> np.ndarray:
                            return (found >= floor) & (found <= ceiling) & (there != own)

                        search(best, scores_of, ids, spans, lows[number], highs[number], inside, floor, ceiling)
        if block is not None:
            yield results()

    names = ["anchor_id", "positive_id", "found_id", "positive_score", "found_score"]
    wanted = ["block", "size", "ids", "vectors", "spans", "centres", "angles"]
    found = pairs.mapInArrow(run, _RESULT)
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("found_score"), "found_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives``: the best ``negatives`` within the window.

    ``is_anchor`` is a condition on the column ``id``. A negative's score is between ``low`` and ``high``
    percent of the positive's. Components are rounded down to multiples of 1 / ``scale``. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows = materialize(_usable_rows(vectors, key, vector, label, scale))
    trees = materialize(plant_trees(rows))
    anchors = rows.where(is_anchor)
    open_window = F.array(F.lit(None).cast("long"))
    plain = _anchor_blocks(anchors.select("*", open_window.alias("positives"), open_window.alias("scores")))
    best = _search_trees(plain, trees, F.col("of") == F.col("label"), positives, low, high)
    # At most ``positives`` rows for each anchor.
    chosen = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("found_id", "found_score")).alias("best"))
    windows = materialize(anchors.join(chosen, "id").select(
        *anchors.columns, F.col("best.found_id").alias("positives"), F.col("best.found_score").alias("scores")
    ))
    found = _search_trees(_anchor_blocks(windows), trees, F.col("of") != F.col("label"), negatives, low, high)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("found_score").alias("negative_score"),
    )
