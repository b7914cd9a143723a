"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of the same label and length are linked when their cosine is at least ``cosine``, which for unit
vectors means a distance of at most ``eps = sqrt(2 - 2 * cosine)``. The vectors are projected on
their leading principal dimensions, where distances can only shrink, and sorted by the cells of a
grid of width ``eps`` there. The sorted sequence is cut into blocks of at most ``BLOCK`` vectors,
and each block keeps its extent. Two blocks are joined unless their extents lie farther apart than
``eps``; the join halves both intervals again and again, skips halves that are provably distant,
and computes the cosines of what is left in double precision.

A dense region is only more blocks, never a larger task. Equal vectors are collapsed first and
count through their number. A block pair returns how many partners each vector has and links that
span its groups, not every pair.

Defined cases: rows without an id are left out; vectors that are null, zero or hold a null or a
non-finite component, and rows without a label are linked with nothing; vectors of different lengths
are never linked, and each length is joined on its own; other columns are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.components import connected_components
from rowtide.sources.storage import materialize
from rowtide.sources.tables import read_table

DIMENSIONS = 6
BLOCK = 1024
LEAF = 256


def unit_rows(flat: np.ndarray, rows: int) -> np.ndarray:
    vectors = flat.astype(np.float64).reshape(rows, -1)
    # Dividing by the largest component first keeps squares from overflowing or vanishing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return unit_rows(column.flatten().to_numpy(zero_copy_only=False), len(column))


def principal_axes(vectors: DataFrame, size: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The leading principal axes of all unit vectors, as columns."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                unit = _matrix(batch.column("vector"))
                total[:size] += unit.T @ unit
                total[size] += unit.sum(axis=0)
        at = pa.array(np.arange(total.size, dtype=np.int64))
        yield pa.RecordBatch.from_arrays([at, pa.array(total.ravel())], names=["at", "value"])

    sums = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) * size)
    for at, value in sums.collect():  # (size + 1) * size numbers, however many vectors there are
        total[at] = value
    total = total.reshape(size + 1, size)
    count = max(np.trace(total[:size]), 1.0)
    mean = total[size] / count
    return np.linalg.eigh(total[:size] / count - np.outer(mean, mean))[1][:, ::-1][:, :dimensions].copy()


def _blocks(vectors: DataFrame, axes: np.ndarray, eps: float) -> DataFrame:
    """One row for each run of ``BLOCK`` vectors in grid order: ids, copies, vectors, extent."""
    cells = [f"c{k}" for k in range(axes.shape[1])]

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grid = np.floor(_matrix(batch.column("vector")) @ axes / eps).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, grid.T)], names=[*batch.schema.names, *cells])

    fields = "id long, label string, copies long, vector array<float>, " + ", ".join(f"{c} int" for c in cells)
    order = ["label", *cells, "id"]
    ordered = vectors.mapInArrow(locate, fields).repartitionByRange(*order).sortWithinPartitions(*order)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(table: pa.Table) -> pa.RecordBatch:
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("<f4")
            spots = unit_rows(flat, table.num_rows) @ axes
            return pa.RecordBatch.from_pylist(
                [{
                    "block": table["id"][0].as_py(),
                    "label": table["label"][0].as_py(),
                    "ids": table["id"].to_pylist(),
                    "copies": table["copies"].to_pylist(),
                    "vectors": flat.tobytes(),
                    "low": spots.min(axis=0).tolist(),
                    "high": spots.max(axis=0).tolist(),
                }],
                schema=schema,
            )

        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch.select(["id", "label", "copies", "vector"])])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows:
                labels = held["label"].to_numpy()
                same = int(np.argmax(labels != labels[0])) or len(labels)
                if same == held.num_rows and same < BLOCK:
                    break
                size = min(same, BLOCK)
                yield packed(held.slice(0, size))
                held = held.slice(size)
        if held is not None and held.num_rows:
            yield packed(held)

    numbers = pa.list_(pa.float64())
    schema = pa.schema([
        ("block", pa.int64()), ("label", pa.string()), ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())),
        ("vectors", pa.binary()), ("low", numbers), ("high", numbers),
    ])
    return ordered.mapInArrow(
        pack,
        "block long, label string, ids array<long>, copies array<long>, vectors binary, low array<double>, high array<double>",
    )


def join_sequences(a: np.ndarray, b: np.ndarray, axes: np.ndarray, eps: float, same: bool) -> Iterator[tuple[int, int, int, int]]:
    """Pairs of intervals of two sequences in grid order that may hold close vectors."""
    spots_a, spots_b = a @ axes, b @ axes
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if same and b1 <= a0:
            continue  # the mirror image of another pair
        x, y = spots_a[a0:a1], spots_b[b0:b1]
        gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
        if gap @ gap > eps * eps * (1 + 1e-9):
            continue
        if a1 - a0 <= LEAF and b1 - b0 <= LEAF:
            yield a0, a1, b0, b1
            continue
        cuts_a = [(a0, a1)] if a1 - a0 <= LEAF else [(a0, (a0 + a1) // 2), ((a0 + a1) // 2, a1)]
        cuts_b = [(b0, b1)] if b1 - b0 <= LEAF else [(b0, (b0 + b1) // 2), ((b0 + b1) // 2, b1)]
        todo += [(*p, *q) for p in cuts_a for q in cuts_b]


def _spanning(close: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked vector with the smallest id in its group within ``close``."""
    rows, columns = close.any(axis=1), close.any(axis=0)
    close, of_a, of_b = close[np.ix_(rows, columns)], ids_a[rows], ids_b[columns]
    top = np.iinfo(np.int64).max
    least_a, least_b = of_a.copy(), of_b.copy()
    while True:
        next_a = np.minimum(least_a, np.where(close, least_b, top).min(axis=1))
        next_b = np.minimum(least_b, np.where(close, next_a[:, None], top).min(axis=0))
        if (next_a == least_a).all() and (next_b == least_b).all():
            return np.concatenate([of_a, of_b]), np.concatenate([least_a, least_b])
        least_a, least_b = next_a, next_b


def _join_blocks(blocks: DataFrame, axes: np.ndarray, eps: float, cosine: float) -> DataFrame:
    """For vectors with partners: ``id``, their number ``links`` and a vector ``other`` of the group."""
    extent = blocks.select("block", "label", "low", "high")

    def cell(edge: str) -> Column:
        return F.floor(F.col(edge)[0] / eps)

    left = extent.select(
        F.col("block").alias("a"), "label", F.col("low").alias("low_a"), F.col("high").alias("high_a"),
        F.explode(F.sequence(cell("low") - 1, cell("high") + 1)).alias("cell"),
    )
    right = extent.select(
        F.col("block").alias("b"), "label", F.col("low").alias("low_b"), F.col("high").alias("high_b"),
        F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"),
    )
    gaps = F.lit(0.0)
    for k in range(axes.shape[1]):
        gap = F.greatest(F.lit(0.0), F.col("low_a")[k] - F.col("high_b")[k], F.col("low_b")[k] - F.col("high_a")[k])
        gaps = gaps + gap * gap
    near = left.join(right, ["label", "cell"]).where((F.col("a") <= F.col("b")) & (gaps <= eps * eps * (1 + 1e-9)))
    sides = {
        c: blocks.select(F.col("block").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in ("ids", "copies", "vectors")]) for c in "ab"
    }
    pairs = near.select("a", "b").distinct().join(sides["a"], "a").join(sides["b"], "b")

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pydict()
                same = row["a"] == row["b"]
                ids = [np.array(row[f"ids_{c}"][0]) for c in "ab"]
                copies = [np.array(row[f"copies_{c}"][0]) for c in "ab"]
                a, b = (unit_rows(np.frombuffer(row[f"vectors_{c}"][0], "<f4"), len(i)) for c, i in zip("ab", ids, strict=True))
                links = [np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)]
                spans = []
                for a0, a1, b0, b1 in join_sequences(a, b, axes, eps, same):
                    close = a[a0:a1] @ b[b0:b1].T >= cosine
                    if same and a0 == b0:
                        np.fill_diagonal(close, False)
                    if close.any():
                        links[0][a0:a1] += close @ copies[1][b0:b1]
                        if not (same and a0 == b0):
                            links[1][b0:b1] += copies[0][a0:a1] @ close
                        spans.append(_spanning(close, ids[0][a0:a1], ids[1][b0:b1]))
                if spans:
                    node, other = (np.concatenate(x) for x in zip(*spans, strict=True))
                    found = [i[n > 0] for i, n in zip(ids, links, strict=True)]
                    count = [n[n > 0] for n in links]
                    out = np.concatenate([*found, node]), np.concatenate([*count, np.zeros(len(node), np.int64)])
                    other = np.concatenate([*found, other])
                    yield pa.RecordBatch.from_arrays([*map(pa.array, out), pa.array(other)], names=["id", "links", "other"])

    return pairs.mapInArrow(join, "id long, links long, other long")


def link_embeddings(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98
) -> DataFrame:
    """One row for each vector: ``key``, ``n_links``, ``component_id`` and ``kept``."""
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<float>").alias("vector")
    ).where(F.col("id").isNotNull())
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    good = rows.where(usable)
    same = ["label", "vector"]
    distinct = materialize(good.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    eps = float(np.sqrt(2 - 2 * cosine))
    packed = distinct.select(F.col("first").alias("id"), "label", "copies", "vector")
    joined = vectors.sparkSession.createDataFrame([], "id long, links long, other long")
    # A vector that is the only one of its label and length has nothing to be compared with.
    sizes = distinct.groupBy("label", F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    for (length,) in sizes.where("n > 1").select("length").distinct().sort("length").collect():
        equally_long = packed.where(F.size("vector") == length)
        axes = principal_axes(equally_long, length, min(DIMENSIONS, length))
        blocks = materialize(_blocks(equally_long, axes, eps))
        joined = joined.unionByName(materialize(_join_blocks(blocks, axes, eps, cosine)))
    counts = joined.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    member = good.join(distinct, same).select("id", "first", "copies")
    groups = connected_components(
        joined.where(F.col("id") != F.col("other")).select("id", "other").distinct(), "id", "other"
    ).withColumnRenamed("node", "first")
    known = member.join(counts, "first", "left").join(groups, "first", "left").select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.unionByName(alone).select(
        F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near copies with its label, its group, and the one to keep."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))
