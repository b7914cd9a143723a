"""Quality classifier learned from trusted positives and unlabelled text only.

Positive-unlabelled learning needs no examples of bad text. With class prior ``p`` (the share of
good text), the risk of a score on bad text is the risk on unlabelled text less ``p`` times the
risk on the positives. That difference cannot be negative in truth, so it is clipped at zero,
which keeps the model from fitting single documents. The prior is estimated as the share of
positives among the labelled rows used for fitting.

A text is described by the counts of ``textstats``, turned into sizes and shares and put into
bins; the model is linear over the bins. Fitting takes at most ``max_rows`` positives and as many
unlabelled texts, chosen by a hash of their key, so the fit costs the same at any corpus size;
every document is scored, over its whole text.

Defined cases: null and empty texts are scored like any other (they have no words); labels that
are null or whose document is missing are not used; without any positive label every score is the
prior of 0.5; repeated rows get equal scores; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, ShortType, StructField, StructType

from rowtide.llm.common import replace_columns, text_slices, without
from rowtide.llm.textstats import COUNTS, text_counts
from rowtide.sources.tables import read_table

MAX_ROWS = 20_000
# Upper edges of the bins of each feature; the last bin is open.
BINS = {
    "words": [2, 5, 10, 20, 50, 200, 1000, 5000],
    "word_length": [2, 3, 4, 5, 6, 7, 8, 10, 14],
    "symbols": [0.001, 0.003, 0.01, 0.02, 0.04, 0.08, 0.15],
    "duplicate_lines": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5],
    "repeats": [0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75],
    "distinct": [0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.8],
    "upper": [0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.5, 0.8],
    "digits": [0.005, 0.02, 0.05, 0.1, 0.2, 0.4],
    "other": [0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3],
}
WIDTH = sum(len(edges) + 1 for edges in BINS.values()) + 1


def features(texts: list[str | None]) -> np.ndarray:
    """Numbers of the set features of each text (one for each binned value, and the constant)."""
    counts = text_counts(texts).astype(float)
    c = {name: counts[:, i] for i, name in enumerate(COUNTS)}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    values = {
        "words": c["n_words"],
        "word_length": c["word_chars"] / words,
        "symbols": c["n_symbols"] / chars,
        "duplicate_lines": c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        "repeats": c["n_repeat_words"] / words,
        "distinct": c["n_distinct"] / words,
        "upper": c["n_upper"] / np.maximum(c["n_letters"], 1),
        "digits": c["n_digits"] / chars,
        "other": (c["word_chars"] - c["n_letters"] - c["n_digits"] - c["n_symbols"]) / chars,
    }
    out, start = [np.zeros(len(texts), dtype=np.int16)], 1
    for name, edges in BINS.items():
        out.append((start + np.searchsorted(edges, values[name], side="right")).astype(np.int16))
        start += len(edges) + 1
    return np.column_stack(out)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, l2: float = 1e-5
) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk under the logistic loss (Adam)."""
    weights, first, second = (np.zeros(WIDTH) for _ in range(3))
    grouped = [np.unique(x, axis=0, return_counts=True) for x in (positives, unlabelled)]
    (pos, n_pos), (unl, n_unl) = grouped
    w_pos, w_unl = prior * n_pos / n_pos.sum(), n_unl / n_unl.sum()

    def gradient(rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.bincount(rows.ravel(), np.repeat(slope, rows.shape[1]), minlength=WIDTH)

    for step in range(1, steps + 1):
        z_pos, z_unl = weights[pos].sum(axis=1), weights[unl].sum(axis=1)
        on_negatives = np.dot(w_unl, np.logaddexp(0, z_unl)) - np.dot(w_pos, np.logaddexp(0, z_pos))
        bad = gradient(unl, w_unl * _sigmoid(z_unl)) - gradient(pos, w_pos * _sigmoid(z_pos))
        good = -gradient(pos, w_pos * _sigmoid(-z_pos))
        # Where the clipped part has gone below zero, step back out of it.
        slope = (good + bad if on_negatives >= 0 else -bad) + l2 * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def _feature_rows(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the text replaced by its feature numbers (``features``)."""
    schema = StructType([f for f in docs.schema.fields if f.name != text]).add("features", ArrayType(ShortType()))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = features(batch.column(text).to_pylist())
            flat = pa.array(found.ravel())
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            yield replace_columns(batch, {text}, {"features": pa.ListArray.from_arrays(offsets, flat)})

    return docs.mapInArrow(describe, schema)


def _share(n: int, most: int) -> Column:
    """About ``most`` of ``n`` rows, the same ones each time, by the hash of ``doc_id``."""
    parts = 1_000_000
    return F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(parts)) < min(parts, int(parts * most / max(n, 1)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", max_rows: int = MAX_ROWS) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, quality) and the texts of ``docs``."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    n_known, n_good = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("quality"), F.lit(0))).first()
    if not n_good:
        return np.zeros(WIDTH)
    good = known.where((F.col("quality") == 1) & _share(n_good, max_rows)).select("doc_id").distinct()
    texts = docs.select("doc_id", text)
    sampled = texts.where(_share(docs.count(), max_rows)).withColumn("trusted", F.lit(False))
    trusted = texts.join(good, "doc_id", "left_semi").withColumn("trusted", F.lit(True))
    table = _feature_rows(sampled.unionByName(trusted), text).select("trusted", "features").toArrow()
    rows = np.array(table["features"].combine_chunks().flatten()).reshape(-1, len(BINS) + 1)
    is_trusted = np.array(table["trusted"].to_pylist(), dtype=bool)
    if not is_trusted.any() or is_trusted.all():
        return np.zeros(WIDTH)
    return fit_positive_unlabelled(rows[is_trusted], rows[~is_trusted], n_good / n_known)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``: how likely its text is good, 0 to 1."""
    rows = without(docs, score)
    schema = StructType([*rows.schema.fields, StructField(score, DoubleType())])

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            scores = _sigmoid(weights[features(batch.column(text).to_pylist())].sum(axis=1))
            yield replace_columns(batch, set(), {score: pa.array(scores)})

    return rows.mapInArrow(judge, schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; a third of the labels is held out to measure the model."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    weights = fit_quality_model(docs.where(~held_out), labels)
    scored = score_quality(docs, weights)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
