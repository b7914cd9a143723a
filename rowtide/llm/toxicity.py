"""Toxicity: logistic regression over hashed words, word pairs and skip-grams, trained online.

The features of a text are its words (lower case, without punctuation around them), the stems of
four and five letters that its words begin with, its pairs of neighbouring words and its pairs
with one word between them, hashed to ``2**BITS`` numbers. Stems carry an insult over to its
inflected forms. Only
presence counts, so one insult weighs the same in a short and in a long text. The model is trained
with FTRL-proximal: every coordinate has its own learning rate, and the L1 term leaves only
features that carry evidence, so the weights are small enough to send to every task.

Training reads at most ``max_rows`` labelled texts, chosen by a hash of their key, in ``epochs``
passes. It streams them through one task in a fixed order; sorting for it can spill, so its memory
doesn't depend on the length of texts. Scoring reads every text whole, in parallel.

Defined cases: null and empty texts have no features and get the score of the constant alone;
null labels and labels without a document are not used; without labels every score is 0;
repeated rows get equal scores; other columns pass through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from rowtide.llm.common import WordNumbers, replace_columns, text_slices, without
from rowtide.sources.tables import read_table

BITS = 20
MAX_ROWS = 10_000
EPOCHS = 3
STEMS = (4, 5)
PUNCTUATION = ".,;:!?\"'()[]{}<>*-_"


def _word_numbers(word: str) -> int:
    """Feature numbers of a word and its stems, one behind the other in one integer."""
    bare, packed = word.strip(PUNCTUATION), 0
    for size in (len(bare), *STEMS):
        packed = packed << BITS | zlib.crc32(bare[:size].encode(), size if size in STEMS else 0) >> (32 - BITS)
    return packed


def hashed_features(text: str | None, known: WordNumbers) -> np.ndarray:
    """Sorted numbers of the features that the text has; 0 is the constant. ``known`` holds ``_word_numbers``."""
    split = (text or "").lower().split()
    words = known.of(split)
    parts = [words >> np.uint64(BITS * k) & np.uint64((1 << BITS) - 1) for k in range(len(STEMS) + 1)]
    for gap, salt in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        if len(words) > gap:
            pairs = (words[:-gap] * np.uint64(salt) + words[gap:]) * np.uint64(0x9E3779B97F4A7C15)
            parts.append(pairs >> np.uint64(64 - BITS))
    numbers = np.append(np.int32(0), np.concatenate(parts).astype(np.int32))
    numbers.sort()
    return numbers[np.append(True, numbers[1:] != numbers[:-1])]


class Ftrl:
    """FTRL-proximal for logistic loss over features that are present or absent."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(1 << BITS)
        self.n = np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, rate = self.z[at], (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + slope * slope


def _train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = Ftrl()
    for batch in batches:
        for label, packed in zip(batch.column("toxic").to_pylist(), batch.column("features"), strict=True):
            model.learn(np.frombuffer(packed.as_py(), dtype=np.int32), label)
    weights = model.weights()
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["feature", "weight"])


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", max_rows: int = MAX_ROWS, epochs: int = EPOCHS
) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight, and their weights, from ``labels`` (doc_id, toxic) and ``docs``."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    parts = 1_000_000
    share = min(parts, int(parts * max_rows / max(known.count(), 1)))
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    chosen = known.where(F.pmod(order, F.lit(parts)) < share).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = docs.select("doc_id", text).join(chosen, "doc_id")
    schema = StructType([f for f in rows.schema.fields if f.name != text] + [StructField("features", BinaryType())])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordNumbers(_word_numbers)
        for batch in text_slices(batches, text):
            found = [hashed_features(t, known).tobytes() for t in batch.column(text).to_pylist()]
            yield replace_columns(batch, {text}, {"features": pa.array(found, pa.binary())})

    passes = F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    examples = rows.mapInArrow(extract, schema).select("*", passes).repartition(1)
    ordered = examples.sortWithinPartitions("epoch", order, "doc_id").select("toxic", "features")
    found = ordered.mapInArrow(_train, "feature long, weight double").toArrow()
    return found["feature"].to_numpy(), found["weight"].to_numpy()


def score_toxicity(
    docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", score: str = "score"
) -> DataFrame:
    """``docs`` with ``score``: how likely its text is toxic, 0 to 1."""
    rows = without(docs, score)
    schema = StructType([*rows.schema.fields, StructField(score, DoubleType())])

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[model[0]] = model[1]
        known = WordNumbers(_word_numbers)
        for batch in text_slices(batches, text):
            sums = np.array([weights[hashed_features(t, known)].sum() for t in batch.column(text).to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30))) if len(model[0]) else np.zeros(len(sums))
            yield replace_columns(batch, set(), {score: pa.array(scores)})

    return rows.mapInArrow(judge, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the labels is held out to measure the model."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
