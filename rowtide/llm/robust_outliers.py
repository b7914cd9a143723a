"""Quality rules: documents whose statistics are far from their language and source.

Two fixed rules reject texts that are too short or mostly repetition. For the others, a vector of
transformed statistics is compared with a minimum-covariance-determinant (MCD) estimate of centre
and spread for the document's language and source: the estimate of the ``support`` share of rows
that lie closest together, so junk cannot widen it. A document is rejected when its squared
Mahalanobis distance exceeds ``cutoff``; for normally distributed statistics, 32 is passed once in
60,000 rows.

The estimate starts from medians and quartiles and is improved by concentration steps over all
rows. A step computes every row's distance, finds each group's ``support`` quantile and takes the
mean and covariance of the rows within it. Rows are aggregated before any shuffle, so a source
that holds a third of the rows costs no more than others. Groups with fewer than ``min_rows`` rows
are pooled by language, then over all languages; if even that pool is too small, its documents are
judged by the fixed rules alone.

Defined cases: null and empty texts have no words and fail the fixed rules; null languages and
sources form groups of their own; repeated rows are judged alike; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rowtide.llm.common import replace_columns, text_slices, without
from rowtide.llm.textstats import COUNTS, text_counts
from rowtide.sources.storage import materialize
from rowtide.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
STATISTICS = COUNTS[:5]
VECTOR = ["v_words", "v_word_length", "v_upper", "v_symbols", "v_other", "v_distinct"]
P = len(VECTOR)
# Spread below which a difference in a statistic never counts, on the scale of the vector.
FLOOR = np.array([0.5, 0.05, 0.05, 0.05, 0.05, 0.1])
# Shares of a short text scatter more: its distance counts by n_words / (n_words + SHORT_WORDS).
SHORT_WORDS = 30
CHI2_MEDIAN = P * (1 - 2 / (9 * P)) ** 3


def vectors(counts: np.ndarray) -> np.ndarray:
    """Logarithms of sizes and square roots of shares, which even out their spread."""
    c = {name: counts[:, i].astype(float) for i, name in enumerate(COUNTS)}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    other = np.maximum(c["word_chars"] - c["n_letters"] - c["n_digits"] - c["n_symbols"], 0)
    return np.column_stack([
        np.log(words),
        np.log(chars / words),
        np.sqrt(c["n_upper"] / np.maximum(c["n_letters"], 1)),
        np.sqrt(c["n_symbols"] / chars),
        np.sqrt(other / chars),
        np.log(np.maximum(c["n_distinct"], 1) / words),
    ])


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by its counts and its vector."""
    rows = without(docs, *STATISTICS, *VECTOR)
    added = [StructField(c, LongType()) for c in STATISTICS] + [StructField(c, DoubleType()) for c in VECTOR]
    schema = StructType([f for f in rows.schema.fields if f.name != text] + added)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            counts = text_counts(batch.column(text).to_pylist())
            new = {c: pa.array(counts[:, i]) for i, c in enumerate(STATISTICS)}
            new |= {c: pa.array(v) for c, v in zip(VECTOR, vectors(counts).T, strict=True)}
            yield replace_columns(batch, {text}, new)

    return rows.mapInArrow(measure, schema)


def _distance() -> Column:
    """Squared Mahalanobis distance: ``whiten`` is the lower triangle that whitens the spread."""
    total = F.lit(0.0)
    for i in range(P):
        row = F.lit(0.0)
        for j in range(i + 1):
            row = row + F.col("whiten")[i * P + j] * (F.col(VECTOR[j]) - F.col("centre")[j])
        total = total + row * row
    return total


def _whiten(covariance: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(covariance + np.diag(FLOOR**2))).ravel()


def _estimates(moments: DataFrame) -> DataFrame:
    """Centre and whitening matrix of each group from its mean products, one row for each group."""

    def solve(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for mean, products in zip(frame["mean"], frame["products"], strict=True):
                second = np.zeros((P, P))
                second[np.tril_indices(P)] = products
                second = second + np.tril(second, -1).T
                out.append(_whiten(second - np.outer(mean, mean)))
            yield pd.DataFrame({"grp": frame["grp"], "centre": frame["mean"], "whiten": out})

    return moments.mapInPandas(solve, "grp string, centre array<double>, whiten array<double>")


def _first_estimates(rows: DataFrame) -> DataFrame:
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in VECTOR]
    found = rows.groupBy("grp").agg(*quartiles)
    zero = F.lit(0.0)
    scales = [F.sqrt(((F.col(c)[2] - F.col(c)[0]) / 1.35) ** 2 + float(f) ** 2) for c, f in zip(VECTOR, FLOOR)]
    return found.select(
        "grp",
        F.array(*[F.col(c)[1] for c in VECTOR]).alias("centre"),
        F.array(*[1 / scales[i] if i == j else zero for i in range(P) for j in range(P)]).alias("whiten"),
    )


def fit_mcd(rows: DataFrame, support: float = 0.75, steps: int = 5) -> DataFrame:
    """MCD estimates by column ``grp``: centre, whitening matrix and the ``scale`` of distances."""
    estimates = materialize(_first_estimates(rows))
    moments = [
        F.array(*[F.avg(c) for c in VECTOR]).alias("mean"),
        F.array(*[F.avg(F.col(VECTOR[i]) * F.col(VECTOR[j])) for i in range(P) for j in range(i + 1)]).alias("products"),
    ]
    for _ in range(steps):
        far = rows.join(estimates, "grp").withColumn("d2", _distance())
        limits = far.groupBy("grp").agg(F.percentile_approx("d2", support, 1000).alias("limit"))
        near = far.join(limits, "grp").where(F.col("d2") <= F.col("limit"))
        estimates = materialize(_estimates(near.groupBy("grp").agg(*moments)))
    far = rows.join(estimates, "grp").withColumn("d2", _distance())
    scales = far.groupBy("grp").agg(F.percentile_approx("d2", 0.5, 1000).alias("median"))
    # Rows cut off at the support shrink the spread; the median distance puts it right.
    return estimates.join(scales, "grp").withColumn("scale", F.greatest(F.col("median") / CHI2_MEDIAN, F.lit(1.0)))


def _groups(rows: DataFrame, min_rows: int) -> DataFrame:
    """The group in which each language and source is judged; null where rows are too few."""

    def label(*columns: str) -> Column:
        return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))

    sizes = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = sizes.where(F.col("n") < min_rows)
    by_lang = small.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    n_rest = by_lang.where(F.col("n_lang") < min_rows).agg(F.coalesce(F.sum("n_lang"), F.lit(0))).first()[0]
    by_lang = by_lang.withColumnRenamed("lang", "lang_of")
    return sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_of")), "left").select(
        F.col("lang").alias("group_lang"),
        F.col("source").alias("group_source"),
        F.when(F.col("n") >= min_rows, label("lang", "source"))
        .when(F.col("n_lang") >= min_rows, label("lang"))
        .when(F.lit(n_rest >= min_rows), F.lit("[]"))
        .alias("grp"),
    )


def judge_documents(
    docs: DataFrame,
    text: str = "text",
    cutoff: float = 32.0,
    min_rows: int = 100,
    support: float = 0.75,
    steps: int = 5,
) -> DataFrame:
    """``docs`` without its text, with its counts, ``base_failed``, ``distance`` and ``kept``."""
    rows = with_statistics(without(docs, "base_failed", "distance", "kept"), text)
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    rows = materialize(rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats))
    sound = rows.where(~F.col("base_failed")).select("lang", "source", *VECTOR)
    groups = materialize(_groups(sound, min_rows))
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    grouped = sound.join(groups, same_group).where(F.col("grp").isNotNull()).select("grp", *VECTOR)
    estimates = fit_mcd(grouped, support, steps)
    judged = rows.join(groups, same_group, "left").join(estimates, "grp", "left")
    short = F.col("n_words") / (F.col("n_words") + SHORT_WORDS)
    distance = F.when(~F.col("base_failed"), _distance() / F.col("scale") * short)
    return judged.withColumn("distance", distance).select(
        *[c for c in rows.columns if c not in VECTOR],
        "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word statistics and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_documents(docs).drop("lang", "source")
