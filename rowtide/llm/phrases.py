"""Phrase collocations by dynamic itemset counting.

Texts are cut into pieces at punctuation and line ends, and pieces into words; a phrase is a run of up
to ``LONGEST`` words inside a piece. Counting all of them would count mostly phrases that occur once.
Here the texts are dealt into ``SHARDS`` shards that are read in turn, again and again. Counting starts
with single words. After each shard, a longer phrase is counted from then on if both phrases one word
shorter, without its first and without its last word, have reached the threshold. A phrase is done after
one full cycle of shards, and the scan ends when all are. So phrases of different lengths are counted side
by side, and long ones don't wait for whole passes over the texts.

Which phrases are being counted is never listed. A filter of ``FILTER_BITS`` bits, of the same size for any
corpus, holds the phrases at the threshold. Filters only gain bits, so a phrase is counted in a shard if
the newest filter lets it through and the one of the last visit to that shard did not: every phrase meets
every shard once. Counts in this part are kept by 62-bit hashes. Two phrases sharing a hash or a bit can
only add phrases; a last pass counts those that got through exactly, by their words.

A phrase of two or more words is then scored by its weakest cut into two parts, and phrases that mostly
occur inside a longer one are left out. Whole-number arithmetic keeps scores exact.

Defined cases: a null text is empty; a null language counts as ``und``; other columns are ignored; equal
rows each count; A-Z are lower-cased and other letters are not; an empty table gives no rows. A long text
is read in parts that end between pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.common import text_slices
from rowtide.sources.storage import materialize, new_work_dir
from rowtide.sources.tables import read_table

LONGEST = 4
# Fewer shards start longer phrases later; more shards merge the counts more often.
SHARDS = 2
FILTER_BITS = 26
PART_BYTES = 4 << 20

_BREAK = re.compile(rb"[.,;:!?\n-\r]")
# 0: part of a word, 1: between words, 2: between pieces
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _parts(texts: pa.Array) -> Iterator[bytes]:
    """The texts one after another, cut between pieces into parts of about ``PART_BYTES``."""
    data = b"\n".join(texts.cast(pa.binary()).drop_null().to_pylist())
    start = 0
    while start < len(data):
        found = _BREAK.search(data, start + PART_BYTES)
        end = found.end() if found else len(data)
        yield data[start:end]
        start = end


def read_words(data: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's number and piece, and the distinct words that the numbers stand for."""
    letters = _LOWER[np.frombuffer(data, np.uint8)]
    kind = _KIND[letters]
    inside = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters[kind == 0])).dictionary_encode()
    return words.indices.to_numpy(), np.searchsorted(np.flatnonzero(kind == 2), starts), words.dictionary


def phrase_keys(words: np.ndarray, distinct: pa.Array, lang: str) -> Iterator[np.ndarray]:
    """For 1, 2, ... words: a key for the phrase that starts at each word; its low bits tell the length."""
    seed = pd.util.hash_array(np.array([lang], dtype=object))[0]
    own = (pd.util.hash_array(distinct.to_numpy(zero_copy_only=False)) ^ seed)[words] if len(words) else np.zeros(0, np.uint64)
    running = np.zeros(len(words), np.uint64)
    for length in range(1, LONGEST + 1):
        running = running[: len(words) - length + 1] * _ODD + own[length - 1 :]
        mixed = (running ^ (running >> np.uint64(32))) * _MIX
        yield (mixed ^ (mixed >> np.uint64(29))) & ~np.uint64(3) | np.uint64(length - 1)


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in text_slices(batches, "text", PART_BYTES):
        for lang in batch.column("lang").unique().to_pylist():
            for part in _parts(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                yield lang, part


def _filter_of(keys: DataFrame) -> np.ndarray:
    """The filter holding ``keys``: at most 2 ** FILTER_BITS bits, whatever the number of keys."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)[: len(bits)]
        bits[(row["part"] - 1) * 4096 : (row["part"] - 1) * 4096 + len(part)] = part
    return bits


def _scan_shard(texts: DataFrame, now: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """Counts by key of the phrases that ``now`` lets through and ``before`` did not."""
    shared = texts.sparkSession.sparkContext.broadcast((now, before))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = shared.value
        for lang, part in _by_language(batches):
            words, pieces, distinct = read_words(part)
            shorter = shorter_before = None
            for length, keys in enumerate(phrase_keys(words, distinct, lang), start=1):
                if length == 1:
                    counted = np.full(len(keys), before is None)
                else:
                    counted = shorter[:-1] & shorter[1:] & (pieces[length - 1 :] == pieces[: len(keys)])
                    if before is not None:
                        counted &= ~(shorter_before[:-1] & shorter_before[1:])
                if counted.any():
                    found, number = np.unique(keys[counted], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(number)], names=["key", "f"])
                if len(keys) < 2:
                    break
                shorter = _in_filter(now, keys)
                shorter_before = None if before is None else _in_filter(before, keys)

    return texts.mapInArrow(count, "key long, f long")


def _count_exactly(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of the phrases in the filter; a null phrase counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in _by_language(batches):
            words, pieces, distinct = read_words(part)
            phrases, numbers = [pa.array([None], pa.string())], [np.array([len(words)])]
            # Phrases get numbers too: that of the phrase without its last word, and that word.
            known = words.astype(np.int64)
            for length, keys in enumerate(phrase_keys(words, distinct, lang), start=1):
                if length > 1:
                    known = known[:-1] * len(distinct) + words[length - 1 :]
                    known = np.unique(known, return_inverse=True)[1]
                chosen = _in_filter(shared.value, keys) & (pieces[length - 1 :] == pieces[: len(keys)])
                at = np.flatnonzero(chosen)
                if len(at):
                    _, first, number = np.unique(known[at], return_index=True, return_counts=True)
                    parts = [distinct.take(pa.array(words[at[first] + k])) for k in range(length)]
                    phrases.append(parts[0] if length == 1 else pc.binary_join_element_wise(*parts, " "))
                    numbers.append(number)
                if len(keys) < 2:
                    break
            found = pa.concat_arrays(phrases)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), found, pa.array(np.concatenate(numbers))], names=["lang", "phrase", "f"])

    return texts.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30) -> DataFrame:
    """``lang``, ``phrase``, ``f``: every phrase of 1 to ``LONGEST`` words found ``least`` times or more.

    One more row for each language, with a null phrase, counts all its words.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "phrases")
    dealt = docs.where(F.length(text) > 0).select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"),
        (F.monotonically_increasing_id() % SHARDS).cast("int").alias("shard"),
    )
    dealt.write.partitionBy("shard").parquet(f"{work}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{work}/texts")

    filters = [np.zeros(1 << (FILTER_BITS - 3), np.uint8)]
    totals = spark.createDataFrame([], "key long, f long, since int")
    step = 0
    while step < SHARDS or not np.array_equal(filters[-1], filters[-1 - SHARDS]):
        shard = texts.where(F.col("shard") == step % SHARDS).select("lang", "text")
        counts = _scan_shard(shard, filters[-1], filters[-1 - SHARDS] if step >= SHARDS else None)
        merged = totals.unionByName(counts.withColumn("since", F.lit(step))).groupBy("key").agg(F.sum("f").alias("f"), F.min("since").alias("since"))
        # A phrase first seen a full cycle ago is done, and of no use below the threshold.
        merged.where((F.col("f") >= least) | (F.col("since") > step - SHARDS + 1)).write.parquet(f"{work}/totals-{step}")
        totals = spark.read.schema("key long, f long, since int").parquet(f"{work}/totals-{step}")
        extensible = totals.where((F.col("f") >= least) & (F.col("key").bitwiseAND(F.lit(3)) < LONGEST - 1))
        filters = [*filters[-SHARDS:], filters[-1] | _filter_of(extensible)]
        step += 1
    exact = _count_exactly(texts.select("lang", "text"), _filter_of(totals.where(F.col("f") >= least)))
    return exact.where(F.col("phrase").isNull() | (F.col("f") >= least))


def _wide(number: Column) -> Column:
    return number.cast("decimal(38,0)")


def mine_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, covered: int = 80, best: int = 2000
) -> DataFrame:
    """Each language's ``best`` phrases of two or more words, by how firmly they hold together.

    ``a`` is the phrase's count; ``l`` and ``r`` are those of its two parts at the weakest cut, where
    ``score`` is 2,000,000 * a / (l + r), rounded down. ``n`` counts the language's words. A phrase is left
    out if a longer one that holds it occurs at least ``covered`` percent as often.
    """
    counts = materialize(count_phrases(docs, text, lang, least))
    known = counts.where(F.col("phrase").isNotNull())
    words = F.split("phrase", " ")
    several = known.withColumns({"words": words, "size": F.size(words)}).where("size > 1").withColumnRenamed("f", "a")

    def joined(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = several.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"), joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    score = F.call_function("div", _wide(F.lit(2_000_000)) * _wide(F.col("a")), _wide(F.col("l")) + _wide(F.col("r")))
    weakest = (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    )
    # Every shorter phrase inside a longer one, with the greatest count of those that hold it.
    spans = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    holders = several.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    held = F.coalesce(_wide(F.col("longer")) * 100 >= _wide(F.col("a")) * covered, F.lit(False))
    total = counts.where(F.col("phrase").isNull()).select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = weakest.join(holders, ["lang", "phrase"], "left").where(~held).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "at.l", "at.r", "n", F.col("at.score").cast("long").alias("score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of every language in the documents."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
