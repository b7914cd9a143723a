"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Every document is tokenised whole and closed with an end token; only documents longer than a
sequence are cut. Which pieces share a sequence depends on lengths alone, so the problem is solved
on the histogram of lengths, which has at most ``capacity`` entries however many documents there
are. Its configuration linear program asks how often to use each pattern of lengths that fills a
sequence. It is solved by multiplicative weights: every length has a price, a knapsack dynamic
program finds the pattern of the highest price, and the prices of its lengths fall by a factor as
their demand is met. Amounts are rounded down to whole sequences, and what remains is packed by
best fit. If best fit alone needs fewer sequences, its patterns are used.

The pieces are then numbered within their length, in parallel, and each looks up its sequence and
offset in the patterns.

Defined cases: a null text counts as empty; an empty document is its end token alone; repeated
rows are packed once each; other columns of the documents are dropped.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowtide.llm.common import text_slices
from rowtide.sources.storage import materialize
from rowtide.sources.tables import read_table

CAPACITY = 4096
END_TOKEN = 1
# The knapsack counts lengths in units of this many tokens, rounded up.
UNIT = 8
LEARNING_RATE = 1.0
REMEMBERED_PARTS = 500_000
# How the vocabulary splits lower-case words into parts that it tokenises on their own.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Characters whose class, case and normal form are the same in every version of Unicode.
MARKS = r"!-/:-@\[-`{-~¡-©«¬®-±´¶-¸»¿×÷‐-‧"
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
PLAIN_WORD = re.compile(f"[0-9{MARKS}{LETTERS}]+")
# The parts between runs of letters, in words of these characters.
BETWEEN_LETTERS = re.compile(f"[0-9{MARKS}](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<=[0-9])|[{MARKS}]*)")


def _joined(items: pa.Array, edges: np.ndarray) -> pa.Array:
    """Binary ``items`` joined from each edge to the next."""
    ends = np.frombuffer(items.buffers()[1], dtype=np.int64)[edges]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), items.buffers()[2]])


class WordTokenizer:
    """Tokenises words that recur once. Tokens of this vocabulary never cross white space.

    Different words share many parts (``Word,`` and ``word!``), so words of plain characters are split first
    and each part is tokenised once. All others are given to the tokenizer as they are.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.forget()
        self.id_bytes = [number.to_bytes(4, "little") for number in range(self.tokenizer.get_vocab_size())]
        parsed = json.loads(definition)
        self.added = [token["content"] for token in parsed["added_tokens"]]
        steps = [step["type"] for step in (parsed["normalizer"] or {}).get("normalizers", [])]
        self.splits = steps == ["NFC", "Replace", "Lowercase"] and json.dumps(SPLIT_PATTERN) in json.dumps(parsed["pre_tokenizer"])
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        plain = filter(PLAIN_WORD.fullmatch, map(chr, range(128, 0x2028)))
        self.symbols = {ord(c): to_bytes(c)[0][0] for c in set("".join(plain).lower())}

    def forget(self) -> None:
        """Drops the parts seen so far. Python workers keep the tokenizer for later tasks, also of other steps."""
        self.known = {"": b"", "\n": b""}

    def _by_parts(self, words: pa.Array) -> pa.Array:
        text = " \n ".join(words.to_numpy(zero_copy_only=False)).lower()
        parts = BETWEEN_LETTERS.sub(r" \g<0> ", text).split(" ")
        if len(self.known) > REMEMBERED_PARTS:
            self.forget()
        new = list(set(parts).difference(self.known))
        for part in new:
            symbols = part if part.isascii() else part.translate(self.symbols)
            self.known[part] = b"".join([self.id_bytes[token.id] for token in self.model.tokenize(symbols)])
        ends = np.flatnonzero(pc.equal(pa.array(parts, pa.string()), "\n"))
        ids = pa.array(list(map(self.known.__getitem__, parts)), pa.large_binary())
        return _joined(ids, np.array([0, *ends, len(parts)]))

    def _whole(self, words: pa.Array) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(words.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False)
        return pa.array([np.array(word.ids, dtype="<u4").tobytes() for word in found], pa.large_binary())

    def _ids(self, words: pa.Array) -> pa.Array:
        plain = pc.match_substring_regex(words, f"^{PLAIN_WORD.pattern}$")
        for token in self.added:
            plain = pc.and_not(plain, pc.match_substring(words, token))
        if not self.splits or not pc.any(plain).as_py():
            return self._whole(words)
        ids = pa.concat_arrays([self._by_parts(words.filter(plain)), self._whole(words.filter(pc.invert(plain)))])
        place = np.empty(len(words), dtype=np.int64)
        place[np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(words))
        return ids.take(pa.array(place))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        return _joined(self._ids(words.dictionary).take(words.indices), split.offsets.to_numpy()).to_pylist()


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of a document: ``piece``, ``start``, ``length`` and ``ids``."""
    kind = docs.select(key).dtypes[0][1]
    end = END_TOKEN.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in text_slices(batches, text, 2 << 20):
            rows, pieces, parts = [], [], []
            for row, ids in enumerate(tokenizer.encode(batch.column(text))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    parts.append(ids[at : at + 4 * capacity])
            numbers = np.array(pieces, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(pa.array(rows)),
                    pa.array(numbers),
                    pa.array(numbers.astype(np.int64) * capacity),
                    pa.array([len(p) // 4 for p in parts], pa.int64()),
                    pa.array(parts, pa.binary()),
                ],
                names=[key, "piece", "start", "length", "ids"],
            )
        tokenizer.forget()

    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")


Pattern = tuple[dict[int, int], int]


def _best_fit(left: np.ndarray, room: int) -> dict[int, int]:
    """Lengths taken from ``left`` until none fits: always the longest that still fits."""
    taken: dict[int, int] = {}
    while room > 0:
        fits = np.flatnonzero(left[1 : room + 1])
        if not len(fits):
            break
        length = int(fits[-1]) + 1
        count = min(int(left[length]), room // length)
        taken[length] = taken.get(length, 0) + count
        left[length] -= count
        room -= count * length
    return taken


def _use(pattern: dict[int, int], left: np.ndarray) -> int:
    """How often the remaining pieces allow the pattern; they are taken from ``left``."""
    times = min(int(left[length]) // count for length, count in pattern.items())
    for length, count in pattern.items():
        left[length] -= times * count
    return times


def pack_by_best_fit(counts: np.ndarray) -> list[Pattern]:
    left, out = counts.copy(), []
    while left.any():
        trial = left.copy()
        pattern = _best_fit(trial, len(counts) - 1)
        out.append((pattern, _use(pattern, left)))
    return out


def _knapsack(price: np.ndarray, room: int) -> list[int]:
    """The sizes (in units) of the most valuable filling of ``room``; ``price`` is by size."""
    sizes = np.flatnonzero(price > 0)
    best, choice = np.zeros(room + 1), np.zeros(room + 1, dtype=np.int64)
    for size in range(1, room + 1):
        fit = sizes[: np.searchsorted(sizes, size, side="right")]
        best[size] = best[size - 1]
        if len(fit):
            values = best[size - fit] + price[fit]
            top = int(values.argmax())
            if values[top] > best[size]:
                best[size], choice[size] = values[top], fit[top]
    out, at = [], room
    while at > 0:
        if choice[at]:
            out.append(int(choice[at]))
            at -= choice[at]
        else:
            at -= 1
    return out


def pack_by_prices(counts: np.ndarray, rounds: int = 1500) -> list[Pattern]:
    """Patterns from the configuration program by multiplicative weights, then best fit."""
    capacity = len(counts) - 1
    left, out = counts.copy(), []
    demand = np.maximum(counts, 1)
    size_of = -(-np.arange(capacity + 1) // UNIT)
    weight = np.arange(capacity + 1, dtype=float)
    for _ in range(rounds):
        # Below two pieces a length no longer has a fraction worth solving for.
        open_lengths = np.flatnonzero(left >= 2)
        if len(open_lengths) < 2:
            break
        price = np.zeros(capacity // UNIT + 2)
        np.maximum.at(price, size_of[open_lengths], weight[open_lengths])
        trial, pattern, room = left.copy(), {}, capacity
        for size in _knapsack(price, capacity // UNIT):
            same = open_lengths[(size_of[open_lengths] == size) & (trial[open_lengths] > 0)]
            if len(same):
                length = int(same[weight[same].argmax()])
                pattern[length] = pattern.get(length, 0) + 1
                trial[length] -= 1
                room -= length
        for length, count in _best_fit(trial, room).items():
            pattern[length] = pattern.get(length, 0) + count
        times = _use(pattern, left)
        out.append((pattern, times))
        for length, count in pattern.items():
            weight[length] *= np.exp(-LEARNING_RATE * times * count / demand[length])
    return out + pack_by_best_fit(left)


def plan_patterns(counts: np.ndarray) -> list[Pattern]:
    """Patterns and how often each is used, covering ``counts`` (by length) exactly."""
    return min(pack_by_prices(counts), pack_by_best_fit(counts), key=lambda p: sum(times for _, times in p))


def _places(patterns: list[Pattern]) -> np.ndarray:
    """For each run of pieces of one length: key, first sequence, copies in each, first offset.

    The key is the length and the number of the run's first piece within its length.
    """
    used, rows, sequence = {}, [], 0
    for pattern, times in patterns:
        offset = 0
        for length, count in pattern.items():
            first = used.get(length, 0)
            rows.append(((length << 45) + first, sequence, count, offset))
            used[length] = first + times * count
            offset += length * count
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length``) and the ``sequence_id`` and ``offset`` of each."""
    rows = materialize(pieces).withColumn("part", F.spark_partition_id())
    parts = rows.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialize(parts.withColumn("skipped", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    places = _places(plan_patterns(counts))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            key = (length << 45) + number
            first, sequence, count, offset = places[np.searchsorted(places[:, 0], key, side="right") - 1].T
            within = key - first
            columns = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], pa.array(sequence + within // count), pa.array(offset + within % count * length)],
                names=[*columns, "sequence_id", "offset"],
            )

    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*pieces.columns))
    numbered = rows.withColumn("within", within).join(parts.drop("n"), ["length", "part"])
    numbered = numbered.select(*pieces.columns, (F.col("skipped") + F.col("within") - 1).cast("long").alias("number"))
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return numbered.mapInArrow(place, schema)


def read_definition(path: str | None) -> str:
    """The tokenizer's definition; by default the word vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document goes, with a checksum of the piece's ids."""
    pieces = token_pieces(docs, read_definition(tokenizer_path))
    return pack_pieces(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 4,096 tokens as the plan finds."""
    return pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
