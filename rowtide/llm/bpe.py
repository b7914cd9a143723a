"""Byte-level BPE: whole texts to token ids and back to bytes.

Encoding splits a text with the vocabulary's pattern and contracts every word on its own. The
words are contracted by a recursive DuckDB query inside each Spark task: a word is a set of
token-position rows, the rows of neighbouring positions are joined with the merge table, and in
every round each word contracts its leftmost pair of minimum rank, until no pair is in the table.
Each distinct word goes through the query once; a text is then put together from its words' ids.
Decoding joins the ids with the vocabulary and concatenates the tokens' bytes in order.

Token ids are kept as binary columns of little-endian unsigned 32-bit integers, the form in which
``numpy.frombuffer(ids, "<u4")`` and training readers take them.

Defined cases: a null text counts as empty; an empty text has no ids; rows may repeat and carry
any other columns, which pass through (one named like the output column is replaced).
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from rowtide.llm.common import replace_columns, text_slices, without
from rowtide.sources.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A token never crosses from a character into white space behind it, so a text may be cut there
# first; what lies between two cuts recurs often and is then looked up whole.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK_PATTERN = f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"

# A word of n bytes takes up to n rounds over n rows; longer ones are contracted with a heap.
QUERY_BYTES = 200
# Memory for the words, and again for the chunks, that a Python worker remembers before it starts anew.
REMEMBERED_BYTES = 64 << 20
# New chunks that are looked at together, so that what one batch adds is bounded as well.
NEW_CHUNKS = 50_000

# place: word number * 256 + position of the token's first byte in the word. choice orders a word's
# pairs by rank, then position: merged token * 65536 + position * 256 + size of the left token.
CONTRACT_SQL = """
WITH RECURSIVE parts AS (
    SELECT place, 1 AS size, id, false AS done FROM symbols
  UNION ALL
    (WITH neighbours AS (
        SELECT place, size, id,
               lead(place) OVER (ORDER BY place) AS next_place,
               lead(size) OVER (ORDER BY place) AS next_size,
               lead(id) OVER (ORDER BY place) AS next_id
        FROM parts WHERE NOT done
    ), pairs AS (
        SELECT n.*, (m.merged_id << 16) | ((n.place & 255) << 8) | n.size AS choice
        FROM neighbours n
        LEFT JOIN merges m
          ON m.pair = (n.id << 32) | n.next_id AND n.next_place >> 8 = n.place >> 8
    ), chosen AS (
        SELECT place >> 8 AS word, min(choice) AS best FROM pairs GROUP BY 1
    )
    SELECT place,
           CASE WHEN place & 255 = (best >> 8) & 255 THEN size + next_size ELSE size END,
           CASE WHEN place & 255 = (best >> 8) & 255 THEN best >> 16 ELSE id END,
           best IS NULL
    FROM pairs JOIN chosen ON word = place >> 8
    WHERE best IS NULL OR place & 255 <> ((best >> 8) & 255) + (best & 255))
)
SELECT place >> 8 AS word, id FROM parts WHERE done ORDER BY place
"""

DECODE_SQL = """
SELECT t.doc, unhex(string_agg(v.hex, '' ORDER BY t.pos)) AS bytes
FROM tokens t JOIN vocabulary v ON v.id = t.id
GROUP BY t.doc ORDER BY t.doc
"""


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the content of a rank file (base64 token and rank per line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class Remembered(dict):
    """Ids by text, and about how many bytes they take."""

    size = 0

    def add(self, text: str, ids: bytes) -> None:
        self[text] = ids
        self.size += sys.getsizeof(text) + sys.getsizeof(ids) + 100

    def trim(self) -> None:
        if self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0


class Vocabulary:
    """The merge table and the vocabulary in an in-memory DuckDB database, one for each worker."""

    def __init__(self, rank_file: bytes):
        self.ranks = parse_ranks(rank_file)
        self.words, self.chunks = Remembered(), Remembered()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.cut = re.compile(CHUNK_PATTERN).findall
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        pairs = [
            ((self.ranks[token[:at]] << 32) | self.ranks[token[at:]], rank)
            for token, rank in self.ranks.items()
            for at in range(1, len(token))
            if token[:at] in self.ranks and token[at:] in self.ranks
        ]
        pair, merged = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        self._load("merges", {"pair": pair, "merged_id": merged})
        self._load("vocabulary", {"id": list(self.ranks.values()), "hex": [t.hex() for t in self.ranks]})

    def _load(self, name: str, columns: dict) -> None:
        self.db.register("rows_in", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows_in")
        self.db.unregister("rows_in")

    def contract(self, words: list[str]) -> None:
        """Remember the ids of words that are not known yet."""
        pending: list[tuple[str, bytes]] = []
        for word in words:
            raw = word.encode()
            if raw in self.ranks:
                self.words.add(word, self.ranks[raw].to_bytes(4, "little"))
            elif len(raw) > QUERY_BYTES:
                self.words.add(word, np.array(contract_long(raw, self.ranks), dtype="<u4").tobytes())
            else:
                pending.append((word, raw))
        byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        for start in range(0, len(pending), 40_000):
            part = pending[start : start + 40_000]
            sizes = np.array([len(raw) for _, raw in part])
            first = np.cumsum(sizes) - sizes
            place = np.repeat(np.arange(len(part)) * 256 - first, sizes) + np.arange(sizes.sum())
            symbols = byte_ids[np.frombuffer(b"".join(raw for _, raw in part), dtype=np.uint8)]
            self._load("symbols", {"place": place, "id": symbols})
            out = self.db.execute(CONTRACT_SQL).fetchnumpy()
            ids = np.asarray(out["id"]).astype("<u4").tobytes()
            ends = np.cumsum(np.bincount(np.asarray(out["word"]), minlength=len(part))) * 4
            begin = 0
            for (word, _), end in zip(part, ends.tolist(), strict=True):
                self.words.add(word, ids[begin:end])
                begin = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        self.chunks.trim()
        cut = [self.cut(text) if text else [] for text in texts]
        unknown = [chunk for chunk in set().union(*cut) if chunk not in self.chunks]
        for start in range(0, len(unknown), NEW_CHUNKS):
            self.words.trim()
            new = {chunk: self.split(chunk) for chunk in unknown[start : start + NEW_CHUNKS]}
            self.contract([word for word in set().union(*new.values()) if word not in self.words])
            for chunk, words in new.items():
                self.chunks.add(chunk, b"".join([self.words[word] for word in words]))
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in cut]

    def decode(self, encoded: list[bytes | None]) -> list[bytes]:
        """The bytes that each text's ids stand for; an id outside the vocabulary is an error."""
        sizes = np.array([len(ids or b"") // 4 for ids in encoded], dtype=np.int64)
        doc = np.repeat(np.arange(len(encoded)), sizes)
        ids = np.frombuffer(b"".join(ids or b"" for ids in encoded), dtype="<u4").astype(np.int64)
        if len(ids) and int(ids.max()) >= len(self.ranks):
            raise ValueError(f"token id {int(ids.max())} is outside the vocabulary")
        self.db.register("tokens", pa.table({"doc": doc, "pos": np.arange(len(ids)), "id": ids}))
        found = self.db.execute(DECODE_SQL).fetchall()
        self.db.unregister("tokens")
        out = [b""] * len(encoded)
        for row, data in found:
            out[row] = data
        return out


def contract_long(raw: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same contraction for one long word, with a heap of pairs instead of rounds."""
    end = [i + 1 for i in range(len(raw))]  # end[i]: where the token that starts at i ends; 0 once merged away
    before = [i - 1 for i in range(len(raw) + 1)]
    heap = [(r, i, i + 2) for i in range(len(raw) - 1) if (r := ranks.get(raw[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= len(raw) or end[middle] != stop:
            continue  # one of the two tokens has changed since
        end[i], end[middle], before[stop] = stop, 0, i
        for start in (before[i], i):
            if start >= 0 and end[start] < len(raw):
                far = end[end[start]]
                if (r := ranks.get(raw[start:far])) is not None:
                    heapq.heappush(heap, (r, start, far))
    out, i = [], 0
    while i < len(raw):
        out.append(ranks[raw[i : end[i]]])
        i = end[i]
    return out


@lru_cache(maxsize=1)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _convert(df: DataFrame, rank_file: bytes, source: str, targets: dict[str, str], max_bytes: int) -> DataFrame:
    """``df`` with ``source`` replaced by new columns, each made from the one before by its method."""
    rows = without(df, *[t for t in targets if t.lower() != source.lower()])
    added = [StructField(target, BinaryType()) for target in targets]
    schema = StructType([f for f in rows.schema.fields if f.name != source] + added)

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(rank_file)
        for batch in text_slices(batches, source, max_bytes):
            values, new = batch.column(source).to_pylist(), {}
            for target, method in targets.items():
                values = getattr(vocab, method)(values)
                new[target] = pa.array(values, pa.binary())
            yield replace_columns(batch, {source}, new)

    return rows.mapInArrow(convert, schema)


def encode_texts(df: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the column ``text`` replaced by its token ids (binary, see the module)."""
    return _convert(df, rank_file, text, {ids: "encode"}, 4 << 20)


def decode_tokens(df: DataFrame, rank_file: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the column ``ids`` replaced by the bytes of its tokens."""
    return _convert(df, rank_file, ids, {decoded: "decode"}, 2 << 20)


def encode_and_decode(
    df: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """``df`` with the column ``text`` replaced by its token ids and by the bytes these stand for.

    Both happen in one pass, so a task keeps one Python worker with one vocabulary.
    """
    return _convert(df, rank_file, text, {ids: "encode", decoded: "decode"}, 4 << 20)


def token_round_trip(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes.

    ``decoded_sha256`` equals the digest of the text's UTF-8 bytes, which makes the job a check of
    a whole tokenised corpus. ``rank_path`` defaults to the byte-level vocabulary in TOKENIZER_DIR.
    """
    ranks = read_rank_file(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
