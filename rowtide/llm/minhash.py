"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

A document's set holds its distinct five-word shingles (the whole sequence where it has fewer
words), from its text with A-Z in lower case. ``PERMUTATIONS`` minima describe a set. Bands of minima
generate candidates: documents that agree in a whole band meet in a bucket. The lower the
similarity asked for, the shorter the bands. Of the minima only the lowest bit is retained, packed into four integers. Two sets of similarity ``s``
agree in ``(1 + s) / 2`` of these bits, because half of different minima agree by chance; counting
the bits that differ therefore estimates ``s`` and drops most false candidates cheaply. An upper
bound on what two sets have in common, which never drops a link, rules out nearly all others.
The rest is compared on the full sets, which are made once a document.

Buckets aren't expanded into all pairs. Equal sets are collapsed to one representative first. Then
each member is compared with its bucket's smallest one, which joins most groups of copies, and
only members outside their bucket's largest group are compared with the members of other groups.
No link between different groups can be lost that way, and links inside a group change nothing.

A pair whose similarity is just at the threshold is missed with a probability under 1 in 100,000;
more similar pairs are missed far less often. Every reported link is exact.

Defined cases: null and empty texts, and texts without words, have an empty set and are linked
with nothing, as are rows without an id; rows that repeat an id share its component, and if their
texts differ, each of them links the id; other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from rowtide.llm.common import WORD, WordNumbers, replace_columns, text_slices, without
from rowtide.llm.components import connected_components
from rowtide.sources.storage import materialize
from rowtide.sources.tables import read_table

SHINGLE = 5
PERMUTATIONS = 252
MISSED = 1e-5
LINK_PERCENT = 85
LEVELS = 2
_WORDS = re.compile(WORD).findall
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SEEDS = np.random.default_rng(20).integers(0, 2**63, size=(2, PERMUTATIONS), dtype=np.uint64)
_FACTORS, _OFFSETS = _SEEDS[0] * np.uint64(2) + np.uint64(1), _SEEDS[1]
_BAND_FACTORS = np.random.default_rng(21).integers(0, 2**63, size=PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes() -> WordNumbers:
    return WordNumbers(xxhash.xxh3_64_intdigest)


def shingles(text: str | None, known: WordNumbers | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's set of shingles; ``known`` (``word_hashes``) serves many texts."""
    words = _WORDS((text or "").translate(_LOWER))
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = (word_hashes() if known is None else known).of(words)
    size = min(SHINGLE, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of each permutation over a set."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(found), 512):
        part = found[start : start + 512, None] * _FACTORS
        part += _OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    # The high half mixes all bits of a product; the low bits alone would not.
    return least >> np.uint64(32)


def band_rows(percent: int) -> int:
    """The most minima a band may have for a pair at ``percent`` to be missed less than ``MISSED``."""
    fit = [r for r in range(1, PERMUTATIONS + 1) if (1 - (percent / 100) ** r) ** (PERMUTATIONS // r) < MISSED]
    return max(fit, default=1)


def _signatures(docs: DataFrame, text: str, rows: int) -> DataFrame:
    count = PERMUTATIONS // rows
    added = [
        StructField("n_shingles", LongType()),
        StructField("set_key", BinaryType()),
        StructField("bits", ArrayType(LongType())),
        StructField("bands", ArrayType(LongType())),
    ]
    schema = StructType([f for f in docs.schema.fields if f.name != text] + added)

    def lists(values: np.ndarray) -> pa.Array:
        offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
        return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64).ravel()))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_hashes()
        for batch in text_slices(batches, text):
            sets = [shingles(t, known) for t in batch.column(text).to_pylist()]
            least = np.array([minima(s) for s in sets])
            low = np.zeros((len(sets), 256), dtype=np.uint8)
            low[:, :PERMUTATIONS] = least & np.uint64(1)
            bands = (least[:, : count * rows].reshape(-1, count, rows) * _BAND_FACTORS[:rows]).sum(axis=2, dtype=np.uint64)
            new = {
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "bits": lists(np.packbits(low, axis=1).view(np.uint64)),
                "bands": lists(bands),
            }
            yield replace_columns(batch, {text}, new)

    return docs.mapInArrow(sign, schema)


def _reaches(common: Column, a: str, b: str, percent: int) -> Column:
    """Whether so many common shingles make a similarity of ``percent``."""
    return 100 * common >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - common)


def _bits_in(pairs: list[Column]) -> Column:
    return sum((F.bit_count(p) for p in pairs), F.lit(0))


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether set sizes and bits allow the similarity; the bits get five standard deviations of slack."""
    differ = _bits_in([F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k]) for k in range(4)])
    share = (1 - percent / 100) / 2
    slack = 5.5 * (PERMUTATIONS * share * (1 - share)) ** 0.5
    return _reaches(F.least(f"{a}.n", f"{b}.n"), a, b, percent) & (differ <= int(PERMUTATIONS * share + slack))


def _can_share(a: str, b: str, percent: int) -> Column:
    """Whether two profiles (``_profiles``) allow the similarity; a pair that has it always passes."""
    both = _bits_in([F.col(f"{a}.classes")[k].bitwiseAND(F.col(f"{b}.classes")[k]) for k in range(LEVELS * 4)])
    return _reaches(both + F.least(f"{a}.rest", f"{b}.rest"), a, b, percent)


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """``id`` and its set; an id with several texts has a row for each."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_hashes()
        for batch in text_slices(batches, "text"):
            sets = [shingles(t, known).view(np.int64) for t in batch.column("text").to_pylist()]
            yield replace_columns(batch, {"text"}, {"shingles": pa.array(sets, pa.list_(pa.int64()))})

    return texts.mapInArrow(measure, StructType([texts.schema["id"], StructField("shingles", ArrayType(LongType()))]))


def _profiles(sets: DataFrame) -> DataFrame:
    """``id`` and a ``profile`` that bounds from above what its set has in common with others.

    Shingles that no other id has can't be in common and are left out. The others are dealt into 256
    classes by their hash; two sets share at most the lesser count of each class. ``classes`` holds
    a bit for each class with one shingle or more, then for two or more; ``rest`` counts the others.
    """
    owners = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.min("id").alias("id"), F.max("id").alias("last")
    )
    lonely = owners.where(F.col("id") == F.col("last")).groupBy("id").agg(F.collect_list("shingle").alias("lonely"))
    shared = F.when(F.col("lonely").isNull(), F.col("shingles")).otherwise(F.array_except("shingles", "lonely"))
    rows = sets.join(lonely, "id", "left").select("id", F.size("shingles").alias("n"), shared.alias("shared"))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, rest = [], []
            for values in batch.column("shared"):
                found = np.asarray(values.values).view(np.uint64) >> np.uint64(56)
                counts = np.bincount(found.astype(np.int64), minlength=256)
                levels = [np.packbits(counts > level).view(np.int64) for level in range(LEVELS)]
                classes.append(np.concatenate(levels))
                rest.append(int(np.maximum(counts - LEVELS, 0).sum()))
            new = {"classes": pa.array(classes, pa.list_(pa.int64())), "rest": pa.array(rest, pa.int32())}
            yield replace_columns(batch, {"shared"}, new)

    schema = StructType([*rows.schema.fields[:2], StructField("classes", ArrayType(LongType())), StructField("rest", IntegerType())])
    return rows.mapInArrow(measure, schema).select("id", F.struct("n", "classes", "rest").alias("profile"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have the similarity."""
    side = {c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in ("a", "b")}
    both = pairs.join(side["b"], "b").join(side["a"], "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = LINK_PERCENT) -> DataFrame:
    """``docs`` without its text, with ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the common shingles are ``percent`` of all shingles of both or more;
    ``component_id`` is the smallest key reachable over links, and ``kept`` marks that document.
    """
    docs = without(docs, "n_shingles", "set_key", "bits", "bands", "component_id", "kept")
    signed = materialize(_signatures(docs, text, band_rows(percent)))
    usable = signed.where((F.col("n_shingles") > 0) & F.col(key).isNotNull())
    sketch = F.struct(F.col("n_shingles").cast("int").alias("n"), "bits").alias("sketch")
    first = usable.groupBy("set_key").agg(F.min(F.struct(F.col(key).alias("id"), sketch, "bands")).alias("f"))
    same = usable.select(F.col(key).alias("b"), "set_key").join(
        first.select("set_key", F.col("f.id").alias("a")), "set_key"
    )
    buckets = first.select("f.id", "f.sketch", F.posexplode("f.bands").alias("band", "value"))
    hubs = buckets.groupBy("band", "value").agg(F.min(F.struct("id", "sketch")).alias("hub"), F.count(F.lit(1)).alias("n"))
    members = materialize(buckets.join(hubs.where(F.col("n") > 1), ["band", "value"]).drop("n"))
    involved = members.select("id").distinct()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(involved, "id").dropDuplicates(["id", "text"])
    sets = materialize(_shingle_sets(texts))

    to_hub = members.where(F.col("id") != F.col("hub.id")).withColumn("hub_sketch", F.col("hub.sketch"))
    pairs = to_hub.where(_alike("sketch", "hub_sketch", percent)).select(F.col("hub.id").alias("a"), F.col("id").alias("b"))
    links = materialize(_confirmed(pairs.distinct(), sets, percent))

    grouped = connected_components(links).withColumnRenamed("node", "id")
    labelled = members.drop("hub").join(grouped, "id", "left").withColumn("grp", F.coalesce("component", "id")).drop("component")
    largest = labelled.groupBy("band", "value").agg(F.mode("grp", True).alias("main"), F.min("grp").alias("g0"), F.max("grp").alias("g1"))
    mixed = materialize(labelled.join(largest.where(F.col("g0") != F.col("g1")).drop("g0", "g1"), ["band", "value"]))
    # A large family of texts that are alike, but not alike enough, would make very many pairs here.
    mixed = mixed.join(materialize(_profiles(sets.join(mixed.select("id").distinct(), "id"))), "id")
    outside = mixed.where(F.col("grp") != F.col("main")).select(
        "band", "value", *[F.col(c).alias(f"o_{c}") for c in ("id", "sketch", "profile", "grp")]
    )
    allowed = _alike("sketch", "o_sketch", percent) & _can_share("profile", "o_profile", percent)
    met = outside.join(mixed, ["band", "value"]).where((F.col("o_grp") != F.col("grp")) & allowed)
    rest = met.select(F.least("o_id", "id").alias("a"), F.greatest("o_id", "id").alias("b")).distinct()
    more = _confirmed(rest.join(pairs, ["a", "b"], "left_anti"), sets, percent).distinct()

    found = connected_components(links.unionByName(more).unionByName(same.select("a", "b").where("a != b")))
    own = signed.drop("set_key", "bits", "bands")
    out = own.join(found.withColumnRenamed("node", key), key, "left")
    component = F.coalesce("component", F.col(key))
    return out.withColumn("component_id", component).withColumn("kept", F.col(key) == F.col("component_id")).drop("component")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")
