"""Corpus operators on texts: exact results, held-out accuracy and odd rows."""

import hashlib
import os
import re
import sys
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowtide.llm import bpe, minhash, packing, quality_classifier, robust_outliers, secrets, textstats, toxicity
from rowtide.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, SCORE double, Spans string, kept int"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("ten", "sar", "vel", "nod") for c in ("", "s", "ing", "er")]


def prose(seed, n=80):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, an empty and a long text, repeated rows, names that operators use."""
    long = prose(5, 60_000)
    rows = [
        (1, prose(1), "en", "a", 5, 0.5, "x", 1),
        (2, None, "en", None, None, None, None, None),
        (3, "", None, "a", 0, None, None, None),
        (4, long, "en", "a", len(long), None, None, None),
        (None, prose(1), "en", "a", 5, None, None, None),
        (5, " \n\t ", "en", "a", 4, None, None, None),
        (6, "字\x00é 😀 <|endoftext|>", "en", "a", 4, None, None, None),
        (6, "字\x00é 😀 <|endoftext|>", "en", "a", 4, None, None, None),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_rank_file(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


def test_byte_bpe_equals_the_public_encoder(ranks):
    vocabulary = bpe.vocabulary(ranks)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})

    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.one_of(st.text(), st.text(alphabet="abt 's\n  \x1c=", max_size=60)), max_size=5))
    def check(texts):
        found = vocabulary.encode(texts)
        assert [np.frombuffer(f, "<u4").tolist() for f in found] == [public.encode_ordinary(t) for t in texts]
        assert vocabulary.decode(found) == [t.encode() for t in texts]

    check()
    for text in ("a" * 5000, "ab" * 400, " " * 900 + "x", "字" * 300):
        assert np.frombuffer(vocabulary.encode([text])[0], "<u4").tolist() == public.encode_ordinary(text)


def test_encoding_odd_rows(odd, ranks):
    out = bpe.decode_tokens(bpe.encode_texts(odd, ranks, ids="SPANS"), ranks, ids="SPANS").collect()
    assert len(out) == 8
    texts = Counter((r.doc_id, (r.text or "").encode()) for r in odd.collect())
    assert Counter((r.doc_id, bytes(r.decoded)) for r in out) == texts
    ids = Counter((r.doc_id, bytes(r.token_ids)) for r in bpe.encode_texts(odd, ranks).collect())
    both = bpe.encode_and_decode(odd, ranks).collect()
    assert Counter((r.doc_id, bytes(r.token_ids)) for r in both) == ids
    assert Counter((r.doc_id, bytes(r.decoded)) for r in both) == texts
    assert bpe.encode_texts(odd.limit(0), ranks).count() == 0


def test_what_a_worker_remembers_is_bounded(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 5_000)
    monkeypatch.setattr(bpe, "NEW_CHUNKS", 7)
    vocabulary = bpe.Vocabulary(ranks)
    for seed in range(20):
        text = prose(seed, 30) + f" number{seed}"
        assert vocabulary.decode(vocabulary.encode([text])) == [text.encode()]
        assert vocabulary.chunks.size < 20_000 and vocabulary.words.size < 20_000


def brute_repeats(words):
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)})


@settings(max_examples=80, deadline=None)
@given(st.lists(st.sampled_from("ab c\n#".split(" ") + ["d"]), max_size=40))
def test_repeated_words_match_brute_force(words):
    assert textstats.repeated_words(words) == brute_repeats(words)


def test_quality_rules_reject_outliers_only(spark, odd):
    rows = [(i, prose(i), "en", "a") for i in range(300)]
    rows += [(1000 + i, " ".join(w.upper() + "###" for w in prose(i).split()), "en", "a") for i in range(20)]
    judged = robust_outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == set(range(1000, 1020))
    kept = {r.doc_id: r.kept for r in robust_outliers.judge_documents(odd).collect()}
    assert not kept[2] and not kept[3] and not kept[5] and kept[1]
    assert robust_outliers.judge_documents(odd.limit(0)).count() == 0


def balanced_accuracy(scored, labels, column):
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", column).collect()
    shares = [np.mean([r.predicted == v for r in rows if r[column] == v]) for v in (0, 1)]
    return np.mean(shares), len(rows)


def test_classifiers_hold_on_labels_they_have_not_seen(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels")
    quality, n = balanced_accuracy(quality_classifier.quality_scores(spark, folder), labels, "quality")
    toxic, m = balanced_accuracy(toxicity.toxicity_scores(spark, folder), labels, "toxic")
    assert quality > 0.9 and toxic > 0.9 and min(n, m) > 300


def test_classifiers_on_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 1, 1), (4, 0, 0), (None, 1, 1), (3, None, None), (99, 1, 0)], "doc_id long, quality int, toxic int")
    for fit, score in (
        (quality_classifier.fit_quality_model, quality_classifier.score_quality),
        (toxicity.fit_toxicity_model, toxicity.score_toxicity),
    ):
        for some in (labels, labels.limit(0)):
            out = score(odd, fit(odd, some)).collect()
            assert len(out) == 8 and all(0 <= r.score <= 1 for r in out)
        assert score(odd.limit(0), fit(odd.limit(0), labels)).count() == 0


# Credentials made up for the test.
KEY_ID, HEX = "AKIA" + "Q7" * 8, "0a1b" * 10


def test_secrets_match_a_plain_search_and_weak_parts_need_company(spark, odd):
    token = "Zk3" * 12
    texts = [
        f"é😀 Password: 'hunter2hunter2' {KEY_ID} token:short {HEX}",
        f"{KEY_ID} then {token} at https://store.example.com/x",
        f"{token} at https://store.example.com/x",
        f"{KEY_ID} {'far ' * 200} {token} at https://store.example.com/x",
        f"token: token:abcdefghij {HEX}{HEX} AKIA",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.secret_report(secrets.scan_secrets(docs)).collect()}
    for i, text in enumerate(texts):
        spans = []
        for rank, (pattern, group, least) in enumerate(
            [(re.compile(secrets.BASE[0].regex), 2, 8), (re.compile("AKIA[A-Z0-9]+"), 0, 16), (re.compile("[0-9a-f]+"), 0, 32)]
        ):
            spans += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
        listed = ",".join(f"{secrets.BASE[k].kind}:{a}:{b}" for a, k, b in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert "key:" in found[1].spans and "endpoint:" in found[1].spans
    assert found[2].spans == "" and "key:" not in found[3].spans
    hidden = secrets.scan_secrets(docs, keep_text=True).select("doc_id", secrets.redact(F.col("text"), F.col("spans")).alias("t"))
    shown = {r.doc_id: r.t for r in hidden.collect()}
    assert shown[0] == "é😀 [secret]' [secret] token:short [secret]" and shown[2] == texts[2]
    assert secrets.scan_secrets(odd).count() == 8 and secrets.scan_secrets(odd.limit(0)).count() == 0


def test_a_key_is_found_by_its_access_identifier_alone(spark):
    key = "wJ4l+XUtn/" * 4
    texts = [
        f"[default]\naws_access_key_id = {KEY_ID}\naws_secret_access_key = {key}\n",
        f"aws_access_key_id={KEY_ID}\naws_secret_access_key={key}\n",
        f"aws_access_key_id={KEY_ID}\n",
        f"{KEY_ID}/{key}",
        f"{KEY_ID} at https://store.example.com/x",
        f"aws_secret_access_key = {key}",
        f"{key * 20} {KEY_ID}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.scan_secrets(docs, keep_text=True).select("doc_id", secrets.redact(F.col("text"), F.col("spans")).alias("t"))
    assert {r.doc_id: r.t for r in found.collect()} == {
        0: "[default]\naws_access_key_id = [secret]\naws_secret_access_key = [secret]\n",
        1: "aws_access_key_id=[secret]\n[secret]\n",
        2: "aws_access_key_id=[secret]\n",
        3: "[secret]",
        4: "[secret] at https://store.example.com/x",
        5: texts[5],
        6: "[secret] [secret]",
    }


def test_long_runs_are_read_once(spark):
    # A run of a million letters beside an access identifier, with and without a digit at its end.
    texts = [f"{KEY_ID} {'k' * 1_000_000}", f"{KEY_ID} {'k' * 1_000_000}7", f"{KEY_ID} {'k9' * 500_000}://"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: r.spans for r in secrets.secret_report(secrets.scan_secrets(docs)).collect()}
    assert found == {0: "access:0:20", 1: "access:0:20,key:21:1000022", 2: "access:0:20,key:21:1000021"}
    assert time.monotonic() - started < 60


def test_near_duplicates_match_brute_force(spark, odd):
    base = [prose(i, 120).split() for i in range(12)]
    texts = {}
    for i in range(150):
        words, random = list(base[i % 12]), np.random.default_rng(i)
        for at in random.integers(0, 120, i % 5):
            words[at] = f"new{i}"
        texts[i] = " ".join(words)
    texts |= {200: "One two three", 201: "one TWO three", 202: "one two", 203: "", 204: None}
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for _ in range(5):
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = minhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in texts}
    assert minhash.near_duplicates(odd).count() == 8 and minhash.near_duplicates(odd.limit(0)).count() == 0


def test_a_family_of_alike_texts_makes_few_pairs_and_loses_no_link(spark):
    base, rows = prose(1, 150).split(), []
    for i in range(60):
        words, random = list(base), np.random.default_rng(i)
        for at in random.integers(0, 150, i % 9):
            words[at] = f"new{i}"
        rows.append((i, minhash.shingles(" ".join(words)).view(np.int64).tolist()))
    profiles = minhash._profiles(spark.createDataFrame(rows, "id long, shingles array<long>")).cache()
    sides = [profiles.select(F.col("id").alias(c), F.col("profile").alias(f"p_{c}")) for c in ("a", "b")]
    met = sides[0].join(sides[1], F.col("a") < F.col("b")).where(minhash._can_share("p_a", "p_b", 85)).select("a", "b")
    sets = {i: set(found) for i, found in rows}
    alike = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    found = {(r.a, r.b) for r in met.collect()}
    assert alike <= found and len(found) < 1.3 * len(alike) < 1000


def test_an_id_with_several_texts_is_linked_by_each_of_them(spark):
    first, second = prose(1), prose(2)
    rows = [(1, first), (1, second), (2, first + " end"), (3, second + " end"), (4, prose(3)), (2, first + " end")]
    for some in (rows, rows[::-1]):
        found = minhash.near_duplicates(spark.createDataFrame(some, "doc_id long, text string").coalesce(1)).collect()
        assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_bands_miss_few_pairs_at_any_threshold():
    assert minhash.band_rows(85) == 7
    for percent in (50, 70, 80, 85, 90, 100):
        rows = minhash.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (minhash.PERMUTATIONS // rows) < 1e-5


def test_packing_places_every_token_once(spark, odd):
    definition = packing.read_definition(None)
    tokenizer = Tokenizer.from_str(definition)
    out = packing.pack_documents(odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()
    for row in odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        cut = [np.array(ids[k : k + 4096], "<u4") for k in range(0, len(ids), 4096)]
        pieces = sorted((p for p in out if p.doc_id == row.doc_id), key=lambda p: p.piece)
        assert [(p.start, p.length, p.ids_crc32) for p in pieces] == [(4096 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cut)]
    at = {}
    for p in sorted(out, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == at.get(p.sequence_id, 0)
        at[p.sequence_id] = p.offset + p.length
    assert max(at.values()) <= 4096 and packing.pack_documents(odd).count() == len(out) + 2
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_parts_shared_by_words_are_tokenised_once():
    words = packing.WordTokenizer(packing.read_definition(None))
    # Made-up words: contractions, digits, accents, a special token and characters outside the plain ones.
    texts = ["Word, word! WORD", None, "", "it's ''s '5t I'LL", "l'été 12½ İx ñ\u0303", "a<|endoftext|>b word\u00a0word", "字 Σας …word…"]
    expected = [words.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    found = words.encode(pa.array(texts[:1]))
    assert set(words.known) - {"", "\n"} == {"word", ",", "!"}
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found + words.encode(pa.array(texts[1:]))] == expected


def test_steps_leave_no_words_in_python_workers(spark):
    # "quorvex" is made up, so that no other text holds it.
    docs = spark.createDataFrame([(i, "quorvex " + prose(i)) for i in range(20)], "doc_id long, text string")
    definition = packing.read_definition(None)
    toxicity.score_toxicity(docs, (np.array([1]), np.array([1.0]))).collect()
    minhash.near_duplicates(docs).collect()
    packing.token_pieces(docs, definition).collect()

    def look(batches):
        modules = [vars(m) for name, m in list(sys.modules.items()) if name.startswith("rowtide.")]
        stores = [packing.word_tokenizer(definition).known, *(v for m in modules for v in m.values() if isinstance(v, dict))]
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum("quorvex" in store for store in stores)])], ["held"])

    assert {r.held for r in spark.range(0, 64, 1, 64).mapInArrow(look, "held long").collect()} == {0}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(1, 4096), min_size=1, max_size=80))
def test_patterns_cover_the_histogram(lengths):
    counts = np.bincount(lengths, minlength=4097)
    used = np.zeros_like(counts)
    for pattern, times in packing.pack_by_prices(counts):
        assert sum(length * n for length, n in pattern.items()) <= 4096
        for length, n in pattern.items():
            used[length] += n * times
    assert (used == counts).all()
