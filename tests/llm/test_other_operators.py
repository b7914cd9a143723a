"""URL filters, chat formatting, embedding links and the pipeline."""

import numpy as np

import corpus_pipeline
from rowtide.llm import conversations, embedding_join, url_filter
from rowtide.llm.components import connected_components


def test_urls(spark):
    urls = [
        ("HTTPS://WWW.Example.com/en/a?x#y", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/a", "m.example.com", "/en/a", "example.com/en/", "block"),
        ("http://notexample.com/en/a", "notexample.com", "/en/a", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://a.net/es/1", "a.net", "/es/1", "net/es/", "block"),
        ("http://cheap-pills.a.net/en/1", "cheap-pills.a.net", "/en/1", None, "block"),
        ("http://a.net/pills/cheap", "a.net", "/pills/cheap", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    rows = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls * 2)], "page_id long, url string, Host string")
    found = {r.page_id: tuple(r)[2:] for r in url_filter.filter_urls(rows, *url_filter.rule_tables(spark)).collect()}
    assert found == {i: u[1:] for i, u in enumerate(urls * 2)}
    assert url_filter.filter_urls(rows.limit(0), *url_filter.rule_tables(spark)).count() == 0


def test_patterns_without_tokens_and_with_capitals_apply(spark):
    rules = [(r"/\d{5}$", []), (r"[?&]track=", ["Track"]), (r"!!", None), (r"/never/", ["absent"])]
    urls = ["http://a.b/12345", "http://a.b/x?TRACK=1", "http://a.b/!!", "http://a.b/fine", None]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_filter.filter_urls(rows, *url_filter.rule_tables(spark, [("none", "/", "block")], rules)).collect()
    assert [r.verdict for r in sorted(found)] == ["block", "block", "block", "allow", "allow"]


def test_snapshots_collapse_to_the_longest_conversation(spark):
    # Chat turns made up for the test.
    talk = [("user", "hi"), ("assistant", None), ("user", "<|end|> bye"), (None, "")]
    logged = {1: talk[:1], 2: talk[:3], 3: talk, 4: talk, 5: [("user", "hi"), ("user", None)], 6: [("assistant", "hi")], None: talk}
    rows = [(c, i, role, text) for c, turns in logged.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows + rows[:2], "conv_id long, turn int, role string, text string")
    out = {r.conv_id: r.text for r in conversations.format_conversations(df).collect()}
    assert set(out) == {3, 5, 6}
    assert out[3] == "<|user|>\nhi\n<|end|>\n<|assistant|>\n\n<|end|>\n<|user|>\n< |end|> bye\n<|end|>\n<||>\n\n<|end|>\n"
    assert conversations.format_conversations(df.limit(0)).count() == 0


def test_embedding_links_match_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 16))
    vectors = np.repeat(centres, 40, axis=0) + random.normal(size=(1200, 16)) * np.repeat(random.uniform(0, 0.2, 30), 40)[:, None]
    vectors = np.round(vectors, 3).astype("f4")
    vectors[100:110] = vectors[100]
    labels = [int(i % 3) if i % 50 else None for i in range(1200)]
    rows = [(i, v.tolist(), labels[i], "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, 1, "x"), (2001, [0.0] * 16, 1, "x"), (2002, [float("nan")] * 16, 1, "x"), (2003, [1.0, None] * 8, 1, "x"), (2004, [1.0], 1, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, N_LINKS string")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    known = np.array([-1 - i if v is None else v for i, v in enumerate(labels)])
    close = (unit @ unit.T >= 0.98) & (known[:, None] == known)
    np.fill_diagonal(close, False)
    group = np.arange(1200)
    for _ in range(50):
        group = np.minimum(group, np.where(close, group, 9999).min(axis=1))
    expected = {i: (int(n), int(g)) for i, (n, g) in enumerate(zip(close.sum(axis=1), group, strict=True))}
    expected |= {i: (0, i) for i in range(2000, 2005)}
    found = embedding_join.link_embeddings(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert embedding_join.link_embeddings(df.limit(0)).count() == 0


def test_embeddings_of_every_length_are_linked(spark):
    short, long = [1.0, 2.0, 3.0], [3.0, 1.0, 2.0, 5.0, 4.0]
    rows = [(1, short), (2, [1.0, 2.0, 3.01]), (3, [*short, 0.0]), (4, long), (5, [3.0, 1.0, 2.0, 5.0, 4.01]), (6, long), (7, [1.0] * 9)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_join.link_embeddings(df).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7)}
    alone = embedding_join.link_embeddings(df.where("vec_id IN (3, 7)")).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in alone} == {(3, 0, 3, True), (7, 0, 7, True)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, None)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}
    near = texts["a"] + " more"
    rows = [
        (1, texts["a"]), (1, texts["a"]), (2, near), (None, near),  # one group, a repeated row in it
        (None, texts["b"]), (None, texts["b"]), (None, texts["b"] + " more"),  # no ids at all
        (2, texts["c"]), (2, texts["d"]),  # an id shared by different documents
        (7, texts["e"]), (8, None), (9, ""),
    ]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    without_id = [t for i, t in kept if i is None]
    assert len(without_id) == 1 and without_id[0].startswith(texts["b"])
    assert sorted((i, t or "") for i, t in kept if i is not None) == sorted(
        [(1, texts["a"]), (2, texts["c"]), (2, texts["d"]), (7, texts["e"]), (8, ""), (9, "")]
    )


def test_copies_from_four_fifths_on_are_dropped(spark):
    rows = []
    for i in range(40):
        words = [f"w{i}x{k}" for k in range(84)]
        changed = [*words[:-8], *(f"new{k}" for k in range(8))]  # 72 of 88 shingles in common
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == set(range(0, 80, 2))


def test_pipeline_stages_keep_the_columns_and_drop_what_they_reject(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.checkpoint()
        assert rows * 0.7 < docs.count() <= rows
        rows = docs.count()
    assert corpus_pipeline.pack_sequences(spark, docs, folder).count() >= rows
