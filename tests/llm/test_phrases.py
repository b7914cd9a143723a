"""Phrase mining against plain counting of all phrases."""

import random
import re
from collections import Counter

from rowtide.llm import phrases

SCHEMA = "doc_id long, text string, lang string, SHARD string, f int"


def brute_force(rows, least=30, covered=80, best=2000):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, total = {}, Counter()
    for text, lang in rows:
        counter = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counter.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in known.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i : i + k]] = max(held[p[i : i + k]], a)
        scored = []
        for p, a in known.items():
            if 100 * held[p] < covered * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], start=1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PART_BYTES", 2000)
    draw = random.Random(4)
    vocabulary = ["New", "york", "City", "hall", "é", "É", " ", "a", "b", "c", *(f"w{i}" for i in range(20))]
    rows = []
    for i in range(900):
        words = draw.choices(vocabulary, weights=[40, 30, 20, 20, 9, 9, 3, 9, 9, 9] + [1] * 20, k=draw.randint(0, 60))
        text = "".join(w + draw.choice([" ", " ", "\t", "  ", " ", ". ", "\n", ",", "\r\n"]) for w in words)
        rows.append((text + "in the Middle of it " * (i % 3), draw.choice(["en", "fr", None, "und"])))
    rows += [("same words in all of them", "en")] * 200 + [(None, "en"), ("", None), (" \t", "de"), ("word", "es"), ("x " * 30_000, "en")]
    table = spark.createDataFrame([(i, t, lang, "", 1) for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = phrases.mine_collocations(table)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = [tuple(r) for r in found.collect()]
    expected = brute_force(rows)
    assert len(expected) > 100 and len(found) == len(expected) and set(found) == expected
    few = {tuple(r) for r in phrases.mine_collocations(table, least=60, covered=50, best=7).collect()}
    assert few == brute_force(rows, 60, 50, 7)


def test_no_texts(spark):
    for rows in ([], [(1, None, None, "", 1)], [(1, " .\n", "en", "", 1)]):
        assert phrases.mine_collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0
