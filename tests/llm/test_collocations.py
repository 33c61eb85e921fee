"""Collocations against a plain count of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marten.llm import collocations as mined
from marten.llm import phrase_trie

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_count(rows, top=2000):
    """All phrases in dictionaries."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = set()
    for lang, f in counts.items():
        inner = defaultdict(int)
        for p, n in f.items():
            if len(p) == 3 and n >= 10:
                for q in (p[:2], p[1:]):
                    inner[q] = max(inner[q], n)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= 10 and not 100 * inner[p] >= 50 * a:
                cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.fixture(scope="module")
def rows():
    # made up for the test: words that like to follow each other, in mixed case, with all kinds of separators
    random = np.random.default_rng(3)
    words = ["the", "The", "of", "a", "über", "x y", "naïve", "日本", "I\x0b", "\x00z", "New", "York", "City", "-", "é" * 40]
    separators = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0c", "! "]
    found = []
    for i in range(400):
        chosen = random.choice(len(words), size=random.integers(0, 60))
        text = "".join(words[w] + separators[random.integers(len(separators))] for w in chosen)
        found.append(([None, "en", "de", "en"][i % 4], text + "New York City hall\tis" * int(i % 3)))
    return [*found, ("en", None), ("en", ""), ("fr", "only once"), ("und", "the of " * 30)]


@pytest.mark.parametrize("limits", [None, (40, 60, 20)])
def test_equals_plain_count(spark, monkeypatch, rows, limits):
    if limits:  # bursts, spills and new vocabularies within a few rows
        for module, name, value in zip((phrase_trie, mined, mined), ("BURST", "HELD", "VOCABULARY"), limits):
            monkeypatch.setattr(module, name, value)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert {tuple(r) for r in mined.collocations(docs, top=25).collect()} == plain_count(rows, 25)


def test_equals_plain_count_on_documents(spark, small_dir):
    docs = mined.read_table(spark, small_dir, "documents")
    expected = plain_count([tuple(r) for r in docs.select("lang", "text").collect()])
    assert len(expected) > 100
    assert {tuple(r) for r in mined.document_collocations(spark, small_dir).collect()} == expected


def test_large_counts_are_exact(spark):
    many = 3_000_000_000_019
    phrases = {
        1: spark.createDataFrame([(1, many), (2, many + 2)], "w1 long, n long"),
        2: spark.createDataFrame([(1, 2, many - 4)], "w1 long, w2 long, n long"),
    }
    row = mined.scored(phrases, 2).first()
    assert row.score == 1_000_000 * (many - 4) ** 2 // (many * (many + 2))


def test_trie_keeps_every_count(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 50)
    random = np.random.default_rng(1)
    trie, expected, got = phrase_trie.PhraseTrie(3), Counter(), Counter()
    for _ in range(40):
        ids = [random.integers(0, 1 << random.integers(1, 21), 100) for _ in range(3)]
        phrases = trie.packed(ids)
        expected.update(zip(*(i.tolist() for i in ids)))
        trie.add(phrases, np.ones(100, dtype=np.int64))
        for run, counts in trie.spilled(900):
            assert (np.diff(run) > 0).all()
            got.update(dict(zip(zip(*(i.tolist() for i in trie.unpacked(run))), counts.tolist())))
    assert len(trie.burst) > 2
    for run, counts in trie.spilled(0):
        got.update(dict(zip(zip(*(i.tolist() for i in trie.unpacked(run))), counts.tolist())))
    assert got == expected


def test_odd_tables(spark):
    docs = spark.createDataFrame([("en", "a b")] * 12, "lang string, text string")
    clashing = docs.withColumns({"n": F.lit("x"), "key": F.lit("y"), "word": F.lit("z")})
    assert [tuple(r) for r in mined.collocations(clashing).collect()] == [("en", 1, "a b", 12, 12, 12, 24, 1_000_000)]
    assert mined.collocations(docs.limit(0)).count() == 0
