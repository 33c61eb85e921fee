"""Duplicate search against brute force."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from marten.llm import embedding_dedup, line_dedup, order_minhash, spot_signatures
from marten.llm.components import components
from marten.session import read_table


def roots_of(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 300)] + [(1_000, 1_000 + i) for i in range(1, 200)]
    links += [(rng.randrange(2_000, 2_600), rng.randrange(2_000, 2_600)) for _ in range(250)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {i for pair in links if pair[0] != pair[1] for i in pair}
    assert found == roots_of(links, ids)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_vectors(rows, similarity):
    usable = [
        (i, np.array(v, dtype=float), label)
        for i, v, label in rows
        if v is not None and label is not None and None not in v and np.isfinite(np.array(v, dtype=float)).all() and any(v)
    ]
    links = [
        (a[0], b[0])
        for k, a in enumerate(usable)
        for b in usable[k + 1 :]
        if a[2] == b[2] and a[1] @ b[1] / (np.linalg.norm(a[1]) * np.linalg.norm(b[1])) >= similarity
    ]
    count = {r[0]: 0 for r in rows}
    for a, b in links:
        count[a] += 1
        count[b] += 1
    root = roots_of(links, count)
    return {i: (count[i], root[i], root[i] == i) for i in count}


def test_near_duplicate_vectors(spark, sf_dir):
    rng = np.random.default_rng(8)
    near = [(10_000 + i, (np.eye(64)[0] + rng.normal(0, 0.04, 64)).tolist(), 1) for i in range(150)]
    odd = [
        (20_001, None, 1), (20_002, [0.0] * 64, 1), (20_003, [float("nan")] * 64, 1), (20_004, [None] + [1.0] * 63, 1),
        (20_005, [1.0] * 64, None), (20_006, [1.0] * 64, None), (20_007, [1.0] * 64, 2), (20_008, [1.0] * 64, 2),
        (20_009, [2.0] * 64, 2), (20_010, [float("inf")] * 64, 1),
    ]
    stored = read_table(spark, sf_dir, "embeddings").toPandas()
    rows = [(int(i), [float(x) for x in v], int(l)) for i, v, l in zip(stored["vec_id"], stored["embedding"], stored["label"])]
    rows += near + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for tile_rows in (4_096, 60):
        found = embedding_dedup.near_duplicate_vectors(vectors, tile_rows=tile_rows).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == brute_vectors(rows, 0.93)
    assert embedding_dedup.near_duplicate_vectors(vectors.limit(0)).count() == 0


def runs(text):
    words = [w for w in re.split(r"[^\w]+|_+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_documents(spark, sf_dir, documents):
    found = order_minhash.near_duplicate_groups(spark, sf_dir).toPandas().set_index("doc_id")["group_id"].to_dict()
    sets = {i: runs(t) for i, t in zip(documents["doc_id"], documents["text"])}
    ids = sorted(sets)
    links = []
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) >= 0.8 * max(len(x), len(y)) and x and len(x & y) >= 0.8 * len(x | y):
                links.append((a, b))
    assert len(links) > 20
    joined = sum(found[a] == found[b] for a, b in links)
    assert joined >= 0.99 * len(links)
    expected = roots_of(links, ids)
    assert sum(found[i] != expected[i] for i in ids) <= 0.005 * len(ids)


def test_copies_unlike_the_central_text_are_found(make_docs):
    # made-up texts: a chain of edits, so that most texts are alike only to their neighbours
    rng = random.Random(3)
    words = [f"w{i}" for i in range(240)]
    texts = []
    for i in range(60):
        words = list(words)
        for at in rng.sample(range(240), 2):
            words[at] = f"v{i}x{at}"
        texts.append(" ".join(words))
    found = order_minhash.near_duplicates(make_docs(list(enumerate(texts)))).collect()
    sets = [runs(t) for t in texts]
    links = [(i, j) for i in range(60) for j in range(i + 1, 60) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert {r.doc_id: r.group_id for r in found} == roots_of(links, range(60))


def test_links_between_groups_join_what_comparing_all_texts_joins(monkeypatch):
    # made-up texts: edited copies of three word lists, and texts with only a passage in common
    monkeypatch.setattr(order_minhash, "RARE", 4)
    monkeypatch.setattr(order_minhash, "TILE_CELLS", 2_000)
    rng = np.random.default_rng(6)
    bases = rng.integers(0, 1 << 32, (3, 150))
    words = []
    for i in range(90):
        text = bases[i % 3].copy()
        text[rng.choice(150, i % 7, replace=False)] = rng.integers(0, 1 << 32, i % 7)
        words.append(np.concatenate([text[:40], rng.integers(0, 1 << 32, 110)]) if i % 10 == 0 else text)
    ids = np.arange(90)
    links = [(i, j) for i in range(90) for j in range(i + 1, 90) if order_minhash.alike(words[i], words[j])]
    assert len(links) > 100
    twice = np.concatenate([ids, ids])
    found = order_minhash.links_between_groups(twice, twice, np.arange(180) < 90, words + words)
    assert all(tuple(sorted(link)) in links for link in found)
    assert roots_of(found, range(90)) == roots_of(links, range(90))
    assert order_minhash.links_between_groups(ids, ids * 0, ids < 45, words) == []
    assert order_minhash.links_between_groups(ids, ids, ids < 0, words) == []


def test_texts_without_company_have_no_near_duplicate(spark):
    # made-up word numbers: edited copies, a short text twice, one of its own and an empty one
    rng = random.Random(9)
    texts = []
    for i in range(40):
        text = list(range(100))
        for at in rng.sample(range(100), i % 8):
            text[at] = 1_000 + 100 * i + at
        texts.append(text)
    texts += [[7, 8], [7, 8], [9, 9, 9], []]
    alone = {r.rep for r in order_minhash.without_company(spark.createDataFrame(list(enumerate(texts)), "id long, words array<int>")).collect()}
    sets = [{tuple(t[k : k + 5]) for k in range(max(1, len(t) - 4))} for t in texts]
    for i, own in enumerate(sets):
        others = set().union(*(s for j, s in enumerate(sets) if j != i))
        assert (i in alone) == (len(own - others) > 0.2 * len(own) + 1e-9)
    assert 0 < len(alone) < len(texts)


def test_near_duplicates_of_odd_rows(make_docs):
    words = [f"w{i}" for i in range(200)]
    text = " ".join(words)
    edited = " ".join(words[:100] + ["new"] + words[101:])
    swapped = " ".join(words[100:] + words[:100])
    docs = make_docs([(5, text), (3, edited), (9, text), (4, swapped), (7, None), (6, ""), (8, "one two"), (2, "one two"), (None, text)])
    found = {r.doc_id: r for r in order_minhash.near_duplicates(docs).collect()}
    assert [found[i].group_id for i in (5, 3, 9, 4, 7, 6, 8, 2)] == [3, 3, 3, 4, 6, 6, 2, 2]
    assert found[3].kept and not found[5].kept
    assert order_minhash.near_duplicates(docs.limit(0)).count() == 0


def test_recurring_lines_are_dropped(make_docs):
    notice = "this work is licensed under version 3 of the licence"
    passage = " ".join(f"p{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    varied = passage.split()
    varied[40] = "other"
    docs = make_docs(
        [
            (1, f"first own line of text here\n{notice}\n{passage}"),
            (2, f"{notice.replace('3', '4')}\nsecond own line of some text\n{' '.join(varied)}\n\nend"),
            (3, "a single line that nobody else has at all\nshort line\na single line that nobody else has at all"),
            (4, "short line"), (5, None), (6, ""), (7, notice), (None, notice),
        ]
    )
    found = {r.doc_id: r for r in line_dedup.drop_recurring_lines(docs).collect()}
    rows = {r.doc_id: r.text for r in docs.collect()}
    assert found[2].text == "second own line of some text\n\nend" and found[2].dropped_lines == 2
    assert found[7].text == "" and found[7].source is None
    assert found[4].text == "" and found[4].dropped_lines == 1
    assert all(found[i].text == rows[i] and found[i].dropped_lines == 0 for i in (1, 3, 5, 6, None))
    assert line_dedup.drop_recurring_lines(docs.limit(0)).count() == 0


def test_recurring_short_and_unspaced_lines_are_dropped(make_docs):
    # made-up texts
    passage = "本站所有文章均由作者授权发布未经许可不得以任何形式转载或者复制"
    docs = make_docs([(1, f"All rights reserved.\n\n{passage}\nPage 3"), (2, f"{passage}\n\nown\nAll rights reserved.\nPage 4")])
    found = {r.doc_id: r for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert found[1].dropped_lines == 0
    assert found[2].text == "\nown\nPage 4" and found[2].dropped_lines == 2


def test_lines_with_several_variable_fields_are_dropped(make_docs):
    # made-up texts
    line = "this story was sent in by {} who lives near {} and reads our paper every single week"
    far = "this story was sent in by {0} who {0} near {0} and {0} our paper every single week"
    docs = make_docs(
        [(1, line.format("Ann", "Leeds")), (2, line.format("Bob", "York")), (3, far.format("nobody")), (4, "own\n" + line.format("Cid", "Hull"))]
    )
    found = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert found == {1: line.format("Ann", "Leeds"), 2: "", 3: far.format("nobody"), 4: "own"}


def test_varied_lines_match_a_comparison_of_all_pairs(make_docs):
    # made-up words: edited copies of one line, from none to half of the words changed
    rng = random.Random(4)
    texts = []
    for _ in range(80):
        n = rng.choice([5, 9, 20])
        words = [f"w{chr(97 + i)}" for i in range(n)]
        for at in rng.sample(range(3, n), rng.randint(0, min(n - 3, n // 2))):
            words[at] = rng.choice(["red", "blue", "green"])
        texts.append(words)
    found = {r.doc_id: r.dropped_lines for r in line_dedup.drop_recurring_lines(make_docs([(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        alike = [t for t in texts[:i] if len(t) == len(text) and sum(a != b for a, b in zip(t, text)) <= len(text) // 5]
        assert found[i] == bool(alike)
    assert 0 < sum(found.values()) < 78


def test_lines_of_documents_that_share_an_id(make_docs):
    line = "this very line is found in the first of all documents"
    docs = make_docs([(1, line), (2, f"{line}\nown words of one row"), (2, "a line that nobody else has at all\nsecond"), (2, "x\n" + line)])
    clashing = docs.withColumns({c: F.lit("x") for c in ("doc", "copy", "line_nos", "wording", "leaf", "first")})
    found = sorted((r.doc_id, r.text) for r in line_dedup.drop_recurring_lines(clashing).collect())
    assert found == [(1, line), (2, "a line that nobody else has at all\nsecond"), (2, "own words of one row"), (2, "x")]


def test_lines_that_differ_in_short_numbers(make_docs):
    lines = ["on 3 of 4 days 5 or 6", "on 1 of 2 days 8 or 9", "on 10 of 271 days x8 or 9,", "on some of the days five or six"]
    found = {r.doc_id: r.dropped_lines for r in line_dedup.drop_recurring_lines(make_docs(list(enumerate(lines)))).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 0}


def test_likeness_is_the_share_of_signatures(spark, make_docs):
    words = ["the", "of", "is", "tree", "house", "river", "stone", "cloud"]
    random = np.random.default_rng(8)
    texts = [" ".join(random.choice(words, size=n)) for n in (3, 2000, 5, 40, 900, 0, 7, 60)]
    docs = make_docs(list(enumerate(texts)))
    rows = spot_signatures.fingerprints(docs, 2).orderBy("doc_id").collect()
    prints = [set(r.fingerprint.split(",")) for r in rows]
    for i, row in enumerate(rows):
        following = prints[(i + 1) % len(rows)]
        assert row.near_next == len(prints[i] & following) / len(prints[i] | following)
    assert 0 < min(r.near_next for r in rows if r.near_next) < 0.05


def test_white_space_does_not_hide_recurring_lines(make_docs):
    # made-up texts
    line = "home about contact terms privacy help"
    copies = [line.replace(" ", "\t"), line.replace("about", " about"), f"  {line}\r", line.replace(" ", "\u00a0")]
    docs = make_docs([(1, line), *((i, f"{copy}\n\u00a0\n\t") for i, copy in enumerate(copies, 2))])
    found = {r.doc_id: r for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert found[1].text == line
    assert all(found[i].text == "\u00a0\n\t" for i in range(2, 6))


def test_exact_recurring_lines_over_all_documents(spark, sf_dir, documents):
    found = line_dedup.deduplicated_lines(spark, sf_dir).toPandas().set_index("doc_id")["text"]
    seen = {}
    for doc_id, text in sorted(zip(documents["doc_id"], documents["text"])):
        kept = (found[doc_id] or "").split("\n")
        for line in set((text or "").split("\n")):
            if line.strip() and seen.setdefault(line, doc_id) != doc_id:
                assert line not in kept


def test_fingerprints(spark, sf_dir, documents):
    found = spot_signatures.document_fingerprints(spark, sf_dir).toPandas().set_index("doc_id")
    docs = documents.sort_values("doc_id")
    texts = [t or "" for t in docs["text"]]
    same = {}
    for doc_id, text, after in zip(docs["doc_id"], texts, [*texts[1:], texts[0]]):
        row, half = found.loc[doc_id], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert same.setdefault(text, row.fingerprint) == row.fingerprint
        assert (row.near_edited == 1) == (row.fingerprint == row.edited_fingerprint)
    assert found["near_edited"].mean() > 0.25 > 0.05 > found["near_next"].mean()
    assert found["fingerprint"].nunique() > 0.99 * len(set(texts))


def test_fingerprints_of_odd_rows(make_docs):
    docs = make_docs([(9, None), (2, "𝒜b"), (5, ""), (7, "the cat sat on the mat and the dog ran")])
    for parts in (1, 3, 50):
        found = {r.doc_id: r for r in spot_signatures.fingerprints(docs, parts).collect()}
        assert [found[i].n_chars for i in (2, 5, 7, 9)] == [2, 0, 38, 0]
        assert found[2].edited_sha256 == hashlib.sha256("𝒜".encode()).hexdigest()
        assert found[5].fingerprint == found[9].fingerprint and found[5].near_edited == 1
    assert spot_signatures.fingerprints(docs.limit(0), 4).count() == 0
