"""Encoders against the libraries, and packing against its bounds."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marten.llm import packing, sentence_pieces, word_pieces

ODD_TEXTS = st.text(
    st.one_of(st.sampled_from("ab 'st\n\t▁<|>Σİéß1,.́　\x00"), st.characters(exclude_categories=["Cs"])), max_size=60
)


@pytest.fixture(scope="module")
def words(vocabulary):
    return word_pieces.WordEncoder(os.path.join(vocabulary, packing.VOCABULARY))


@pytest.fixture(scope="module")
def pieces(vocabulary):
    return sentence_pieces.PieceEncoder(os.path.join(vocabulary, sentence_pieces.MODEL))


def test_word_ids_equal_the_tokenizer(words):
    @settings(max_examples=300, deadline=None)
    @given(st.lists(ODD_TEXTS, max_size=5))
    def check(texts):
        for text, ids in zip(texts, words.encode(texts)):
            expected = words.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected

    check()


def test_piece_ids_equal_the_library(pieces):
    @settings(max_examples=300, deadline=None)
    @given(st.lists(ODD_TEXTS, max_size=5))
    def check(texts):
        assert [ids for ids, _ in pieces.encode(texts)] == pieces.model.encode(texts)

    check()


def test_encoded_documents(spark, sf_dir, documents, vocabulary):
    found = sentence_pieces.encoded_documents(spark, sf_dir).toPandas().set_index("doc_id")
    model = SentencePieceProcessor(model_file=os.path.join(vocabulary, sentence_pieces.MODEL))
    assert len(found) == len(documents)
    for doc_id, text in zip(documents["doc_id"], documents["text"]):
        ids = model.encode(text or "")
        row = found.loc[doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_round_trip_of_null_empty_and_long_texts(make_docs):
    rows = sentence_pieces.round_trip(make_docs([(1, None), (2, ""), (3, "ab " * 50_000), (None, "x")]), keep_ids=True)
    found = {r.doc_id: r for r in rows.collect()}
    assert found[1].n_tokens == found[2].n_tokens == 0 and found[1].ids == []
    assert found[3].decoded_sha256 == hashlib.sha256(b"ab " * 50_000).hexdigest()
    assert sentence_pieces.round_trip(make_docs([])).count() == 0


def check_places(packed, capacity):
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= capacity


def test_packed_documents(spark, sf_dir, documents, vocabulary):
    packed = packing.packed_documents(spark, sf_dir).toPandas()
    check_places(packed, packing.CAPACITY)
    used = packed["sequence_id"].nunique()
    assert used <= packing.lower_bound(packed["length"].to_numpy(), packing.CAPACITY) * 1.01 + 1
    tokenizer = Tokenizer.from_file(os.path.join(vocabulary, packing.VOCABULARY))
    by_doc = dict(list(packed.sort_values("piece").groupby("doc_id")))
    assert len(by_doc) == len(documents)
    for doc_id, text in zip(documents["doc_id"], documents["text"]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for k, row in enumerate(by_doc[doc_id].itertuples()):
            part = ids[k * 4096 : (k + 1) * 4096]
            assert (row.piece, row.start, row.length) == (k, k * 4096, len(part))
            assert row.ids_crc32 == zlib.crc32(part.tobytes())


def test_packing_over_many_groups(spark):
    lengths = np.random.default_rng(3).integers(1, 101, 5_000).tolist()
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "piece long, length long")
    packed = packing.pack(pieces, capacity=100, group_pieces=400).toPandas()
    assert sorted(packed["piece"]) == list(range(5_000))
    check_places(packed, 100)
    _, _, alone = packing.best_fit(np.array(lengths), 100)
    assert packed["sequence_id"].nunique() <= alone + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.integers(1, 60), max_size=40))
    def check(lengths):
        sizes = np.array(lengths, dtype=np.int64)
        _, _, used = packing.best_fit(sizes, 60)
        assert -(-sizes.sum() // 60) <= packing.lower_bound(sizes, 60) <= used

    check()
    assert packing.lower_bound(np.array([31, 31, 31]), 60) == 3
    assert packing.lower_bound(np.array([21] * 6), 60) == 3


def test_packing_of_null_and_empty_texts(make_docs):
    found = packing.pack_documents(make_docs([(1, None), (2, ""), (3, "a")])).toPandas()
    assert sorted(found["length"]) == [1, 1, 2] and found["sequence_id"].nunique() == 1
