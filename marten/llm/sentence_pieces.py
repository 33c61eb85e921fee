"""SentencePiece encoding and decoding with a table of distinct words.

SentencePiece marks white space with a sign of its own.  When no piece of a
model holds that sign behind another character, no merge can cross from one
marked word into the next.  Each distinct marked word is then segmented once,
and a text's ids are those of its words, joined in order.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marten.llm.common import text_slices, tokenizer_file
from marten.session import read_table

MODEL = "piece_bpe_32k.model"
MARK = "▁"
MOST_KEPT = 600_000  # words remembered before the table starts afresh; bounds memory, not results
LONGEST_KEPT = 64
_MARKED_WORD = re.compile(f"[ {MARK}]+[^ {MARK}]*")


class PieceEncoder:
    """Encodes and decodes texts exactly as the library does with the same model."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # the probe also rules out models that fold white space or put no mark before a text
        self.separable = not any(MARK in p.lstrip(MARK) for p in pieces) and self.model.encode(
            "a  b", out_type=str
        ) == self.model.encode("a", out_type=str) + self.model.encode(" b", out_type=str)
        self.ids: dict[str, bytes] = {}
        self.digits: dict[str, str] = {}

    def _learn(self, words: list[str]) -> None:
        # the library puts one mark before a text; a word's first mark is that one
        for word, ids in zip(words, self.model.encode([w[1:] for w in words], num_threads=1)):
            if word in (" ", MARK):  # the text behind the mark is empty
                ids = [self.model.piece_to_id(MARK)]
            self.ids[word] = array("I", ids).tobytes()
            self.digits[word] = "".join([f"{i}," for i in ids])

    def encode(self, texts: list[str]) -> list[tuple[list[int], str]]:
        """Ids of each text, as numbers and as decimal numbers each followed by a comma."""
        if not self.separable:
            return [(ids, "".join([f"{i}," for i in ids])) for ids in self.model.encode(texts, num_threads=1)]
        if len(self.ids) > MOST_KEPT:
            self.ids, self.digits = {}, {}
        split = [_MARKED_WORD.findall(" " + t) if t else [] for t in texts]
        new = list(set().union(*split) - self.ids.keys())
        self._learn(new)
        out = []
        for words in split:
            ids = array("I", b"".join(map(self.ids.__getitem__, words)))
            out.append((ids.tolist(), "".join(map(self.digits.__getitem__, words))))
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.ids[word], self.digits[word]
        return out

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


def round_trip(docs: DataFrame, model_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encode each row's ``text`` and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, SHA-256 digests of the comma-joined decimal
    ids and of the decoded text in UTF-8, and with ``keep_ids`` the ``ids``
    themselves.  NULL counts as the empty text, which has no ids.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids
    types = [pa.int64(), pa.int64(), pa.string(), pa.string()] + [pa.list_(pa.int32())] * keep_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_file(MODEL, model_dir))
        for batch in batches:
            for rows, texts in text_slices(batch, 1, 1 << 20):
                out = []
                for doc_id, (ids, digits) in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                    named = hashlib.sha256(digits[:-1].encode()).hexdigest()
                    read = hashlib.sha256(encoder.decode(ids).encode()).hexdigest()
                    out.append((doc_id, len(ids), named, read) + ((ids,) if keep_ids else ()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every whole document, encoded and decoded again."""
    return round_trip(read_table(spark, folder, "documents"))
