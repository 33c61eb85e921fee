"""Packing of tokenized documents into training sequences of fixed length.

Pieces of documents are dealt into groups with the same mix of lengths, each packed
by best-fit decreasing.  Full sequences are final.  The pieces of the others, from all
groups, are dealt anew and packed again, for as long as that saves sequences.
Dual-feasible functions give a lower bound on the sequences that any packing needs;
once the sequences left meet it, they are certified and stay.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.common import stored, text_slices, tokenizer_file
from marten.session import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
GROUP_PIECES = 8_000


def tokenized_pieces(
    docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, tokenizer_dir: str | None = None
) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``capacity``.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start``, ``length`` and the
    CRC-32 of its ids as little-endian unsigned 32-bit numbers.  NULL and empty
    texts consist of ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from marten.llm.word_pieces import WordEncoder

        encoder = WordEncoder(tokenizer_file(VOCABULARY, tokenizer_dir))
        close = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for rows, texts in text_slices(batch, 1, 1 << 20):
                out = []
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                    ids += close
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        out.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs at least."""
    return counted_bound(np.bincount(lengths, minlength=capacity + 1), capacity)


def counted_bound(count: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs at least, by dual-feasible functions.

    ``count`` holds the number of pieces of each length from 0 to ``capacity``.

    Two families are used.  The first drops lengths under a limit and counts
    those over the capacity less that limit as whole sequences; the second
    rounds every length down to a multiple of 1/k of a sequence, k + 1 being
    the number of such parts the capacity is divided into.
    """
    number = np.concatenate(([0], np.cumsum(count)))  # number[i]: lengths under i
    total = np.concatenate(([0], np.cumsum(count * np.arange(capacity + 1))))
    limit = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - limit + 1]
    best = int(np.max(-(-(whole * capacity + total[capacity - limit + 1] - total[limit]) // capacity)))
    sizes = np.arange(capacity + 1)
    for k in range(1, 13):
        parts, rest = np.divmod((k + 1) * sizes, capacity)
        # in units of 1 / (k * capacity): a length that is a whole number of parts keeps its own size
        value = np.where(rest == 0, k * sizes, parts * capacity)
        best = max(best, -(-int(count @ value) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: the bin and offset of each length, and the number of bins."""
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when a bin with room r exists
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room]
            place = own.pop()
            if not own:
                rooms ^= 1 << room
        else:
            place, room = used, capacity
            used += 1
        bins[i], offsets[i] = place, capacity - room
        if room > size:
            own = by_room.setdefault(room - size, [])
            own.append(place)
            rooms |= 1 << (room - size)
    return bins, offsets, used


def _filler(turn: int, capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one group and marks the rows of full sequences, whose place is final."""

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, offsets, used = best_fit(lengths, capacity)
        full = np.bincount(bins, weights=lengths, minlength=used) == capacity
        rows["sequence_id"] = (turn << 56) + (int(rows["pack_group"].iloc[0]) << 24) + bins
        rows["offset"] = offsets
        rows["settled"] = full[bins]
        return rows.drop(columns="pack_group")

    return fill


def _dealt(pieces: DataFrame, groups: int) -> DataFrame:
    """Add ``pack_group``, dealing the pieces one by one in order of length so that all groups get the same mix."""
    own = pieces.columns
    # equal lengths are spread by a hash; the full order makes a repeated task deal alike
    order = ["length", F.xxhash64(*own), *[c for c in own if c != "length"]]
    in_order = pieces.repartitionByRange("length", F.xxhash64(*own)).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + F.spark_partition_id()
    return in_order.withColumn("pack_group", F.pmod(place, F.lit(groups)).cast("long"))


def _certified(rest: DataFrame, used: int, capacity: int) -> bool:
    """Whether no packing of ``rest`` needs fewer than ``used`` sequences."""
    count = np.zeros(capacity + 1, dtype=np.int64)
    for row in rest.groupBy("length").count().collect():  # no more rows than the capacity
        count[row["length"]] = row["count"]
    return used <= counted_bound(count, capacity)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps.  ``pieces`` should be a
    stored table, since every round reads rows again.  An empty table gives an
    empty result.
    """
    own = pieces.columns
    schema = pieces.schema.simpleString()[len("struct<") : -1]
    kept: list[DataFrame] = []
    rest = pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    left, before, turn = rest.count(), None, 0
    while left:
        groups = math.ceil(left / group_pieces)
        packed = stored(
            _dealt(rest.select(*own), groups).groupBy("pack_group").applyInPandas(
                _filler(turn, capacity), f"{schema},sequence_id:bigint,offset:bigint,settled:boolean"
            ),
            "packing",
        )
        totals = packed.groupBy("settled").agg(F.count(F.lit(1)).alias("pieces"), F.count_if(F.col("offset") == 0).alias("sequences"))
        found = {row.settled: row for row in totals.collect()}
        if before is not None and sum(row.sequences for row in found.values()) >= before:
            break  # dealing the pieces anew saved nothing: the earlier places stand
        kept.append(packed.where("settled").drop("settled"))
        rest = packed.where("NOT settled").drop("settled")
        left, before = (found[False].pieces, found[False].sequences) if False in found else (0, 0)
        if groups == 1 or _certified(rest, before, capacity):
            break
        turn += 1
    for part in kept:
        rest = rest.unionByName(part)
    return rest


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    NULL and empty texts are packed as their closing id alone.  Rows that share an
    id are packed each by itself, and an empty table gives an empty result.
    """
    return pack(stored(tokenized_pieces(docs, tokenizer_dir=tokenizer_dir), "pieces"))
