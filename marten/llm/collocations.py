"""Phrases whose words stand together far more often than apart.

Phrases are counted length by length.  Tasks count in a trie (``phrase_trie``)
and hand over sorted runs of whole subtrees, which are added up in partitions by
the phrases' first words.  A phrase can only be frequent if the shorter ones in it
are, so each pass leaves out what a bit map of the last one rules out.  The map's
size is fixed: phrases that share a bit cost time, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marten.llm.common import stored, text_slices
from marten.llm.phrase_trie import HELD, PhraseTrie
from marten.session import read_table

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
MAP_BITS = 26  # the bit map of frequent phrases has 2 ** 26 bits, 8 MB
MAP_PART = 1 << 15  # bits in one value of Spark's bitmap functions
VOCABULARY = 1 << 20  # distinct words a task numbers before it starts anew
BUCKETS = 64  # parts a language is ranked in first


def words_of(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the number of the piece each is in; pieces end at punctuation and line ends."""
    raw = np.frombuffer("\n".join(texts).encode("utf-8").translate(LOWER), dtype=np.uint8)
    line_end = raw == 10
    inside = ~(line_end | (raw == 32))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers), np.cumsum(line_end, dtype=np.int32)[starts]


class Vocabulary:
    """Numbers for a task's words, and the keys that stand for them everywhere: a hash of language and word."""

    def __init__(self, seed: int) -> None:
        self.seed = seed
        self.ids: dict[tuple[str, bytes], int] = {}
        self.keys = np.empty(0, dtype=np.int64)

    def ids_of(self, lang: str, words: pa.Array) -> np.ndarray:
        coded = words.dictionary_encode()
        distinct, known = coded.dictionary.to_pylist(), len(self.ids)
        found = [self.ids.setdefault((lang, word), len(self.ids)) for word in distinct]
        seed = xxhash.xxh3_64_intdigest(lang, seed=self.seed)
        fresh = [xxhash.xxh3_64_intdigest(word, seed=seed) for word, i in zip(distinct, found) if i >= known]
        self.keys = np.concatenate((self.keys, np.array(fresh, dtype=np.uint64).view(np.int64)))
        return np.array(found, dtype=np.int64)[coded.indices.to_numpy()]


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language at a time, from batches of (lang, text)."""
    for batch in batches:
        for part, texts in text_slices(batch, 1):
            groups: dict[str, list[str]] = {}
            for lang, text in zip(part.column(0).to_pylist(), texts):
                groups.setdefault(lang, []).append(text)
            yield from groups.items()


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``word``, ``key`` and ``n`` for all words of (lang, text) rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, counts = Vocabulary(seed), np.zeros(0, dtype=np.int64)

        def counted() -> pa.RecordBatch:
            langs, words = zip(*vocabulary.ids)
            columns = [pa.array(langs), pa.array(words, pa.binary()).cast(pa.string()), vocabulary.keys, counts]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "word", "key", "n"])

        for lang, texts in by_language(batches):
            ids = vocabulary.ids_of(lang, words_of(texts)[0])
            more = np.bincount(ids, minlength=len(vocabulary.ids))
            more[: len(counts)] += counts
            counts = more
            if len(vocabulary.ids) > VOCABULARY:
                yield counted()
                vocabulary, counts = Vocabulary(seed), np.zeros(0, dtype=np.int64)
        if vocabulary.ids:
            yield counted()

    found = docs.mapInArrow(count, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def keys(length: int, start: int = 1) -> list[str]:
    """Names of the columns that hold a phrase's word keys."""
    return [f"w{i}" for i in range(start, start + length)]


def bit_map(frequent: DataFrame, length: int) -> np.ndarray:
    """A bit for every phrase of a table; several may share one.  At most ``2 ** MAP_BITS`` bits reach the driver."""
    place = F.col("w1")
    for name in keys(length)[1:]:
        place = F.shiftleft(place, 1).bitwiseXOR(F.col(name))
    place = place.bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    parts = (
        frequent.select(F.shiftright(place, MAP_PART.bit_length() - 1).alias("part"), (place % MAP_PART).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    found = np.zeros((1 << MAP_BITS) // 8, dtype=np.uint8)
    for part, bits in parts.collect():
        at = part * MAP_PART // 8
        found[at : at + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return found


def set_in(bits: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    """Which phrases, given by their words' keys, have their bit set."""
    place = parts[0]
    for part in parts[1:]:
        place = (place << 1) ^ part
    place = place & ((1 << MAP_BITS) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def count_phrases(docs: DataFrame, length: int, shorter: DataFrame, seed: int) -> DataFrame:
    """``w1`` to ``w<length>`` and ``n`` for the phrases of (lang, text) rows that may be frequent.

    ``shorter`` has the frequent phrases with one word less.
    """
    bits = docs.sparkSession.sparkContext.broadcast(bit_map(shorter, length - 1))
    names = [*keys(length), "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, trie = Vocabulary(seed), PhraseTrie(length)

        def runs(most: int) -> Iterator[pa.RecordBatch]:
            for phrases, counts in trie.spilled(most):
                columns = [vocabulary.keys[ids] for ids in trie.unpacked(phrases)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, counts)], names=names)

        for lang, texts in by_language(batches):
            words, piece = words_of(texts)
            ids = vocabulary.ids_of(lang, words)
            if len(ids) >= length:
                own = vocabulary.keys[ids]
                last = len(ids) - length + 2  # of the shorter phrases
                likely = set_in(bits.value, [own[k : last + k] for k in range(length - 1)])
                at = np.flatnonzero(likely[:-1] & likely[1:] & (piece[: last - 1] == piece[length - 1 :]))
                trie.add(trie.packed([ids[at + k] for k in range(length)]), np.ones(len(at), dtype=np.int64))
                yield from runs(HELD)
            if len(vocabulary.ids) > VOCABULARY:
                yield from runs(0)
                vocabulary, trie = Vocabulary(seed), PhraseTrie(length)
        yield from runs(0)

    found = docs.mapInArrow(count, ", ".join(f"{name} long" for name in names))
    return found.repartition("w1", "w2").groupBy(*keys(length)).agg(F.sum("n").alias("n"))


def words_with_keys(docs: DataFrame) -> tuple[DataFrame, int]:
    """Counts of all words, with a seed under which no two words have the same key."""
    seed = 0
    while True:
        words = stored(count_words(docs, seed), "words")
        if words.groupBy("key").count().where("count > 1").isEmpty():
            return words, seed
        seed += 1


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Counts of all words, and by length the phrases of (lang, text) rows that occur ``least`` times or more."""
    words, seed = words_with_keys(docs)
    found = {1: words.where(F.col("n") >= least).select(F.col("key").alias("w1"), "n")}
    for length in range(2, longest + 1):
        counted = count_phrases(docs, length, found[length - 1], seed)
        found[length] = stored(counted.where(F.col("n") >= least), "phrases")
    return words, found


def part_counts(phrases: DataFrame, start: int, length: int, name: str) -> DataFrame:
    """A table of phrases, named so that it joins with longer phrases at their word ``start``."""
    return phrases.select(
        *(F.col(old).alias(new) for old, new in zip(keys(length), keys(length, start))), F.col("n").alias(name)
    )


def scored(phrases: dict[int, DataFrame], length: int) -> DataFrame:
    """Phrases of one length with ``a``, and ``l``, ``r`` and ``score`` of the cut that scores lowest."""
    found = phrases[length].withColumnRenamed("n", "a")
    cuts = []
    for k in range(1, length):
        found = found.join(part_counts(phrases[k], 1, k, f"left{k}"), keys(k))
        found = found.join(part_counts(phrases[length - k], k + 1, length - k, f"right{k}"), keys(length - k, k + 1))
        a, left, right = (F.col(c).cast("decimal(16,0)") for c in ("a", f"left{k}", f"right{k}"))
        # whole-number division of decimals with up to 38 digits
        score = F.call_function("div", (a * a).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"), left * right)
        cuts.append(F.struct(score.alias("score"), F.lit(k), F.col(f"left{k}").alias("l"), F.col(f"right{k}").alias("r")))
    lowest = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return found.withColumn("cut", lowest).select(*keys(length), "a", "cut.l", "cut.r", "cut.score")


def covered(phrases: dict[int, DataFrame], length: int) -> DataFrame | None:
    """The highest count of a longer phrase around each phrase of one length."""
    around = None
    for longer in range(length + 1, max(phrases) + 1):
        for start in range(1, longer - length + 2):
            inner = (F.col(old).alias(new) for old, new in zip(keys(length, start), keys(length)))
            part = phrases[longer].select(*inner, "n")
            around = part if around is None else around.unionByName(part)
    return None if around is None else around.groupBy(*keys(length)).agg(F.max("n").alias("around"))


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2_000, covered_pct: int = 50
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language whose words attract each other most.

    Takes ``lang`` and ``text``.  Letters A to Z are lower-cased; words are what
    stands between spaces, tabs, line ends and ``.,;:!?``, and phrases don't cross
    the last two.  A phrase that occurs ``a`` times, at least ``least``, is cut
    into two parts that occur ``l`` and ``r`` times; the cut with the lowest
    ``1000000 * a * a / (l * r)``, rounded down, gives its ``score``.  A phrase goes
    if a longer one around it occurs ``covered_pct`` per cent as often or more.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  Ties go to the higher ``a``, then to the phrase that
    sorts first by its bytes.

    A NULL text is empty, and a NULL ``lang`` counts as ``und``.  Repeated rows all
    count, further columns are ignored, and an empty table gives no row.
    """
    source = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words, phrases = frequent_phrases(source, longest, least)
    candidates = []
    for length in range(2, longest + 1):
        found = scored(phrases, length)
        around = covered(phrases, length)
        if around is not None:
            hidden = F.coalesce(F.col("around") * 100 >= F.col("a") * covered_pct, F.lit(False))
            found = found.join(around, keys(length), "left").where(~hidden)
        for i, key in enumerate(keys(length)):
            named = [F.col("key").alias(key), F.col("word").alias(f"word{i}")] + ["lang"] * (i == 0)
            found = found.join(words.where(F.col("n") >= least).select(*named), key)
        phrase = F.concat_ws(" ", *(f"word{i}" for i in range(length)))
        candidates.append(found.select("lang", phrase.alias("phrase"), "a", "l", "r", "score"))
    every = candidates[0]
    for more in candidates[1:]:
        every = every.unionByName(more)
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS))
    best = (
        every.withColumn("bucket", bucket)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "bucket").orderBy(*order)))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= top)
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(read_table(spark, folder, "documents"))
