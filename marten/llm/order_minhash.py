"""Near-duplicate documents by order min-hash.

A sketch takes the two smallest hashes among a text's five-word runs, each run
labelled with its occurrence number, and keeps the two runs in the order in
which the text has them.  Texts agree in a sketch the more often the smaller
their edit distance.  Texts that agree in some sketch are candidates; the
shared share of five-word runs and a banded alignment decide.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.common import stored
from marten.llm.components import components, merged
from marten.session import read_table

RUN = 5  # words
SIMILARITY = 0.8
SKETCHES = 12
SMALL_BUCKET = 8
BLOCK_WORDS = 400_000  # words sketched at once
TILE_WORDS = 200_000  # weight of the texts on each side of a tile; a text weighs its words and TEXT_WEIGHT
TEXT_WEIGHT = 100
TILE_CELLS = 1 << 24  # cells of a matrix held at once
RARE = 32  # texts

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def word_hashes(text: Column) -> Column:
    """A text's lower-case words, letters and digits only, as 32-bit hashes; NULL has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.hash(w))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(33))) * _M2
    return x ^ (x >> np.uint64(33))


def runs_of(words: np.ndarray, run: int = RUN) -> np.ndarray:
    """Hashes of all runs of ``run`` words; a shorter text is one run."""
    padded = words.astype(np.uint64)
    n = max(1, len(padded) - run + 1)
    out = np.full(n, len(padded) if len(padded) < run else run, dtype=np.uint64)
    for k in range(min(run, len(padded))):
        out = _mix(out * _M1 + padded[k : k + n])
    return out


def sketch(lists: list[np.ndarray], sketches: int = SKETCHES, run: int = RUN) -> np.ndarray:
    """One row of ``sketches`` hashes for each non-empty list of words."""
    runs = [runs_of(words, run) for words in lists]
    sizes = np.array([len(r) for r in runs])
    flat = np.concatenate(runs)
    starts = np.cumsum(sizes) - sizes
    who = np.repeat(np.arange(len(runs)), sizes)
    order = np.lexsort((flat, who))
    new = np.ones(len(flat), dtype=bool)
    new[1:] = (flat[order][1:] != flat[order][:-1]) | (who[order][1:] != who[order][:-1])
    at = np.arange(len(flat))
    nth = np.empty(len(flat), dtype=np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    labelled = _mix(flat + nth * _M2)
    out = np.empty((len(runs), sketches), dtype=np.int64)
    for s in range(sketches):
        h = _mix(labelled ^ _mix(np.array([s + 1], dtype=np.uint64)))
        picked = []
        for _ in range(2):
            least = np.minimum.reduceat(h, starts)
            found = np.flatnonzero(h == np.repeat(least, sizes))
            _, first = np.unique(who[found], return_index=True)
            picked.append(found[first])
            h[found[first]] = _TOP
        early, late = np.minimum(*picked), np.maximum(*picked)
        out[:, s] = _mix(_mix(flat[early] + np.uint64(s)) * _M1 + flat[late]).view(np.int64)
    return out


def edit_distance(a: list[int], b: list[int], most: int) -> int | None:
    """Edit distance of two lists if it is at most ``most``, else None.

    The alignment table is cut to a band around the diagonal that ends in its
    last cell, and a column of the band is held in the bits of two numbers.
    """
    if len(a) > len(b):
        a, b = b, a
    shift = len(b) - len(a)
    if shift > most:
        return None
    places: dict[int, list[int]] = {}
    for i, word in enumerate(a):
        places.setdefault(word, []).append(i)
    band = (1 << (2 * most + 1)) - 1
    # bit t is the row ``most - t`` above the diagonal; rows over the table's first fall by one each
    down = (1 << (most + shift)) - 1
    up = band ^ down
    distance = shift
    for column, word in enumerate(b, 1):
        top = column - shift - most - 1
        same = 0
        rows = places.get(word)
        if rows:
            k = bisect_left(rows, top)
            while k < len(rows) and rows[k] <= top + 2 * most:
                same |= 1 << (rows[k] - top)
                k += 1
        diagonal = ((((same & up) + up) ^ up) | same | down) & band
        right_up = down | (band & ~(diagonal | up))
        right_down = diagonal & up
        if column > shift and not diagonal >> most & 1:
            distance += 1
            if distance > most:
                return None
        below = diagonal >> 1
        up = right_down | (band & ~(below | right_up))
        down = below & right_up
    return distance


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether edits to at most ``1 - similarity`` of the longer list's words turn one list into the other."""
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[:short] != b[:short])
    head = int(differs[0]) if len(differs) else short
    differs = np.flatnonzero(a[len(a) - short + head :][::-1] != b[len(b) - short + head :][::-1])
    tail = int(differs[0]) if len(differs) else short - head
    middle_a, middle_b = a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist()
    most = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
    band = min(most, 16 + abs(len(a) - len(b)))
    while edit_distance(middle_a, middle_b, band) is None:  # a narrow band first: most copies differ little
        if band == most:
            return False
        band = min(most, 4 * band)
    return True


def alike(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY, run: int = RUN) -> bool:
    """Whether two lists of words share enough runs and align with few enough edits."""
    left, right = np.unique(runs_of(a, run)), np.unique(runs_of(b, run))
    if min(len(left), len(right)) < similarity * max(len(left), len(right)):
        return False
    shared = len(np.intersect1d(left, right, assume_unique=True))
    if shared < similarity * (len(left) + len(right) - shared):
        return False
    return aligned(a, b, similarity)


def _lists(column: pa.Array) -> list[np.ndarray]:
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.int64) & 0xFFFFFFFF
    ends = column.offsets.to_numpy()
    return [flat[i:j] for i, j in zip(ends[:-1], ends[1:])]


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = _lists(batch.column("words"))
        start = 0
        while start < len(lists):
            end, size = start, 0
            while end < len(lists) and (end == start or size < BLOCK_WORDS):
                size += len(lists[end])
                end += 1
            full = [i for i in range(start, end) if len(lists[i])]
            keys: list = [None] * (end - start)
            if full:
                for i, row in zip(full, sketch([lists[i] for i in full]).tolist()):
                    keys[i - start] = row
            part = batch.slice(start, end - start)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("h1"), part.column("h2"), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "h1", "h2", "keys"],
            )
            start = end


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = [alike(a, b) for a, b in zip(_lists(batch.column("words_a")), _lists(batch.column("words_b")))]
        yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))


def shared_sketches(sketches: DataFrame) -> DataFrame:
    """Buckets of texts that agree in a sketch: ``rep`` and ``keys`` in, ``key``, ``rep`` and bucket size ``n`` out."""
    rows = sketches.select("rep", F.explode("keys").alias("key"))
    buckets = stored(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    return stored(rows.join(buckets, "key"), "occupants")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of texts that share a bucket, distinct, ``a`` < ``b``.

    In a small bucket all texts are paired.  In a larger one each text is paired
    with the bucket's most central one, the text whose sketches are shared most
    widely, so a group of copies costs one pair a copy and not one for every two.
    """
    central = stored(shared.groupBy("rep").agg(F.sum("n").alias("weight")), "weights")
    weighed = shared.where(F.col("n") > SMALL_BUCKET).join(central, "rep")
    hubs = stored(weighed.groupBy("key").agg(F.max(F.struct("weight", "rep")).getField("rep").alias("hub")), "hubs")
    starred = shared.join(hubs, "key").select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b"))
    few = shared.where(F.col("n") <= SMALL_BUCKET).groupBy("key").agg(F.collect_set("rep").alias("reps"))
    paired = few.select("reps", F.explode("reps").alias("a")).select("a", F.explode("reps").alias("b"))
    return starred.unionByName(paired).where("a < b").distinct()


def shared_runs(runs: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Number of runs that each text of ``rows`` shares with each of ``columns``; both are positions in ``runs``."""
    n = len(runs)
    who = np.repeat(np.arange(n), [len(r) for r in runs])
    _, run, texts = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    order = np.argsort(run, kind="stable")
    run, who = run[order], who[order]
    # a run in few texts: count its pairs of texts; one in many: a column of a matrix product
    rare = texts[run] <= RARE
    few, few_who = run[rare], who[rare]
    codes = [few_who[:0]]
    for k in range(1, RARE):
        same = few[k:] == few[:-k]
        codes.append(few_who[:-k][same] * n + few_who[k:][same])
    upper = np.bincount(np.concatenate(codes), minlength=n * n).astype(np.float32).reshape(n, n)
    found = upper[np.ix_(rows, columns)] + upper[np.ix_(columns, rows)].T
    column = np.cumsum(texts > RARE) - 1
    many, many_who = column[run[~rare]], who[~rare]
    width = max(1, TILE_CELLS // n)
    for start in range(0, int((texts > RARE).sum()), width):
        low, high = np.searchsorted(many, [start, start + width])
        has = np.zeros((n, width), dtype=np.float32)
        has[many_who[low:high], many[low:high] - start] = 1
        found += has[rows] @ has[columns].T
    return found


def links_between_groups(
    ids: np.ndarray, roots: np.ndarray, outside: np.ndarray, words: list[np.ndarray], similarity: float = SIMILARITY
) -> list[tuple[int, int]]:
    """Links that join the groups ``roots`` of near duplicates, one for each two groups joined.

    Texts marked ``outside`` are compared with the unmarked ones; a text may occur once with each mark.
    """
    ids, first, at = np.unique(ids, return_index=True, return_inverse=True)
    row, column = np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=bool)
    row[at[outside]], column[at[~outside]] = True, True
    roots, words = roots[first], [words[i] for i in first]
    runs = [np.unique(runs_of(w)) for w in words]
    sizes = np.array([len(r) for r in runs])
    left = np.arange(len(ids))
    while len(left):  # a text with too many runs of its own is like no other text here
        _, run, texts = np.unique(np.concatenate([runs[i] for i in left]), return_inverse=True, return_counts=True)
        common = np.add.reduceat((texts[run] > 1).astype(np.int64), np.cumsum(sizes[left]) - sizes[left])
        able = common >= similarity * sizes[left]
        if able.all():
            break
        left = left[able]
    rows, columns = np.flatnonzero(row[left]), np.flatnonzero(column[left])
    if not len(rows) or not len(columns):
        return []
    shared = shared_runs([runs[i] for i in left], rows, columns)
    rows, columns = left[rows], left[columns]
    either = sizes[rows][:, None] + sizes[columns][None, :] - shared
    a, b = np.nonzero((shared >= similarity * either) & (roots[rows][:, None] != roots[columns][None, :]))
    nearest = np.argsort(-shared[a, b] / either[a, b], kind="stable")
    into: dict[int, int] = {}

    def group(root: int) -> int:
        while root in into:
            root = into[root]
        return root

    links = []
    for i, j in zip(rows[a[nearest]].tolist(), columns[b[nearest]].tolist()):
        one, other = group(int(roots[i])), group(int(roots[j]))
        if one != other and aligned(words[i], words[j], similarity):
            into[one] = other
            links.append((int(ids[i]), int(ids[j])))
    return links


def _linked(tile: pa.Table) -> pa.Table:
    tile = tile.combine_chunks()
    words = [w for chunk in tile.column("words").chunks for w in _lists(chunk)]
    links = links_between_groups(*(tile.column(c).to_numpy() for c in ("rep", "root", "outside")), words)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def without_company(words: DataFrame, similarity: float = SIMILARITY, run: int = RUN) -> DataFrame:
    """``rep`` of texts with so many runs that no other text has that none can be a near duplicate."""
    last = F.greatest(F.size("words") - run + 1, F.lit(1))
    runs = F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("words", i, run))))
    listed = words.select(F.col("id").alias("rep"), runs.alias("runs")).select("rep", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    own = listed.groupBy("run").agg(F.count("*").alias("texts"), F.min("rep").alias("rep"), F.min("size").alias("size")).where("texts = 1")
    return own.groupBy("rep", "size").agg(F.count("*").alias("own")).where(F.col("own") > (1 - similarity) * F.col("size") + 1e-9).select("rep")


def links_across_groups(shared: DataFrame, groups: DataFrame, words: DataFrame) -> DataFrame:
    """Links between texts that share a large bucket and are in different groups so far.

    They are what pairing with the central text alone can miss: two texts alike
    that are both unlike that text.  The texts outside a bucket's largest group
    are compared with all its texts, in tiles of bounded size, each a task's
    work; only the links found leave a tile, never its pairs.  Texts that can
    have no near duplicate are left out first.
    """
    root = groups.select(F.col("node").alias("rep"), "root")
    held = shared.where(F.col("n") > SMALL_BUCKET).join(root, "rep", "left").select("key", "rep", F.coalesce("root", "rep").alias("root"))
    several = held.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    held = stored(held.join(several, "key"), "held")
    words = stored(words.join(held.select(F.col("rep").alias("id")).distinct(), "id", "left_semi"), "held_words")
    alone = stored(without_company(words), "alone")
    weights = words.select(F.col("id").alias("rep"), (F.size("words") + TEXT_WEIGHT).alias("weight"))
    placed = stored(held.join(alone, "rep", "left_anti").join(weights, "rep"), "placed")
    mixed = stored(
        placed.groupBy("key", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("key")
        .agg(F.sum("weight").alias("total"), F.max(F.struct("weight", "root")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select(
            "key",
            F.col("largest.root").alias("largest"),
            F.ceil(F.col("total") / TILE_WORDS).alias("columns"),
            F.ceil((F.col("total") - F.col("largest.weight")) / TILE_WORDS).alias("rows"),
        ),
        "mixed",
    )
    texts = placed.join(mixed, "key")
    spot = F.xxhash64("rep", "key")
    every = texts.select(
        "key", "rep", "root", F.lit(False).alias("outside"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"), F.pmod(spot, "columns").alias("column"),
    )
    outside = texts.where("root <> largest").select(
        "key", "rep", "root", F.lit(True).alias("outside"),
        F.pmod(spot, "rows").alias("row"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column"),
    )
    tiles = every.unionByName(outside).join(words.withColumnRenamed("id", "rep"), "rep")
    return tiles.groupBy("key", "row", "column").applyInArrow(_linked, "a long, b long")


def verified_links(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs whose texts are near duplicates; ``words`` holds ``id`` and ``words``."""
    first = words.select(F.col("id").alias("a"), F.col("words").alias("words_a"))
    second = words.select(F.col("id").alias("b"), F.col("words").alias("words_b"))
    links = pairs.join(second, "b").join(first, "a").select("a", "b", "words_a", "words_b")
    return links.mapInArrow(_verified, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``group_id`` and ``kept`` for every row.

    ``group_id`` is the smallest ``doc_id`` of the group and ``kept`` marks that
    document.  Equal texts are always one group, NULL counting as the empty
    text; different texts are linked if they share at least 80 % of their
    five-word runs and align with edits to at most 20 % of their words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), text.alias("text")
    )
    sketched = stored(
        named.select("doc_id", "h1", "h2", word_hashes(F.col("text")).alias("words")).mapInArrow(
            _sketched, "doc_id long, h1 long, h2 long, keys array<bigint>"
        ),
        "sketches",
    )
    classes = stored(
        sketched.groupBy("h1", "h2").agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys")), "classes"
    )
    shared = shared_sketches(classes.where("rep IS NOT NULL"))
    wanted = stored(shared.select(F.col("rep").alias("id")).distinct(), "wanted")
    words = stored(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text")
        .join(wanted, "id", "left_semi")
        .select("id", word_hashes(F.col("text")).alias("words")),
        "words",
    )
    groups = stored(components(verified_links(stored(candidate_pairs(shared), "pairs"), words)), "first_groups")
    missed = stored(links_across_groups(shared, groups, words), "more_links")
    groups = merged(groups, missed)
    grouped = stored(
        classes.select("h1", "h2", "rep")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select("h1", "h2", F.coalesce("root", "rep").alias("group_id")),
        "groups",
    )
    return (
        sketched.select("doc_id", "h1", "h2")
        .join(grouped, ["h1", "h2"])
        .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
