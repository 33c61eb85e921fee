"""Hard negatives for contrastive training, found by bounds over vector segments.

Every vector is cut into segments whose mean and deviation are stored with it.
With segments of ``d`` components, the product of two vectors lies within the sum
of ``d * mean * mean`` plus or minus the sum of ``deviation * deviation``.  A search
starts with a few long segments, leaves out the vectors whose bounds show that
they cannot be among the best, goes on with shorter segments, and computes exact
products only for what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marten.llm.common import stored

SEGMENTS = (4, 16, 32)  # segments of a vector, from coarse to fine
TILE_ROWS = 4_096  # vectors searched at once, on average
BLOCK_ROWS = 512  # anchors that search a tile together, on average
FIRST_TILES = 64  # one tile in so many is searched first, to learn which scores are worth reporting
FURTHEST = 1 << 59  # scores beyond are reported as this


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def summary(vectors: np.ndarray) -> np.ndarray:
    """For each number of segments: means times the root of a segment's length, then deviations from the mean."""
    found = []
    for n in SEGMENTS:
        parts = vectors.reshape(len(vectors), n, -1)
        mean = parts.mean(axis=2, keepdims=True)
        found += [mean[:, :, 0] * np.sqrt(parts.shape[2]), np.linalg.norm(parts - mean, axis=2)]
    return np.concatenate(found, axis=1)


def products(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers; beyond 2 ** 53 they are computed with Python's integers."""
    if not len(rows) or np.abs(rows).max() * np.abs(anchor).max() * len(anchor) < 2.0**53:
        return (rows @ anchor).astype(np.int64)
    whole = [int(x) for x in anchor]
    exact = [sum(int(x) * y for x, y in zip(row, whole)) for row in rows]
    return np.array([max(-FURTHEST, min(FURTHEST, x)) for x in exact], dtype=np.int64)


def best_in_bands(
    anchor: np.ndarray, about: np.ndarray, rows: np.ndarray, summaries: np.ndarray, ids: np.ndarray,
    alive: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each band of scores from ``low`` to ``high``: its number and the ``k`` best of the rows ``alive``, with scores.

    Ties go to the smaller id.
    """
    at = 0
    for n in SEGMENTS:
        mean, deviation = slice(at, at + n), slice(at + n, at + 2 * n)
        at += 2 * n
        part = summaries[alive]
        middle, spread = part[:, mean] @ about[mean], part[:, deviation] @ about[deviation]
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # covers the rounding of these steps
        lowest, highest = middle - spread, middle + spread
        reached = low
        if len(alive) >= k:  # the k best rows that are surely within the band score at least this
            sure = np.where((lowest >= low[:, None]) & (highest <= high[:, None]), lowest, -np.inf)
            reached = np.maximum(low, np.partition(sure, -k, axis=1)[:, -k])
        alive = alive[((highest >= reached[:, None]) & (lowest <= high[:, None])).any(axis=0)]
    scores = products(rows[alive], anchor)
    for band in range(len(low)):
        inside = np.flatnonzero((scores >= low[band]) & (scores <= high[band]))
        best = inside[np.lexsort((ids[alive[inside]], -scores[inside]))[:k]]
        yield band, alive[best], scores[best]


def _search(k: int, same_label: bool):
    """The search of one tile by a block of anchors."""

    def search(anchors: pa.Table, tile: pa.Table) -> pa.Table:
        found = [(np.empty(0), np.empty(0), np.empty(0), np.empty(0))]
        if len(anchors) and len(tile):
            ids, labels = tile["vec_id"].to_numpy(), tile["label"].to_numpy()
            rows, summaries = _matrix(tile["numbers"]), _matrix(tile["summary"])
            vectors, abouts = _matrix(anchors["numbers"]), _matrix(anchors["summary"])
            names, own = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            for i, bands in enumerate(anchors["bands"].to_pylist()):
                alive = np.flatnonzero(((labels == own[i]) == same_label) & (ids != names[i]))
                low, high = (np.array([b[end] for b in bands]) for end in ("low", "high"))
                for band, best, scores in best_in_bands(
                    vectors[i], abouts[i], rows, summaries, ids, alive, low, high, k
                ):
                    key = np.full(len(best), bands[band]["key"])
                    found.append((np.full(len(best), names[i]), key, ids[best], scores))
        names = ("anchor_id", "key", "vec_id", "score")
        return pa.table({name: np.concatenate(c).astype(np.int64) for name, c in zip(names, zip(*found))})

    return search


def _best(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors of each anchor and band: ``anchor_id``, ``key``, ``vec_id``, ``score`` and ``rank``.

    ``bands`` of an anchor are (key, low, high).  Anchors and vectors are dealt
    into blocks and tiles of bounded size, and each pair of them is one task's
    work.  A share of the tiles is searched first: the worst score that counts
    there is a lower end for the search of all, so most tiles report nothing.
    """
    tiles = max(1, -(-vectors.count() // TILE_ROWS))
    blocks = max(1, -(-anchors.count() // BLOCK_ROWS))
    dealt = vectors.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)))
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")

    def searched(anchors: DataFrame, every: int) -> DataFrame:
        asking = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))).withColumn(
            "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"), F.lit(every).cast("long")))
        )
        asked = dealt.where(F.col("tile") % every == 0).withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        )
        asking = asking.select(*(F.col(c).alias(c) for c in asking.columns))  # both sides read the same table
        found = (
            asking.groupBy("block", "tile")
            .cogroup(asked.groupBy("block", "tile"))
            .applyInArrow(_search(k, same_label), "anchor_id long, key long, vec_id long, score long")
        )
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    if tiles == 1:
        return searched(anchors, 1)
    reached = (
        searched(anchors, FIRST_TILES)
        .where(F.col("rank") == k)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.map_from_entries(F.collect_list(F.struct("key", F.col("score").cast("double")))).alias("reached"))
    )
    raised = F.transform(
        "bands",
        lambda b: F.struct(
            b["key"].alias("key"),
            F.greatest(b["low"], F.element_at("reached", b["key"])).alias("low"),
            b["high"].alias("high"),
        ),
    )
    return searched(anchors.join(reached, "vec_id", "left").withColumn("bands", raised).drop("reached"), 1)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Comparable vectors in steps of ``1 / scale`` with their segments' means and deviations, one row per id."""
    numbers = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.coalesce(
        ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False)
    )
    rows = (
        vectors.where(usable & F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct("label", numbers.alias("numbers")).alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.label", "row.numbers")
    )
    longest = rows.agg(F.max(F.size("numbers"))).first()[0] or 1
    width = -(-longest // max(SEGMENTS)) * max(SEGMENTS)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("numbers")
            lengths = numbers.value_lengths().to_numpy()
            whole = np.zeros((len(batch), width))
            whole[np.arange(width) < lengths[:, None]] = np.floor(scale * numbers.flatten().to_numpy())
            columns = [batch.column("vec_id"), batch.column("label")]
            for matrix in (whole, summary(whole)):
                ends = np.arange(len(batch) + 1, dtype=np.int32) * matrix.shape[1]
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel())))
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "numbers", "summary"])

    label = rows.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, numbers array<double>, summary array<double>"
    return stored(rows.mapInArrow(summarise, schema), "segment_summaries")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    least_pct: int = 30, most_pct: int = 90, scale: int = 256,
) -> DataFrame:
    """Vectors of other labels that score close to, but clearly below, an anchor's own kind.

    Takes ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    ``vec_id``.  Components are rounded down to steps of ``1 / scale`` and scores
    are products of the whole numbers of steps.  An anchor's positives are its
    ``positives`` best other vectors of the same label.  For each positive the
    result has the ``negatives`` best vectors of other labels that score from
    ``least_pct`` to ``most_pct`` per cent of it, in order of ``rank``:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.  Ties go to the smaller id.

    Rows without an id or a label, without a vector, or with a NULL or non-finite
    component take no part.  Of rows that share an id, the first by label and
    components counts.  Shorter vectors are filled up with zeros.  An empty table,
    an anchor alone in its label and a positive without a match give no row.
    """
    rows = whole_vectors(vectors, scale)
    anchors = rows.where(is_anchor)
    band = F.struct(
        F.lit(0).cast("long").alias("key"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
    )
    liked = stored(_best(anchors.withColumn("bands", F.array(band)), rows, positives, True).drop("key"), "positives")
    score = F.col("score").cast("decimal(20,0)")
    bands = liked.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(
            F.struct(
                F.col("vec_id").alias("key"),
                F.ceil(score * least_pct / 100).cast("double").alias("low"),
                F.floor(score * most_pct / 100).cast("double").alias("high"),
            )
        ).alias("bands")
    )
    found = _best(anchors.join(bands, "vec_id"), rows, negatives, False)
    scores = liked.select("anchor_id", F.col("vec_id").alias("key"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "key"]).select(
        "anchor_id",
        F.col("key").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
