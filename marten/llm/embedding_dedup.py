"""Near-duplicate embeddings by quantised tile products.

Vectors with equal labels are compared tile by tile.  Each vector is scaled to
length 1 and rounded to 8-bit integers, and the length of what rounding lost is
kept, so a tile product brackets every cosine.  Only pairs whose bracket
reaches the threshold are computed again from the original vectors in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.common import stored
from marten.llm.components import components
from marten.session import read_table

SIMILARITY = 0.93
TILE_ROWS = 4_096  # rows of a label dealt into one tile, on average
BLOCK = 1_024  # rows multiplied at once within a pair of tiles


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, scale and length of the rounding loss of each vector scaled to length 1."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    loss = np.linalg.norm(unit - scale[:, None] * whole, axis=1)
    return whole.astype(np.int8), scale, loss + 1e-12  # the constant covers the rounding of these steps


def linked_pairs(a: np.ndarray, b: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of ``a`` and ``b`` with a cosine of at least ``similarity``, block by block."""
    qa, sa, la = quantised(a)
    qb, sb, lb = quantised(b)
    na, nb = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    # sums of 8-bit products stay exact in single precision up to 2 ** 24
    exact = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    for i in range(0, len(a), BLOCK):
        rows = slice(i, i + BLOCK)
        left = qa[rows].astype(exact)
        for j in range(0, len(b), BLOCK):
            cols = slice(j, j + BLOCK)
            near = (left @ qb[cols].astype(exact).T) * sa[rows, None] * sb[None, cols]
            # |a.b - a'.b'| <= |a - a'| |b'| + |a| |b - b'|, and |b'| <= 1 + |b - b'|
            near += la[rows, None] * (1 + lb[None, cols]) + lb[None, cols]
            x, y = np.nonzero(near >= similarity)
            x, y = x + i, y + j
            keep = np.empty(len(x), dtype=bool)
            for k in range(0, len(x), 1 << 18):
                part = slice(k, k + (1 << 18))
                dots = np.einsum("ij,ij->i", a[x[part]], b[y[part]])
                keep[part] = dots / (na[x[part]] * nb[y[part]]) >= similarity
            yield x[keep], y[keep]


def _compare(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of one pair of tiles: per vector their number and the smallest id linked with it here."""
    rows = rows.sort_values("rep", ignore_index=True)
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    copies = rows["copies"].to_numpy()
    first = np.flatnonzero((rows["tile"] == rows["low"]).to_numpy())
    second = np.flatnonzero((rows["tile"] == rows["high"]).to_numpy())
    within = rows["low"].iloc[0] == rows["high"].iloc[0]
    links = np.zeros(len(rows), dtype=np.int64)
    root = np.arange(len(rows))
    if len(first) and len(second):
        for x, y in linked_pairs(vectors[first], vectors[second], similarity):
            x, y = first[x], second[y]
            if within:
                x, y = x[x < y], y[x < y]
            links += np.bincount(x, weights=copies[y], minlength=len(rows)).astype(np.int64)
            links += np.bincount(y, weights=copies[x], minlength=len(rows)).astype(np.int64)
            while len(x):  # rows are in order of their ids, so the smallest row stands for a component
                rx, ry = root[x], root[y]
                apart = rx != ry
                x, y, rx, ry = x[apart], y[apart], rx[apart], ry[apart]
                np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
                while (root[root] != root).any():
                    root = root[root]
    linked = links > 0
    ids = rows["rep"].to_numpy()
    return pd.DataFrame({"rep": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``.

    Takes ``vec_id``, ``label`` and ``embedding`` and returns for every row
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` reachable by links) and ``kept``.  A vector that is
    NULL or zero, holds a NULL or non-finite number or has no label links with
    nothing.  Equal vectors are compared once.  Vectors of one label must be of
    one length.
    """
    numbers = F.col("embedding")
    valid = (
        F.col("label").isNotNull()
        & F.coalesce(~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
        & F.coalesce(F.exists(numbers, lambda x: x != 0), F.lit(False))
    )
    named = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(valid, F.col("label")).alias("label"),
        F.xxhash64(numbers).alias("h1"),
        F.xxhash64(F.lit(1), numbers).alias("h2"),
        numbers.cast("array<double>").alias("embedding"),
    )
    key = ["label", "h1", "h2"]
    distinct = stored(
        named.where("label IS NOT NULL AND vec_id IS NOT NULL")
        .groupBy(*key)
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "vectors",
    )
    tiles = stored(distinct.groupBy("label").agg(F.ceil(F.count("*") / tile_rows).alias("tiles")), "tiles")
    dealt = (
        distinct.join(tiles, "label")
        .withColumn("tile", F.pmod(F.xxhash64("rep"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select(
            "label", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
            "tile", "rep", "copies", "embedding",
        )
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, similarity)

    found = stored(
        dealt.groupBy("label", "low", "high").applyInPandas(compare, "rep long, links long, root long"), "vector_links"
    )
    groups = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = stored(
        distinct.drop("embedding")
        .join(counted, "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            *key,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "rep").alias("component_id"),
        ),
        "vector_groups",
    )
    return (
        named.drop("embedding")
        .join(classes, key, "left")
        .select(
            "vec_id",
            F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all near-duplicate embeddings."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
