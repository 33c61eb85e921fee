"""Hard negatives against a plain search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marten.llm import hard_negatives as mined

VECTOR = "vec_id long, embedding array<float>, label int"


def plain_search(rows, anchors, positives=5, negatives=10):
    """Every product in Python's whole numbers."""
    usable = {
        i: (label, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v])
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    }
    found = set()
    for a in (i for i in usable if anchors(i)):
        label, own = usable[a]
        scores = {i: sum(x * y for x, y in zip(own, v)) for i, (_, v) in usable.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if usable[i][0] == label][:positives]:
            band = [i for i in order if usable[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(a, p, r + 1, i, scores[p], scores[i]) for r, i in enumerate(band[:negatives])}
    return found


@pytest.mark.parametrize("tile_rows", [4096, 40])
def test_equals_plain_search(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(mined, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(mined, "BLOCK_ROWS", 10)
    monkeypatch.setattr(mined, "FIRST_TILES", 3)
    random = np.random.default_rng(5)
    centre = random.normal(size=(4, 20)) + 0.5
    rows = [(i, (centre[i % 4] + random.normal(size=20)).tolist(), int(i % 4)) for i in range(400)]
    rows += [(i, rows[i % 9][1], int(i % 3)) for i in range(400, 440)]  # many equal vectors: ties
    rows += [(500, None, 1), (510, [1.0] * 19 + [None], 1), (520, [float("nan")] * 20, 1), (530, [1.0] * 20, None)]
    rows += [(540, [0.0] * 20, 2), (550, [3e4] * 20, 9)]
    got = mined.hard_negatives(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 10 == 0)
    expected = plain_search(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500
    assert {tuple(r) for r in got.collect()} == expected


def test_odd_rows(spark):
    rows = [
        (1, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [1.0, 1.0], 1), (3, [0.5], 2), (4, [], 2), (None, [1.0], 2),
    ]
    df = spark.createDataFrame(rows, VECTOR).withColumns({"tile": F.lit("x"), "bands": F.lit(1), "numbers": F.lit(2)})
    assert mined.hard_negatives(df, F.col("vec_id") == 1).count() == 0  # the other labels score too little
    near = spark.createDataFrame(rows + [(5, [0.5, 0.5], 3)], VECTOR)
    assert [tuple(r) for r in mined.hard_negatives(near, F.col("vec_id") == 1).collect()] == [
        (1, 2, 1, 5, 131072, 65536)
    ]
    assert mined.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_huge_components_are_exact():
    rows = np.array([[2.0**40, 1.0], [2.0**40, -1.0]])
    anchor = np.array([2.0**15, 3.0])
    assert mined.products(rows, anchor).tolist() == [2**55 + 3, 2**55 - 3]
