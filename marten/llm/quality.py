"""Quality scores from supervised subword embeddings.

Every word and every byte n-gram of a text has a learned vector in a hashed
table; a text is the mean of its vectors, and a softmax layer over that mean
gives the probability that the text is good.  Vectors and layer are trained
together by stochastic gradient descent in numpy.  After training the layer is
multiplied into the table, so scoring a text of any length is one lookup and
one sum per feature.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.common import fold_of, labelled_sample, text_slices
from marten.llm.hashing import Features, mean_counts, mean_scores
from marten.session import read_table

FEATURES = Features(orders=(2, 3, 4), words=True, bits=17)
SCALE = 20.0  # the mean of many vectors is short; the softmax layer sees it this many times longer


def _train(rows: list, labels: np.ndarray, dim: int, epochs: int, rate: float) -> np.ndarray:
    """Fit vectors and softmax layer; returns the log-odds of class 1 carried by each slot."""
    rng = np.random.default_rng(5)
    vectors = rng.uniform(-1 / dim, 1 / dim, (FEATURES.size, dim))
    layer = rng.normal(0, 0.1, (dim, 2))
    steps = epochs * len(rows)
    step = 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            now = rate * (1 - step / steps)
            step += 1
            ids, share = rows[i]
            mean = SCALE * (share @ vectors[ids])
            z = mean @ layer
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[i]] -= 1
            back = layer @ p
            layer -= now * np.outer(mean, p)
            vectors[ids] -= now * SCALE * share[:, None] * back
    return SCALE * (vectors @ (layer[:, 1] - layer[:, 0]))


def fit(
    labelled: DataFrame, per_label: int = 1500, longest: int = 20_000, dim: int = 8, epochs: int = 8, rate: float = 0.5
) -> np.ndarray:
    """Learn from ``text`` and ``quality`` (0 or 1); other labels are ignored.

    The model is fitted on the driver on about ``per_label`` texts of each
    label, of at most ``longest`` characters.  Without examples of both labels
    every text scores 0.5.
    """
    sample = labelled_sample(labelled.where(F.col("quality").isin(0, 1)), "quality", per_label, longest)
    labels = sample["quality"].to_numpy(dtype=int)
    if len(set(labels)) < 2:
        return np.zeros(FEATURES.size, dtype=np.float32)
    # both labels weigh alike, however rare one of them is
    rows = [mean_counts(t, FEATURES) for t in sample["text"]]
    often = np.bincount(labels)
    order = np.concatenate([np.resize(np.flatnonzero(labels == k), often.max()) for k in (0, 1)])
    return _train([rows[i] for i in order], labels[order], dim, epochs, rate).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, score: str = "score") -> DataFrame:
    """Add the probability that each row's ``text`` is good; NULL counts as the empty text."""
    table = weights[None]

    @F.pandas_udf("double")
    def good(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        odds = [mean_scores(part, FEATURES, table)[:, 0] for _, part in text_slices(batch, 0)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(odds or [np.zeros(0)]), -50, 50))))

    return docs.withColumn(score, good("text"))


HELD_OUT_FOLD, FOLDS = 1, 3


def training_rows(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Labelled texts outside the fold held out for evaluation.

    At most about ``most`` labels of each kind are joined with the texts, picked
    by a hash of the id; that bound is what makes the label side small enough to
    send to every executor.
    """
    known = labels.where(F.col("quality").isin(0, 1) & (fold_of(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD))
    counts = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    position = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col("quality") == value, F.lit(min(1.0, most / n))).otherwise(share)
    few = known.where(position < share).select("doc_id", "quality")
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the fold held out for evaluation marked."""
    docs = read_table(spark, folder, "documents")
    weights = fit(training_rows(docs, read_table(spark, folder, "labels")))
    return score_quality(docs.select("doc_id", "text"), weights).select(
        "doc_id",
        (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
