"""Language identification in two steps: the family first, then the language within it.

A softmax classifier over hashed byte n-grams picks the language family.
Closely related languages are then told apart by one-versus-one linear support
vector machines: each pair of languages in a family has its own separating
weights, and the language that wins most pairs is the prediction.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.common import fold_of, labelled_sample, text_slices
from marten.llm.hashing import Features, mean_counts, mean_scores
from marten.session import read_table

UNDETERMINED = "und"

# Families of common written languages by ISO 639-1 code; a code that is not listed is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "pl", "cs", "sk", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
}

_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
_LETTER = regex.compile(r"\p{L}")
FEATURES = Features(orders=(1, 2, 3), words=True, bits=16)
SCALE = 30.0  # mean feature weights are small; margins are this many times larger


@dataclass(frozen=True)
class LanguageModel:
    families: tuple[tuple[str, ...], ...]  # the languages of each family
    weights: np.ndarray  # one row per family, then one row per pair within a family
    pairs: tuple[tuple[int, int, int], ...]  # family, first and second language of each pair

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text; ``und`` and 0 for a text without letters."""
        margins = SCALE * mean_scores([t.lower() for t in texts], FEATURES, self.weights)
        n = len(self.families)
        odds = np.exp(margins[:, :n] - margins[:, :n].max(axis=1, keepdims=True))
        family = odds.argmax(axis=1)
        score = odds.max(axis=1) / odds.sum(axis=1)
        votes = [np.zeros((len(texts), len(codes))) for codes in self.families]
        doubt = [np.ones((len(texts), len(codes))) for codes in self.families]
        for k, (f, a, b) in enumerate(self.pairs):
            sure = 1 / (1 + np.exp(-4 * np.clip(margins[:, n + k], -50, 50)))
            votes[f][:, a] += sure
            votes[f][:, b] += 1 - sure
            doubt[f][:, a] = np.minimum(doubt[f][:, a], sure)
            doubt[f][:, b] = np.minimum(doubt[f][:, b], 1 - sure)
        names = []
        for i, text in enumerate(texts):
            if not _LETTER.search(text):
                names.append(UNDETERMINED)
                score[i] = 0.0
                continue
            best = int(votes[family[i]][i].argmax())
            names.append(self.families[family[i]][best])
            score[i] *= doubt[family[i]][i, best]
        return names, score


def _separate(rows: list, labels: np.ndarray, epochs: int, decay: float) -> np.ndarray:
    """A linear support vector machine (hinge loss) by stochastic subgradient steps; labels are +1 and -1."""
    w = np.zeros(FEATURES.size)
    mean = np.zeros(FEATURES.size)
    scale, step = 1.0, 0
    rng = np.random.default_rng(11)
    for epoch in range(epochs):
        for i in rng.permutation(len(rows)):
            step += 1
            rate = 1 / (decay * (step + 100))
            ids, share = rows[i]
            margin = labels[i] * scale * SCALE * (w[ids] @ share)
            scale *= 1 - rate * decay
            if margin < 1:
                w[ids] += rate * labels[i] * SCALE * share / scale
        mean += scale * w
    return mean / epochs


def _families(rows: list, labels: np.ndarray, n: int, epochs: int) -> np.ndarray:
    """Softmax regression by stochastic gradient steps."""
    w = np.zeros((n, FEATURES.size))
    rng = np.random.default_rng(13)
    for epoch in range(epochs):
        rate = 2.0 / (1 + epoch)
        for i in rng.permutation(len(rows)):
            ids, share = rows[i]
            z = SCALE * (w[:, ids] @ share)
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[i]] -= 1
            w[:, ids] -= rate * p[:, None] * (SCALE * share)
    return w


def fit(docs: DataFrame, per_language: int = 500, longest: int = 20_000, epochs: int = 6) -> LanguageModel:
    """Learn from ``text`` and non-NULL ``lang`` of ``docs``.

    The model is fitted on the driver on about ``per_language`` texts of each
    language, of at most ``longest`` characters.
    """
    sample = labelled_sample(docs.where(F.length(F.trim("text")) > 0), "lang", per_language, longest)
    by_family: dict[str, list[str]] = {}
    for code in sorted(set(sample["lang"])):
        by_family.setdefault(_FAMILY_OF.get(code, code), []).append(code)
    families = tuple(tuple(codes) for _, codes in sorted(by_family.items()))
    place = {code: (f, k) for f, codes in enumerate(families) for k, code in enumerate(codes)}
    rows = [mean_counts(t.lower(), FEATURES) for t in sample["text"]]
    langs = list(sample["lang"])
    tables = [_families(rows, np.array([place[x][0] for x in langs], dtype=int), len(families), epochs)]
    pairs = []
    for f, codes in enumerate(families):
        for a, b in combinations(range(len(codes)), 2):
            own = [i for i, x in enumerate(langs) if x in (codes[a], codes[b])]
            signs = np.array([1 if langs[i] == codes[a] else -1 for i in own])
            tables.append(_separate([rows[i] for i in own], signs, epochs, 1e-3)[None])
            pairs.append((f, a, b))
    return LanguageModel(families, np.concatenate(tables).astype(np.float32), tuple(pairs))


def identify(docs: DataFrame, model: LanguageModel, pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its confidence to every row of ``docs`` (column ``text``).

    NULL texts and texts without a letter are ``und`` with confidence 0, as is
    everything if the model saw no labelled text.  All other columns are kept.
    """
    if not model.families:
        return docs.withColumns({pred: F.lit(UNDETERMINED), score: F.lit(0.0)})

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd

        names, scores = [], []
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        for _, part in text_slices(batch, 0):
            found, sure = model.predict(part)
            names += found
            scores += list(sure)
        return pd.DataFrame({"lang": names, "score": np.array(scores, dtype=float)})

    out = "__language__"
    return (
        docs.withColumn(out, predict("text"))
        .withColumns({pred: F.col(f"{out}.lang"), score: F.col(f"{out}.score")})
        .drop(out)
    )


HELD_OUT_FOLD, FOLDS = 2, 4


def training_rows(docs: DataFrame) -> DataFrame:
    """The documents a model may learn from: all but the fold held out for evaluation."""
    return docs.where(fold_of(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD).select("text", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the fold held out for evaluation marked."""
    docs = read_table(spark, folder, "documents")
    model = fit(training_rows(docs))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "lang_pred",
        "score",
    )
