"""URL filtering by rules and by the words in host names and paths.

Host names run words together.  They are split by a Viterbi search over unigram
word frequencies, and a multinomial naive Bayes model scores the words of host
and path.  The model learns from the URLs themselves: those whose host holds a
word of an unwanted trade are its examples of what to block.  Explicit rules
take precedence over the model.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.common import stored
from marten.session import read_table

# Trades and purposes whose sites are unwanted in training text.
UNWANTED = (
    "adult", "porn", "sex", "xxx", "escort",
    "casino", "poker", "bet", "bets", "betting", "gambling", "slots",
    "ads", "adserver", "track", "tracker", "click", "banner",
    "spam", "malware", "phishing", "warez", "crack", "torrent",
    "viagra", "pills", "payday",
)

# Rules of the pages job: verdict and the prefix it holds for.
PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

LONGEST_WORD = 20
SLOTS = 1 << 16
SHORTEST_PART = 3  # letters; shorter parts hide in too many words
SEED_SHARE = 1e-4  # share of all words that each unwanted word is taken to have at least, so that hosts split at it


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    known = F.coalesce(url, F.lit(""))
    at = F.instr(known, "://")
    rest = F.when(at > 0, F.substring(known, at + 3, F.length(known))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL if none does.

    A rule is a host and the beginning of a path; it holds for the host and all
    its subdomains.  Of rules of one length the first listed wins.
    """
    rule = verdict = F.lit(None).cast("string")
    for kind, prefix in sorted(reversed(rules), key=lambda r: len(r[1])):
        own, _, rest = prefix.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, prefix).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def word_counts(pages: DataFrame) -> DataFrame:
    """Frequency of each lower-case Latin word in the text of all pages, without scripts, styles and tags."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1>|<[^>]*+>", " ")
    words = pages.select(F.explode(F.split(F.lower(text), r"[^a-z]+")).alias("word"))
    return words.where(F.length("word").between(SHORTEST_PART, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def best_split(name: str, frequencies: dict[str, float], total: float) -> list[str]:
    """The most probable words of a name; signs and digits separate words.

    A run of letters is split only where all its parts are known words of three
    letters or more.  Otherwise it is one word: ``essex`` holds no unwanted word.
    """
    words = []
    for run in re.findall(r"[a-z]+", name):
        ends = [(0.0, 0)] + [(-math.inf, 0)] * len(run)
        for end in range(SHORTEST_PART, len(run) + 1):
            for start in range(max(0, end - LONGEST_WORD), end - SHORTEST_PART + 1):
                n = frequencies.get(run[start:end], 0)
                if n and ends[start][0] + math.log(n / total) > ends[end][0]:
                    ends[end] = (ends[start][0] + math.log(n / total), start)
        parts, end = [], len(run) if ends[-1][0] > -math.inf else 0
        while end:
            parts.append(run[ends[end][1] : end])
            end = ends[end][1]
        words += parts[::-1] or [run]
    return words


def split_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """Split each distinct ``host`` into ``words``.

    Only frequencies of strings that occur in a host are brought to it, by a
    join, so the vocabulary may be of any size.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    seeds = {w: total * SEED_SHARE for w in UNWANTED if len(w) >= SHORTEST_PART}
    letters = hosts.select("host", F.explode(F.split("host", r"[^a-z]+")).alias("run")).distinct()
    places = letters.select("host", "run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("at")).where("run <> ''")
    strings = places.select(
        "host", F.explode(F.sequence(F.lit(SHORTEST_PART), F.lit(LONGEST_WORD))).alias("size"), F.expr("substring(run, at)").alias("tail")
    ).where(F.length("tail") >= F.col("size"))
    words = strings.select("host", F.expr("substring(tail, 1, size)").alias("word")).distinct()
    known = words.join(counts, "word").groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("n"))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, frequencies: pd.Series) -> pd.Series:
        known = ({w: max(n, seeds.get(w, 0)) for w, n in (f or {}).items()} for f in frequencies)
        return pd.Series([best_split(h, seeds | f, total) for h, f in zip(names, known)])

    return hosts.join(known, "host", "left").select("host", split("host", "n").alias("words"))


def url_slots(words: Column, path: Column) -> Column:
    """Hashed words of host and path; numbers count as one word."""
    steps = F.array_remove(F.split(F.regexp_replace(F.lower(path), r"\d+", " 0 "), r"[^\p{L}0]+"), "")
    tokens = F.concat(F.coalesce(words, F.array().cast("array<string>")), F.transform(steps, lambda s: F.concat(F.lit("/"), s)))
    return F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(SLOTS)).cast("int"))


@dataclass(frozen=True)
class UrlModel:
    prior: float  # log-odds of an unwanted URL
    weights: np.ndarray  # log-odds of each slot

    def unwanted(self, slots: Column) -> Column:
        """Probability that a URL is unwanted."""
        prior, weights = self.prior, self.weights

        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            odds = np.array([prior + weights[np.asarray(r, dtype=int)].sum() for r in rows], dtype=float)
            return pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

        return score(slots)


def fit(urls: DataFrame) -> UrlModel:
    """Multinomial naive Bayes over all rows of ``slots`` and boolean ``unwanted``.

    What reaches the driver is one count for each slot and class, whatever the
    number of URLs.
    """
    totals = {r[0]: r[1] for r in urls.groupBy("unwanted").count().collect()}
    counts = np.zeros((2, SLOTS))
    for row in urls.select("unwanted", F.explode("slots").alias("slot")).groupBy("unwanted", "slot").count().collect():
        counts[int(row[0]), row[1]] += row[2]
    seen = counts.sum(axis=0) > 0  # only words that occur are smoothed; others tell nothing
    counts = counts + seen
    odds = np.log(np.where(seen, counts, 1) / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * seen
    return UrlModel(math.log((totals.get(True, 0) + 1) / (totals.get(False, 0) + 1)), (odds[1] - odds[0]).astype(np.float32))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = PAGE_RULES) -> DataFrame:
    """Judge every row's ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted``.

    ``unwanted`` is the model's probability.  A NULL URL, or one without
    ``://``, has an empty host and path and is judged by the model alone.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    words = stored(split_hosts(urls.select("host").distinct(), stored(word_counts(pages), "words")), "hosts")
    read = urls.join(words, "host", "left").select(
        "page_id",
        "host",
        "path",
        url_slots(F.col("words"), F.col("path")).alias("slots"),
        F.coalesce(F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED))), F.lit(False)).alias("unwanted"),
    )
    model = fit(read)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        read.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("ruled"), model.unwanted(F.col("slots")).alias("unwanted"))
        .withColumn("verdict", F.coalesce("ruled", F.when(F.col("unwanted") > 0.5, "block").otherwise("allow")))
        .select("page_id", "host", "path", "rule", "verdict", "unwanted")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(read_table(spark, folder, "pages"))
