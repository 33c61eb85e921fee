"""Removal of lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth: the number of tokens, which any white
space separates, then the leading tokens, each token with a digit standing for
any value.  Within a leaf two lines share a template if at most a fifth of their
tokens differ, wherever these stand.  Shorter lines, among them passages in
scripts without spaces, recur only word for word.  A line is kept in the first
document, the one with the smallest id, and dropped from a document if an earlier
one has a line of the same template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.common import stored
from marten.session import read_table

LEADING = 3
OPEN_SHARE = 0.2
MIN_TOKENS = 5
SPACE = r"\s\x1c-\x1f\x85\p{Z}"


def single_spaced(line: Column) -> Column:
    """``line`` with each run of white space as one space and none at its ends."""
    # most lines are single-spaced already and need no replacement
    odd = line.rlike(f"[{SPACE}&&[^ ]]|  ")
    return F.trim(F.when(odd, F.regexp_replace(line, f"[{SPACE}]+", " ")).otherwise(line))


def parsed(lines: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Normalise ``line`` and add ``wording``, a hash of it, and ``leaf``, one of its token count and leading tokens.

    Lines of fewer than ``min_tokens`` keep their digits and have no leaf.  Blank
    lines are left out.
    """
    line, n = F.col("line"), F.col("n_tokens")
    spaced = lines.where(line.rlike(f"[^{SPACE}]")).withColumn("line", single_spaced(line))
    counted = spaced.withColumn("n_tokens", F.size(F.split(line, " ")))
    # most lines hold no digit and need no replacement
    masked = F.when((n >= min_tokens) & line.rlike("[0-9]"), F.regexp_replace(line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*", "<*>"))
    return counted.withColumn("line", F.coalesce(masked, line)).select(
        *(c for c in lines.columns if c != "line"),
        "line",
        F.xxhash64("line").alias("wording"),
        F.when(n >= min_tokens, F.xxhash64(n, F.substring_index(line, " ", LEADING))).alias("leaf"),
    )


def bands(tokens: Column) -> Column:
    """Hashes of disjoint runs of tokens behind the leading ones, one run more than tokens may differ.

    Two lines of a template therefore agree in at least one run.
    """
    n = F.size(tokens)
    runs = F.floor(n * F.lit(OPEN_SHARE)).cast("int") + 1
    free = F.greatest(n - LEADING, F.lit(0))

    def run(k: Column) -> Column:
        start = F.floor(k * free / runs).cast("int")
        return F.xxhash64(k, F.slice(tokens, start + LEADING + 1, F.floor((k + 1) * free / runs).cast("int") - start))

    return F.transform(F.sequence(F.lit(0), runs - 1), run)


def varied_wordings(lines: DataFrame, wordings: DataFrame) -> DataFrame:
    """The wordings that share a template with one that an earlier document has."""
    leaves = wordings.where("leaf IS NOT NULL").groupBy("leaf").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    mixed = stored(wordings.join(leaves.where("low < high").select("leaf"), "leaf").select("wording", "leaf", "first"), "mixed_leaves")
    found = lines.select(F.col("doc").alias("first"), "wording", "line").join(mixed, ["wording", "first"])
    tokens = F.transform(F.split("line", " "), lambda t: F.hash(t))
    samples = stored(found.select("wording", "leaf", "first", tokens.alias("tokens")), "line_samples")
    banded = samples.withColumn("band", F.explode(bands(F.col("tokens"))))
    late, early = banded.alias("late"), banded.alias("early")
    differing = F.size(F.filter(F.zip_with("late.tokens", "early.tokens", lambda a, b: a != b), lambda d: d))
    alike = differing <= F.floor(F.size("late.tokens") * F.lit(OPEN_SHARE))
    same_band = (F.col("late.leaf") == F.col("early.leaf")) & (F.col("late.band") == F.col("early.band"))
    varied = late.join(early, same_band & (F.col("early.first") < F.col("late.first")) & alike, "left_semi")
    return varied.select("wording").distinct()


def drop_recurring_lines(docs: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Return ``docs`` with recurring lines taken out of ``text`` and their number in ``dropped_lines``.

    Lines of fewer than ``min_tokens`` tokens recur only word for word.  Blank
    lines are left alone, as are repeats within one document.  A document may end up with an empty text; no row is
    removed.  Rows with a NULL text or a NULL ``doc_id`` pass unchanged, rows
    that share a ``doc_id`` count as one document, each with its own lines, and
    other columns are kept.
    """
    numbered = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("doc"), F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # the lines themselves are parsed again where they are needed, which takes less disk than storing them
    parsed_lines = parsed(numbered, min_tokens)
    lines = stored(parsed_lines.drop("line"), "lines")
    wordings = stored(
        lines.groupBy("wording").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.max("leaf").alias("leaf")),
        "wordings",
    )
    varied = varied_wordings(parsed_lines, wordings).withColumn("varied", F.lit(True))
    recurring = stored(
        wordings.join(varied, "wording", "left").where("varied OR first < last").select("wording", "first", "varied"),
        "recurring_lines",
    )
    dropped = (
        lines.select("doc", "copy", "line_no", "wording")
        .join(recurring, "wording")
        .where("varied OR doc > first")
        .groupBy(F.col("doc").alias("__doc"), F.col("copy").alias("__copy"))
        .agg(F.collect_set("line_no").alias("__line_nos"))
    )
    parts = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("__line_nos"))
    cleaned = F.element_at(
        F.transform(F.array(parts), lambda all_lines: F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")), 1
    )
    has_drops = F.col("__line_nos").isNotNull()
    own = (F.col("doc_id") == F.col("__doc")) & (F.xxhash64("text") == F.col("__copy"))
    joined = docs.join(dropped, own, "left")
    return joined.select(
        *[F.when(has_drops, cleaned).otherwise(F.col("text")).alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.when(has_drops, F.size("__line_nos")).otherwise(0).alias("dropped_lines"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines dropped that recur from an earlier document."""
    docs = read_table(spark, folder, "documents")
    return drop_recurring_lines(docs.select("doc_id", "text"))
