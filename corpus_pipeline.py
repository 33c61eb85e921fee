"""From raw documents to packed training sequences.

Each stage takes the Spark session, the documents its predecessor kept and the
folder of input tables.  All stages but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm import language_id, line_dedup, order_minhash, packing, quality
from marten.llm.common import stored
from marten.session import read_table

LEAST_SURE = 0.2  # language confidence under which a text counts as being in no known language
LEAST_GOOD = 0.5  # probability of good quality under which a text is rejected


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in a language the model knows."""
    model = language_id.fit(language_id.training_rows(docs))
    found = language_id.identify(docs, model, "found_lang__", "found_score__")
    known = (F.col("found_lang__") != language_id.UNDETERMINED) & (F.col("found_score__") >= LEAST_SURE)
    return found.where(known).select(*docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model takes for good."""
    weights = quality.fit(quality.training_rows(docs, read_table(spark, folder, "labels")))
    return quality.score_quality(docs, weights, "quality__").where(F.col("quality__") >= LEAST_GOOD).select(*docs.columns)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out of texts that an earlier document has too; no document goes."""
    cleaned = line_dedup.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    # rows are told apart by a number of their own: several may share an id, or be the same
    rows = stored(docs.withColumn("row__", F.monotonically_increasing_id()), "numbered_documents")
    found = order_minhash.near_duplicates(rows.select(F.col("row__").alias("doc_id"), "text"))
    copies = found.where("NOT kept").select(F.col("doc_id").alias("row__"))
    return rows.join(copies, "row__", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identified),
    ("quality", of_good_quality),
    ("line dedup", without_recurring_lines),
    ("near dedup", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read back by the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
