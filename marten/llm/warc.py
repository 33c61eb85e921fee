"""Web archives: writing pages as WARC records and reading them back by verified boundaries.

A record's start cannot be told from its opening words alone, because a page
may contain the same words.  Tasks therefore list every place where a record
could start, with the place where the next one would follow by its declared
length.  Starting from the top of each file and jumping along these pointers
reaches the true records and no others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.common import stored
from marten.session import read_table, run_dir

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"  # ends a header, and follows a payload
LEAST_SHARED = 100  # bytes; smaller payloads are always stored whole


def _octets(text: Column) -> Column:
    return F.octet_length(text).cast("long")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to WARC files below ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` is stored as a response and the others as revisits that
    refer to it.  A NULL ``html`` is an empty payload; a NULL ``url`` leaves the
    target out.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha2(payload.cast("binary"), 256)
    small = pages.select("page_id", digest.alias("digest"), _octets(payload).alias("length"))
    repeated = stored(
        small.where(F.col("length") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first"),
        "repeated_payloads",
    )
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    kind = F.when(revisit, "revisit").otherwise("response")
    stored_length = F.when(revisit, 0).otherwise(_octets(payload))
    target = F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")
    fields = [
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.concat(F.lit("X-Payload-Length: "), _octets(payload).cast("string")),
        F.concat(F.lit("Content-Length: "), stored_length.cast("string")),
    ]
    record = F.concat(
        F.lit(MAGIC), F.concat_ws("\r\n", *fields), F.lit(BREAK), F.when(revisit, "").otherwise(payload)
    )
    (
        pages.withColumn("digest", digest)
        .join(repeated, "digest", "left")
        .select(record.alias("value"))
        .write.option("lineSep", BREAK)
        .text(path)
    )


def _field(header: Column, name: str) -> Column:
    value = F.regexp_extract(header, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def _reached(chunks: pd.DataFrame) -> pd.DataFrame:
    """Follow one file's pointers from its top: the chunks of all records reached, with their record and place in it."""
    chunks = chunks.sort_values(["block", "row"], ignore_index=True)
    # every chunk but the first of a file was cut off behind the opening words
    ends = np.cumsum(chunks["octets"].to_numpy() + len(MAGIC))
    starts = np.concatenate(([0], ends[:-1])) - len(MAGIC)
    top = starts[1] if len(starts) > 1 else -1
    follows = starts + len(MAGIC) + chunks["declared"].fillna(-1).to_numpy()
    n = len(chunks)
    after = np.searchsorted(starts, follows)
    found = (after < n) & (starts[np.minimum(after, n - 1)] == follows) & (chunks["declared"] >= 0).to_numpy()
    jump = np.append(np.where(found, after, n), n)
    reached = np.zeros(n + 1, dtype=bool)
    if top == 0:
        reached[1] = True
    while True:  # each round doubles the length of all jumps and of the chain reached
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all():
            break
        reached, jump = more, jump[jump]
    first = np.flatnonzero(reached[:n])
    # a record whose declared end is neither a possible start nor the end of the file was cut off
    size = ends[-1] - len(MAGIC)
    first = first[found[first] | (follows[first] == size)]
    pieces = np.where(found[first], after[first], n) - first
    owner = np.repeat(first, pieces)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    chunk = owner + piece
    return pd.DataFrame(
        {
            "file": chunks["file"].iloc[0],
            "row": chunks["row"].to_numpy()[chunk],
            "record": chunks["row"].to_numpy()[owner],
            "piece": piece,
            "pieces": np.repeat(pieces, pieces),
        }
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of the WARC files below ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and the length
    and SHA-256 digest of the full payload.  A response's are computed from the
    bytes read; a revisit's are those its header declares.  Records cut off at a
    file's end are left out.
    """
    raw = (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            "value",
        )
    )
    parsed = raw.withColumn("header", F.substring_index("value", BREAK, 1)).withColumn(
        "head", _octets(F.col("header")) + len(BREAK)
    )
    parsed = parsed.withColumn("length", _field(F.col("header"), "Content-Length")).withColumn(
        "length", F.expr("try_cast(length AS long)")
    )
    chunks = stored(
        parsed.select(
            "file",
            "block",
            "row",
            _octets(F.col("value")).alias("octets"),
            "head",
            "length",
            _field(F.col("header"), "WARC-Record-ID").alias("record_id"),
            _field(F.col("header"), "WARC-Target-URI").alias("url"),
            _field(F.col("header"), "WARC-Type").alias("record_type"),
            _field(F.col("header"), "WARC-Refers-To").alias("refers_to"),
            _field(F.col("header"), "WARC-Payload-Digest").alias("noted_digest"),
            _field(F.col("header"), "X-Payload-Length").alias("noted_length"),
            _payload_digest(F.col("value")).alias("digest"),
            *_content(F.col("value")),
        ),
        "record_candidates",
    )
    pointers = chunks.select(
        "file", "block", "row", "octets", (F.col("head") + F.col("length") + len(BREAK)).alias("declared")
    )
    reached = stored(
        pointers.groupBy("file").applyInPandas(_reached, "file string, row long, record long, piece long, pieces long"),
        "records",
    )
    records = chunks.join(reached.where("piece = 0").select("file", "row", "pieces"), ["file", "row"])
    split = reached.where("pieces > 1")
    if not split.isEmpty():
        # payloads that hold the opening words were read in several chunks; they are put together again.
        # The files are read once more for that, maybe in other splits, so chunks are found by what they hold
        parts = split.join(chunks.select("file", "row", "h1", "h2"), ["file", "row"])
        values = spark.read.option("lineSep", MAGIC).text(path).select("value", *_content(F.col("value")))
        values = values.join(parts.select("h1", "h2"), ["h1", "h2"], "left_semi").dropDuplicates(["h1", "h2"])
        whole = (
            parts.join(values, ["h1", "h2"])
            .groupBy("file", F.col("record").alias("row"))
            .agg(F.array_sort(F.collect_list(F.struct("piece", "value"))).alias("parts"))
            .select("file", "row", F.array_join("parts.value", MAGIC).alias("value"))
        )
        joined = whole.join(chunks.select("file", "row", "head", "length"), ["file", "row"])
        joined = joined.select("file", "row", _payload_digest(F.col("value")).alias("joined_digest"))
        records = records.join(joined, ["file", "row"], "left").withColumn(
            "digest", F.coalesce("joined_digest", "digest")
        )
    revisit = F.col("record_type") == "revisit"
    return records.select(
        _page_number("record_id").alias("page_id"),
        "url",
        F.when(revisit, F.col("noted_length").cast("long")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("noted_digest", ":", -1)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        F.when(revisit, _page_number("refers_to")).alias("refers_to"),
    )


def _content(value: Column) -> list[Column]:
    """128 bits that stand for a chunk's text."""
    return [F.xxhash64(value).alias("h1"), F.xxhash64(F.lit(1), value).alias("h2")]


def _payload_digest(value: Column) -> Column:
    """SHA-256 of the ``length`` bytes behind a header of ``head`` bytes."""
    body = F.substring(value.cast("binary"), F.col("head").cast("int") + 1, F.col("length").cast("int"))
    return F.sha2(body, 256)


def _page_number(column: str) -> Column:
    return F.expr(f"try_cast(regexp_extract({column}, '<urn:page:(-?[0-9]+)>', 1) AS long)")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report the records read back from them."""
    path = run_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).drop("url")
