"""Document fingerprints from spots of prose.

Articles and other very common words are spread evenly over natural text but
are rare in menus, tables and boilerplate.  A spot signature is such an anchor
word's following chain of content words, up to the next anchor.  The set of a
text's signatures is its fingerprint, and two texts are as alike as the Jaccard
similarity of their sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marten.session import read_table

# Articles, copulas and common prepositions of English, German, French and Spanish.
ANCHORS = (
    "the", "of", "is", "was",
    "der", "die", "das", "ist",
    "le", "la", "les", "des", "est",
    "el", "los", "del", "es",
)
CHAIN = 3


def signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> Column:
    """Sorted array of the hashes of a text's spot signatures.

    A text without any (too short, or without anchors) has one signature, the
    hash of the whole text; NULL counts as the empty text.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(whole), r"[^\p{L}]+", " "), F.lit(" "))
    spots = F.split(words, rf" (?:{'|'.join(anchors)})(?= )")
    chains = F.transform(
        F.filter(F.slice(spots, 2, F.size(spots)), lambda s: F.length(s) > 2),
        lambda s: F.hash(F.substring_index(F.rtrim(s), " ", chain + 1)),
    )
    return F.when(F.size(chains) > 0, F.array_sort(F.array_distinct(chains))).otherwise(F.array(F.hash(whole)))


def fingerprint(signatures: Column) -> Column:
    """The signature set as text: hexadecimal hashes in ascending order, joined by commas."""
    return F.array_join(F.transform(signatures, lambda s: F.hex(s.bitwiseAND(F.lit(0xFFFFFFFF)))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Add each row's successor in ascending ``doc_id`` as ``next_text``; the last row's is the first.

    Rows are dealt into about ``parts`` ranges of ids.  The first row of each
    range also goes, marked, to the range before it, so one shuffle brings all
    neighbours together and no task sees all rows.
    """
    cuts = docs.select(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 20 * parts)).first()[0]
    cuts = sorted(set(cuts or []))
    if not cuts:
        return docs.withColumn("next_text", F.col("text"))
    # ranges are found in two steps, among every width-th cut and then among the cuts behind it
    width = int(len(cuts) ** 0.5) + 1
    shelves = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    doc_id = F.coalesce(F.col("doc_id"), F.lit(cuts[0]))
    shelf = F.size(F.filter(longs([s[0] for s in shelves]), lambda c: c <= doc_id))
    within = F.size(F.filter(F.element_at(F.array(*map(longs, shelves)), F.greatest(shelf, F.lit(1))), lambda c: c <= doc_id))
    ranged = docs.withColumn("part", F.greatest((shelf - 1) * width + within - 1, F.lit(0)))
    opens = F.array_contains(longs(cuts), F.col("doc_id"))
    before = F.pmod(F.col("part") - 1, F.lit(len(cuts)))
    place = lambda part, guest: F.struct(part.alias("part"), F.lit(guest).alias("guest"))
    dealt = ranged.withColumn(
        "place", F.explode(F.when(opens, F.array(place(F.col("part"), 0), place(before, 1))).otherwise(F.array(place(F.col("part"), 0))))
    )
    order = Window.partitionBy("place.part").orderBy("place.guest", "doc_id", F.xxhash64("text"))
    return (
        dealt.withColumn("next_text", F.lead("text").over(order))
        .where("place.guest = 0")
        .drop("part", "place")
    )


def fingerprints(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprint each text and an edited form of it, and compare both with their neighbours.

    The edited form ends in the beginning of the next document: its last half
    of code points is replaced by as many from there, or all if there are fewer.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    signed = (
        with_next(texts, parts)
        .withColumn("edited", edited)
        .select(
            "doc_id",
            n.cast("long").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            signatures(F.col("text")).alias("own"),
            signatures(F.col("edited")).alias("after_edit"),
            signatures(F.col("next_text")).alias("following"),
        )
    )
    return signed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("after_edit")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("after_edit")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every whole document and of its edited form."""
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints(read_table(spark, folder, "documents"), parts)
