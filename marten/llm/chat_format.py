r"""Conversations as marked-up training text that reads back exactly.

A turn is written as::

    <turn>
    role
    <says>
    text
    </turn>

Inside roles and texts the three markers count as such only without a backslash
before them.  Every turn is first written as it is and read back by the parser.
Where that gives something else than the turn, one backslash is put before each
marker, and before the backslashes that already stand there; the parser takes one
away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = r"<(?:/?turn|says)>"
LEARNED = "assistant"  # the role whose texts are trained on


def escaped(text: Column) -> Column:
    """One more backslash before every marker."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{MARKER})", r"\\$1")


def unescaped(text: Column) -> Column:
    """One backslash less before every marker that has any."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{MARKER})", "$1")


def segments_of(role: Column, text: Column) -> Column:
    """A written turn as (text, loss) pieces; ``loss`` marks what is trained on."""

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    return F.array(
        piece(F.concat(F.lit("<turn>\n"), role, F.lit("\n<says>\n")), F.lit(False)),
        piece(text, role == LEARNED),
        piece(F.lit("\n</turn>\n"), F.lit(False)),
    )


def joined(segments: Column) -> Column:
    """The text that the pieces make up."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns_in(formatted: Column) -> Column:
    """Read formatted text back: its turns as (role, text), with NULL for what is no turn."""

    def inner(part: Column) -> Column:  # between the line ends that belong to the markers
        return unescaped(F.substring(part, F.lit(2), F.length(part) - 2))

    def turn(split: Column) -> Column:
        piece, parts = split["piece"], split["parts"]
        framed = [parts[i].startswith("\n") & parts[i].endswith("\n") & (F.length(parts[i]) > 1) for i in (1, 2)]
        whole = piece.startswith("<turn>") & (F.size(parts) == 3) & framed[0] & framed[1]
        return F.when(whole, F.struct(inner(parts[1]).alias("role"), inner(parts[2]).alias("text")))

    def cut(pieces: Column) -> Column:
        parts = F.transform(pieces, lambda p: F.struct(p.alias("piece"), F.split(p, rf"(?<!\\){MARKER}").alias("parts")))
        return F.transform(F.slice(parts, F.lit(1), F.size(pieces) - 1), turn)

    # arrays of one and inner transforms: each text is split once, however often the parts are named
    return F.get(F.transform(F.array(F.split(formatted, r"(?<!\\)</turn>\n")), cut), F.lit(0))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation, in pieces: ``conv_id`` and ``segments`` (text, loss).

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; the pieces joined are the
    text, and :func:`turns_in` gives back its turns.  Turns are in order of
    ``turn``, those without a number first, equal numbers by role and text;
    repeated rows stay.  A NULL role or text is empty, and rows without a
    ``conv_id`` are one conversation.  An empty table gives no row.  A
    conversation is one row, so it must fit into a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    given = F.array(F.struct("role", "text"))
    plain = segments_of(F.col("role"), F.col("text"))
    safe = segments_of(escaped(F.col("role")), escaped(F.col("text")))
    lost = F.raise_error(F.concat(F.lit("a turn doesn't read back: "), F.to_json(F.struct("conv_id", "turn"))))
    written = (
        F.when(turns_in(joined(plain)).eqNullSafe(given), plain)
        .when(turns_in(joined(safe)).eqNullSafe(given), safe)
        .otherwise(lost)
    )
    in_order = F.sort_array(F.collect_list(F.struct("turn", "segments")))
    return (
        source.select("conv_id", "turn", written.alias("segments"))
        .groupBy("conv_id")
        .agg(F.flatten(F.transform(in_order, lambda t: t["segments"])).alias("segments"))
    )


def read_back(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations hold, by their own text: a digest per conversation to compare with its source.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    end; ``loss_chars`` and ``loss_sha256`` cover the texts trained on.
    """
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    read = conversations.select(
        "conv_id", joined(F.col("segments")).alias("formatted"), F.array_join(learned, "").alias("learned")
    ).withColumn("turns", turns_in(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
