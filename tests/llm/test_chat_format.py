"""Formatted conversations read back as their source, whatever the texts hold."""

import hashlib
import itertools

from pyspark.sql import functions as F

from marten.llm.chat_format import format_conversations, joined, read_back, turns_in

TURN = "conv_id long, turn long, role string, text string"

# made up for the test: texts that hold the template's markers, whole or in part, and backslashes
PARTS = ["", "\\", "\\\\", "<turn>", "<says>", "</turn>", "\n</turn>\n", "</turn", "a", "\n", "é🙂", "### Assistant:"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    """Digests straight from the source rows."""
    found = {}
    for conv, turns in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1])), key=lambda r: r[0]):
        turns = [(r[2] or "", r[3] or "") for r in turns]
        learned = "".join(t for r, t in turns if r == "assistant")
        found[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    return found


def test_round_trip(spark):
    texts = ["".join(p) for p in itertools.product(PARTS, repeat=3)]
    rows = [(i // 7, i % 7, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    rows += [(10_000 + i, 0, "".join(p), "hello") for i, p in enumerate(itertools.product(PARTS, repeat=2))]
    rows += [(20_000, 0, None, None), (20_001, 3, "assistant", "x" * 200_000 + "\\" * 200_000), (20_002, -1, "", "<turn>\n")]
    written = format_conversations(spark.createDataFrame(rows, TURN).repartition(5))
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in read_back(written).collect()}
    assert got == expected(rows)


def test_only_conflicting_turns_change(spark):
    rows = [(1, 0, "user", "a \\ b </tur> c"), (1, 1, "assistant", "\\</turn> <says>")]
    written = format_conversations(spark.createDataFrame(rows, TURN)).select(joined(F.col("segments"))).first()[0]
    assert written == (
        "<turn>\nuser\n<says>\na \\ b </tur> c\n</turn>\n<turn>\nassistant\n<says>\n\\\\</turn> \\<says>\n</turn>\n"
    )


def test_foreign_text_has_no_turns(spark):
    texts = ["hello</turn>\n", "<says>\nuser\n<turn>\nhi\n</turn>\n", "<turn>\nuser\n<says></turn>\n", "no marker"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(turns_in(F.col("text"))).collect()] == [[None], [None], [None], []]


def test_odd_rows(spark):
    # made up for the test: repeated and unnumbered turns, no conversation id, further columns
    rows = [(1, 1, "b", "y"), (1, 1, "b", "y"), (1, 1, "a", "z"), (1, None, "c", "x"), (None, 0, "user", "q")]
    df = spark.createDataFrame(rows, TURN).withColumns({"segments": F.lit(1), "formatted": F.lit("f")})
    read = {r[0]: r[1] for r in format_conversations(df).select("conv_id", turns_in(joined(F.col("segments")))).collect()}
    assert [tuple(t) for t in read[1]] == [("c", "x"), ("a", "z"), ("b", "y"), ("b", "y")]
    assert [tuple(t) for t in read[None]] == [("user", "q")]
    assert read_back(format_conversations(df.limit(0))).count() == 0
