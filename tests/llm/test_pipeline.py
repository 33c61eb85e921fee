"""The stages in order, on whole tables and on odd rows."""

import corpus_pipeline
from marten.session import read_table


def test_stages(spark, sf_dir, documents):
    docs = read_table(spark, sf_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_dir), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    start, known, good, cleaned, single = counts
    assert known >= 0.99 * start and 0.8 * known < good < known and cleaned == good and single < cleaned
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert packed.select("doc_id").distinct().count() == single


def test_near_copies_among_rows_that_share_an_id(spark, make_docs):
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"else{i}" for i in range(60))
    docs = make_docs([(1, text), (1, text), (3, text + " more"), (3, other), (None, "short")])
    kept = corpus_pipeline.one_of_each_group(spark, docs.coalesce(1), "").collect()
    assert sorted(r.text for r in kept) == sorted([text, other, "short"])
    assert corpus_pipeline.one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
