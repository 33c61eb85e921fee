"""Held-out accuracy of the trained models, and their results for odd rows."""

import zlib

from pyspark.sql import functions as F

from marten.llm import language_id, quality, url_filter
from marten.session import read_table


def test_language_of_held_out_documents(spark, sf_dir, documents):
    found = language_id.document_languages(spark, sf_dir).toPandas().merge(documents, on="doc_id")
    assert len(found) == len(documents)
    assert (found["held_out"] == [zlib.crc32(str(i).encode()) % 4 == 2 for i in found["doc_id"]]).all()
    held = found[found["held_out"] & found["lang"].notna()]
    assert (held["lang"] == held["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_language_of_texts_without_letters(spark, make_docs, sf_dir):
    model = language_id.fit(language_id.training_rows(read_table(spark, sf_dir, "documents")))
    odd = make_docs([(1, None), (2, ""), (3, "12 + 3 = 15!"), (4, "the " * 100_000), (5, "½"), (6, "① ②")]).withColumn("score", F.lit("own"))
    found = {r.doc_id: r for r in language_id.identify(odd, model, score="sure").collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "en", "und", "und"]
    assert found[1].sure == 0 and found[4].score == "own"


def test_language_model_without_labels(make_docs):
    docs = make_docs([(1, "some words"), (2, None)])
    rows = language_id.identify(docs, language_id.fit(docs)).collect()
    assert {r.lang_pred for r in rows} == {"und"}


def test_quality_of_held_out_documents(spark, sf_dir):
    labels = read_table(spark, sf_dir, "labels").toPandas()
    scores = quality.document_quality(spark, sf_dir).toPandas()
    assert (scores["held_out"] == [zlib.crc32(str(i).encode()) % 3 == 1 for i in scores["doc_id"]]).all()
    held = scores.merge(labels, on="doc_id").query("held_out")
    good, bad = held.query("quality == 1")["predicted"], held.query("quality == 0")["predicted"]
    assert good.mean() > 0.9 and bad.mean() < 0.2


def test_quality_without_examples(spark, make_docs):
    docs = make_docs([(1, "a"), (2, None), (3, "")])
    weights = quality.fit(quality.training_rows(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int")))
    assert {r.score for r in quality.score_quality(docs, weights).collect()} == {0.5}


def test_rules_and_url_parts(spark):
    urls = [
        ("http://A.example.com/en/x?q", "a.example.com", "/en/x", "example.com/en/", "block"),
        ("http://www.example.com/en/x", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("http://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("https://x.net/es/1#top", "x.net", "/es/1", "net/es/", "block"),
        ("https://x.net/en/1", "x.net", "/en/1", None, None),
        ("http://x.com", "x.com", "", None, None),
        ("http://x.com?u=http://y.net/es/", "x.com", "", None, None),
        ("www.example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, u[0], None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_unwanted_sites_are_blocked_and_others_left(spark, sf_dir):
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    html = pages.first().html
    # sites whose names only look as if they held an unwanted word; made up for the test
    harmless = spark.createDataFrame([(-1, "http://roads.org/en/1.html", html), (-2, "http://essexlife.org/en/2.html", html)], pages.schema)
    rows = url_filter.filter_urls(pages.unionByName(harmless), rules=()).toPandas()
    unwanted = rows["host"].str.contains("casino|bets|ads-|spam|pills|adult")
    assert unwanted.sum() >= 5
    assert (rows["verdict"][unwanted] == "block").all() and (rows["verdict"][~unwanted] == "allow").all()


def test_host_segmentation_finds_unwanted_sites(spark):
    # made-up sites for the test
    html = "<html><title>free news about garden and garden news</title></html>"
    rows = [(i, f"http://gardennews{i % 7}.org/a/{i}", html) for i in range(60)]
    rows += [(100 + i, f"http://freecasino{i}.org/bonus/{i}", html) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, rules=()).collect()}
    assert {verdicts[i] for i in range(60)} == {"allow"} and {verdicts[100 + i] for i in range(20)} == {"block"}
    counts = {"garden": 5, "news": 5, "gar": 1, "den": 1, "life": 5, "ads": 9, "sex": 9}
    assert url_filter.best_split("essexlife.roads.uploads", counts, 50) == ["essexlife", "roads", "uploads"]
    assert url_filter.best_split("gardennews7.x", counts, 12) == ["garden", "news", "x"]
