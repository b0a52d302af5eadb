"""Short texts, short items, the user's own columns and mandatory archive headers. All texts are made up."""

from __future__ import annotations

import re

from skyledger.llm import benchmark_leaks, similar_documents, source_mix, web_archive

DOCS = "doc_id long, text string, lang string, source string, score double, size string, target string, source_size string"


def test_short_texts_with_colliding_hashes_stay_apart(spark):
    # The hashes of the first two texts agree in the 32 bits that their bucket keeps.
    texts = ["order 617442065 of 559240057 sent", "order 457534417 of 39991923 sent", "Order 457534417 of\n39991923 SENT",
             "a b c d e f g h", "a b c d e f g h i", "a a a a a a a a a", "a a a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = dict(map(tuple, similar_documents.similar_components(docs).collect()))
    assert groups == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5}


def test_short_items_need_their_words_in_order(spark):
    items = spark.createDataFrame([(1, "blue whale"), (2, "yes"), (3, "tall old oak"), (4, "---")], "item_id long, text string")
    texts = ["A whale that is blue.", "The (Blue whale......) sings.", "Say yes!", "an old oak, tall", "Tall, old oak", "no"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()) == [(1, 1), (2, 2), (4, 3)]


def test_mix_keeps_the_columns_of_the_documents(spark):
    rows = [(i, "word " * (i % 9), "en", f"s{i % 4}", 100.0 + i, "big", "mine", "own") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    assert {tuple(r) for r in source_mix.mix_sources(docs).collect()} <= set(rows)
    plan = source_mix.plan_mix(docs).collect()
    assert max(r["copies"] for r in plan) <= 2 and all(r["size"] == r.doc_id % 9 for r in plan)


def test_pipeline_keeps_the_columns_of_the_documents(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, f"the quick brown fox number {i} runs over the lazy dogs", "en", "s", 100.0 + i, "big", "mine", "own") for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == set(rows)


def test_archive_records_have_their_mandatory_headers(spark, tmp_path):
    html = ["same " * 300, "same " * 300, "small", None]
    pages = spark.createDataFrame([(i if i < 3 else None, f"http://a/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    files = web_archive.write_archives(web_archive.page_records(pages), str(tmp_path)).checkpoint()
    records = web_archive.read_archives(files, str(tmp_path)).collect()
    ids = {r.headers.get("Page-ID"): r.headers["WARC-Record-ID"] for r in records}
    assert len(set(ids.values())) == 4
    for r in records:
        assert re.fullmatch(r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>", r.headers["WARC-Record-ID"])
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.headers["WARC-Date"])
        assert r.headers["WARC-Type"] == r.record_type and r.headers["Content-Length"].isdecimal()
        again = r.record_type == "revisit"
        assert r.headers.get("WARC-Profile") == (web_archive.REVISIT_PROFILE if again else None)
        assert r.headers.get("WARC-Refers-To") == (ids["1"] if again else None)
