"""Each text operator against a brute-force version, a round trip or held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import (
    benchmark_leaks,
    language_id,
    main_text,
    near_vectors,
    pseudo_likelihood,
    similar_documents,
    source_mix,
    token_rollups,
    token_shards,
    web_archive,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, codes string"


def words(seed: int, n: int, letters: str = "abcdefghij") -> str:
    luck = random.Random(seed)
    return " ".join("".join(luck.choices(letters, k=luck.randint(2, 7))) for _ in range(n))


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}" if i % 4 else None, None, 0.5, "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "  \n ", "a", "b c", "Ωmega ΣΑΣ", "x" * 70_000, words(1, 9000), words(2, 60), words(2, 60), "!!! ???", "<|endoftext|> It's"]
# Letters that normalization changes: decomposed Korean, a compatibility ideograph, a Greek vowel with oxia.
DECOMPOSED = ["\u1112\u1161\u11ab\u1100\u1173\u11af", "\uf900 \ufa10", "\u03bb\u1f79\u03b3\u03bf\u03c2"]


def test_wavelet_matrix_answers_like_the_sequence():
    ids = np.random.default_rng(0).integers(0, 700, 3000)
    _, _, matrix = token_shards.open_shard(token_shards.pack_shard(np.arange(1), np.array([3000]), ids))
    assert (matrix.ids() == ids).all()
    for i in (0, 1, 511, 512, 513, 2999):
        assert matrix.access(i) == ids[i]
        assert matrix.rank(int(ids[i]), i) == (ids[:i] == ids[i]).sum()
        assert matrix.select(int(ids[i]), int((ids[:i] == ids[i]).sum())) == i
    assert matrix.rank(5000, 3000) == 0 and matrix.select(int(ids[0]), 3000) == -1
    assert token_shards.WaveletMatrix.build(np.array([], np.uint32)).length == 0


def test_token_shards_hold_every_text(spark):
    whole = token_shards.WordTokenizer(token_shards.default_tokenizer()).whole
    got = {r.doc_id: r for r in token_shards.pack_documents(spark, documents(spark, ODD)).collect()}
    start = 0
    for i, text in enumerate(ODD):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_shards.pack_documents(spark, documents(spark, ["a"]).limit(0)).count() == 0


def test_words_are_normalized_before_they_are_encoded():
    tokenizer = token_shards.WordTokenizer(token_shards.default_tokenizer())
    for text in DECOMPOSED:
        assert tokenizer.encode([text.encode()])[0].tolist() == tokenizer.whole.encode(text, add_special_tokens=False).ids


def test_similar_documents_equal_brute_force(spark):
    luck, texts = random.Random(3), list(ODD)
    for base in range(12):
        own = words(100 + base, luck.choice([4, 5, 9, 30, 150])).split()
        for _ in range(luck.choice([1, 4, 9])):
            copy = list(own)
            for _ in range(luck.randint(0, 4)):
                copy[luck.randrange(len(copy))] = luck.choice(["other", "word"])
            texts.append(" ".join(copy) if luck.random() < 0.8 else " ".join(copy).upper())
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1))} if own else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    docs = documents(spark, texts)
    found = dict(map(tuple, similar_documents.similar_components(docs).collect()))
    assert [found.get(i, i) for i in range(len(texts))] == root
    assert [r.n for r in docs.orderBy("doc_id").select(similar_documents.shingle_count("text").alias("n")).collect()] == list(map(len, sets))
    assert similar_documents.similar_components(docs.unionByName(docs)).count() == len(found)
    assert similar_documents.similar_components(docs.limit(0)).count() == 0


def test_mix_fills_sources_to_their_limits(spark):
    assert source_mix.water_fill({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 240, 2) == pytest.approx({"a": 20, "b": 220 / 3, "c": 440 / 3})
    docs = documents(spark, [words(i, 1 + i % 90) for i in range(600)] + [None, ""])
    plan = source_mix.plan_mix(docs).toPandas()
    assert plan["size"].tolist() == [len((t or "").split()) for t in plan["text"]]
    for _, own in plan.groupby("source", dropna=False):
        assert own["size"].sum() == own["source_size"].iloc[0]
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 0.01 * own["target"].iloc[0] + 5
    assert (plan["taken"] <= 2 * plan["size"]).all()
    assert source_mix.mix_sources(docs).columns == docs.columns
    assert source_mix.mix_sources(docs).count() == plan["copies"].sum()
    assert source_mix.plan_mix(docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "aeioulmn", "bb": "krstzpbd", "cc": "éèàêlnst"}
    rows = [(i, words(i, 30, letters[lang]), lang) for i, lang in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_languages(docs, ~language_id.held_out(F.col("doc_id")))
    found = language_id.identify_languages(docs, model).where(language_id.held_out(F.col("doc_id")))
    assert found.count() > 20 and found.where("lang != lang_pred or rejected").count() == 0
    odd = {r.doc_id: r for r in language_id.identify_languages(documents(spark, ODD), model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 10)] == ["und"] * 4 and odd[0].rejected and odd[0].score == 0
    nothing = language_id.train_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_vector_links_equal_brute_force(spark):
    luck = np.random.default_rng(5)
    x = luck.normal(size=(300, 32))
    x[100:200] = x[0] + luck.normal(size=(100, 32)) * 0.08
    x[200:220] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 32), (302, [float("nan")] * 32), (303, [1.0]), (304, [None] * 32)]
    got = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert (got["n_links"][:300] <= links).all() and got["n_links"][:300].sum() >= 0.9 * links.sum()
    assert got["n_links"][300:].sum() == 0 and (got["component_id"][300:] == got.index[300:]).all()
    assert set(got["component_id"][200:220]) == {1} and not got["kept"][210]


def test_vectors_with_a_common_direction_and_of_any_length_are_linked(spark):
    luck = np.random.default_rng(6)
    x = luck.normal(size=(1200, 32))
    x = x / np.linalg.norm(x, axis=1, keepdims=True) + np.eye(32)[0] * 2
    x[600:] = x[:600] + luck.normal(size=(600, 32)) * 0.11
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, [1.0, 2.0, 3.0]), (2001, [1.0, 2.0, 3.0]), (2002, [3.0, -2.0, 1.0])]
    got = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    assert np.linalg.norm(unit.mean(axis=0)) > 0.8 and got["n_links"][:1200].sum() >= 0.95 * links.sum() > 0
    assert got["n_links"][1200:].tolist() == [1, 1, 0] and got["component_id"][2001] == 2000


def test_leaked_items_are_found_and_clean_texts_left(spark):
    items = [(i, words(1000 + i, 25 + i)) for i in range(20)] + [(90, ""), (91, None)]
    texts = [words(i, 200) for i in range(40)] + ODD
    for i in range(10):
        texts[i] = f"{words(50 + i, 80)} {items[i][1].upper()} {words(70 + i, 90)}"
    found = benchmark_leaks.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(10)]


def test_archives_come_back_and_damage_is_skipped(spark):
    html = [None, "", "small", "small", *["<p>" + "same " * 400] * 3, "é" * 900, "y" * 300_000]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in web_archive.archive_pages(spark, pages).collect()}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 6) if i in (4, 5) else ("response", None))
    parts = [web_archive.pack_member(web_archive.make_record({"n": i}, b"body %d" % i * 50, "response")) for i in range(5)]
    bad = parts[0] + parts[1][: len(parts[1]) // 2] + parts[2] + b"junk" + parts[3][:-3] + b"abc" + parts[4]
    saved = list(web_archive.salvage(bad))
    assert [h["n"] for _, _, h, _ in saved if h] == ["0", "2", "4"]
    gaps = [(at, length) for at, length, h, _ in saved if h is None]
    assert gaps[0] == (len(parts[0]), len(parts[1]) // 2) and sum(n for _, n in gaps) == len(bad) - sum(len(parts[i]) for i in (0, 2, 4))
    plain = b"noise " + web_archive.make_record({"n": 7}, b"WARC/1.1 inside", "response")
    assert [bool(h) for _, _, h, _ in web_archive.salvage(plain)] == [False, True]


def test_records_with_base32_digests_and_any_case_of_names_are_read(spark, tmp_path):
    body = b"HTTP/1.1 200 OK\r\n\r\n<p>made up for the test</p>"
    digest = base64.b32encode(hashlib.sha1(body).digest())
    record = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Block-Digest: sha1:%s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (digest, len(body), body)
    (tmp_path / "a.warc.gz").write_bytes(web_archive.pack_member(record) + web_archive.pack_member(record.replace(b"made", b"fake")))
    got = web_archive.read_archives(spark.createDataFrame([("a.warc.gz",)], "file string"), str(tmp_path)).collect()
    assert [(r.record_type, bytes(r.payload)) for r in got] == [("response", body), ("gap", b"")]


def test_main_text_leaves_the_furniture_out(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy a car now</div>
    <article><h1>Bread &amp; salt</h1><p><b>One\n  two<br><p>Three&nbsp;four</p><script>var x="</p>";</script></article>
    <form>Send</form><footer>All rights</footer></body></html>"""
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", None), (4, "<a title='", None)], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(rows).collect()}
    assert got[1] == ("Bread & salt\nOne two\nThree four", 31) and got[2] == got[3] == ("", 0) and 4 in got


@pytest.mark.parametrize(
    "around",
    [
        '<article class="post tag-travel comments-open">{}</article>', '<article class="tag">{}</article>', '<div class="has-sidebar"><main>{}</main></div>',
        '<div class="sidebar"><div class="content">{}</div></div>', '<div class="content" aria-hidden="false" data-hidden="x">{}</div>',
        '<svg/><article>{}</article>', '<article><svg-icon name="a"></svg-icon>{}</article>', '<article><svg viewBox="0 0 1 1" />{}<svg><text>no</text></svg></article>',
    ],
)
def test_main_text_keeps_articles_in_wrappers_named_like_noise(around):
    text = "<h1>Lime</h1><p>Lime mortar sets slowly and stays a little soft for years.</p><p>Walls may move.</p>"
    page = f'<body><nav><a href=/>Home</a></nav>{around.format(text)}<div class="comment-list"><p>I used cement and regret it.</p></div><footer>All rights</footer></body>'
    assert main_text.main_text(page) == "Lime\nLime mortar sets slowly and stays a little soft for years.\nWalls may move."


def test_network_beats_word_frequencies(spark, tmp_path):
    docs = documents(spark, ["the red fox ran and the old dog sat " * 12 + words(i % 7, 3) for i in range(200)] + ODD)
    encoded = pseudo_likelihood.token_ids(docs, str(tmp_path / "ids"))
    vocabulary = pseudo_likelihood.count_ids(encoded)
    network = pseudo_likelihood.train_network(encoded, vocabulary, str(tmp_path / "w"))
    got = pseudo_likelihood.score_documents(encoded, vocabulary, network).toPandas().set_index("doc_id").sort_index()
    # Nine words of which one comes twice: their frequencies alone give about -2.04 a word.
    by_frequency = (7 * np.log(1 / 9) + 2 * np.log(2 / 9)) / 9
    assert got["n_words"].tolist()[:3] == [111] * 3 and got["per_word"][:200].mean() > by_frequency + 0.5
    assert got["log_likelihood"][200] == 0 and np.isnan(got["per_word"][200]) and len(got) == 200 + len(ODD)


def test_network_gives_every_context_a_whole_distribution():
    luck = np.random.default_rng(3)
    network = pseudo_likelihood.WindowNetwork(luck.normal(0, 0.5, len(pseudo_likelihood.WindowNetwork().weights)))
    around = luck.integers(0, pseudo_likelihood.CLASSES, (5, 2 * pseudo_likelihood.SIDE))
    each = np.arange(pseudo_likelihood.CLASSES)
    for row in around:
        found = network.log_probabilities(np.tile(row, (len(each), 1)), each)
        assert np.exp(found).sum() == pytest.approx(1, abs=1e-5)


def test_every_token_id_has_a_probability_of_its_own():
    counts = np.random.default_rng(4).integers(0, 1000, 5000)
    counts[:2] = 0, 999
    vocabulary = pseudo_likelihood.Vocabulary(counts)
    network = pseudo_likelihood.WindowNetwork()
    found = network.log_probabilities(np.zeros((5000, 2 * pseudo_likelihood.SIDE), int), vocabulary.classes) + vocabulary.shares
    no_id = network.log_probabilities(np.zeros((1, 2 * pseudo_likelihood.SIDE), int), np.array([0]))
    assert np.exp(found).sum() + np.exp(no_id[0]) == pytest.approx(1, abs=1e-4)
    rare = np.flatnonzero(vocabulary.classes == vocabulary.classes[0])
    assert len(rare) > 50 and (np.argsort(found[rare], kind="stable") == np.argsort(np.maximum(counts[rare], 0.01), kind="stable")).all()


def test_training_covers_every_distinct_text_once(spark, tmp_path):
    texts = [words(i, 20) for i in range(60)]
    encoded = pseudo_likelihood.token_ids(documents(spark, texts + texts[:1] * 30 + ODD[:3]), str(tmp_path / "ids"))
    dealt = pseudo_likelihood.training_shares(encoded, str(tmp_path / "shares"), 4).collect()
    assert sorted(r.ids for r in dealt) == sorted({r.ids for r in encoded.collect()} - {b""}) and len(dealt) == 60
    assert {r.share for r in dealt} == {0, 1, 2, 3}


def test_rollup_counts_a_batch_once(spark, tmp_path):
    fields = "op string, source string, lang string, version string, tokens long, old_version string, old_tokens long"
    rollup = token_rollups.TokenRollup(spark, str(tmp_path))
    assert rollup.totals().count() == 0
    first = spark.createDataFrame([("insert", "a", "en", "v1", 10, None, None), ("insert", "a", "en", "v1", 5, None, None), ("insert", None, None, "v1", None, None, None)], fields)
    later = spark.createDataFrame([("revise", "a", "en", "v2", 12, "v1", 10), ("delete", "a", "en", "v1", 5, None, None)], fields)
    assert rollup.commit("one", first) and rollup.commit("two", later) and not rollup.commit("two", later)
    assert sorted(map(tuple, rollup.totals().collect()), key=str) == [("a", "en", "v2", 1, 12), (None, None, "v1", 1, 0)]


def test_corpus_totals_cover_toxic_documents(spark, tmp_path):
    documents(spark, ["a b", "c", "d", None, "e"]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1), (2, 0), (4, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.source: (r.docs, r.kept_docs, r.tokens - r.kept_tokens) for r in token_rollups.corpus_token_totals(spark, str(tmp_path)).collect()}
    assert got == {None: (2, 1, 1), "s1": (1, 0, 1), "s2": (1, 1, 0), "s0": (1, 1, 0)}


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    texts = [words(i, 60) for i in range(40)] + ODD
    texts[1] = texts[0] + " end"
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    held = docs
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        held = stage(spark, held, str(tmp_path))
        assert held.columns == docs.columns
        kept.append({r.doc_id for r in held.select("doc_id").collect()})
    assert set(range(40)) <= kept[0] and kept[0] - kept[1] == {1, 48, 49} and kept[1] - kept[2] == {5}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    assert os.path.exists(tmp_path / "documents.parquet")
