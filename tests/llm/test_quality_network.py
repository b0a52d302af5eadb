"""The quality network: gradients, held-out accuracy and odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from skyledger.llm import quality_network as qn

DOCS = "doc_id long, text string, score string"
LABELS = "doc_id long, quality int"


def made_up_texts(n: int, seed: int) -> tuple[list[str], list[int]]:
    """Plain sentences, and the same with a stretch of shouting, table debris or one word over and over."""
    rng = random.Random(seed)
    words = ["river", "stone", "gentle", "morning", "walks", "under", "the", "old", "bridge", "with", "a", "lantern"]
    texts, labels = [], []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(40, 400))]
        if i % 2:
            at, kind = rng.randrange(len(text)), rng.randrange(3)
            text[at:at] = [["BUY!! NOW!!"] * 40, ["| x |"] * 40, [rng.choice(words)] * 200][kind]
        texts.append(" ".join(text) + ".")
        labels.append(1 - i % 2)
    return texts, labels


def test_gradients_equal_differences():
    texts, labels = made_up_texts(6, 1)
    texts[0] = "short"
    model = qn.fit_network(texts, labels, steps=3)
    grad = qn._gradients(model, texts, np.float32(labels))

    def loss(m):
        p = qn.score_texts(m, texts)
        return -np.mean(np.where(labels, np.log(p), np.log(1 - p)))

    for name, weights in model.items():
        for at in np.argsort(-np.abs(grad[name]).ravel())[:3]:
            moved = []
            for step in (1e-3, -1e-3):
                other = weights.copy()
                other.ravel()[at] += step
                moved.append(loss(model | {name: other}))
            assert abs((moved[0] - moved[1]) / 2e-3 - grad[name].ravel()[at]) < 2e-2 * max(1, abs(grad[name].ravel()[at])), name


def test_network_tells_held_out_texts_apart():
    model = qn.fit_network(*made_up_texts(600, 2))
    texts, labels = made_up_texts(200, 3)
    assert np.mean((qn.score_texts(model, texts) >= 0.5) == labels) > 0.95
    # A flaw far down a very long text counts, so no part is skipped.
    long = " ".join(made_up_texts(2000, 4)[0][::2])
    clean, flawed = qn.score_texts(model, [long, long + " BUY!! NOW!!" * 40])
    assert clean > 0.5 > flawed


def test_odd_rows_and_tables(spark):
    texts, labels = made_up_texts(60, 5)
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "x", "own"), (7, None, None), (7, None, None), (8, "", "own")]
    docs = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame([*enumerate(labels), (None, 1), (3, None)], LABELS)
    model = qn.train_quality(docs, known)
    scored = qn.score_quality(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert np.allclose([r.score for r in scored[:60]], qn.score_texts(model, texts), atol=1e-5)
    assert qn.score_quality(docs.limit(0), model).count() == 0
    # Without labels every text is as likely good as bad; with one label only, all are taken to be like it.
    unsure = qn.train_quality(docs, known.limit(0))
    assert set(qn.score_texts(unsure, ["a", None])) == {0.5}
    assert qn.score_texts(qn.train_quality(docs, known.where("quality = 1")), ["a"])[0] > 0.9
