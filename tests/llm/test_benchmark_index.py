"""The inverted index of benchmark items against plain BM25 over every passage and item. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import benchmark_leaks
from skyledger.llm.benchmark_leaks import B, K1, build_indexes, find_leaks


def texts(seed: int, n: int, least: int, most: int) -> list[str]:
    """Texts whose words are frequent or rare, as in real ones."""
    luck = random.Random(seed)
    return [" ".join(f"w{int(luck.paretovariate(0.6)) % 3000}" for _ in range(luck.randint(least, most))) for _ in range(n)]


def plain_scores(passage: list[str], items: dict[int, list[str]]) -> dict[int, float]:
    mean = sum(map(len, items.values())) / len(items)
    have = Counter(w for words in items.values() for w in set(words))
    out = {}
    for item, words in items.items():
        weight = {
            w: math.log(1 + (len(items) - have[w] + 0.5) / (have[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
            for w, n in Counter(words).items()
        }
        out[item] = sum(v for w, v in weight.items() if w in passage) / sum(weight.values())
    return out


@pytest.mark.parametrize("at_once", [1 << 21, 50])
def test_index_finds_all_that_plain_scoring_finds(spark, monkeypatch, at_once):
    monkeypatch.setattr(benchmark_leaks, "WALKED_AT_ONCE", at_once)
    rows = list(enumerate(texts(1, 150, 1, 90)))
    items = {i: t.split() for i, t in rows}
    (index,) = build_indexes(spark.createDataFrame(rows, "item_id long, text string"))
    passages = texts(2, 60, 5, 150) + [rows[i][1] for i in range(20)]
    expected = [plain_scores(p.split(), items) for p in passages]
    for lists in index.tiers:
        asked, term = [], []
        for i, passage in enumerate(passages):
            codes = np.unique(benchmark_leaks._codes(passage.encode())[1])
            known = np.isin(codes, lists.terms)
            own = np.sort(lists.number[np.searchsorted(lists.terms, codes[known])])
            asked += [i] * len(own)
            term += own.tolist()
        got = {(a, int(lists.ids[b])): s for a, b, s in zip(*lists.pass_marks(np.array(asked), np.array(term), 0.4), strict=True)}
        want = {(i, item): s for i, own in enumerate(expected) for item, s in own.items() if s >= 0.4 and item in lists.ids}
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_scores_do_not_depend_on_the_parts_of_the_index(spark):
    rows = list(enumerate(texts(3, 80, 2, 60)))
    items = spark.createDataFrame([*rows, (90, ""), (91, None), (None, "w1 w2"), *rows[:3]], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"w1 w2 {t} w3") for i, t in rows] + [(None, rows[5][1]), (200, None)], "doc_id long, text string")
    whole = [tuple(r) for r in find_leaks(docs, items).collect()]
    parts = [hit for index in build_indexes(items.where("item_id is not null and text is not null").distinct(), 3000) for i, t in rows for hit in index.search([f"w1 w2 {t} w3".encode()], 0.5, 0.5)]
    assert {(i, i) for i, _ in rows} <= {h[:2] for h in whole} and (None, 5) in {h[:2] for h in whole}
    assert sorted(round(h[2], 9) for h in whole if h[0] is not None) == sorted(round(h[2], 9) for h in parts)
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0
