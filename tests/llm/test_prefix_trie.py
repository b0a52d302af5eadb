"""The conversation trie against one built in memory. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from skyledger.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def trie_in_memory(rows: list[tuple], members: list[int]) -> set[tuple]:
    convs = defaultdict(list, {m: [] for m in members})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    below = defaultdict(list)
    for conv, turns in sorted(convs.items()):
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            below[path[:depth]].append((conv, depth == len(path)))
    children = Counter(p[:-1] for p in below if p)
    leaves, saved = Counter(), Counter()
    for path, found in below.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1]) if path else 0
    return {
        (found[0][0], len(path), below[path[:-1]][0][0] if path else None, len(found), children[path], leaves[path],
         saved[path], hashlib.sha256(",".join(str(c) for c, ends in found if ends).encode()).hexdigest())
        for path, found in below.items()
    }


@pytest.mark.parametrize("container_turns", [2, 30, 10_000])
def test_nodes_equal_a_trie_in_memory(spark, container_turns):
    rng = random.Random(3)
    rows = []
    for conv in range(-3, 120):
        said = rng.choices(["Hi.", "Bye.", "", None, "é" * 50], weights=[9, 2, 1, 1, 2], k=rng.randint(1, 7))
        rows += [(conv, t if t else None, ("user", "assistant", None)[t % 3], text, "own") for t, text in enumerate(said)]
    rows += [(200 + i, t, "user", "the same", None) for i in range(40) for t in range(5)]
    rows += [(300, t % 40, "user", f"long {t}", None) for t in range(200)] + rows[:4] + [(None, 0, "user", "lost", None)]
    members = [5, 900, 901, None]
    out = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(4),
                            spark.createDataFrame([(m,) for m in members], "conv_id long"), container_turns)
    got = [tuple(r) for r in out.collect()]
    want = trie_in_memory(rows, members[:3])
    assert len(got) == len(want) and set(got) == want


def test_no_conversations_have_no_trie(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
