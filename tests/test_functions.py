"""Distributed numbering and connected families on small made-up inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyledger.functions.families import connected_families
from skyledger.functions.sequence import dense_sequence


def test_dense_sequence_numbers_every_row_once(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(13)
    out = dense_sequence(df, [F.col("k")], "n", 101).collect()
    assert sorted(r.n for r in out) == list(range(101, 1101))
    assert all(r.n == r.k + 101 for r in out)


def test_families_follow_links_from_seeds(spark):
    # Made-up node names: a chain e-d-c-b-a, a pair x-y, an unreached pair q-r, a lone seed z.
    edges = spark.createDataFrame([("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("q", "r")],
                                  "a string, b string")
    seeds = spark.createDataFrame([("e",), ("y",), ("z",), ("b",)], "node string")
    got = dict(map(tuple, connected_families(edges, seeds).collect()))
    assert got == {"a": "b", "b": "b", "c": "b", "d": "b", "e": "b", "x": "y", "y": "y", "z": "z"}


def test_long_chains_of_links_settle(spark):
    # Made-up chain of 301 nodes, its links in mixed order and direction.
    links = [(i, i + 1) if i % 3 else (i + 1, i) for i in range(300)]
    edges = spark.createDataFrame(links[::2] + links[1::2], "a long, b long")
    got = connected_families(edges, spark.createDataFrame([(7,), (250,), (900,)], "node long")).collect()
    assert {(r.node, r.family) for r in got} == {(i, 7) for i in range(301)} | {(900, 900)}
