"""Near-duplicate embeddings by iterative quantization and multi-index Hamming tables.

A rotation is learned that makes the signs of the rotated components balanced binary codes.
Codes are cut into substrings, each the key of a hash table; close vectors agree on one of
them with high probability. Pairs that meet in a table and have close codes are ranked again
by the cosine of the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.components import connected_components
from skyledger.llm.common import read_table, whole_groups
from skyledger.session import new_work_dir, ship_package

COSINE = 0.95
RECALL = 0.97
TILE = 256
MOST_TURNS = 32


def learn_rotation(x: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """The rotation of centred rows ``x`` whose signs lose least: alternates codes and Procrustes steps."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(x.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(x @ rotation >= 0, 1.0, -1.0).T @ x)
        rotation = (u @ v).T
    return rotation


def centred_cosine(x: np.ndarray, centre: np.ndarray, cosine: float) -> float:
    """The cosine that unit vectors of this ``cosine`` have once ``centre`` is taken off.

    The closer vectors are to the centre, the wider their angle becomes; that of the closest
    twentieth of the rows ``x`` counts.
    """
    left = float(np.quantile(((x - centre) ** 2).sum(axis=1), 0.05))
    return max(0.0, 1 - (1 - cosine) / max(left, 1e-9))


def table_plan(rows: int, bits: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a substring, about log2 of the rows, and rotations needed for the expected recall.

    Wide angles take shorter substrings, so that ``MOST_TURNS`` rotations are enough.
    """
    for key in range(max(1, min(bits, max(8, round(math.log2(max(rows, 2)))))), 0, -1):
        met = (1 - math.acos(cosine) / math.pi) ** key
        turns = max(1, math.ceil(math.log(1 - recall) / math.log(1 - met) / (bits // key)))
        if turns <= MOST_TURNS:
            break
    return key, turns


def _matrix(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def close_pairs(pairs: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """The ``pairs`` (a, b) whose original vectors have at least this cosine."""

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.loc[np.einsum("ij,ij->i", _matrix(batch["x"]), _matrix(batch["y"])) >= cosine, ["a", "b"]]

    joined = pairs.join(vectors.select(F.col("vec_id").alias("b"), F.col("embedding").alias("y")), "b")
    joined = joined.join(vectors.select(F.col("vec_id").alias("a"), F.col("embedding").alias("x")), "a")
    return joined.select("a", "b", "x", "y").mapInPandas(rank, "a long, b long")


def count_links(groups: DataFrame, cosine: float) -> DataFrame:
    """(vec_id, links) within each component of ``groups`` (vec_id, embedding, copies, component).

    Components are cut into tiles of a few hundred vectors and every pair of tiles is one
    small matrix product, so that no task holds a whole component.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["component", "i", "j"], 512):
            out = []
            for (_, i, j), own in rows.groupby(["component", "i", "j"]):
                x, copies, tile = _matrix(own["embedding"]), own["copies"].to_numpy(), own["tile"].to_numpy()
                low, high = np.flatnonzero(tile == i), np.flatnonzero(tile == j)
                near = x[low] @ x[high].T >= cosine
                links = np.zeros(len(own), np.int64)
                links[low] = near @ copies[high] - (copies[low] if i == j else 0)
                if i != j:
                    links[high] = copies[low] @ near
                out.append(pd.DataFrame({"vec_id": own["vec_id"], "links": links}))
            yield pd.concat(out)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = groups.join(sizes, "component").withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
    spread = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    spread = spread.withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")}).drop("other", "tiles")
    dealt = spread.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    return dealt.mapInPandas(count, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))


def _link_length(usable: DataFrame, bits: int, folder: str, cosine: float, sample: int) -> DataFrame:
    """(embedding, n_links, component) of the ``usable`` vectors with ``bits`` numbers that link with others."""
    spark = usable.sparkSession
    usable.where(F.size("embedding") == bits).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    ).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    rows = distinct.count()
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, sample / rows) * (1 << 30))
    x = _matrix(pd.Series([r["embedding"] for r in distinct.where(part).orderBy("vec_id").select("embedding").collect()] or [[1.0] * bits]))
    centre = x.mean(axis=0)
    widened = centred_cosine(x, centre, cosine)
    key, turns = table_plan(rows, bits, widened)
    rotations = [learn_rotation(x - centre, seed) for seed in range(turns)]
    flips = math.acos(widened) / math.pi
    radius = math.ceil(min(bits, 64) * flips + 6 * math.sqrt(min(bits, 64) * flips))

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = _matrix(batch["embedding"]) - centre if len(batch) else np.zeros((0, bits))
            for turn, rotation in enumerate(rotations):
                signs = own @ rotation >= 0
                if turn == 0:
                    word = np.zeros((len(own), 64), bool)
                    word[:, : min(bits, 64)] = signs[:, :64]
                    code = np.packbits(word, axis=1).view(np.int64).ravel()
                for table in range(bits // key):
                    value = signs[:, table * key : (table + 1) * key] @ (1 << np.arange(key, dtype=np.int64))
                    yield pd.DataFrame({"bucket": value << 12 | turn * (bits // key) + table, "vec_id": batch["vec_id"], "code": code})

    distinct.mapInPandas(tables, "bucket long, vec_id long, code long").write.parquet(f"{folder}/tables")
    slots = spark.read.parquet(f"{folder}/tables")
    heads = slots.groupBy("bucket").agg(F.min(F.struct("vec_id", "code")).alias("head"), F.count("*").alias("n")).where("n > 1")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= radius
    tested = (
        slots.join(heads, "bucket").where((F.col("vec_id") != F.col("head.vec_id")) & near("code", "head.code"))
        .select(F.col("vec_id").alias("a"), F.col("head.vec_id").alias("b")).distinct().checkpoint()
    )
    links = close_pairs(tested, distinct, cosine).checkpoint()
    groups = connected_components(links).withColumnRenamed("node", "vec_id")
    placed = slots.join(groups, "vec_id", "left").withColumn("component", F.coalesce("component", "vec_id"))
    apart = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("bucket")
    side = lambda k: placed.join(apart, "bucket").select("bucket", F.col("vec_id").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in ("code", "component")))
    rest = (
        side("a").join(side("b"), "bucket").where((F.col("component_a") > F.col("component_b")) & near("code_a", "code_b"))
        .select("a", "b").distinct().join(tested, ["a", "b"], "left_anti")
    )
    components = connected_components(links.unionByName(close_pairs(rest, distinct, cosine))).withColumnRenamed("node", "vec_id").checkpoint()
    counts = count_links(distinct.join(components, "vec_id"), cosine)
    found = distinct.where("copies > 1").select("vec_id").union(components.select("vec_id")).distinct()
    return (
        distinct.join(found, "vec_id").join(components, "vec_id", "left").join(counts, "vec_id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    )


def link_vectors(vectors: DataFrame, cosine: float = COSINE, sample: int = 10_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors with at least this cosine, copies included. Vectors that
    are NULL or zero, or hold NULL or a number that isn't finite, link with nothing; the others
    link with those of their own length. The rotations are learned on about ``sample`` vectors
    of a length at most.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "near-vectors")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0)
    ).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    lengths = usable.groupBy(F.size("embedding").alias("size")).count().where("count > 1").orderBy("size").collect()
    if not lengths:
        alone = F.col("vec_id")
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    classes = reduce(DataFrame.unionByName, [_link_length(usable, r["size"], f"{folder}/{r['size']}", cosine, sample) for r in lengths])
    linked = usable.join(classes, "embedding").select("vec_id", "n_links", "component").groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component")
    )
    component = F.coalesce("component", F.col("vec_id")).cast("long")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    return link_vectors(read_table(spark, folder, "embeddings"))
