"""A trie of conversations that share their first turns, as one row per node.

Built as a burst trie: conversations lie in containers under the nodes of a small upper trie.
A container with too many turns bursts by the id of its next turn, and so on downwards, until
all containers are small; how deep each burst goes follows from counting the turns below every
prefix once. Containers are then sorted and swept into nodes, each in one task, and the burst
nodes above take their totals from those below by doubling steps. So a first turn that a third
of all conversations share, a group of equal conversations or a very long conversation is
spread over many tasks like the rest.

Turns and prefixes are compared by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.replay import replay_families
from skyledger.llm.common import whole_groups
from skyledger.session import checkpoint_root, ship_package

CONTAINER_TURNS = 1024
FRAME_TURNS = 20_000
ID_BLOCK = 4096

_NODE_SCHEMA = ("a long, b long, up_a long, up_b long, conv_id long, depth long, parent_conv_id long, n_convs long, "
                "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, top boolean")
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0: hashes of the prefix and of its parent, turns left."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(True).alias("own"), F.col("turn").cast("long"), role.alias("role"),
        F.substring(text, 1, 32).alias("head"), F.char_length(text).cast("long").alias("chars"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), text, role).alias("y"))
    tops = members.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(False).alias("own"),
                                                       F.lit(0).cast("long").alias("chars")).distinct()
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("own", "turn", "role", "head", "x", "y")
    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.unionByName(tops, allowMissingColumns=True)
        .withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
        .withColumn("x", F.when(F.col("own"), F.xxhash64("depth", "x")).otherwise(F.lit(0)))
        .withColumn("y", F.when(F.col("own"), F.xxhash64("y", "depth")).otherwise(F.lit(0)))
        .select("conv_id", "depth", "chars", "x", "y", F.bit_xor("x").over(so_far).alias("a"),
                F.bit_xor("y").over(so_far).alias("b"), (F.count("*").over(whole) - F.col("depth")).alias("left"))
        .select("conv_id", "depth", "chars", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
                F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), "left")
    )


def _sweep(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of whole containers: rows sorted by prefix give the nodes, a sweep from the deepest up their totals."""
    rows = rows.sort_values(["depth", "a", "b", "conv_id"], ignore_index=True)
    key = rows[["depth", "a", "b"]].to_numpy()
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
    size = np.diff(np.r_[first, len(rows)])
    nodes = rows.loc[first, ["a", "b", "up_a", "up_b", "conv_id", "depth", "chars", "head_conv"]].reset_index(drop=True)
    above = pd.Series(np.arange(len(nodes)), index=pd.MultiIndex.from_frame(nodes[["a", "b"]]))
    parent = above.reindex(pd.MultiIndex.from_frame(nodes[["up_a", "up_b"]])).fillna(-1).to_numpy(np.int64)
    depth, inner = nodes["depth"].to_numpy(), parent >= 0
    inner &= depth > 0
    children = np.bincount(parent[inner], minlength=len(nodes))
    leaves, saved = (children == 0).astype(np.int64), (size - 1) * nodes["chars"].to_numpy()
    levels = np.flatnonzero(np.r_[True, depth[1:] != depth[:-1], True])
    for start, end in zip(levels[-2::-1], levels[:0:-1]):
        up = np.arange(start, end)[inner[start:end]]
        np.add.at(leaves, parent[up], leaves[up])
        np.add.at(saved, parent[up], saved[up])
    ends = [hashlib.sha256()] * len(nodes)
    last = rows["left"].to_numpy() == 1
    owner, ids = np.repeat(np.arange(len(nodes)), size)[last], rows["conv_id"].to_numpy()[last]
    cuts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True]) if len(owner) else np.zeros(1, int)
    for start, end in zip(cuts[:-1], cuts[1:]):
        ends[owner[start]] = hashlib.sha256(",".join(map(str, ids[start:end].tolist())).encode())
    conv = nodes["conv_id"].to_numpy()
    return nodes.assign(
        parent_conv_id=pd.Series(np.where(inner, conv[parent], 0)).astype("Int64").where(inner, nodes["head_conv"]),
        n_convs=size, n_children=children, n_leaves=leaves, saved_tokens=saved,
        ends_sha256=[e.hexdigest() for e in ends], top=~inner)


def _digest(pieces: Iterator[dict]) -> Iterable[dict]:
    digest, comma = hashlib.sha256(), ""
    for piece in pieces:
        digest.update((comma + piece["ids"]).encode())
        comma = ","
    yield {"node": piece["node"], "ends_sha256": digest.hexdigest()}


def _end_digests(ends: DataFrame) -> DataFrame:
    """Digest of the ids that end at each burst node; ids are joined in blocks, then streamed in order."""
    pieces = ends.groupBy(F.struct("a", "b").alias("node"), F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    node = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return replay_families(pieces, "node", _digest, "node struct<a: long, b: long>, ends_sha256 string",
                           pa.schema([("node", node), ("ends_sha256", pa.string())]), ("block",)
                           ).select("node.a", "node.b", "ends_sha256")


def _subtree_totals(heads: DataFrame) -> DataFrame:
    """Adds up leaves and saved over all burst nodes below each one, twice as far down every step."""
    while not heads.where("up_a is not null").isEmpty():
        gains = heads.where("up_a is not null").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        further = heads.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("up_a").alias("next_a"),
                               F.col("up_b").alias("next_b"))
        heads = (
            heads.join(gains, ["a", "b"], "left").join(further, ["up_a", "up_b"], "left")
            .withColumns({"n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
                          "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0)),
                          "up_a": F.col("next_a"), "up_b": F.col("next_b")})
            .drop("more_leaves", "more_saved", "next_a", "next_b")
            .checkpoint()
        )
    return heads


def conversation_trie(turns: DataFrame, members: DataFrame | None = None,
                      container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """Nodes of the trie of ``turns`` (conv_id, turn, role, text); ``members`` (conv_id) may add turnless ones.

    A node stands for all conversations that begin with the same turns (role and text); the root
    for all. Returns conv_id (the smallest of them), depth, parent_conv_id (that of the parent;
    NULL for the root), n_convs, n_children, n_leaves (nodes without children in the subtree),
    saved_tokens (characters that the subtree stores once instead of once per conversation) and
    ends_sha256 (digest of the ids, in order and joined by commas, of those that end here).

    Turns are taken in order, NULL first, ties by role and text; a NULL role or text counts as
    empty, repeated rows as turns of their own. Rows with a NULL conv_id and other columns are
    left out. No conversations, no rows.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    ids = turns.select("conv_id")
    paths = _prefixes(turns, ids if members is None else ids.unionByName(members.select("conv_id"))).checkpoint()

    heads = (
        paths.groupBy("a", "b").agg(F.sum("left").alias("below"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                    *[F.any_value(c).alias(c) for c in ("depth", "chars", "up_a", "up_b")])
        .where(F.col("below") > container_turns).drop("below")
        .withColumns({c: F.when(F.col("depth") > 0, F.col(c)) for c in ("up_a", "up_b")}).checkpoint()
    )
    # Counts only fall along a conversation, so its burst nodes come first and the next one is its container.
    along = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        paths.join(heads.select("a", "b", "n_convs", F.col("conv_id").alias("first_conv")), ["a", "b"], "left")
        .withColumn("head_conv", F.last("first_conv", ignorenulls=True).over(along))
        .withColumn("container", F.first(F.when(F.col("n_convs").isNull(), F.struct("a", "b")), ignorenulls=True).over(along))
    )
    contained = placed.where("container is not null").select(
        F.col("container.a").alias("ca"), F.col("container.b").alias("cb"), "conv_id", "depth", "chars", "a", "b", "up_a",
        "up_b", "left", "head_conv")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["ca", "cb"], FRAME_TURNS):
            yield _sweep(group)[_COLUMNS]

    nodes = contained.repartition("ca", "cb").sortWithinPartitions("ca", "cb").mapInPandas(run, _NODE_SCHEMA).checkpoint()

    below = (
        nodes.where("top").select("up_a", "up_b", "n_leaves", "saved_tokens")
        .unionByName(heads.where("up_a is not null").select("up_a", "up_b", F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens")))
        .groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
        .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
    )
    parents = heads.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    zero = F.lit(0).cast("long")
    heads = (
        heads.join(below, ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left")
        .withColumns({"n_leaves": F.coalesce("n_leaves", F.lit(1).cast("long")), "n_children": F.coalesce("n_children", zero),
                      "saved_tokens": F.coalesce("saved", zero) + (F.col("n_convs") - 1) * F.col("chars")})
        .drop("saved", "chars").checkpoint()
    )
    ends = paths.where("left = 1").join(heads.select("a", "b"), ["a", "b"], "left_semi")
    none = hashlib.sha256().hexdigest()
    return nodes.select(_NODE).unionByName(
        _subtree_totals(heads).join(_end_digests(ends), ["a", "b"], "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none))).select(_NODE))


_COLUMNS = [c.split()[0] for c in _NODE_SCHEMA.split(", ")]
