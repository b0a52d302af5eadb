"""Similarity join of documents on word shingles by T-occurrence search.

Two documents link when their shingle sets have a Jaccard similarity of 80% or more. Such a
pair shares at least T of a document's shingles, so:

1. Inverted lists are built in buckets of shingles, each held by one task as plain arrays.
   Only lists of two documents or more matter, and only documents with T shingles on them.
2. Each such document merges its short (rare) lists, just enough of them that a partner must
   be on one; its long lists are never merged.
3. A candidate's overlap is completed by binary search of the shingles in its sorted set.

Shingles are compared by hashes. That could mislead only where a set has very few of them, so
texts of up to 32 shingles are compared by their words as well.

Exact copies are joined through one document. A group of near copies is tested against the
first document of each list, which costs a pair per member, and only documents that are
still apart are then tested against each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from skyledger.functions.components import connected_components
from skyledger.llm.common import HASH_BITS, SHINGLE_WORDS, read_table, shingles, slices, whole_groups
from skyledger.session import new_work_dir, ship_package

PERCENT = 80
BUCKET_BYTES = 8 << 20
MOST_BUCKETS = 1 << 16
FEW_SHINGLES = 32
_LISTS = "doc_ids binary, sizes binary, counts binary, codes binary"


def _pack(key: np.ndarray, name: str, doc_ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, ranks: np.ndarray | None = None) -> pd.DataFrame:
    """One row per ``key`` that holds its (document, code) pairs as arrays; pairs of a document stand together."""
    order = np.argsort(key, kind="stable")
    key, doc_ids, sizes, codes = key[order], doc_ids[order], sizes[order], codes[order]
    new = np.flatnonzero(np.diff(key, prepend=key[:1] - 1) | (np.diff(doc_ids, prepend=doc_ids[:1] - 1) != 0))
    counts = np.diff(np.append(new, len(key))).astype(np.int32)
    keys, first = np.unique(key[new], return_index=True)
    spans, runs = np.append(new[first], len(key)), np.append(first, len(new))
    cut = lambda x, at: [x[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
    out = {name: keys, "doc_ids": cut(doc_ids[new], runs), "sizes": cut(sizes[new].astype(np.int32), runs), "counts": cut(counts, runs), "codes": cut(codes, spans)}
    return pd.DataFrame(out if ranks is None else out | {"ranks": cut(ranks[order], spans)})


def _unpack(rows: pd.DataFrame, code: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_ids, sizes, counts = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("doc_ids", np.int64), ("sizes", np.int32), ("counts", np.int32)))
    return np.repeat(doc_ids, counts), np.repeat(sizes, counts), np.frombuffer(b"".join(rows["codes"]), code)


def _needed(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set shares at least with any partner."""
    return -(-size.astype(np.int64) * percent // 100)


def shared_sets(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Documents that may have a partner: doc_id, n (set size), codes (shared shingles, rarest first), short.

    ``short`` is the number of rare lists to merge; shingles that no other document has are
    left out of ``codes`` but counted in ``n``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(MOST_BUCKETS, 1 + total // BUCKET_BYTES)
    shift = np.uint64(HASH_BITS - 16)

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, held, size = batch["doc_id"].to_numpy(np.int64), [], 0
            for first, texts in slices(batch["text"].tolist()):
                doc, code = shingles(texts)
                held.append((ids[first + doc], np.bincount(doc, minlength=len(texts))[doc], code))
                size += len(doc)
                if size >= 1_000_000:
                    yield spread(held)
                    held, size = [], 0
            if size:
                yield spread(held)

    def spread(held: list) -> pd.DataFrame:
        doc_ids, sizes, codes = map(np.concatenate, zip(*held, strict=True))
        bucket = ((codes >> shift) * np.uint64(buckets) >> np.uint64(16)).astype(np.int32)
        return _pack(bucket, "bucket", doc_ids, sizes, codes.astype(np.uint32))

    def common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["bucket"]):
            for bucket, own in rows.groupby("bucket"):
                doc_ids, sizes, codes = _unpack(own, np.uint32)
                order = np.argsort(codes, kind="stable")
                ends = np.flatnonzero(np.append(np.diff(codes[order]) != 0, True)) + 1
                length = np.diff(ends, prepend=0)
                often = np.empty(len(codes), np.int64)
                often[order] = np.repeat(length, length)
                keep = often > 1
                if keep.any():
                    rank = np.minimum(4 * np.log2(often[keep]), 255).astype(np.uint8)
                    part = (doc_ids[keep] % buckets).astype(np.int32)
                    yield _pack(part, "part", doc_ids[keep], sizes[keep], codes[keep], rank).assign(bucket=bucket)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["part"]):
            doc_ids, sizes, low = _unpack(rows, np.uint32)
            high = np.repeat(rows["bucket"].to_numpy(np.uint64), rows["codes"].map(len) // 4)
            rank = np.frombuffer(b"".join(rows["ranks"]), np.uint8)
            code = rank.astype(np.uint64) << np.uint64(HASH_BITS) | high << np.uint64(32) | low
            order = np.lexsort((code, doc_ids))
            doc_ids, sizes, code = doc_ids[order], sizes[order], code[order]
            once = np.append(True, (np.diff(doc_ids) != 0) | (code[1:] != code[:-1]))
            doc_ids, sizes, code = doc_ids[once], sizes[once], code[once]
            own, first, count = np.unique(doc_ids, return_index=True, return_counts=True)
            size = np.maximum.reduceat(sizes, first)
            live = count >= _needed(size, percent)
            code, ends = code[np.repeat(live, count)], np.cumsum(count[live])
            yield pd.DataFrame({
                "doc_id": own[live], "n": size[live], "short": (count - _needed(size, percent) + 1)[live],
                "codes": [code[a:b].tobytes() for a, b in zip((ends - count[live]).tolist(), ends.tolist(), strict=True)],
            })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    dealt = rows.mapInPandas(lists, f"bucket int, {_LISTS}").repartition(buckets, "bucket").sortWithinPartitions("bucket")
    back = dealt.mapInPandas(common, f"part int, {_LISTS}, ranks binary, bucket int").repartition(buckets, "part").sortWithinPartitions("part")
    return back.mapInPandas(sets, "doc_id long, n long, short long, codes binary")


@F.pandas_udf(ArrayType(StringType()))
def _worded(texts: pd.Series) -> pd.Series:
    """Digests of the distinct shingles of each text, taken from their words."""
    out = []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        runs = {b" ".join(words[i:i + SHINGLE_WORDS]) for i in range(max(len(words) - SHINGLE_WORDS, 0) + 1)}
        out.append([hashlib.md5(run).hexdigest() for run in runs if run])
    return pd.Series(out)


def _with_words(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``sets`` with ``words``, the digests of small sets (NULL for others), and ``set``, which only equal sets share."""
    few = sets.where(F.col("n") <= FEW_SHINGLES).select("doc_id")
    worded = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(few, "doc_id")
        .select("doc_id", _worded("text").alias("words"))
        .groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("words")).checkpoint()
    )
    both = F.concat("codes", F.coalesce(F.array_join("words", ""), F.lit("")).cast("binary"))
    return sets.join(worded, "doc_id", "left").withColumn("set", F.sha2(both, 256))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets are similar enough."""

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            columns = (batch[f"{c}_{k}"] for c in ("n", "codes", "words") for k in "ab")
            for i, (n, m, x, y, own, other) in enumerate(zip(*columns, strict=True)):
                if own is not None and other is not None:
                    own, other = set(own), set(other)
                    keep[i] = 100 * len(own & other) >= percent * len(own | other)
                    continue
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                x, y = (x, y) if len(x) < len(y) else (y, x)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep[i] = 100 * both >= percent * (n + m - both)
            yield batch.loc[keep, ["a", "b"]]

    side = lambda k: sets.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("codes").alias(f"codes_{k}"), F.col("words").alias(f"words_{k}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(probe, "a long, b long")


def similar_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(node, component) of every document of ``docs`` (doc_id, text) that links with another.

    NULL and empty texts link with nothing, and rows without doc_id are left out. Rows with
    the same doc_id are one document with the shingles of all, as large as the largest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "similar-documents")
    shared_sets(docs, percent).write.parquet(f"{folder}/sets")
    sets = _with_words(spark.read.parquet(f"{folder}/sets"), docs)
    same = sets.select("doc_id", "n", "set", (F.octet_length("codes") == 8 * F.col("n")).alias("whole"))
    same = same.where("whole").groupBy("n", "set").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = sets.select("doc_id", "n", "set").join(same, ["n", "set"]).where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).checkpoint()

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            short, held = batch["short"].to_numpy(), batch["codes"].map(len).to_numpy() // 8
            code = [np.frombuffer(c, np.int64, k) for c, k in zip(batch["codes"], short.tolist(), strict=True)]
            place = np.arange(short.sum()) - np.repeat(np.cumsum(short) - short, short)
            yield pd.DataFrame({
                "code": np.concatenate(code) if code else [], "doc_id": np.repeat(batch["doc_id"], short), "n": np.repeat(batch["n"], short),
                "rest": np.repeat(held, short) - place, "alone": np.repeat(batch["n"] - held, short),
            })

    singles = sets.select("doc_id", "n", "short", "codes").mapInPandas(rare, "code long, doc_id long, n long, rest long, alone long").join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    singles.write.parquet(f"{folder}/short-lists")
    lists = spark.read.parquet(f"{folder}/short-lists")

    def near(n: str, m: str, rest_n: str, rest_m: str) -> Column:
        """Whether sets can be similar that share no code before this one and ``rest`` codes at most from here on."""
        return (100 + percent) * F.least(rest_n, rest_m) >= percent * (F.col(n) + F.col(m))

    # The head of a list is its document with the fewest shingles of its own: among near
    # copies, the one closest to what they were copied from.
    heads = lists.groupBy("code").agg(F.min(F.struct("alone", "doc_id", "n", "rest")).alias("head"), F.count("*").alias("length")).where("length > 1")
    tested = (
        lists.join(heads, "code").where((F.col("doc_id") != F.col("head.doc_id")) & near("n", "head.n", "rest", "head.rest"))
        .select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b")).distinct().checkpoint()
    )
    links = _linked(tested, sets, percent).checkpoint()

    groups = connected_components(links)
    placed = lists.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = placed.groupBy("code").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("code")
    side = lambda k: placed.join(apart, "code").select("code", *(F.col(c).alias(f"{c}_{k}") for c in ("n", "rest", "component")), F.col("doc_id").alias(k))
    rest = (
        side("a").join(side("b"), "code").where((F.col("component_a") > F.col("component_b")) & near("n_a", "n_b", "rest_a", "rest_b"))
        .select("a", "b").distinct().join(tested, ["a", "b"], "left_anti")
    )
    more = _linked(rest, sets, percent)
    return connected_components(links.unionByName(more).unionByName(copies))


@F.pandas_udf(LongType())
def shingle_count(texts: pd.Series) -> pd.Series:
    """Distinct shingles of each text."""
    parts = [np.bincount(shingles(own)[0], minlength=len(own)) for _, own in slices(texts.tolist())]
    return pd.Series(np.concatenate(parts) if parts else [], dtype="int64")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents over the whole corpus; component_id is the smallest doc_id of a group."""
    docs = read_table(spark, folder, "documents")
    groups = similar_components(docs).withColumnRenamed("node", "doc_id")
    counted = docs.select("doc_id", shingle_count(F.col("text")).alias("n_shingles"))
    return counted.join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
