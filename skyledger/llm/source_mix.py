"""Mixing of sources to target weights by capped water-filling.

Every source gets a share of the words to train on in proportion to its weight, but no more
than ``epochs`` passes over its own documents; what a capped source can't take is shared
again among the others until every target fits. A target is met by whole repetitions of
every document and one more copy of some, picked by a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import read_table

WORDS = r"[^\x20\x09-\x0D]+"
BINS = 64


def water_fill(sizes: dict, weights: dict, total: float, epochs: float) -> dict:
    """The target of each source: ``total`` by weight, none above ``epochs`` times its size.

    Where all sources together can't take ``total``, each gets its limit.
    """
    targets, open_, left = {}, {k for k in sizes if sizes[k] > 0 and weights[k] > 0}, total
    while open_:
        per_weight = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if epochs * sizes[k] <= per_weight * weights[k]}
        if not full:
            targets |= {k: per_weight * weights[k] for k in open_}
            break
        targets |= {k: float(epochs * sizes[k]) for k in full}
        left -= sum(targets[k] for k in full)
        open_ -= full
    return {k: targets.get(k, 0.0) for k in sizes}


def _copies(bins: list[tuple[int, int, int]], target: float, size: int) -> list[tuple[int, int, int]]:
    """(size class, copies of all, bin below which one copy more) so that the words near ``target``.

    Classes of long documents come first; what they miss or exceed is passed to the shorter
    ones, which can match it more closely.
    """
    whole = int(target // size) if size else 0
    classes: dict[int, list[int]] = {}
    for kind, place, words in bins:
        classes.setdefault(kind, [0] * BINS)[place] += words
    share, debt, out = (target / size - whole if size else 0.0), 0.0, []
    for kind in sorted(classes, reverse=True):
        debt += share * sum(classes[kind])
        below, taken = 0, 0
        for place, words in enumerate(classes[kind]):
            if not words:  # nobody there, or empty texts, which no target needs again
                continue
            if abs(taken + words - debt) <= abs(taken - debt):
                below, taken = place + 1, taken + words
            else:
                break
        debt -= taken
        out.append((kind, whole, below))
    return out


def plan_mix(docs: DataFrame, weights: dict | None = None, share: float = 1.5, epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source) with size, source_size, target, copies and taken.

    ``size`` counts the words of the text (NULL: 0); ``taken`` is ``copies`` times size.
    ``weights`` gives each source's weight; without it the sources weigh 3, 1, 2 and again, by
    name in code-point order, NULL last. Only totals by source, size class and hash bin come
    to the driver, never documents. The same rows and seed give the same mix; documents with
    equal id and source share their luck. Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source")), F.lit(BINS)).cast("int")
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    kind = F.length(F.bin("size"))
    sized = docs.withColumns({"size": size, "_bin": place}).withColumn("_class", kind)
    found = sized.groupBy("source", "_class", "_bin").agg(F.sum("size").alias("words")).collect()
    bins: dict[str | None, list[tuple[int, int, int]]] = {}
    for r in found:
        bins.setdefault(r["source"], []).append((r["_class"], r["_bin"], r["words"]))
    sources = sorted(bins, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(words for _, _, words in bins[s]) for s in sources}
    weights = weights or {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}
    targets = water_fill(sizes, weights, share * sum(sizes.values()), epochs)
    rows = [
        (s, kind, sizes[s], targets[s], whole, below)
        for s in sources
        for kind, whole, below in _copies(bins[s], targets[s], sizes[s])
    ]
    table = docs.sparkSession.createDataFrame(rows, "_source string, _kind int, source_size long, target double, _whole long, _below int")
    return (
        sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_kind")))
        .withColumn("copies", F.col("_whole") + (F.col("_bin") < F.col("_below")).cast("long"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("_source", "_kind", "_whole", "_below", "_class", "_bin")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as its plan says, with its own columns."""
    whole = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_row"))
    planned = plan_mix(whole, **options).where("copies > 0")
    return planned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of 150% of all words, by source weight."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
