"""Language identification by nearest centroid.

A text becomes a normalized TF-IDF vector of hashed letter n-grams. Each language is
described by several centroids found by spherical k-means; a text takes the language of the
closest one by cosine. A text far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import mix, read_table, slices
from skyledger.session import ship_package

BITS = 12
UNKNOWN = "und"
LEAST_SCORE = 0.15


def _letter_codes(text: str) -> np.ndarray:
    """Code points of the lower-case text; whatever is no letter counts as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((codes >= 97) & (codes <= 122)) | ((codes >= 0xC0) & (codes != 0xD7) & (codes != 0xF7) & ~((codes >= 0x2000) & (codes < 0x2E80)))
    codes = np.where(letter, codes, 32)
    return codes[(codes != 32) | (np.concatenate(([32], codes[:-1])) != 32)]


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed letter n-grams (one to three letters, blanks between words) of the whole text."""
    codes = np.concatenate(([32], _letter_codes(text), [32])).astype(np.uint64)
    if len(codes) < 3 or not (codes != 32).any():
        return np.zeros(1 << BITS, np.float32)
    two = codes[:-1] | codes[1:] << np.uint64(21)
    three = two[:-1] | codes[2:] << np.uint64(42)
    grams = np.concatenate((codes[codes != 32], two, three))
    return np.bincount((mix(grams + np.uint64(1)) >> np.uint64(64 - BITS)).astype(np.int64), minlength=1 << BITS).astype(np.float32)


def _vectors(texts: list[str], weights: np.ndarray) -> np.ndarray:
    counts = np.stack([ngram_counts(t) for t in texts])
    x = np.log1p(counts, out=counts) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _centroids(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means; the first centres are rows spread evenly over the data."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        near = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[near == j].sum(axis=0) if (near == j).any() else centres[j] for j in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


class LanguageModel:
    """Centroids by language, the TF-IDF weights of the n-grams, and the least cosine accepted."""

    def __init__(self, languages: list[str], texts: list[str], clusters: int = 4) -> None:
        counts = np.stack([ngram_counts(t) for t in texts]) if texts else np.zeros((0, 1 << BITS), np.float32)
        self.weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        x = np.log1p(counts) * self.weights
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
        names = np.array(languages, object)
        self.names, centres = [], []
        for name in sorted(set(languages)):
            own = _centroids(x[names == name], clusters)
            centres.append(own)
            self.names += [name] * len(own)
        self.centres = np.vstack(centres) if centres else np.zeros((0, 1 << BITS), np.float32)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The closest language of each text and its cosine, 0 to 1; ``und`` where it has no letter."""
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        x = _vectors(texts, self.weights)
        near = x @ self.centres.T
        best = near.argmax(axis=1)
        said = [self.names[b] if any(map(str.isalpha, t)) else UNKNOWN for b, t in zip(best.tolist(), texts, strict=True)]
        score = np.clip(near.max(axis=1).astype(float), 0, 1)
        return said, np.where(np.array(said, object) == UNKNOWN, 0.0, score)


def train_languages(docs: DataFrame, usable: Column | None = None, per_language: int = 400, clusters: int = 4) -> LanguageModel:
    """Fits a model to ``docs`` (doc_id, text, lang) with a language and, if given, ``usable``.

    The fit reads at most about ``per_language`` documents of each language, chosen by a hash
    of their ids, however large the corpus is.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = rows.where(usable) if usable is not None else rows
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = rows.groupBy("lang").count().withColumn("part", F.lit(float(per_language)) / F.col("count"))
    chosen = rows.join(F.broadcast(counts.select(F.col("lang").alias("_lang"), "part")), F.col("lang") == F.col("_lang"))
    sample = chosen.where(luck < F.col("part")).select("doc_id", "lang", "text").collect()
    sample.sort(key=lambda r: (r["lang"], str(r["doc_id"]), r["text"]))
    return LanguageModel([r["lang"] for r in sample], [r["text"] for r in sample], clusters)


def identify_languages(docs: DataFrame, model: LanguageModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with lang_pred, score and rejected.

    lang_pred is the language of the nearest centroid, ``und`` for a text that is NULL or
    has no letter; those texts and any with a cosine under ``least_score`` are rejected.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [], []
            for _, part in slices(texts.tolist()):
                for at in range(0, len(part), 256):  # a vector is far larger than a short text
                    said, score = shared.value.predict([t.decode("utf-8", "replace") for t in part[at : at + 256]])
                    names += said
                    scores.append(score)
            yield pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores) if scores else []})

    found = docs.withColumn("_found", predict(F.col("text").cast("string")))
    return found.withColumns({
        "lang_pred": F.col("_found.lang_pred"),
        "score": F.col("_found.score"),
        "rejected": (F.col("_found.lang_pred") == UNKNOWN) | (F.col("_found.score") < least_score),
    }).drop("_found")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, kept out of training: crc32 of the id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train_languages(docs, ~held_out(F.col("doc_id")))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
