"""Masked pseudo-likelihood of documents.

A small network sees the token ids on both sides of a place and predicts the one between
them; the logarithms of these probabilities, summed over all places, score a document. The
network predicts classes of ids, and an id has its share of its class by its count in the
corpus. Training is spread over the corpus: every task fits its own share of the documents
from the common weights, and the weights are averaged by the ids behind them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import mix, read_table, slices, word_spans
from skyledger.llm.token_shards import default_tokenizer, word_tokenizer
from skyledger.session import new_work_dir, ship_package

SIDE = 2
GROUP = 16
CLASSES = GROUP * GROUP
RARE = 32
WIDTH = 24
PIECES = 16
RUN = 1 << 17
LEAST_PLACES = 1 << 20
UNSEEN = 0.01


class Vocabulary:
    """Classes of token ids: one for each frequent id, a few hashed ones for all others, 0 for no id.

    ``shares`` has the logarithm of each id's part of its class, by ``counts``; an id that was
    never counted weighs as ``UNSEEN`` of one.
    """

    def __init__(self, counts: np.ndarray, most: int = CLASSES - RARE - 1) -> None:
        ids = np.arange(len(counts))
        self.classes = 1 + (mix(ids.astype(np.uint64)) % np.uint64(RARE)).astype(np.int64)
        frequent = np.sort(np.lexsort((ids, -counts))[:most])
        self.classes[frequent] = 1 + RARE + np.arange(len(frequent))
        weights = np.maximum(counts, UNSEEN)
        self.shares = np.log(weights / np.bincount(self.classes, weights)[self.classes])


def token_ids(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_words, ids) of every document, written to ``folder``; ``ids`` holds 16-bit numbers."""
    tokenizer = default_tokenizer()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in slices(batch["text"].tolist()):
                ids, sizes = word_tokenizer(tokenizer).encode(texts)
                start, _ = word_spans(np.frombuffer(b"\n".join(texts), np.uint8))
                before = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
                raw, ends = ids.astype(np.uint16).tobytes(), 2 * np.cumsum(sizes)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first : first + len(texts)],
                    "n_words": np.diff(before, prepend=0),
                    "ids": [raw[a:b] for a, b in pairwise([0, *ends.tolist()])],
                })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInPandas(encode, "doc_id long, n_words long, ids binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _runs(column: pd.Series) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Documents of about ``RUN`` ids together: first and last row, the row of each id within them, the ids."""
    held = column.tolist()
    sizes = np.array([len(x) // 2 for x in held], np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // RUN, prepend=-1)).tolist()
    for a, b in pairwise([*cuts, len(held)]):
        yield a, b, np.repeat(np.arange(b - a), sizes[a:b]), np.frombuffer(b"".join(held[a:b]), np.uint16)


def contexts(owner: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The classes of the ``SIDE`` words before and after each word within its text, 0 beyond its ends."""
    padded = np.concatenate((np.zeros(SIDE, np.int64), classes, np.zeros(SIDE, np.int64)))
    owners = np.concatenate((np.full(SIDE, -1), owner, np.full(SIDE, -1)))
    steps = [k for k in range(2 * SIDE + 1) if k != SIDE]
    return np.stack([np.where(owners[k : k + len(owner)] == owner, padded[k : k + len(owner)], 0) for k in steps], axis=1)


class WindowNetwork:
    """Embeddings by place in the window, one tanh layer and a softmax in two steps.

    The classes form groups of ``GROUP``: one softmax chooses the group, a second the class within
    it, and their product is the probability of the class. Places are sorted by the group of
    their target, so that each group's softmax is computed for its own places only.
    """

    def __init__(self, weights: np.ndarray | None = None) -> None:
        inputs = 2 * SIDE * CLASSES * WIDTH
        if weights is None:
            weights = np.random.default_rng(1).normal(0, 0.1, inputs + (1 + GROUP) * GROUP * (WIDTH + 1))
            weights[inputs + WIDTH :: WIDTH + 1] = 0
        self.weights = weights.astype(np.float32)
        self.inputs = self.weights[:inputs].reshape(-1, WIDTH)
        # The last column is the bias; the hidden layer has a constant 1 there.
        self.outputs = self.weights[inputs:].reshape(1 + GROUP, GROUP, WIDTH + 1)

    @staticmethod
    def _batches(order: np.ndarray, around: np.ndarray, target: np.ndarray, step: int) -> Iterator[tuple[np.ndarray, ...]]:
        """``step`` places of ``order`` at a time, sorted by group: places, rows of ``inputs``, group, class in it, ends of the groups."""
        key = np.arange(len(order)) // step * GROUP + target[order] // GROUP
        by_group = np.argsort(key.astype(np.min_scalar_type(len(order) // step * GROUP + GROUP)), kind="stable")
        order, ends = order[by_group], np.searchsorted(key[by_group], np.arange((len(order) // step + 1) * GROUP), side="right")
        spots, (group, place) = around.T.take(order, axis=1) + np.arange(2 * SIDE)[:, None] * CLASSES, np.divmod(target[order], GROUP)
        for a in range(0, len(order), step):
            part, first = slice(a, a + step), a // step * GROUP
            yield order[part], spots[:, part], group[part], place[part], ends[first : first + GROUP] - a

    def _forward(self, spots: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer, and the logits of all groups and of the classes of each place's own group, a column each."""
        total = self.inputs.take(spots[0], axis=0)
        for rows in spots[1:]:
            total += self.inputs.take(rows, axis=0)
        hidden = np.ones((len(total), WIDTH + 1), np.float32)
        np.tanh(total, out=hidden[:, :WIDTH])
        logits = np.empty((2, GROUP, len(hidden)), np.float32)
        logits[0] = self.outputs[0] @ hidden.T
        for g, (i, j) in enumerate(pairwise([0, *ends.tolist()]), 1):
            if i < j:
                logits[1, :, i:j] = self.outputs[g] @ hidden[i:j].T
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits

    def log_probabilities(self, around: np.ndarray, target: np.ndarray, step: int = 4096) -> np.ndarray:
        out = np.empty(len(target))
        for places, spots, group, place, ends in self._batches(np.arange(len(target)), around, target, step):
            _, logits = self._forward(spots, ends)
            each = np.arange(len(places))
            own = logits[0, group, each] + logits[1, place, each]
            out[places] = own - np.log(np.exp(logits, out=logits).sum(axis=1)).sum(axis=0)
        return out

    def train(self, around: np.ndarray, target: np.ndarray, rate: float, step: int = 512) -> None:
        """One pass of gradient steps over shuffled places."""
        # A pair of numbers is added as one complex number, which halves the scattered additions.
        pairs = self.inputs.reshape(-1).view(np.complex64)
        cells = np.arange(len(pairs)).reshape(-1, WIDTH // 2)
        order = np.random.default_rng(len(target)).permutation(len(target))
        for places, spots, group, place, ends in self._batches(order, around, target, step):
            hidden, error = self._forward(spots, ends)
            each = np.arange(len(places))
            np.exp(error, out=error)
            error /= error.sum(axis=1, keepdims=True)
            error[0, group, each] -= 1
            error[1, place, each] -= 1
            error *= np.float32(rate / len(places))
            back = error[0].T @ self.outputs[0, :, :WIDTH]
            self.outputs[0] -= error[0] @ hidden
            for g, (i, j) in enumerate(pairwise([0, *ends.tolist()]), 1):
                if i < j:
                    own = error[1, :, i:j]
                    back[i:j] += own.T @ self.outputs[g, :, :WIDTH]
                    self.outputs[g] -= own @ hidden[i:j]
            back *= 1 - hidden[:, :WIDTH] ** 2
            for rows in spots:
                np.subtract.at(pairs, cells.take(rows, axis=0).ravel(), back.view(np.complex64).ravel())


def count_ids(encoded: DataFrame) -> Vocabulary:
    """The vocabulary by the ids of all documents."""
    size = word_tokenizer(default_tokenizer()).whole.get_vocab_size()
    if size > 1 << 16:
        raise ValueError(f"{size} token ids do not fit 16 bits")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, _, _, ids in _runs(batch["ids"]):
                total += np.bincount(ids, minlength=size)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    counts = np.zeros(size, np.int64)
    for row in encoded.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return Vocabulary(counts)


def training_shares(encoded: DataFrame, folder: str, shares: int) -> DataFrame:
    """(ids, share): every distinct text once, dealt into ``shares`` by a hash; written to ``folder``."""
    distinct = encoded.select("ids").where(F.octet_length("ids") > 0).distinct()
    distinct.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int")).write.partitionBy("share").parquet(folder)
    return encoded.sparkSession.read.schema("ids binary, share int").parquet(folder)


def train_network(encoded: DataFrame, words: Vocabulary, folder: str, rounds: int = 4, rate: float = 0.5) -> WindowNetwork:
    """Fits the network to every distinct text, another share of them each round.

    Where they have fewer than ``LEAST_PLACES`` ids in all, each round repeats its share.
    """
    spark = encoded.sparkSession
    texts = training_shares(encoded, f"{folder}/shares", rounds)
    places = texts.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    repeats = -(-2 * LEAST_PLACES // max(places, 1)) if places else 0
    network = WindowNetwork()
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(network.weights)

        def fit(batches: Iterator[pd.DataFrame], shared=shared, pace=rate / (1 + turn)) -> Iterator[pd.DataFrame]:
            own, seen = WindowNetwork(shared.value.copy()), 0
            for batch in batches:
                for _, _, owner, ids in _runs(batch["ids"]):
                    target = words.classes[ids]
                    around = contexts(owner, target)
                    for _ in range(repeats):
                        own.train(around, target, pace)
                    seen += len(target)
            if seen:
                pieces = np.array_split(own.weights.astype(np.float64) * seen, PIECES)
                yield pd.DataFrame({"piece": range(PIECES), "seen": seen, "weights": [p.tobytes() for p in pieces]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, list] = {}
            for batch in batches:
                for piece, seen, weights in zip(batch["piece"], batch["seen"], batch["weights"], strict=True):
                    held = sums.setdefault(piece, [0, 0.0])
                    held[0] += seen
                    held[1] = held[1] + np.frombuffer(weights, np.float64)
            yield pd.DataFrame([(p, n, w.tobytes()) for p, (n, w) in sums.items()], columns=["piece", "seen", "weights"])

        fields = "piece int, seen long, weights binary"
        fitted = texts.where(F.col("share") == turn).select("ids").mapInPandas(fit, fields)
        pieces = sorted(fitted.repartition(PIECES, "piece").mapInPandas(add, fields).collect())
        if pieces:
            network = WindowNetwork(np.concatenate([np.frombuffer(r["weights"], np.float64) / r["seen"] for r in pieces]))
    return network


def score_documents(encoded: DataFrame, words: Vocabulary, network: WindowNetwork) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) for every document; all token ids of the whole text count.

    A NULL or empty text has no words, a likelihood of 0 and a NULL per_word.
    """
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast((words, network.weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, own = shared.value[0], WindowNetwork(shared.value[1])
        for batch in batches:
            for a, b, owner, ids in _runs(batch["ids"]):
                classes = vocabulary.classes[ids]
                found = own.log_probabilities(contexts(owner, classes), classes) + vocabulary.shares[ids]
                yield batch[["doc_id", "n_words"]].iloc[a:b].assign(log_likelihood=np.bincount(owner, found, b - a))

    scored = encoded.mapInPandas(score, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.expr("log_likelihood / nullif(n_words, 0)"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a network trained on all of them."""
    ship_package(spark)
    work = new_work_dir(spark, "pseudo-likelihood")
    encoded = token_ids(read_table(spark, folder, "documents"), f"{work}/ids")
    words = count_ids(encoded)
    return score_documents(encoded, words, train_network(encoded, words, work))
