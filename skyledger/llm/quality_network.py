"""Scores the quality of texts with a small convolutional network over their bytes, in numpy.

Learned filters slide over the UTF-8 bytes of the whole text. Their largest answers are kept for
every chunk of 256 bytes, each of which overlaps the next by half; a hidden layer looks at each
chunk, and the mean and the maximum over all chunks of a text give one probability. As filters
answer to single patterns of bytes, both odd characters and a lack of variety show in a chunk;
a repeated word that fills less than a chunk may pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import read_table
from skyledger.session import ship_package

WIDTH, FILTERS, HIDDEN, HALF = 6, 24, 16, 128
#: The network learns from at most so many texts of each label, none longer than so many characters.
TRAINING_TEXTS, TRAINING_CHARS = 1500, 20_000
STEPS, BATCH, RATE = 700, 32, 0.01
SLICE_BYTES = 1 << 16
GOOD = 0.3

Model = dict[str, np.ndarray]


def _lay_out(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array of bytes, each padded with zeros to whole halves; its first half and its length."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    size = np.array([len(d) for d in data])
    halves = (size + WIDTH - 1) // HALF + 1
    raw = b"".join(d.ljust(n * HALF, b"\0") for d, n in zip(data, halves.tolist()))
    return np.frombuffer(raw + bytes(WIDTH), np.uint8), np.concatenate(([0], np.cumsum(halves))), size


def _answers(model: Model, raw: np.ndarray) -> np.ndarray:
    """What every filter makes of every place: the sum of its weights for the bytes from there on."""
    n = len(raw) - WIDTH
    out = model["filters"][0].take(raw[:n], axis=0)
    for j in range(1, WIDTH):
        out += model["filters"][j].take(raw[j:n + j], axis=0)
    return out.reshape(-1, HALF, FILTERS)


def _largest(model: Model, raw: np.ndarray) -> np.ndarray:
    """Each filter's largest answer in every half, worked out slice by slice."""
    n = len(raw) - WIDTH
    return np.concatenate([
        _answers(model, raw[at:min(at + SLICE_BYTES, n) + WIDTH]).max(axis=1) for at in range(0, n, SLICE_BYTES)])


def _chunks(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both halves of every chunk (the same one twice in a short text), each text's first chunk, share filled."""
    halves = np.diff(first)
    count = np.maximum(halves - 1, 1)
    start = np.concatenate(([0], np.cumsum(count)))
    inside = np.arange(start[-1]) - np.repeat(start[:-1], count)
    left = np.repeat(first[:-1], count) + inside
    filled = np.clip((np.repeat(size, count) - inside * HALF) / (2 * HALF), 0, 1).astype(np.float32)
    return left, left + np.repeat(halves > 1, count), start, filled[:, None]


def _logits(model: Model, pooled: np.ndarray, filled: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    hidden = np.maximum(np.hstack([pooled, filled]) @ model["hidden"] + model["hidden_bias"], 0)
    count = np.diff(start)[:, None].astype(np.float32)
    seen = np.hstack([np.add.reduceat(hidden, start[:-1]) / count, np.maximum.reduceat(hidden, start[:-1])])
    return seen @ model["out"] + model["out_bias"], seen, hidden


def score_texts(model: Model, texts: list[str | None]) -> np.ndarray:
    """Probability that each text is good; NULL counts as empty."""
    if not texts:
        return np.zeros(0)
    raw, first, size = _lay_out(texts)
    left, right, start, filled = _chunks(first, size)
    best = _largest(model, raw)
    pooled = np.maximum(np.maximum(best[left], best[right]) + model["bias"], 0)
    return 1 / (1 + np.exp(-np.clip(_logits(model, pooled, filled, start)[0], -30, 30).astype(np.float64)))


def _gradients(model: Model, texts: list[str], labels: np.ndarray) -> Model:
    raw, first, size = _lay_out(texts)
    left, right, start, filled = _chunks(first, size)
    answers = _answers(model, raw)
    at = answers.argmax(axis=1)
    best = np.take_along_axis(answers, at[:, None], axis=1)[:, 0]
    half = np.where(best[left] >= best[right], left[:, None], right[:, None])
    filters = np.broadcast_to(np.arange(FILTERS), half.shape)
    pooled = np.maximum(best[half, filters] + model["bias"], 0)
    logits, seen, hidden = _logits(model, pooled, filled, start)

    error = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)).astype(np.float32)
    grad = {"out": seen.T @ error, "out_bias": error.sum(keepdims=True)}
    count = np.diff(start)
    text = np.repeat(np.arange(len(labels)), count)
    back = error[:, None] * model["out"]
    top = (hidden == seen[text, HIDDEN:]) & (hidden > 0)
    share = np.maximum(np.add.reduceat(top.astype(np.float32), start[:-1]), 1)
    d_hidden = np.where(hidden > 0, (back[:, :HIDDEN] / count[:, None])[text] + top * (back[:, HIDDEN:] / share)[text], 0)
    grad["hidden"], grad["hidden_bias"] = np.hstack([pooled, filled]).T @ d_hidden, d_hidden.sum(axis=0)
    d_pooled = np.where(pooled > 0, d_hidden @ model["hidden"][:FILTERS].T, 0)
    grad["bias"] = d_pooled.sum(axis=0)
    place = half * HALF + at[half, filters]
    grad["filters"] = np.stack([
        np.bincount((raw[place + j].astype(np.int64) * FILTERS + filters).ravel(), d_pooled.ravel(), 256 * FILTERS)
        .reshape(256, FILTERS) for j in range(WIDTH)]).astype(np.float32)
    grad["filters"][:, 0] = 0
    return grad


def fit_network(texts: list[str], labels: list[int], steps: int = STEPS, seed: int = 7) -> Model:
    """Learns from labelled texts; both labels count alike, whatever their numbers."""
    rng = np.random.default_rng(seed)
    model = {
        "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), "bias": np.zeros(FILTERS),
        "hidden": rng.normal(0, (2 / FILTERS) ** 0.5, (FILTERS + 1, HIDDEN)), "hidden_bias": np.zeros(HIDDEN),
        "out": rng.normal(0, 0.1, 2 * HIDDEN), "out_bias": np.zeros(1)}
    model = {k: v.astype(np.float32) for k, v in model.items()}
    model["filters"][:, 0] = 0
    by_label = [np.flatnonzero(np.asarray(labels) == label) for label in (0, 1)]
    if not all(map(len, by_label)):
        # One label alone teaches nothing but itself.
        return model | {"out": np.zeros(2 * HIDDEN, np.float32), "out_bias": np.float32([5 if len(by_label[1]) else -5 if len(by_label[0]) else 0])}
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(rows, BATCH // 2) for rows in by_label])
        grad = _gradients(model, [texts[i] for i in chosen], np.repeat(np.float32([0, 1]), BATCH // 2))
        rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in grad.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, chars: int = TRAINING_CHARS) -> Model:
    """Fits the network to labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    It learns on the driver from at most ``texts`` documents of each label, chosen by a hash of
    their ids, those of more than ``chars`` characters left out. The share of each label among all
    labelled documents then shifts the scores. Rows with a NULL id, text or label teach nothing.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).join(
        docs.where("text is not null").select("doc_id").distinct(), "doc_id")
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = known.where("quality = 0").orderBy(*order).limit(texts).unionByName(
        known.where("quality = 1").orderBy(*order).limit(texts))
    rows = sorted(docs.where(F.char_length("text") <= chars).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect())
    model = fit_network([r.text for r in rows], [r.quality for r in rows])
    count = dict(known.groupBy("quality").count().collect())
    if len(count) == 2:
        model["out_bias"] = model["out_bias"] + np.float32(np.log(count[1] / count[0]))
    return model


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (doc_id, text) with score: 0 to 1, higher for texts more like those labelled 1.

    Every text is read whole; a NULL one counts as empty. Rows stay as they are, repeated ones and
    those with a NULL id too; other columns are left out.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            scores = [score_texts(model, texts[i:i + 64]) for i in range(0, len(texts), 64)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.concatenate(scores) if scores else []})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of them, chosen by a checksum of the id, teaches nothing."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality(docs.where(~held_out), read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
