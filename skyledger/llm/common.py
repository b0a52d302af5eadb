"""Helpers shared by the text operators: words, shingles, hashing, files and whole groups of rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 18
HASH_BITS = 48
_PRIME = np.uint64(0x9E3779B97F4A7C15 | 1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)


_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _first_powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2 and on modulo 2**64; lengths are rounded up so that they are computed once."""
    return _powers(int(base), max(1 << 16, 1 << n.bit_length()))[:n]


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of UTF-8 bytes; words are split at ASCII white space."""
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * _first_powers(_PRIME, len(raw)), dtype=np.uint64, out=sums[1:])
    codes = (sums[end] - sums[start]) * _first_powers(_INVERSE, len(raw) + 1)[start]
    return mix(codes + (end - start).astype(np.uint64))


def slices(texts: list[str | None], most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The UTF-8 texts in runs of about ``most`` bytes (one text at least), each with its first index."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and (size + len(data) > most or len(held) == 1 << 64 - HASH_BITS):
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield first, held


def shingles(texts: list[bytes], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as (index of the text, 48-bit hash), in order of both.

    A-Z count as lower case. A text of fewer words has its whole word sequence as one shingle;
    one without words has none.
    """
    raw = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    start, end = word_spans(raw)
    codes = span_hashes(raw, start, end)
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(ends, start, side="right")
    count = np.bincount(owner, minlength=len(texts))
    first = np.concatenate(([0], np.cumsum(count)))
    have = np.maximum(count - words + 1, (count > 0).astype(count.dtype))
    doc = np.repeat(np.arange(len(texts)), have)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(have) - have, have) + first[doc]
    left = first[doc + 1] - at
    padded = np.concatenate((codes, np.zeros(words, np.uint64)))
    total = np.minimum(left, words).astype(np.uint64)
    for j in range(words):
        total = total * _PRIME + np.where(j < left, padded[at + j], np.uint64(0))
    # Text and hash in one number sort several times faster than two columns.
    both = np.sort(doc.astype(np.uint64) << np.uint64(HASH_BITS) | mix(total) >> np.uint64(64 - HASH_BITS))
    both = both[np.diff(both, prepend=~both[:1]) != 0]
    return (both >> np.uint64(HASH_BITS)).astype(np.int64), both & np.uint64((1 << HASH_BITS) - 1)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], most: int = 1) -> Iterator[pd.DataFrame]:
    """Re-cuts batches sorted by ``keys`` so that no group of equal keys is split.

    Frames hold at least ``most`` rows where the input has them, so many small groups
    are handled in one call.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        tail = batch[keys].iloc[-1]
        last = int((batch[keys] != tail).any(axis=1).to_numpy()[::-1].argmax()) if (batch[keys] != tail).any(axis=None) else len(batch)
        cut = len(batch) - last
        if cut:
            held.append(batch.iloc[:cut])
            if sum(map(len, held)) >= most:
                yield pd.concat(held, ignore_index=True)
                held = []
        if last:
            held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def store(uri: str):
    """The pyarrow file system of a folder and its path there; works for every store pyarrow knows."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def write_whole(uri: str, name: str, data: bytes) -> str:
    """Writes one file by way of a temporary name, so that no reader sees half of it."""
    files, folder = store(uri)
    files.create_dir(folder, recursive=True)
    with files.open_output_stream(f"{folder}/.{name}.part") as out:
        out.write(data)
    files.move(f"{folder}/.{name}.part", f"{folder}/{name}")
    return name


def read_whole(uri: str, name: str) -> bytes:
    files, folder = store(uri)
    with files.open_input_stream(f"{folder}/{name}") as source:
        return source.read()


def spread_files(files: DataFrame) -> DataFrame:
    """``files`` (column file) dealt out so that tasks read a few each, however short their list is."""
    return files.repartition(min(20_000, max(1, files.count())), "file")


def task_name() -> str:
    """A name no other attempt of any task has: partition and attempt."""
    from pyspark import TaskContext

    task = TaskContext.get()
    return f"{task.partitionId():05d}-{task.taskAttemptId()}" if task else "00000-0"
