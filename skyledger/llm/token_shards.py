"""Token ids of a corpus in wavelet-matrix shards.

Documents are tokenized in ``doc_id`` order and packed into shard files. A shard stores its
ids as one bit plane per id bit (a wavelet matrix), each plane with running counts of its
ones, so a compressed file answers, without unpacking the ids: which id stands at a place
(``access``), how often an id occurs before a place (``rank``) and where its k-th occurrence
is (``select``).

Writing survives lost executors: each task attempt writes files under names of its own, and
only the files that the finished attempts list are read.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import read_table, read_whole, slices, span_hashes, spread_files, task_name, word_spans, write_whole
from skyledger.session import new_work_dir, ship_package

MAGIC = b"WAVEIDS1"
END_ID = 2
SHARD_TOKENS = 2_000_000
BLOCK_BITS = 512
NO_ID = -(1 << 63)


class WaveletMatrix:
    """Bit planes over a sequence of ids, highest bit first; each plane sorts the next by its bit."""

    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int]) -> None:
        self.length, self.planes, self.zeros = length, planes, zeros
        self.ones = [self._running_ones(p) for p in planes]

    @staticmethod
    def _running_ones(plane: np.ndarray) -> np.ndarray:
        counts = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1)
        return np.concatenate(([0], np.cumsum(counts)))

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = [], []
        room = -(-max(len(ids), 1) // BLOCK_BITS) * BLOCK_BITS // 8
        for k in range(bits - 1, -1, -1):
            bit = (ids >> k & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            planes.append(np.concatenate((packed, np.zeros(room - len(packed), np.uint8))))
            low = np.compress(~bit, ids)
            zeros.append(len(low))
            ids = np.concatenate((low, np.compress(bit, ids)))
        return cls(len(ids), planes, zeros)

    def _bit(self, k: int, i: int) -> int:
        return int(self.planes[k][i >> 3]) >> (i & 7) & 1

    def _rank1(self, k: int, i: int) -> int:
        """Ones of plane ``k`` before place ``i``."""
        block = i // BLOCK_BITS
        part = self.planes[k][block * BLOCK_BITS // 8 : (i >> 3) + 1].copy()
        if len(part):
            part[-1] &= (1 << (i & 7)) - 1
        return int(self.ones[k][block]) + int(np.bitwise_count(part).sum())

    def _select(self, k: int, bit: int, n: int) -> int:
        """Place of the ``n``-th (from 0) ``bit`` of plane ``k``."""
        marks = self.ones[k] if bit else np.arange(len(self.ones[k])) * BLOCK_BITS - self.ones[k]
        block = int(np.searchsorted(marks, n, side="right")) - 1
        part = np.unpackbits(self.planes[k][block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8], bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(part == bit)[n - int(marks[block])])

    def access(self, i: int) -> int:
        if not 0 <= i < self.length:
            raise IndexError(i)
        value = 0
        for k in range(len(self.planes)):
            bit, ones = self._bit(k, i), self._rank1(k, i)
            value = value << 1 | bit
            i = self.zeros[k] + ones if bit else i - ones
        return value

    def _follow(self, value: int, i: int) -> int:
        for k in range(len(self.planes)):
            ones = self._rank1(k, i)
            i = self.zeros[k] + ones if value >> (len(self.planes) - 1 - k) & 1 else i - ones
        return i

    def rank(self, value: int, i: int) -> int:
        """Occurrences of ``value`` before place ``i``."""
        return 0 if value >> len(self.planes) else self._follow(value, min(i, self.length)) - self._follow(value, 0)

    def select(self, value: int, n: int) -> int:
        """Place of the ``n``-th (from 0) occurrence of ``value``; -1 where there are fewer."""
        if n < 0 or n >= self.rank(value, self.length):
            return -1
        i = self._follow(value, 0) + n
        for k in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - k) & 1
            i = self._select(k, bit, i - self.zeros[k] * bit)
        return i

    def ids(self) -> np.ndarray:
        """The whole sequence, merged back plane by plane from the last."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[k], count=self.length, bitorder="little").view(bool)
            merged = np.empty_like(out)
            merged[np.flatnonzero(~bit)] = out[: self.zeros[k]]
            merged[np.flatnonzero(bit)] = out[self.zeros[k] :] | out.dtype.type(1 << (len(self.planes) - 1 - k))
            out = merged
        return out


def pack_shard(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The file of one shard: a header, then compressed parts (document table, bit planes)."""
    matrix = WaveletMatrix.build(ids)
    press = zstandard.ZstdCompressor(level=1).compress
    parts = [press(np.asarray(x, "<i8").tobytes()) for x in (doc_ids, lengths)]
    parts += [press(p.tobytes()) for p in matrix.planes]
    numbers = [len(ids), len(doc_ids), len(matrix.planes), *matrix.zeros, *map(len, parts)]
    return MAGIC + struct.pack(f"<{len(numbers)}Q", *numbers) + b"".join(parts)


def open_shard(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their token counts and the wavelet matrix of a shard file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token shard")
    length, _, bits = struct.unpack_from("<3Q", data, 8)
    zeros = struct.unpack_from(f"<{bits}Q", data, 32)
    sizes = struct.unpack_from(f"<{bits + 2}Q", data, 32 + 8 * bits)
    at, parts = 32 + 8 * (2 * bits + 2), []
    for size in sizes:
        parts.append(zstandard.ZstdDecompressor().decompress(data[at : at + size]))
        at += size
    planes = [np.frombuffer(p, np.uint8) for p in parts[2:]]
    return np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<i8"), WaveletMatrix(length, planes, list(zeros))


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others, in order, for the letters from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return "".join(chr(b if b in own else next(rest)) for b in range(256))


class WordTable:
    """Rows by 64-bit hash for whole arrays at once: open addressing in numpy arrays."""

    def __init__(self, most: int) -> None:
        self.size = 1 << (2 * most).bit_length()
        self.keys, self.rows, self.held = np.zeros(self.size, np.uint64), np.zeros(self.size, np.int32), 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, -1 where it has none."""
        out, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        slot = (hashes & np.uint64(self.size - 1)).astype(np.int64)
        while len(left):
            key, hit = self.keys[slot], self.keys[slot] == hashes[left]
            out[left[hit]] = self.rows[slot[hit]]
            on = ~hit & (key != 0)
            left, slot = left[on], (slot[on] + 1) & (self.size - 1)
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Gives new distinct hashes the next rows, in their order."""
        left, rows = hashes, np.arange(self.held, self.held + len(hashes))
        slot = (left & np.uint64(self.size - 1)).astype(np.int64)
        while len(left):
            free, first = np.unique(slot, return_index=True)
            first = first[self.keys[free] == 0]
            self.keys[slot[first]], self.rows[slot[first]] = left[first], rows[first]
            on = np.ones(len(left), bool)
            on[first] = False
            left, rows, slot = left[on], rows[on], (slot[on] + 1) & (self.size - 1)
        self.held += len(hashes)


class WordTokenizer:
    """Encodes texts as the tokenizer file does, each distinct word once.

    The vocabulary must drop white space before it splits words and ignore case, so that the
    ids of a text are those of its lower-case words in a row. Holds ``most`` words, then
    starts anew.
    """

    def __init__(self, path: str, most: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.model, self.letters, self.most = self.whole.model, _byte_letters(), most
        self._clear()

    def _clear(self) -> None:
        self.table, self.flat, self.starts = WordTable(self.most), np.zeros(1 << 16, np.uint32), np.zeros(self.most + 1, np.int64)

    def _add(self, words: list[str], codes: np.ndarray) -> None:
        ids = [self._ids(w) for w in words]
        held, sizes = self.table.held, np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts[held + 1 : held + len(ids) + 1] = self.starts[held] + np.cumsum(sizes)
        first, last = int(self.starts[held]), int(self.starts[held + len(ids)])
        while last > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros_like(self.flat)))
        self.flat[first:last] = np.fromiter(chain.from_iterable(ids), np.uint32, last - first)
        self.table.add(codes)

    def _ids(self, word: str) -> list[int]:
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.model.tokenize(spelled)]
        return self.whole.encode(word, add_special_tokens=False).ids

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the UTF-8 ``texts`` in a row, and how many each text has."""
        if any(b"<|" in t for t in texts):  # may spell a special token, where case counts
            ids = [e.ids for e in self.whole.encode_batch([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)]
            return np.array([i for own in ids for i in own], np.uint32), np.array([len(own) for own in ids])
        data = b"\n".join(texts).lower()
        start, end = self._pieces(np.frombuffer(data, np.uint8))
        codes = span_hashes(np.frombuffer(data, np.uint8), start, end)
        codes |= np.uint64(codes == 0)
        rows = self.table.find(codes)
        if (rows < 0).any():
            if self.table.held + len(codes) > self.most:
                self._clear()
                rows[:] = -1
            fresh = np.flatnonzero(rows < 0)
            new, at = np.unique(codes[fresh], return_index=True)
            at = fresh[at]
            self._add([data[a:b].decode("utf-8", "replace") for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)], new)
            rows = self.table.find(codes)
        first, size = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(size)
        ids = self.flat[np.arange(size.sum()) + np.repeat(first - ends + size, size)]
        words = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
        return ids, np.diff(np.concatenate(([0], ends))[words], prepend=0)

    @staticmethod
    def _pieces(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words, with a full stop or comma after a letter as a word of its own: fewer distinct words."""
        start, end = word_spans(raw)
        tail = np.isin(raw[end - 1], (44, 46)) & (end - start > 1)
        tail[tail] &= (raw[end[tail] - 2] >= 97) & (raw[end[tail] - 2] <= 122)
        return np.sort(np.concatenate((start, end[tail] - 1))), np.sort(np.concatenate((end - tail, end[tail])))


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process; its words stay known from task to task."""
    if path not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_counts(tokenizer: str):
    """A column function: how many ids each text has; a NULL text has none."""

    def count(texts: pd.Series) -> pd.Series:
        parts = [word_tokenizer(tokenizer).encode(own)[1] for _, own in slices(texts.tolist())]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="int64")

    return F.pandas_udf(count, "long")


def write_shards(docs: DataFrame, tokenizer: str, folder: str, shard_tokens: int = SHARD_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenizes ``docs`` (doc_id, text) in doc_id order into shard files under ``folder``.

    Returns the list of files: task, shard (its number in the task), file, docs, tokens. A
    NULL text counts as empty and has the end id alone; rows with equal doc_id are all kept,
    NULL ids come first. A document is never split, so a shard outgrows ``shard_tokens`` by
    less than one document.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, name, held, size, shard = word_tokenizer(tokenizer).encode, task_name(), [], 0, 0

        def flush() -> pd.DataFrame:
            doc_ids, lengths, ids = map(np.concatenate, zip(*held, strict=True))
            file = write_whole(folder, f"ids-{name}-{shard:05d}.bin", pack_shard(doc_ids, lengths, ids))
            return pd.DataFrame({"task": [int(name.split("-")[0])], "shard": [shard], "file": [file], "docs": [len(doc_ids)], "tokens": [len(ids)]})

        for batch in batches:
            doc_ids = batch["doc_id"].fillna(NO_ID).to_numpy(np.int64) if batch["doc_id"].isna().any() else batch["doc_id"].to_numpy(np.int64)
            for first, texts in slices(batch["text"].tolist()):
                ids, lengths = encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                held.append((doc_ids[first : first + len(texts)], lengths + 1, ids))
                size += len(ids)
                if size >= shard_tokens:
                    yield flush()
                    held, size, shard = [], 0, shard + 1
        if held:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInPandas(write, "task int, shard int, file string, docs long, tokens long")


def read_shards(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the shard ``files``: doc_id, start, n_tokens, ids_crc32, file, place in the file.

    ``start`` counts the ids of all documents before it. Only one total per writing task
    comes to the driver.
    """
    totals = sorted(tuple(r) for r in files.groupBy("task").agg(F.sum("tokens")).collect())
    before = dict(zip([t for t, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist(), strict=False))
    lists = files.groupBy("task").agg(F.collect_list(F.struct("shard", "tokens")).alias("others"))
    placed = files.join(lists, "task").select(
        "task", "shard", "file",
        F.aggregate("others", F.lit(0).cast("long"), lambda a, x: a + F.when(x["shard"] < F.col("shard"), x["tokens"]).otherwise(0)).alias("before"),
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for task, file, start in zip(batch["task"], batch["file"], batch["before"], strict=True):
                doc_ids, lengths, matrix = open_shard(read_whole(folder, file))
                raw, ends = matrix.ids().astype("<u4").tobytes(), np.cumsum(lengths)
                first = ends - lengths
                yield pd.DataFrame({
                    "doc_id": pd.Series(doc_ids, dtype="Int64").mask(doc_ids == NO_ID),
                    "start": first + start + before[task],
                    "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first.tolist(), ends.tolist(), strict=True)],
                    "file": file,
                    "place": first,
                })

    return spread_files(placed).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long, file string, place long")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes ``docs`` as token shards in the shared work folder and reads them back."""
    ship_package(spark)
    tokenizer = tokenizer or default_tokenizer()
    folder = new_work_dir(spark, "token-shards")
    write_shards(docs, tokenizer, f"{folder}/shards").write.parquet(f"{folder}/files")
    return read_shards(spark.read.parquet(f"{folder}/files"), f"{folder}/shards")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every whole document, packed into shards and read back from them."""
    return pack_documents(spark, read_table(spark, folder, "documents"))
