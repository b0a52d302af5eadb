"""Finds passages of benchmark items in documents with one inverted BM25 index of all items.

The test items are the indexed side; every passage of every document is a query. A term's list
holds its items in order, each with the term's share of the item's own score, and the largest
share of the list and of every block of items. As in block-max WAND, an item is scored only
where these upper bounds reach the threshold:

1. A passage's weakest lists, which together stay below half the threshold, are never walked.
2. Blocks of items whose maxima over the other lists cannot reach the threshold are skipped.
3. The items left are scored, and the weak lists are probed for those that may still pass.

The threshold is fixed, so these tests are taken for many passages at once. An item found
counts as leaked only if the passage repeats word sequences of its question and its answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import mix, read_table, slices, span_hashes, word_spans
from skyledger.session import ship_package

INDEX_BYTES = 64 << 20
BLOCK_ITEMS = 8
WALKED_AT_ONCE = 1 << 21
ANSWER_SHARE = 0.25
K1, B = 1.2, 0.75
FIELDS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _codes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word, A-Z as lower case and without marks at its ends."""
    raw = np.frombuffer(text.lower(), np.uint8)
    start, end = word_spans(raw)
    plain = (raw >= 128) | ((raw >= 48) & (raw <= 57)) | ((raw >= 97) & (raw <= 122))
    at = np.flatnonzero(plain)
    low, high = np.searchsorted(at, start), np.searchsorted(at, end) - 1
    worded = high >= low  # a word of marks alone stays as it is
    start[worded], end[worded] = at[low[worded]], at[high[worded]] + 1
    return start, span_hashes(raw, start, end)


def _triples(codes: np.ndarray) -> np.ndarray:
    """A hash for every run of three words."""
    return mix(codes[:-2] * np.uint64(3) + mix(codes[1:-1]) * np.uint64(5) + mix(mix(codes[2:])) * np.uint64(7)) if len(codes) > 2 else codes[:0]


def _holds(codes: np.ndarray, words: np.ndarray) -> bool:
    """Whether ``words`` stand in ``codes`` one after the other."""
    return len(codes) >= len(words) and bool((np.lib.stride_tricks.sliding_window_view(codes, len(words)) == words).all(axis=1).any())


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, the sum of ``values`` of each, and where each row's key went."""
    own, place = np.unique(keys, return_inverse=True)
    return own, np.bincount(place, values, len(own)), place


def _runs(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from ``first`` on, ``count`` of each row, and the row of each number."""
    row = np.repeat(np.arange(len(count)), count)
    return np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row], row


class ItemStatistics(NamedTuple):
    """What BM25 weighs words by: terms in order, the items that hold each, all items and their mean length."""

    terms: np.ndarray
    held_by: np.ndarray
    items: int
    mean_length: float


class ItemLists:
    """Inverted lists of items of similar length."""

    def __init__(self, items: list[tuple[int, np.ndarray]], known: ItemStatistics) -> None:
        self.ids, self.words = np.array([i for i, _ in items], np.int64), [w for _, w in items]
        lengths = np.array([len(w) for w in self.words])
        self.reach = int(lengths.max())
        term, inverse = np.unique(np.concatenate(self.words), return_inverse=True)
        pairs, often = np.unique(inverse * len(items) + np.repeat(np.arange(len(items)), lengths), return_counts=True)
        row, item = np.divmod(pairs, len(items))
        have = known.held_by[np.searchsorted(known.terms, term)]
        rarity = np.log(1 + (known.items - have + 0.5) / (have + 0.5))
        weight = rarity[row] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[item] / known.mean_length))
        share = weight / np.bincount(item, weight)[item]
        # Terms are numbered by their largest share, so that a passage's sorted terms start with the weakest.
        top = np.maximum.reduceat(share, np.searchsorted(row, np.arange(len(term))))
        self.terms, rank = term, np.argsort(top, kind="stable")
        self.number = np.empty(len(term), np.int64)
        self.number[rank] = np.arange(len(term))
        self.top = top[rank]
        order = np.argsort(self.number[row] * len(items) + item)
        self.place, self.share = (self.number[row] * len(items) + item)[order], share[order]
        blocks = self.place // len(items) * len(items) + self.place % len(items) // BLOCK_ITEMS
        start = np.flatnonzero(np.diff(blocks, prepend=-1))
        self.block, self.block_max = blocks[start] % len(items), np.maximum.reduceat(self.share, start)
        self.block_start = np.append(start, len(self.place))
        self.list_start = np.searchsorted(blocks[start], np.arange(len(term) + 1) * len(items))

    def pass_marks(self, asked: np.ndarray, term: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, item, score) of all scores of ``least`` or more; rows of (passage, term) come in order."""
        begin = np.flatnonzero(np.diff(asked, prepend=-1))
        size = np.diff(np.append(begin, len(asked)))
        running = np.cumsum(self.top[term])
        running -= np.repeat(running[begin] - self.top[term[begin]], size)
        live = np.repeat(running[begin + size - 1] >= least, size)
        asked, term, running = asked[live], term[live], running[live]
        if not len(asked):
            return asked, asked, running
        walked = np.where(running < least / 2, 0, self.list_start[term + 1] - self.list_start[term])
        new = np.diff(asked, prepend=-1) != 0
        part = (np.cumsum(walked) // WALKED_AT_ONCE)[np.flatnonzero(new)][np.cumsum(new) - 1]
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        found = [self._walk(asked[a:b], term[a:b], running[a:b], least) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _walk(self, asked: np.ndarray, term: np.ndarray, running: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        items = len(self.ids)
        begin = np.flatnonzero(np.diff(asked, prepend=-1))
        passage, query = asked[begin], np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(asked))))
        weak = running < least / 2
        slack = np.bincount(query, self.top[term] * weak, len(begin))
        strong_term, strong_query = term[~weak], query[~weak]
        block, of = _runs(self.list_start[strong_term], self.list_start[strong_term + 1] - self.list_start[strong_term])
        own, bound, at = _sums(strong_query[of] * items + self.block[block], self.block_max[block])
        kept = (bound + slack[own // items] >= least - 1e-9)[at]
        block, of = block[kept], of[kept]
        posting, of_block = _runs(self.block_start[block], self.block_start[block + 1] - self.block_start[block])
        own, score, _ = _sums(strong_query[of][of_block] * items + self.place[posting] % items, self.share[posting])
        kept = score + slack[own // items] >= least - 1e-9
        (asks, item), score = np.divmod(own[kept], items), score[kept]
        light = np.bincount(query, weak, len(begin)).astype(np.int64)
        probe, of = _runs(begin[asks], light[asks])
        wanted = term[probe] * items + item[of]
        spot = np.minimum(np.searchsorted(self.place, wanted), len(self.place) - 1)
        score = score + np.bincount(of, self.share[spot] * (self.place[spot] == wanted), len(asks))
        passed = score >= least - 1e-9
        return passage[asks[passed]], item[passed], score[passed]

    def overlaps(self, item: int, codes: np.ndarray) -> tuple[float, float]:
        """Shares of the three-word runs of an item's question and of its answer that ``codes`` repeat."""
        words = self.words[item]
        cut = max(1, math.ceil(len(words) * (1 - ANSWER_SHARE)))
        question, answer = np.unique(_triples(words[:cut])), np.unique(_triples(words[max(cut - 2, 0) :]))
        if len(question) and len(answer):
            runs = _triples(codes)
            return float(np.isin(question, runs).mean()), float(np.isin(answer, runs).mean())
        return (float(_holds(codes, words)),) * 2  # too short for both: the words must stand there in their order

    def search(self, codes: np.ndarray, owner: np.ndarray, texts: int, least: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """(text number, item id, score, question overlap, answer overlap) of every leak.

        Passages are as long as two of the longest items and start a longest item apart, so
        that one of them holds any item whole.
        """
        first = np.searchsorted(owner, np.arange(texts + 1))
        window = (np.arange(len(codes)) - first[owner]) // self.reach
        base = np.concatenate(([0], np.cumsum(np.diff(first) // self.reach + 1)))
        row = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        known = self.terms[row] == codes
        passage, term, window = (base[owner] + window)[known], self.number[row[known]], window[known]
        # A word counts for the passage that starts in its own stretch and for the one before.
        both = np.concatenate((passage, passage[window > 0] - 1)) * len(self.terms)
        pairs = np.sort(both + np.concatenate((term, term[window > 0])))
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        if not len(pairs):
            return
        seen: dict[tuple[int, int], tuple[float, float, float]] = {}
        for number, item, score in zip(*(x.tolist() for x in self.pass_marks(*np.divmod(pairs, len(self.terms)), least)), strict=True):
            text = int(np.searchsorted(base, number, side="right")) - 1
            low = int(first[text]) + (number - int(base[text])) * self.reach
            asks, answers = self.overlaps(item, codes[low : min(low + 2 * self.reach, int(first[text + 1]))])
            if min(asks, answers) >= overlap:
                seen[text, item] = max(seen.get((text, item), (0.0, 0.0, 0.0)), (score, asks, answers))
        for (text, item), facts in seen.items():
            yield text, int(self.ids[item]), *facts


class ItemIndex:
    """Inverted lists of test items, apart for each fourfold of item length, so that passages fit their items."""

    def __init__(self, items: list[tuple[int, str]], known: ItemStatistics) -> None:
        tiers: dict[int, list[tuple[int, np.ndarray]]] = {}
        for number, text in items:
            codes = _codes(text.encode("utf-8", "replace"))[1]
            if len(codes):
                tiers.setdefault((len(codes).bit_length() - 1) // 2, []).append((number, codes))
        self.tiers = [ItemLists(sorted(own, key=lambda w: len(w[1])), known) for own in tiers.values()]

    def search(self, texts: list[bytes], least: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """(text number, item id, score, question overlap, answer overlap) of every leak."""
        start, codes = _codes(b"\n".join(texts))
        if len(codes):
            owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
            for lists in self.tiers:
                yield from lists.search(codes, owner, len(texts), least, overlap)


def _item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct terms of every item, and a row without a term that has the item's length."""
    for batch in batches:
        for text in batch["text"]:
            codes = _codes(text.encode("utf-8", "replace"))[1]
            if len(codes):
                terms = np.unique(codes).view(np.int64)
                yield pd.DataFrame({"term": pd.array([None, *terms.tolist()], "Int64"), "words": [len(codes)] + [0] * len(terms)})


def build_indexes(items: DataFrame, part_bytes: int = INDEX_BYTES) -> Iterator[ItemIndex]:
    """The index of all ``items`` (item_id, text); more than one only beyond ``part_bytes`` of text.

    Term statistics are always those of all items, so scores do not depend on the parts.
    """
    parts = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / part_bytes)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1))))
    held_by = items.select("text").mapInPandas(_item_terms, "term long, words long").groupBy("term").agg(F.count("*").alias("items"), F.sum("words").alias("words"))
    if parts > 1:
        held_by = held_by.checkpoint()
    for part in range(parts):
        own = items.where(F.col("part") == part)
        terms = own.select("text").mapInPandas(_item_terms, "term long, words long").select("term").distinct()
        own_terms = held_by if parts == 1 else held_by.join(terms, held_by["term"].eqNullSafe(terms["term"]), "left_semi")
        rows = own_terms.orderBy("term").toArrow()
        if rows.num_rows:
            (total, length), term = (rows[c][0].as_py() for c in ("items", "words")), rows["term"][1:].to_numpy().view(np.uint64)
            order = np.argsort(term)
            known = ItemStatistics(term[order], rows["items"][1:].to_numpy()[order], total, length / total)
            yield ItemIndex(sorted({(r["item_id"], r["text"]) for r in own.collect()}), known)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """Every (document, item) where ``docs`` (doc_id, text) repeat a text of ``items`` (item_id, text).

    ``score`` is the BM25 score of the best passage as a share of the item's score for its own
    text. The documents are read once; only a benchmark of more than ``INDEX_BYTES`` of text is
    indexed in parts, which bounds what is sent to the executors. Items of up to three words
    must be repeated word for word. NULL and empty texts leak nothing; a document without an id
    is reported with a NULL one.
    """
    ship_package(docs.sparkSession)
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for built in build_indexes(items):
        index = docs.sparkSession.sparkContext.broadcast(built)

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["doc_id"].tolist()
                rows = [(ids[first + hit[0]], *hit[1:]) for first, own in slices(batch["text"].tolist()) for hit in index.value.search(own, least, overlap)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        hits = texts.mapInPandas(search, FIELDS)
        found = hits if found is None else found.unionByName(hits)
    return docs.sparkSession.createDataFrame([], FIELDS) if found is None else found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items they hold."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
