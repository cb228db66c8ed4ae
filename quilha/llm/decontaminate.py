"""Benchmark items that leaked into training documents.

Every window of a document that has the size of a benchmark item gets a SimHash
fingerprint of its words.  Fingerprints are cut into blocks, more than half as
many as ``RADIUS``: two that differ in at most ``RADIUS`` bits have a block with at
most one differing bit, so looking up blocks and their near codes finds all of
them.  What is found is verified by the exact similarity of the weighted word
shingles.  Of passages edited down to the very threshold, about 0.2 % lie outside
the radius.

A window without any shingle of an item of its size can't reach the threshold;
such windows are skipped, which leaves the result as it is.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quilha.llm.words import ASCII_MARKS, Words, slices, split_words, word_rule

SHINGLE = 5
THRESHOLD = 0.8
RADIUS = 17
ITEMS_AT_ONCE = 20_000

_RULE = word_rule(ASCII_MARKS, ignore_case=True)
_LEAKS = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) found in ``documents`` (``doc_id``, ``text``).

    Returns one row per document and item in it: ``doc_id``, ``item_id``,
    ``similarity`` (0 to 1, of the best window), ``first_word`` (from 0) and
    ``n_words`` of that window.  Words are runs of letters and digits, compared
    without regard to case.  Items of fewer than ``SHINGLE`` words can't be told
    from ordinary text and are not searched for, nor are null texts.  The
    benchmark is sent to the tasks in parts of at most ``ITEMS_AT_ONCE`` items.
    Other columns are ignored.
    """
    parts = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = []
    for number in range(parts):
        rows = benchmark.where("text is not null").where(part == number).select("item_id", "text").collect()
        items = documents.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in rows])
        found.append(documents.select("doc_id", "text").mapInArrow(_search(items, threshold), _LEAKS))
    return reduce(DataFrame.unionAll, found)


def fingerprints(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of ``length`` words from each start: per bit, what most words have."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(hashes) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, dtype=np.int32, out=sums[1:])
    most = 2 * (sums[starts + length] - sums[starts]) > length
    return np.packbits(most, axis=1).view("<u8").ravel()


class HammingIndex:
    """Finds all stored fingerprints within ``radius`` bits of a query."""

    def __init__(self, stored: np.ndarray, radius: int = RADIUS) -> None:
        self.stored, self.radius = stored, radius
        edges = np.linspace(0, 64, radius // 2 + 2).astype(int)
        self.blocks = []
        for low, high in zip(edges, edges[1:]):
            shift, mask = np.uint64(low), np.uint64((1 << int(high - low)) - 1)
            flips = np.concatenate(([0], 1 << np.arange(high - low))).astype(np.uint64)
            codes = (((stored >> shift) & mask)[:, None] ^ flips).ravel()
            order = np.argsort(codes, kind="stable")
            self.blocks.append((shift, mask, codes[order], order // len(flips)))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Pairs (query, stored) as rows, each once."""
        pairs = []
        for shift, mask, codes, order in self.blocks:
            own = (queries >> shift) & mask
            low, high = np.searchsorted(codes, own), np.searchsorted(codes, own, side="right")
            sizes = high - low
            query = np.repeat(np.arange(len(queries)), sizes)
            place = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
            item = order[place]
            near = np.bitwise_count(queries[query] ^ self.stored[item]) <= self.radius
            pairs.append(np.stack([query[near], item[near]], axis=1))
        return np.unique(np.concatenate(pairs), axis=0)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two shingle bags."""
    shared = (a & b).total()
    return shared / max(a.total() + b.total() - shared, 1)


class _Items:
    """Benchmark items by size, and the shingles they hold."""

    def __init__(self, rows: list[tuple[int, str]]) -> None:
        self.ids = [x for x, _ in rows]
        words = split_words(pa.array([x for _, x in rows], pa.string()), _RULE)
        sizes = np.diff(words.bounds)
        firsts, shingles = words.runs(SHINGLE)
        owners = np.searchsorted(words.bounds, firsts, side="right") - 1
        edges = np.searchsorted(owners, np.arange(len(rows) + 1))
        self.bags = [Counter(shingles[a:b].tolist()) for a, b in zip(edges, edges[1:])]
        self.by_size = {}
        for size in np.unique(sizes[sizes >= SHINGLE]).tolist():
            members = np.flatnonzero(sizes == size)
            index = HammingIndex(fingerprints(words.hashes, words.bounds[members], size))
            self.by_size[size] = (members, np.unique(shingles[np.isin(owners, members)]), index)
        self.shingles = np.unique(shingles)


def _search(broadcast, threshold: float):
    def search(batches):
        items = _Items(broadcast.value)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), _RULE)
                rows = _leaks_in(words, items, threshold)
                ids = part.column("doc_id").cast(pa.int64())
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(columns[0], pa.int64())),
                        pa.array(columns[1], pa.int64()),
                        pa.array(columns[2], pa.float64()),
                        pa.array(columns[3], pa.int64()),
                        pa.array(columns[4], pa.int64()),
                    ],
                    names=[x.split()[0] for x in _LEAKS.split(", ")],
                )

    return search


def _leaks_in(words: Words, items: _Items, threshold: float) -> list[tuple]:
    """(text, item id, similarity, first word, size) of the best window per text and item."""
    firsts, values = words.runs(SHINGLE)
    if not len(values) or not len(items.shingles):
        return []
    place = np.minimum(np.searchsorted(items.shingles, values), len(items.shingles) - 1)
    shared = items.shingles[place] == values
    firsts, values = firsts[shared], values[shared]
    texts = np.searchsorted(words.bounds, firsts, side="right") - 1
    rows = []
    for text in np.unique(texts).tolist():
        begin, end = int(words.bounds[text]), int(words.bounds[text + 1])
        own = words.hashes[begin:end]
        here = texts == text
        best: dict[int, tuple] = {}
        for size, (members, shingles, index) in items.by_size.items():
            hits = firsts[here][np.isin(values[here], shingles)] - begin
            if not len(hits):
                continue
            length = min(size, end - begin)
            reach = np.arange(SHINGLE - length, 1)
            starts = np.unique((hits[:, None] + reach).ravel())
            starts = starts[(starts >= 0) & (starts + length <= end - begin)]
            low = int(starts[0])
            nearby = own[low : int(starts[-1]) + length]
            for window, member in index.search(fingerprints(nearby, starts - low, length)).tolist():
                start, item = int(starts[window]), int(members[member])
                bag = _bag(own[start : start + length])
                value = similarity(bag, items.bags[item])
                if value >= threshold and value > best.get(item, (0, 0, 0.0))[2]:
                    best[item] = (text, items.ids[item], value, start, length)
        rows.extend(best.values())
    return rows


def _bag(hashes: np.ndarray) -> Counter:
    bounds = np.array([0, len(hashes)])
    none = np.zeros(0, dtype=np.int64)
    return Counter(Words(none, bounds, none, none, hashes).runs(SHINGLE)[1].tolist())
