"""Removal of passages that an earlier document already holds.

A passage counts as repeated when ``window`` consecutive words of it also start
in a document with a smaller id.  Comparing all windows of that length would
shuffle every word of the corpus, so the search goes level by level: short
windows are compared first, and only windows whose parts repeat are extended to
twice the length, until the asked length is reached or nothing repeats.

Documents are dealt into chunks of about ``CHUNK_DOCUMENTS``; a chunk sends one
row of sorted distinct hashes to every part of the hash space, so a passage that
a third of the corpus shares costs each chunk a few bytes, not a row per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quilha.llm.words import WHITE_SPACE, Words, run_starts, split_words, word_rule

WINDOW = 13
SHORTEST = 7
CHUNK_DOCUMENTS = 1024
CHUNKS_PER_PART = 8

_RULE = word_rule(WHITE_SPACE)
_LAST_ID = np.iinfo(np.int64).max
_HASHES = "part long, chunk long, hashes binary, ids binary"


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cuts repeated words out of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text`` (the kept words with the white space between
    them), ``n_words``, ``n_removed`` and ``text_hash`` (``xxhash64`` of the input
    text), one row per input row.  Words are runs
    without white space, compared as written.  A word goes if a window covering
    it also starts in a document with a smaller id; windows are judged on the
    input.  A null text has no words and comes back empty; a null id counts as
    larger than all others; rows that share an id don't count against each
    other; other columns are ignored.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    chunks = max(1, -(-documents.count() // CHUNK_DOCUMENTS))
    parts = max(1, chunks // CHUNKS_PER_PART)
    docs = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), "doc_id", "text",
        F.xxhash64("text").alias("text_hash"),
    )
    lengths = level_lengths(window)
    first = docs.groupBy("chunk").applyInArrow(_anchors(lengths, parts), _HASHES)
    repeated = _seen_elsewhere(first, keep_all=True)
    for shorter, longer in zip(lengths, lengths[1:]):
        found = _with_chunk(docs, repeated).applyInArrow(
            _extended(shorter, longer, parts, shorter == lengths[0], longer != window), _HASHES
        )
        repeated = _seen_elsewhere(found, keep_all=longer != window)
    return _with_chunk(docs, repeated).applyInArrow(
        _cut(window), "doc_id long, text string, n_words long, n_removed long, text_hash long"
    )


def level_lengths(window: int) -> list[int]:
    """Window lengths from the shortest level up; each is at most twice the one before."""
    lengths = [window]
    while lengths[0] > SHORTEST or len(lengths) == 1:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _with_chunk(docs: DataFrame, repeated: DataFrame):
    return docs.groupBy("chunk").cogroup(repeated.groupBy("chunk"))


def _seen_elsewhere(hashes: DataFrame, keep_all: bool) -> DataFrame:
    """Per chunk, its hashes that other documents hold as well.

    With ``keep_all`` that is every repeated hash; otherwise only those that a
    smaller id of another chunk holds.
    """

    def compare(table: pa.Table) -> pa.Table:
        chunks = table.column("chunk").to_pylist()
        own = [np.frombuffer(x, dtype=np.uint64) for x in table.column("hashes").to_pylist()]
        ids = [np.frombuffer(x, dtype=np.int64) for x in table.column("ids").to_pylist()]
        values, holders = np.concatenate(own), np.concatenate(ids)
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        firsts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        sizes = np.diff(np.append(firsts, len(ordered)))
        flags = np.empty(len(values), dtype=bool)
        if keep_all:  # a negative id marks a hash that several documents of one chunk hold
            inside = np.minimum.reduceat(holders[order], firsts) < 0
            flags[order] = np.repeat((sizes > 1) | inside, sizes)
        else:
            smallest = np.minimum.reduceat(holders[order], firsts)
            flags[order] = np.repeat(smallest, sizes) < holders[order]
        edges = np.concatenate(([0], np.cumsum([len(x) for x in own])))
        kept = [values[a:b][flags[a:b]].tobytes() for a, b in zip(edges, edges[1:])]
        return pa.table({"chunk": pa.array(chunks, pa.int64()), "hashes": pa.array(kept, pa.binary())})

    return hashes.groupBy("part").applyInArrow(compare, "chunk long, hashes binary")


def _dealt(chunk: int, parts: int, hashes: np.ndarray, ids: np.ndarray, marked: bool) -> pa.Table:
    """One row per part with the chunk's distinct hashes and the smallest id that holds each.

    With ``marked`` the id is only a mark: -1 where several documents hold the hash.
    """
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    firsts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
    holders = ids[firsts]
    if marked and len(firsts):
        holders = np.where(np.maximum.reduceat(ids, firsts) > holders, -1, 0)
    hashes = hashes[firsts]
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    rows = [(p, order[a:b]) for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.table(
        {
            "part": pa.array([p for p, _ in rows], pa.int64()),
            "chunk": pa.array([chunk] * len(rows), pa.int64()),
            "hashes": pa.array([hashes[x].tobytes() for _, x in rows], pa.binary()),
            "ids": pa.array([holders[x].astype(np.int64).tobytes() for _, x in rows], pa.binary()),
        }
    )


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").cast(pa.int64()).fill_null(_LAST_ID).to_numpy()


def _words(table: pa.Table) -> Words:
    return split_words(table.column("text").combine_chunks(), _RULE)


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` consecutive values."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _anchor_of(words: Words, shorter: int, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Each longer window's first word, and the smallest hash among its shorter windows.

    Equal windows have equal anchors, and neighbouring windows mostly share
    one, so far fewer hashes than words need comparing.
    """
    hashes = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    firsts, values = words.runs(shorter)
    hashes[firsts] = values
    starts = run_starts(words.bounds, longer)
    return starts, _lowest(hashes, longer - shorter + 1)[starts] if len(starts) else values[:0]


def _holders(table: pa.Table, words: Words, firsts: np.ndarray) -> np.ndarray:
    return _ids(table)[np.searchsorted(words.bounds, firsts, side="right") - 1]


def _anchors(lengths: list[int], parts: int):
    def anchors(table: pa.Table) -> pa.Table:
        words = _words(table)
        starts, values = _anchor_of(words, lengths[0], lengths[1])
        return _dealt(
            table.column("chunk")[0].as_py(), parts, values, _holders(table, words, starts), marked=True
        )

    return anchors


def _known(table: pa.Table) -> np.ndarray:
    blobs = table.column("hashes").to_pylist()
    return np.sort(np.frombuffer(b"".join(blobs), dtype=np.uint64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _extended(shorter: int, longer: int, parts: int, anchored: bool, marked: bool):
    """Windows of ``longer`` words all of whose compared parts repeat."""

    def extended(table: pa.Table, repeated: pa.Table) -> pa.Table:
        known = _known(repeated)
        if not table.num_rows or not len(known):
            return _dealt(0, parts, np.zeros(0, np.uint64), np.zeros(0, np.int64), marked)
        words = _words(table)
        if anchored:
            starts, anchors = _anchor_of(words, shorter, longer)
            starts = starts[_among(anchors, known)]
        else:
            firsts, values = words.runs(shorter)
            repeats = np.zeros(len(words.hashes) + longer, dtype=bool)
            repeats[firsts] = _among(values, known)
            starts = run_starts(words.bounds, longer)
            starts = starts[repeats[starts] & repeats[starts + longer - shorter]]
        firsts, values = words.runs(longer)
        values = values[np.searchsorted(firsts, starts)]
        holders = _holders(table, words, starts)
        return _dealt(table.column("chunk")[0].as_py(), parts, values, holders, marked)

    return extended


def _cut(window: int):
    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        known = _known(repeated)
        words, ids = _words(table), _ids(table)
        starts, values = words.runs(window)
        holders = _holders(table, words, starts)
        order = np.lexsort((holders, values))
        same = values[order][1:] == values[order][:-1]
        firsts = np.flatnonzero(np.concatenate(([True], ~same))) if len(order) else order
        sizes = np.diff(np.append(firsts, len(order)))
        again = np.zeros(len(values), dtype=bool)
        again[order] = holders[order] > np.repeat(holders[order][firsts], sizes)
        starts = starts[again | _among(values, known)]
        change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        removed = np.cumsum(change[:-1]) > 0
        totals = np.concatenate(([0], np.cumsum(removed)))
        n_removed = totals[words.bounds[1:]] - totals[words.bounds[:-1]]
        texts = table.column("text").combine_chunks().fill_null("")
        if n_removed.any():
            texts = pa.array(_remaining(texts, words, removed, n_removed), pa.string())
        return pa.table(
            {
                "doc_id": table.column("doc_id").cast(pa.int64()),
                "text": texts.cast(pa.string()),
                "n_words": np.diff(words.bounds),
                "n_removed": n_removed,
                "text_hash": table.column("text_hash"),
            }
        )

    return cut


def _remaining(
    texts: pa.Array, words: Words, removed: np.ndarray, n_removed: np.ndarray
) -> Iterator[str]:
    """Texts without the removed words and the white space that followed them."""
    data, sizes = words.data.tobytes(), np.diff(words.bounds)
    offset = 0
    for i, text in enumerate(texts.to_pylist()):
        size = len(text.encode())
        if n_removed[i] == sizes[i] and sizes[i]:
            text = ""
        elif n_removed[i]:
            a, b = words.bounds[i], words.bounds[i + 1]
            flips = np.flatnonzero(np.diff(np.concatenate(([True], removed[a:b], [True]))))
            edges = np.append(words.starts[a:b], offset + size)[flips].tolist()
            text = b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2])).decode()
        offset += size
        yield text
