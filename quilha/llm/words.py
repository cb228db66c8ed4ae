"""Words of whole Arrow text columns: positions and 64-bit hashes without a loop per text.

A text column is one run of UTF-8 bytes.  A 256-entry table says which bytes
belong to words; polynomial prefix sums then give the hash of every word, and of
every run of words, as a difference of two sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_BASES = {"byte": 0x9E3779B97F4A7C15, "word": 0xD1342543DE82EF95}
_powers: dict[str, tuple[np.ndarray, np.ndarray]] = {}


@dataclass(frozen=True)
class WordRule:
    """Which bytes form words, and the code each byte adds to a hash."""

    inside: np.ndarray
    codes: np.ndarray


def word_rule(separators: bytes, ignore_case: bool = False) -> WordRule:
    """Words are maximal runs of bytes that are not in ``separators``."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if ignore_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return WordRule(inside, codes)


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
ASCII_MARKS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass(frozen=True)
class Words:
    """Words of several texts: text ``i`` holds words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``length`` words inside one text."""
        firsts = run_starts(self.bounds, length)
        return firsts, hash_spans(self.hashes, firsts, firsts + length, "word")


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all their bits are evenly spread."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(kind: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    known = _powers.get(kind)
    if known is None or len(known[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        base = _BASES[kind]
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        known = _powers[kind] = (tables[0], tables[1])
        if size > 8 * SLICE_BYTES:  # one huge text must not hold its table for the whole task
            del _powers[kind]
    return known


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: str) -> np.ndarray:
    """64-bit hashes of ``codes[start:end]`` for every span, equal for equal contents."""
    powers, inverses = _power_table(kind, len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Indices at which a run of ``length`` items fits inside its own text."""
    room = np.maximum(np.diff(bounds) - length + 1, 0)
    shift = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(room)[:-1])), room)
    return np.arange(room.sum(), dtype=np.int64) + shift


def split_words(texts: pa.Array, rule: WordRule) -> Words:
    """Words of every text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(buffers[2], dtype=np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    offsets = offsets - first
    inside = rule.inside[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = hash_spans(rule.codes[data], starts, ends, "byte")
    return Words(data, np.searchsorted(starts, offsets), starts, ends, hashes)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each part has about ``most`` bytes of text, or one long text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    group = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)
