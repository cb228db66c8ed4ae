"""Packing of tokenized documents into fixed-size sequences with a controlled source mixture.

Every source is a queue of documents laid end to end.  Deficit round-robin takes
from the queues in turn: a window of ``WINDOW`` sequences credits each queue with
its share of tokens, whole tokens are served and what remains is carried into
the next window.  So every window holds the target proportions to within a
token, while documents are cut only where a queue's share of a window or a
sequence ends.

Blocks of windows can be planned apart: how many tokens each queue has given at
the start of a block follows from the queue sizes alone, and with it the deficit
it brings along.  A document's place in its queue then tells its pieces, so
tokens are neither shuffled nor gathered.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quilha.llm.words import slices
from quilha.session import stage

LENGTH = 2048
WINDOW = 64
BLOCK = 256
END_ID = 1
MOST_QUEUES = 1000


@dataclass(frozen=True)
class Mixture:
    """Queue sizes in tokens and the weights they are served by."""

    sizes: tuple[int, ...]
    weights: tuple[Fraction, ...]
    window: int

    @cached_property
    def total(self) -> int:
        return sum(self.sizes)

    @cached_property
    def _turns(self) -> list[tuple[Fraction, int]]:
        """Moments at which queues run dry, when each gives ``weight`` tokens per unit of time."""
        return sorted((Fraction(s) / w, q) for q, (s, w) in enumerate(zip(self.sizes, self.weights)))

    def given(self, tokens: int) -> list[int]:
        """Tokens each queue has given when ``tokens`` have been served overall.

        Token x of a queue is due at (x + 1/2) / weight; the earliest are served
        first and ties go to the earlier queue, so counts never shrink.
        """
        if tokens >= self.total:
            return list(self.sizes)
        moment, left, rate = Fraction(0), Fraction(tokens), sum(self.weights)
        for dry, queue in self._turns:
            if (dry - moment) * rate >= left:
                break
            left -= (dry - moment) * rate
            moment, rate = dry, rate - self.weights[queue]
        moment += left / rate
        counts = [
            min(size, int(moment * weight + Fraction(1, 2)))
            for size, weight in zip(self.sizes, self.weights)
        ]
        missing = tokens - sum(counts)

        def due(q: int, x: int) -> tuple[Fraction, int]:
            return Fraction(2 * x + 1) / self.weights[q], q

        if missing > 0:
            heap = [due(q, x) for q, x in enumerate(counts) if x < self.sizes[q]]
            heapq.heapify(heap)
            for _ in range(missing):
                queue = heapq.heappop(heap)[1]
                counts[queue] += 1
                if counts[queue] < self.sizes[queue]:
                    heapq.heappush(heap, due(queue, counts[queue]))
        for _ in range(-missing):
            queue = max((due(q, x - 1) for q, x in enumerate(counts) if x))[1]
            counts[queue] -= 1
        return counts

    def plan(self, block: int) -> np.ndarray:
        """Tokens each queue has given before each window of a block, and after the last."""
        return _plan(self, block)


@lru_cache(maxsize=64)
def _plan(mixture: Mixture, block: int) -> np.ndarray:
    span = BLOCK * mixture.window
    start = np.array(mixture.given(block * span), dtype=np.int64)
    end = np.array(mixture.given((block + 1) * span), dtype=np.int64)
    total = int((end - start).sum())
    windows = -(-total // mixture.window)
    rows = np.empty((windows + 1, len(start)), dtype=np.int64)
    rows[0] = start
    queue, credit = end - start, np.zeros(len(start))
    quantum = queue * (mixture.window / max(total, 1))
    for i in range(windows):
        room = min(mixture.window, total - i * mixture.window)
        credit += quantum
        served = np.minimum(np.maximum(np.floor(credit), 0).astype(np.int64), queue)
        over = int(served.sum()) - room
        order = np.argsort(-(credit - served), kind="stable")
        while over < 0:  # whole tokens left over go to the queues owed most
            more = order[queue[order] > served[order]][:-over]
            served[more] += 1
            over += len(more)
        while over > 0:
            less = order[::-1][served[order[::-1]] > 0][:over]
            served[less] -= 1
            over -= len(less)
        credit -= served
        queue -= served
        rows[i + 1] = rows[i] + served
    return rows


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    length: int = LENGTH,
    window: int = WINDOW,
    proportions: dict[str | None, float] | None = None,
) -> DataFrame:
    """Packs all ``documents`` (``doc_id``, ``text``, ``source``) into sequences of ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` (tokens of the
    document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (place in the sequence, without gaps) and ``ids`` (its tokens as unsigned
    little-endian 32-bit numbers).  Every token lies in exactly one piece and
    only the last sequence may be short.  ``tokenizer`` is the JSON file of a
    public tokenizer; every document ends with the token ``END_ID``, so a null
    or empty text gives one token.  A null source is a source of its own.

    ``proportions`` weighs sources; those not named, and all by default, weigh
    as many tokens as they have.  A queue that runs dry leaves its share to the
    others.  Beyond ``MOST_QUEUES`` sources, those with fewest documents share a
    queue.  Other columns are ignored.
    """
    named = _queues(documents)
    with open(tokenizer, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    encoded = stage(
        documents.select("doc_id", "text", "source").mapInArrow(_encode(model, named), _ENCODED), "tokens"
    )
    sums = encoded.groupBy("queue", "task").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(
        sums.select("queue", "task", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("ahead")), "queues"
    )
    sizes = {r.queue: r.tokens for r in sums.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    queues = sorted(sizes)
    weigh = {named.get(k, 0): v for k, v in (proportions or {}).items()}
    mixture = Mixture(
        tuple(sizes[q] for q in queues),
        tuple(Fraction(weigh[q]) * sum(sizes.values()) if q in weigh else Fraction(sizes[q]) for q in queues),
        length * window,
    )
    return encoded.join(starts, ["queue", "task"]).mapInArrow(
        _cut(mixture, {q: i for i, q in enumerate(queues)}, length),
        "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, "
        "offset long, ids binary",
    )


def sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """``sequence_id``, ``ids`` and ``n_padding``: every sequence as an array of ``length`` tokens."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("offset")
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), dtype="<u4").astype(np.int32)
        full = np.full(length, pad_id, dtype=np.int32)
        full[: len(ids)] = ids
        return pa.table(
            {
                "sequence_id": table.column("sequence_id").slice(0, 1),
                "ids": pa.array([full], pa.list_(pa.int32())),
                "n_padding": pa.array([length - len(ids)], pa.int32()),
            }
        )

    return pieces.groupBy("sequence_id").applyInArrow(
        join, "sequence_id long, ids array<int>, n_padding int"
    )


_ENCODED = "doc_id long, source string, queue int, task int, place long, doc_tokens long, ids binary"


def _queues(documents: DataFrame) -> dict[str | None, int]:
    """Queue numbers of the sources with most documents, from 1; others use queue 0."""
    counts = documents.groupBy("source").count().orderBy(F.desc("count"), "source").limit(MOST_QUEUES)
    return {row.source: i + 1 for i, row in enumerate(counts.collect())}


# The split into words that byte-level BPE vocabularies of this kind are made with.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_tokenizers: dict[int, Callable[[str], list[int]]] = {}


def load_tokenizer(text: str) -> Callable[[str], list[int]]:
    """Turns a tokenizer's JSON into a function from text to ids, once per process.

    Plain byte-level BPE runs on ``tiktoken``, which gives the same ids several
    times faster; any other kind on ``tokenizers``.
    """
    if (key := hash(text)) not in _tokenizers:
        general = cache(lambda: _general(text))
        fast = _byte_level(json.loads(text))

        def encode(x: str) -> list[int]:
            try:
                return fast(x) if fast else general()(x)
            except ValueError:  # the fast one gives up on white space of about a million characters
                return general()(x)

        _tokenizers[key] = encode
    return _tokenizers[key]


def _general(text: str) -> Callable[[str], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    return lambda x: tokenizer.encode(x, add_special_tokens=False).ids


def _byte_level(described: dict) -> Callable[[str], list[int]] | None:
    before, model = described["pre_tokenizer"] or {}, described["model"]
    plain = (
        before.get("type") == "ByteLevel"
        and not before.get("add_prefix_space")
        and before.get("use_regex", True)
        and model.get("type") == "BPE"
        and not described["normalizer"]
    )
    if not plain:
        return None
    import tiktoken

    added = {x["content"]: x["id"] for x in described["added_tokens"]}
    # Printable bytes stand for themselves; the others are written as 256, 257, ... in order.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    bytes_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
    ranks = {bytes(map(bytes_of.get, k)): v for k, v in model["vocab"].items() if k not in added}
    encoding = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)
    return lambda x: encoding.encode(x, allowed_special="all")


def _encode(model, queues: dict[str | None, int]):
    """Token ids of each text, and how many tokens of its queue the task holds before it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, places = TaskContext.get().partitionId(), {}
        tokenizer = load_tokenizer(model.value)
        for batch in batches:
            for part in slices(batch, "text"):
                sources = part.column("source").to_pylist()
                texts = part.column("text").fill_null("").to_pylist()
                ids = [np.array([*tokenizer(x), END_ID], dtype="<u4") for x in texts]
                numbers, before = [], []
                for source, own in zip(sources, ids):
                    numbers.append(queue := queues.get(source, 0))
                    before.append(places.get(queue, 0))
                    places[queue] = before[-1] + len(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        part.column("source").cast(pa.string()),
                        pa.array(numbers, pa.int32()),
                        pa.array([task] * len(ids), pa.int32()),
                        pa.array(before, pa.int64()),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    names=[x.split()[0] for x in _ENCODED.split(", ")],
                )

    return encode


def _cut(mixture: Mixture, columns: dict[int, int], length: int):
    """Cuts documents where their queue's share of a window or a sequence ends."""

    def pieces_of(column: int, first: int, last: int) -> Iterator[tuple[int, int, int]]:
        """Queue place, length and packed place of each piece of a queue's tokens first to last."""
        span = BLOCK * mixture.window
        low, high = 0, -(-mixture.total // span) - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if mixture.plan(middle)[0, column] <= first else (low, middle - 1)
        while first < last:
            plan = mixture.plan(low)
            own = plan[:, column]
            i = int(np.searchsorted(own, first, side="right")) - 1
            while i < len(own) - 1 and first < last:
                stop = min(int(own[i + 1]), last)
                if stop > first:
                    ahead = int((plan[i + 1, :column] - plan[i, :column]).sum())
                    place = low * span + i * mixture.window + ahead + first - int(own[i])
                    while first < stop:
                        size = min(stop - first, length - place % length)
                        yield first, size, place
                        first, place = first + size, place + size
                i += 1
            low += 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids", 1 << 23):
                rows = []
                columns_of = [part.column(x).to_pylist() for x in ("queue", "ahead", "place", "doc_tokens", "ids")]
                for row, (queue, ahead, place, tokens, ids) in enumerate(zip(*columns_of)):
                    head = ahead + place
                    for first, size, packed in pieces_of(columns[queue], head, head + tokens):
                        start = first - head
                        rows.append(
                            (row, start, size, packed // length, packed % length, ids[4 * start : 4 * (start + size)])
                        )
                row, start, size, sequence, offset, ids = zip(*rows)
                kept = part.select(["doc_id", "source", "doc_tokens"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [
                        kept.column(0), kept.column(1), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                        kept.column(2), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return cut
