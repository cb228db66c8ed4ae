"""Language of a text by a bidirectional gated recurrent network over its bytes.

The text is cut into stretches of ``STRETCH`` bytes.  One network reads each
stretch forwards, another backwards; together they say at every byte how likely
each language is.  The probabilities of all bytes are pooled into those of the
text.  The network is trained here, by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quilha.llm.words import slices

STRETCH = 64
HIDDEN = 8
TRAINING_TEXTS = 3000
TRAINING_STRETCHES = 18_000
EPOCHS = 3
BATCH = 128
RATE = 0.01
ROWS = 4096
UNKNOWN = "und"


@dataclass
class Direction:
    """One gated recurrent network: ``inputs`` per byte, ``state`` weights and biases.

    Columns are the reset gate, the update gate and the candidate state.
    """

    inputs: np.ndarray
    state: np.ndarray

    def run(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States at every byte of ``data`` (time x rows); ``keep`` collects what training needs."""
        size = self.state.shape[0]
        state = np.zeros((data.shape[1], size), dtype=np.float32)
        states = np.empty((*data.shape, size), dtype=np.float32)
        for t, codes in enumerate(data):
            given, recalled = self.inputs[codes], state @ self.state
            gates = given[:, : 2 * size] + recalled[:, : 2 * size]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            reset, update = gates[:, :size], gates[:, size:]
            candidate = np.tanh(given[:, 2 * size :] + reset * recalled[:, 2 * size :])
            if keep is not None:
                keep.append((state, reset, update, candidate, recalled[:, 2 * size :]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states

    def gradients(self, data: np.ndarray, keep: list, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time; ``outer`` is the loss gradient of every state."""
        size = self.state.shape[0]
        d_inputs, d_state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        back = np.zeros_like(outer[0])
        given = np.empty((*data.shape, 3 * size), dtype=np.float32)
        for t in range(len(data) - 1, -1, -1):
            state, reset, update, candidate, recalled = keep[t]
            back = back + outer[t]
            d_candidate = back * (1 - update) * (1 - candidate**2)
            d_update = back * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * recalled * reset * (1 - reset)
            given[t] = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            through = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            d_state += state.T @ through
            back = back * update + through @ self.state.T
        flat, order = given.reshape(-1, 3 * size), np.argsort(data, axis=None, kind="stable")
        codes = data.ravel()[order]
        firsts = np.flatnonzero(np.diff(codes.astype(np.int16), prepend=-1))
        d_inputs[codes[firsts]] = np.add.reduceat(flat[order], firsts, axis=0)
        return d_inputs, d_state


@dataclass
class LanguageModel:
    """Two directions and the weights from their states to the languages."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [
            self.forward.inputs, self.forward.state, self.backward.inputs, self.backward.state, self.output, self.bias,
        ]

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Probabilities of each language at every byte (time x rows x languages)."""
        states = np.concatenate([self.forward.run(data), self.backward.run(data[::-1])[::-1]], axis=2)
        return _softmax(states @ self.output + self.bias)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Mean probabilities over all bytes of each whole text; even for an empty one."""
        texts = pc.fill_null(texts, "")
        rows, owners, sizes = stretches(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(rows), ROWS):
            data, length = rows[start : start + ROWS].T, sizes[start : start + ROWS]
            found = self.positions(np.ascontiguousarray(data))
            found *= (np.arange(STRETCH)[:, None] < length)[:, :, None]
            np.add.at(totals, owners[start : start + ROWS], found.sum(axis=0))
        counts = totals.sum(axis=1, keepdims=True)
        return np.where(counts > 0, totals / np.maximum(counts, 1e-9), 1 / max(len(self.languages), 1))


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=-1, keepdims=True))
    return values / values.sum(axis=-1, keepdims=True)


def stretches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``STRETCH``, padded with 0; their texts and lengths."""
    rows, owners, lengths = [], [], []
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        count = -(-len(text) // STRETCH)
        data = np.zeros(count * STRETCH, dtype=np.uint8)
        data[: len(text)] = np.frombuffer(text, dtype=np.uint8)
        rows.append(data.reshape(-1, STRETCH))
        owners.append(np.full(count, i))
        length = np.full(count, STRETCH)
        if count:
            length[-1] = len(text) - STRETCH * (count - 1)
        lengths.append(length)
    return np.concatenate(rows), np.concatenate(owners), np.concatenate(lengths)


def fit_language(
    examples: DataFrame, texts: int = TRAINING_TEXTS, most: int = TRAINING_STRETCHES, seed: int = 11
) -> LanguageModel:
    """Learns from ``examples`` (``text``, ``lang``) on at most ``texts`` different texts and ``most`` stretches of them.

    Every language has an equal share of both.  The texts of a language take
    turns: each gives one stretch from anywhere in it, then each a second one,
    until the share is used up.  Short texts and last stretches count like any
    other.  Rows without text or language are left out.
    """

    def dealt(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows, owners, _ = stretches(part.column("text"))
                counts = np.bincount(owners, minlength=part.num_rows)
                turns = [np.random.default_rng(seed).permutation(count) for count in counts]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("lang").take(pa.array(owners)),
                        pa.array(np.concatenate(turns).astype(np.int64)),
                        pa.array([row.tobytes() for row in rows], pa.binary()),
                    ],
                    names=["lang", "turn", "data"],
                )

    usable = examples.where("text <> '' and lang is not null").select("text", "lang")
    languages = [r.lang for r in usable.select("lang").distinct().orderBy("lang").collect()]
    share, room = (max(1, bound // max(1, len(languages))) for bound in (texts, most))
    # The smallest hashes of each language are found first; only their texts move, one for all its copies.
    hashed = usable.withColumn("hash", F.xxhash64("text", F.lit(seed)))
    ranked = _first(hashed.select("lang", "hash").distinct(), share, "hash")
    drawn_texts = hashed.join(F.broadcast(ranked), ["lang", "hash"])
    sample = drawn_texts.groupBy("lang", "hash").agg(F.min("text").alias("text")).select("text", "lang")
    rows = _first(sample.mapInArrow(dealt, "lang string, turn long, data binary"), room, "turn", "data")
    found = rows.orderBy("lang", "turn", "data").toArrow()
    data = np.frombuffer(b"".join(found["data"].to_pylist()), dtype=np.uint8).reshape(-1, STRETCH)
    labels = pc.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy().astype(np.int64)
    return _train(languages, data, labels, seed)


def _first(rows: DataFrame, count: int, *order: str) -> DataFrame:
    """The first ``count`` rows of each language."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= count).drop("place")


def _train(languages: list[str], data: np.ndarray, labels: np.ndarray, seed: int) -> LanguageModel:
    random = np.random.default_rng(seed)

    def drawn(*shape: int) -> np.ndarray:
        return random.normal(0, 0.3, shape).astype(np.float32)

    model = LanguageModel(
        languages,
        Direction(drawn(256, 3 * HIDDEN), drawn(HIDDEN, 3 * HIDDEN)),
        Direction(drawn(256, 3 * HIDDEN), drawn(HIDDEN, 3 * HIDDEN)),
        drawn(2 * HIDDEN, len(languages)),
        np.zeros(len(languages), dtype=np.float32),
    )
    if len(languages) < 2 or not len(data):
        return model
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(data))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            step += 1
            for weight, slope, (mean, square) in zip(
                model.weights(), _slopes(model, np.ascontiguousarray(data[rows].T), labels[rows]), moments
            ):
                np.clip(slope, -1, 1, out=slope)
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weight -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def _slopes(model: LanguageModel, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss over all positions but the padding, in the order of the weights."""
    ahead, behind = [], []
    back = data[::-1]
    states = np.concatenate([model.forward.run(data, ahead), model.backward.run(back, behind)[::-1]], axis=2)
    error = _softmax(states @ model.output + model.bias)
    error[:, np.arange(len(labels)), labels] -= 1
    read = data > 0
    error *= (read / np.float32(max(1, read.sum())))[:, :, None].astype(np.float32)
    outer = error @ model.output.T
    flat = error.reshape(-1, error.shape[2])
    return [
        *model.forward.gradients(data, ahead, outer[:, :, :HIDDEN]),
        *model.backward.gradients(back, behind, outer[::-1, :, HIDDEN:]),
        states.reshape(len(flat), -1).T @ flat,
        flat.sum(axis=0),
    ]


def language_of(model: LanguageModel, text: str = "text") -> Column:
    """A column with ``lang`` and ``score`` of a whole text.

    A text that is null or has no letter gets ``UNKNOWN`` and 0, as does any
    text if the model knows no language.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            pooled = model.pooled(part.column("text"))
            names.extend(model.languages[i] for i in pooled.argmax(axis=1))
            scores.extend(pooled.max(axis=1).tolist())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"]
        )

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return F.when(lettered, predicted(text)).otherwise(unknown)
