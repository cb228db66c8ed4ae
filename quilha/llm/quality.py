"""Text quality by a factorisation machine.

A text is described by its hashed words, statistics of its structure and its
length.  Besides a weight, every feature has a short vector; the product of two
vectors says how much the pair matters together.  The sum over all pairs is
half of (square of the sum - sum of the squares), so scoring takes time linear
in the number of words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quilha.llm.words import WHITE_SPACE, slices, split_words, word_rule

BUCKETS = 1 << 14
FACTORS = 4
TRAINING_ROWS = 6000
EPOCHS = 12
BATCH = 64
RATE = 0.05
DECAY = 1e-4
CUT = 0.3

_RULE = word_rule(WHITE_SPACE, ignore_case=True)
_CLASSES = {
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "symbol": b"#$%&*+<=>@[\\]^_`{|}~/",
    "stop": b".,;:!?",
    "line": b"\n",
    "other": bytes(range(128, 256)),
}
# Shares of byte classes, then: distinct words, words equal to the one before, word length, words, characters.
N_STATISTICS = len(_CLASSES) + 5


@dataclass(frozen=True)
class Features:
    """Hashed words and statistics of several texts; text i has the words bounds[i] to bounds[i + 1]."""

    words: np.ndarray
    bounds: np.ndarray
    statistics: np.ndarray

    def rows(self, chosen: np.ndarray) -> Features:
        sizes = np.diff(self.bounds)[chosen]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        places = np.arange(bounds[-1]) + np.repeat(self.bounds[chosen] - bounds[:-1], sizes)
        return Features(self.words[places], bounds, self.statistics[chosen])


@dataclass(frozen=True)
class QualityModel:
    """Weights and factors; the first ``BUCKETS`` features are words, the rest statistics."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-self._sums(features)[0]))

    def _sums(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        values = np.clip((features.statistics - self.mean) / self.scale, -5, 5).astype(np.float32)
        sizes = np.diff(features.bounds)
        share = (1 / np.sqrt(np.maximum(sizes, 1))).astype(np.float32)
        table = np.column_stack([self.factors, self.weights, (self.factors**2).sum(axis=1)])
        of_words = np.zeros((len(sizes), table.shape[1]), dtype=np.float32)
        filled = np.flatnonzero(sizes)
        if len(filled):
            of_words[filled] = np.add.reduceat(table[features.words], features.bounds[filled], axis=0)
        of_words *= share[:, None]
        vectors = of_words[:, :FACTORS] + values @ self.factors[BUCKETS:]
        linear = of_words[:, FACTORS] + values @ self.weights[BUCKETS:]
        squares = of_words[:, -1] * share + values**2 @ table[BUCKETS:, -1]
        total = self.bias + linear + ((vectors**2).sum(axis=1) - squares) / 2
        return np.clip(total, -30, 30), vectors, share, values


def features_of(texts: pa.Array) -> Features:
    """Features of every whole text; a null text is an empty one."""
    words = split_words(texts, _RULE)
    sizes = np.diff(words.bounds)
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    edges = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    statistics = np.zeros((len(sizes), N_STATISTICS))
    for column, members in enumerate(_CLASSES.values()):
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        counts = np.concatenate(([0], np.cumsum(table[words.data], dtype=np.int64)))
        statistics[:, column] = (counts[edges[1:]] - counts[edges[:-1]]) / np.maximum(lengths, 1)
    again = np.concatenate(([False], words.hashes[1:] == words.hashes[:-1]))
    again = np.concatenate(([0], np.cumsum(again)))
    distinct = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds, words.bounds[1:])]
    some = np.maximum(sizes, 1)
    statistics[:, -5] = np.array(distinct) / some
    statistics[:, -4] = (again[words.bounds[1:]] - again[words.bounds[:-1]]) / some
    statistics[:, -3] = lengths / some
    statistics[:, -2] = np.log1p(sizes)
    statistics[:, -1] = np.log1p(lengths)
    return Features((words.hashes % np.uint64(BUCKETS)).astype(np.int64), words.bounds, statistics)


def fit_quality(examples: DataFrame, rows: int = TRAINING_ROWS, seed: int = 7) -> QualityModel:
    """Learns from ``examples`` (``text``, ``label`` 0 or 1) on at most ``rows`` of them.

    The sample is drawn by a hash of the text, so it doesn't depend on the order
    of rows.  Rows without a label are left out.  Without examples of both
    labels every text scores the share of label 1, or 1 if there are none.
    """

    def described(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = features_of(part.column("text"))
                words = [found.words[a:b].astype(np.int32) for a, b in zip(found.bounds, found.bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("label").cast(pa.int32()),
                        pa.array([x.tobytes() for x in words], pa.binary()),
                        pa.array([x.tobytes() for x in found.statistics], pa.binary()),
                    ],
                    names=["label", "words", "statistics"],
                )

    sample = (
        examples.where("label is not null")
        .select("text", "label")
        .orderBy(F.xxhash64("text", F.lit(seed)), "text", "label")
        .limit(rows)
    )
    found = sample.mapInArrow(described, "label int, words binary, statistics binary").toArrow()
    labels = found.column("label").to_numpy().astype(np.float32)
    if not len(labels) or labels.min() == labels.max():
        return _constant(float(labels.mean()) if len(labels) else 1.0)
    words = [np.frombuffer(x, dtype=np.int32) for x in found.column("words").to_pylist()]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in words]))).astype(np.int64)
    statistics = np.frombuffer(b"".join(found.column("statistics").to_pylist())).reshape(-1, N_STATISTICS)
    return _train(Features(np.concatenate(words).astype(np.int64), bounds, statistics), labels, seed)


def _constant(share: float) -> QualityModel:
    share = min(max(share, 1e-6), 1 - 1e-6)
    size = BUCKETS + N_STATISTICS
    return QualityModel(
        float(np.log(share / (1 - share))), np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32),
        np.zeros(N_STATISTICS), np.ones(N_STATISTICS),
    )


def _train(features: Features, labels: np.ndarray, seed: int) -> QualityModel:
    """Adaptive gradient descent on the log loss, in small batches."""
    random = np.random.default_rng(seed)
    size = BUCKETS + N_STATISTICS
    weights = np.zeros(size, dtype=np.float32)
    factors = random.normal(0, 0.02, (size, FACTORS)).astype(np.float32)
    mean, scale = features.statistics.mean(axis=0), features.statistics.std(axis=0) + 1e-6
    bias = float(np.log(labels.mean() / (1 - labels.mean())))
    seen = np.full((size, FACTORS + 1), 1e-2, dtype=np.float32)
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            batch = features.rows(rows)
            model = QualityModel(bias, weights, factors, mean, scale)
            total, vectors, share, values = model._sums(batch)
            error = (1 / (1 + np.exp(-total)) - labels[rows]) / len(rows)
            bias -= RATE * float(error.sum())
            owner = np.repeat(np.arange(len(rows)), np.diff(batch.bounds))
            touched, place = np.unique(batch.words, return_inverse=True)
            # d(score)/d(factor of word j) = x_j * (sum of vectors) - x_j^2 * factor of j
            pushed = np.column_stack([vectors, np.ones(len(rows))]) * (error * share)[:, None]
            gradient = np.stack(
                [np.bincount(place, pushed[owner, f], len(touched)) for f in range(FACTORS + 1)], axis=1
            )
            own = np.bincount(place, (error * share**2)[owner], len(touched))
            gradient[:, :FACTORS] -= own[:, None] * factors[touched]
            stats = np.column_stack([values.T @ (vectors * error[:, None]), values.T @ error])
            stats[:, :FACTORS] -= (values**2).T @ error[:, None] * factors[BUCKETS:]
            for where, step in ((touched, gradient), (np.arange(BUCKETS, size), stats)):
                step[:, :FACTORS] += DECAY * factors[where]
                step[:, FACTORS] += DECAY * weights[where]
                seen[where] += step**2
                step = RATE * step / np.sqrt(seen[where])
                factors[where] -= step[:, :FACTORS]
                weights[where] -= step[:, FACTORS]
    return QualityModel(bias, weights, factors, mean, scale)


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """A column with the score (0 to 1) of a whole text; null and empty texts are scored too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")
        return pa.array(
            np.concatenate([np.zeros(0), *(model.scores(features_of(x.column("text"))) for x in parts)])
        )

    return score(text)
