"""Item-to-item cosine similarity of binary purchase vectors.

A product's vector has a 1 for every customer who bought it, so

    score(a, b) = shared(a, b) / sqrt(buyers(a) * buyers(b))

where ``shared`` counts customers who bought both.  ``shared`` is the
off-diagonal of the Gram matrix ``X^T X`` of the customer-by-product matrix.

The Gram matrix is accumulated the way a distributed matrix product is: each
task takes a slice of customers and their baskets, adds up the co-occurrence counts of that slice in NumPy, and emits one
row per product pair seen in the slice.  Only these partial sums cross the
shuffle, and a final aggregate adds them up.  No per-customer pair rows are
ever materialised, and a customer who bought the whole catalogue (such as an
anonymous walk-in account) costs one basket of bounded size in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "product_a long, product_b long, shared long"

# Pairs held by a task, pending or summed, before its partial sums are passed on.
_MOST_PAIRS = 4_000_000


def _merge(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the counts of equal ``(a, b)`` pairs."""
    a, b, n = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((b, a))
    a, b, n = a[order], b[order], n[order]
    starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    return a[starts], b[starts], np.add.reduceat(n, starts)


def _triangle(rows: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(rows, 1, columns)


_small_triangle = lru_cache(maxsize=256)(_triangle)


def _basket_pairs(baskets: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All ``a < b`` pairs of every basket, a block of first products at a time."""
    for basket in baskets:
        items = np.sort(np.asarray(basket, dtype=np.int64))
        step = max(1, _MOST_PAIRS // (4 * max(1, len(items))))
        for start in range(0, len(items) - 1, step):
            triangle = _small_triangle if len(items) <= 64 else _triangle
            i, j = triangle(min(step, len(items) - start), len(items) - start)
            yield items[start + i], items[start + j]


def _partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial sums; a task never holds more than about twice ``_MOST_PAIRS`` pairs."""
    parts, held = [], 0
    for a, b in _basket_pairs(basket for batch in batches for basket in batch["items"]):
        parts.append((a, b, np.ones(len(a), dtype=np.int64)))
        held += len(a)
        if held >= _MOST_PAIRS:
            parts = [_merge(parts)]
            held = len(parts[0][0])
            if held >= _MOST_PAIRS // 2:
                yield pd.DataFrame(dict(zip(("product_a", "product_b", "shared"), parts[0])))
                parts, held = [], 0
    if held:
        yield pd.DataFrame(dict(zip(("product_a", "product_b", "shared"), _merge(parts))))


def cooccurrence_counts(pairs: DataFrame) -> DataFrame:
    """``(product_a, product_b, shared)`` for ``a < b`` with at least one shared buyer.

    ``pairs`` holds distinct ``(customer_id, product_id)`` rows.
    """
    baskets = pairs.groupBy("customer_id").agg(F.collect_list("product_id").alias("items"))
    partial = baskets.select("items").mapInPandas(_partial_gram, PAIR_SCHEMA)
    return partial.groupBy("product_a", "product_b").agg(F.sum("shared").alias("shared"))


def buyer_counts(pairs: DataFrame) -> DataFrame:
    """Per product: number of distinct buyers and the length of its binary vector."""
    counts = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    return counts.withColumn("norm", F.sqrt(F.col("buyers")))


def cosine_score(shared: str, buyers_a: str, buyers_b: str):
    return F.col(shared) / F.sqrt(F.col(buyers_a) * F.col(buyers_b))


def all_pairs_cosine(pairs: DataFrame) -> DataFrame:
    """Cosine of every unordered product pair sharing a buyer (``product_a < product_b``)."""
    counts = buyer_counts(pairs)
    a = counts.select(F.col("product_id").alias("product_a"), F.col("buyers").alias("_ba"))
    b = counts.select(F.col("product_id").alias("product_b"), F.col("buyers").alias("_bb"))
    shared = cooccurrence_counts(pairs)
    return shared.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "shared", cosine_score("shared", "_ba", "_bb").alias("score")
    )


def target_cosine(pairs: DataFrame, targets: DataFrame) -> DataFrame:
    """Cosine of each target product with every product sharing one of its buyers.

    ``targets`` has one column ``product_id``.  The work is linear in the
    targets' buyers' purchases: buyers of a target are joined to their own
    purchase rows, then counted per ``(target, other)``.  Output columns:
    ``product_id`` (the target), ``other_id``, ``shared``, ``score``; the target
    itself appears as its own neighbour with score 1.
    """
    target_buyers = pairs.join(targets, "product_id").select(
        F.col("product_id").alias("target_id"), "customer_id"
    )
    reached = target_buyers.join(pairs, "customer_id")
    shared = reached.groupBy("target_id", F.col("product_id").alias("other_id")).agg(
        F.count(F.lit(1)).alias("shared")
    )
    counts = buyer_counts(pairs)
    t = counts.select(F.col("product_id").alias("target_id"), F.col("buyers").alias("_bt"))
    o = counts.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("_bo"))
    return shared.join(t, "target_id").join(o, "other_id").select(
        F.col("target_id").alias("product_id"),
        "other_id",
        "shared",
        cosine_score("shared", "_bt", "_bo").alias("score"),
    )
