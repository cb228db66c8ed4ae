"""Item-to-item cosine recommendations: hand-worked scores, brute force and SQL."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from quilha.operators.similarity import all_pairs_cosine, cooccurrence_counts
from quilha.plans import recommend as R
from tests.tables import frame


@pytest.fixture()
def pairs(spark):
    rows = [(1, 1), (1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (3, 3), (4, 3), (1, 5), (4, 5), (5, 4)]
    return spark.createDataFrame(rows, "customer_id long, product_id long").distinct()


@pytest.fixture()
def products(spark):
    return frame(spark, "products", [{"id": i, "name": f"p{i}", "category_id": 1} for i in range(1, 7)])


def test_neighbours_fixture(pairs, products):
    got = R.recommend_products(pairs, products).where("product_id = 1").orderBy("rank").collect()
    assert [(r.rank, r.other_id) for r in got] == [(1, 2), (2, 3), (3, 5), (4, 4)]
    assert [r.score for r in got] == pytest.approx([0.816497, 0.408248, 0.408248, 0.0], abs=1e-6)
    assert got[0].name == "p2"


def test_named_target_matches_all_targets(spark, pairs, products):
    one = R.similar_products(pairs, products, spark.createDataFrame([(1,)], "product_id long"))
    assert [(r.rank, r.other_id) for r in one.orderBy("rank").collect()] == [(1, 2), (2, 3), (3, 5), (4, 4)]
    never = R.similar_products(pairs, products, spark.createDataFrame([(6,)], "product_id long"))
    assert never.count() == 0


def test_cosine_matches_dense_numpy(spark):
    rng = np.random.default_rng(7)
    rows = {(int(c), int(p)) for c, p in zip(rng.integers(0, 60, 700), rng.integers(0, 25, 700))}
    # One customer who bought every product, like a walk-in account.
    rows |= {(999, p) for p in range(25)}
    pairs = spark.createDataFrame(sorted(rows), "customer_id long, product_id long")
    customers = sorted({c for c, _ in rows})
    x = np.zeros((len(customers), 25))
    for c, p in rows:
        x[customers.index(c), p] = 1
    gram = x.T @ x
    got = {(r.product_a, r.product_b): r for r in all_pairs_cosine(pairs).collect()}
    for a, b in itertools.combinations(range(25), 2):
        if gram[a, b] == 0:
            assert (a, b) not in got
            continue
        want = gram[a, b] / math.sqrt(gram[a, a] * gram[b, b])
        assert got[(a, b)].shared == gram[a, b]
        assert got[(a, b)].score == pytest.approx(want, rel=1e-12)


def test_cooccurrence_survives_repartitioning(spark, pairs):
    base = sorted(map(tuple, cooccurrence_counts(pairs).collect()))
    spread = sorted(map(tuple, cooccurrence_counts(pairs.repartition(7)).collect()))
    assert base == spread


def test_approx_neighbours_close_to_exact(spark, sf001):
    approx = R.run_approx_similar_products(spark, sf001).toPandas()
    exact = R.run_recommend_products(spark, sf001).toPandas()
    assert set(approx["product_id"]) == set(exact["product_id"])
    assert approx.groupby("product_id").size().max() <= 5
    both = approx.merge(exact, on=["product_id", "other_id"], suffixes=("_a", "_e"))
    assert len(both) / len(exact) > 0.8
    assert (both["score_a"] - both["score_e"]).abs().max() < 1e-12


def test_one_customer_with_thousands_of_products(spark, monkeypatch):
    monkeypatch.setattr("quilha.operators.similarity._MOST_PAIRS", 50_000)
    rows = [(1, p) for p in range(1200)] + [(2, 5), (2, 9)]
    counts = cooccurrence_counts(spark.createDataFrame(rows, "customer_id long, product_id long"))
    assert counts.count() == 1200 * 1199 // 2
    assert [tuple(r) for r in counts.where("shared > 1").collect()] == [(5, 9, 2)]


def test_approx_small_catalogue_is_exact(spark, pairs):
    approx = R.approx_similar_products(pairs).where("product_id = 1").orderBy("rank")
    assert [(r.rank, r.other_id) for r in approx.collect()] == [(1, 2), (2, 3), (3, 5), (4, 4)]


def test_approx_walk_in_account_does_not_link_the_catalogue(spark, monkeypatch):
    # Account 1 bought everything; products come in groups of four with buyers of their own, the last have none.
    rows = {(1, p) for p in range(60)} | {(100 + 7 * (p // 4) + i, p) for p in range(48) for i in range(p % 4, 7)}
    pairs = spark.createDataFrame(sorted(rows), "customer_id long, product_id long")
    exact = R.exact_neighbours(pairs).select("product_id", "rank", "other_id", "score")
    baskets = []
    count = R.cooccurrence_counts
    monkeypatch.setattr(R, "cooccurrence_counts", lambda x: baskets.append(x) or count(x))
    approx = R.approx_similar_products(pairs, most=50)
    assert sorted(map(tuple, approx.collect())) == sorted(map(tuple, exact.collect()))
    assert baskets[0].where("customer_id = 1").count() == 0 and baskets[0].count() == len(rows) - 60
