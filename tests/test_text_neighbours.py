"""Text neighbours against a comparison of all pairs."""

from __future__ import annotations

import pytest

from quilha.plans import reference_sql, text_neighbours as T
from tests.helpers import assert_matches_sql, assert_rows_match
from tests.tables import frame


@pytest.mark.parametrize("limit", [2, 32])
def test_matches_sql(spark, sf001, odd, monkeypatch, limit):
    """Also with many rounds, so that the bound decides when a product is finished."""
    monkeypatch.setattr(T, "FIRST_LIMIT", limit)
    monkeypatch.setattr(T, "STEP", 3)
    for root in (sf001, odd):
        assert_matches_sql(T.run_text_neighbours(spark, root), root, reference_sql("catalogue_text_neighbours"))


def test_words_and_ties(spark):
    names = [(1, "Hélice AZUL", None), (2, "hélice, azul!", "Azul"), (3, "helice", ""), (4, "Cabo 10", "azul"), (5, "CABO 10 azul", None), (6, "--", None)]
    products = frame(spark, "products", [{"id": i, "name": n, "description": d} for i, n, d in names])
    got = {}
    for r in T.text_neighbours(products).orderBy("rank").collect():
        got.setdefault(r.product_id, []).append((r.other_id, round(r.score, 6)))
    assert got[1][0] == (2, 1.0) and got[2][0] == (1, 1.0) and got[4][0] == (5, 1.0)
    assert [o for o, _ in got[1][1:]] == [4, 5]
    assert 3 not in got and 6 not in got
    assert_rows_match(T.text_neighbours(products.limit(0)).collect(), [])
