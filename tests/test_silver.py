"""Silver orders, batch upserts and the reports on current order versions."""

from __future__ import annotations

import pytest

from quilha.plans import catalogue as K
from tests.tables import frame, order


def undated(id, total):
    return order(id, 7, total) | {"updated_at": None}


def test_category_tree_orphans_and_cycles(spark):
    categories = frame(spark, "categories", [
        {"id": 1, "name": "Root"}, {"id": 2, "name": "Leaf", "parent_category_id": 1},
        {"id": 3, "name": "Deep", "parent_category_id": 2},
        {"id": 4, "name": "Orphan", "parent_category_id": 990},
        {"id": 5, "name": "A", "parent_category_id": 6}, {"id": 6, "name": "B", "parent_category_id": 5},
        {"id": 7, "name": "Into cycle", "parent_category_id": 5},
    ])
    got = {r.category_id: (r.root_id, r.depth, r.path) for r in K.category_tree(categories).collect()}
    assert got[3] == (1, 2, "Root > Leaf > Deep")
    assert got[4] == (4, 0, "Orphan")
    assert got[5] == (None, None, None) and got[6] == (None, None, None)
    assert got[7] == (None, None, None)
