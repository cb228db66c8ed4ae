from collections import Counter
from itertools import combinations

import pytest

from quilha.plans.baskets import basket_rules, run_basket_rules
from tests.helpers import duck_rows

BASKETS = """
SELECT list(DISTINCT v.product_id) FROM order_items i JOIN product_variants v ON v.id = i.product_variant_id
JOIN products p ON p.id = v.product_id WHERE i.order_id IN (SELECT id FROM store_orders) GROUP BY i.order_id
"""


def counted_rules(baskets: list[list[int]], least: int) -> dict:
    """Counts the sets of every size in every basket, growing only from frequent ones."""
    total, known, size = len(baskets), {(): len(baskets)}, 1
    while True:
        sets = Counter(
            s for b in baskets for s in combinations(sorted(b), size) if size == 1 or all(s[:i] + s[i + 1 :] in known for i in range(size))
        )
        found = {s: n for s, n in sets.items() if n >= least}
        if not found:
            break
        known |= found
        size += 1
    rules = {}
    for items, n in known.items():
        for i, product in enumerate(items if len(items) > 1 else ()):
            rest = items[:i] + items[i + 1 :]
            confidence = n / known[rest]
            rules[",".join(map(str, rest)), product] = (n, confidence, confidence / (known[(product,)] / total))
    return rules


def check(rows, want: dict) -> None:
    got = {(r.antecedent, r.consequent): (r.baskets, r.confidence, r.lift) for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    for key, values in got.items():
        assert values == pytest.approx(want[key], rel=1e-12)


def test_rules_of_the_tables(spark, sf001, odd):
    for root in (sf001, odd):
        baskets = [row[0] for row in duck_rows(root, BASKETS)]
        want = counted_rules(baskets, max(5, -(-len(baskets) * 2 // 10_000)))
        check(run_basket_rules(spark, root).collect(), want)


def test_sets_of_three_and_ties(spark):
    baskets = [[2, 10, 9]] * 5 + [[2, 10]] * 2 + [[9]] * 3 + [[4, 5]] * 4
    rows = basket_rules(spark.createDataFrame([(b,) for b in baskets], "items array<long>")).collect()
    check(rows, counted_rules(baskets, 5))
    assert ("2,9", 10) in {(r.antecedent, r.consequent) for r in rows}


def test_too_few_baskets(spark):
    for rows in ([], [([1, 2],)] * 4):
        assert basket_rules(spark.createDataFrame(rows, "items array<long>")).collect() == []
