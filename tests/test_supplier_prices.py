import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pandas as pd

from quilha.plans.supplier_prices import price_quotes, run_supplier_price_history, update_price_history
from tests.landing_reference import files_from_lines, records


def number(text: str | None, shape: str) -> Decimal | None:
    return Decimal(text) if re.fullmatch(shape, (text or "").strip()) else None


def replayed(lines: pd.DataFrame) -> set:
    """Keeps the running offers of every supplier, delivery by delivery."""
    deliveries = defaultdict(dict)
    for path, text in sorted(files_from_lines(lines).items()):
        folder, _, name = path.rpartition("/")
        day = re.search(r"\d{4}-\d{2}-\d{2}", folder)
        if name.lower() == "product_suppliers.csv" and day:
            header, *data = records(text)
            for row in (dict(zip(header, cells)) for cells in data):
                offer = tuple(number(row.get(k), r"[+-]?\d+") for k in ("supplier_id", "product_variant_id"))
                if None not in offer:
                    terms = number(row.get("last_quoted_cost"), r"[+-]?\d+(\.\d*)?"), number(row.get("lead_time_days"), r"[+-]?\d+")
                    deliveries[date.fromisoformat(day[0])][offer] = terms
    running, found = {}, set()
    for day, quotes in sorted(deliveries.items()):
        suppliers = {supplier for supplier, _ in quotes}
        for offer, (begun, terms) in list(running.items()):
            if offer[0] in suppliers and (offer not in quotes or quotes[offer] != terms):
                found.add((*offer, begun, day, *terms))
                del running[offer]
        for offer, terms in quotes.items():
            running.setdefault(offer, (day, terms))
    return found | {(*offer, begun, None, *terms) for offer, (begun, terms) in running.items()}


def test_deliveries_of_the_tables(spark, sf001, odd):
    for root in (sf001, odd):
        rows = [tuple(r) for r in run_supplier_price_history(spark, root).collect()]
        want = replayed(pd.read_parquet(f"{root}/landing_deliveries.parquet"))
        assert len(rows) == len(want) > 0 and set(rows) == want


def test_repeated_and_interrupted_updates(spark, workdir):
    # Made-up price lists: supplier 2 skips a delivery, one offer ends and returns, one has unreadable terms.
    header = "product_variant_id,supplier_id,last_quoted_cost,lead_time_days"
    lists = {
        "d_2026-01-01": ["1,1,12.5,3", "2,1,8,4", "1,2,9,5", "x,1,1,1"],
        "d_2026-02-01": ["1,1,12.50,3", "3,1,?,2.5"],
        "d_2026-03-01": ["1,1,13,3", "2,1,8,4", "3,1,,", "1,2,9,6", "1,2,9,5"],
        "undated": ["1,1,99,9"],
    }
    rows = [(f"{folder}/Product_Suppliers.csv", i + 1, x) for folder, own in lists.items() for i, x in enumerate([header, *own])]
    quotes = price_quotes(spark.createDataFrame(rows, "path string, line_number long, line string"))
    jan, feb, mar = (date(2026, month, 1) for month in (1, 2, 3))
    want = {
        (1, 1, jan, mar, Decimal("12.5"), 3), (1, 1, mar, None, Decimal(13), 3), (1, 2, jan, feb, Decimal(8), 4),
        (1, 2, mar, None, Decimal(8), 4), (1, 3, feb, None, None, None), (2, 1, jan, None, Decimal(9), 5),
    }
    target = f"{workdir}/prices"
    update_price_history(quotes.where("delivered_on < '2026-02-15'"), target)
    for _ in range(2):
        assert {tuple(r) for r in update_price_history(quotes, target).collect()} == want
    assert update_price_history(quotes.limit(0), f"{workdir}/none").collect() == []
