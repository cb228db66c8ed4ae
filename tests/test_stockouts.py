from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pandas as pd

from quilha.plans.stockouts import latest_movements, run_stockout_periods, stockout_periods
from tests.landing_reference import TOKENS, files_from_lines, records


def walked(lines: pd.DataFrame) -> set:
    """Follows the stock of every shelf movement by movement."""
    last = {}
    for path, text in sorted(files_from_lines(lines).items(), key=lambda f: f[0].rpartition("/")[0]):
        if path.rpartition("/")[2] == "stock_movements.csv":
            header, *data = records(text)
            for cells in data:
                row = {k: None if v in TOKENS | {""} else v for k, v in zip(header, cells)}
                if row.get("id"):
                    last[row["id"]] = [row.get(k) for k in ("product_variant_id", "location_id", "occurred_at", "quantity")]
    shelves = defaultdict(lambda: defaultdict(Decimal))
    for variant, location, moment, quantity in (m for m in last.values() if None not in m):
        shelves[int(variant), int(location)][datetime.fromisoformat(moment)] += Decimal(quantity)
    found = set()
    for shelf, moments in shelves.items():
        stock, begun, lowest = Decimal(0), None, None
        for moment in sorted(moments):
            stock += moments[moment]
            if stock > 0 and begun:
                found.add((*shelf, begun, moment, lowest))
                begun = None
            elif stock <= 0:
                begun, lowest = (begun, min(lowest, stock)) if begun else (moment, stock)
        if begun:
            found.add((*shelf, begun, None, lowest))
    return found


def test_delivered_movements(spark, sf001, odd):
    for root in (sf001, odd):
        rows = [tuple(r) for r in run_stockout_periods(spark, root).collect()]
        want = walked(pd.read_parquet(f"{root}/landing_deliveries.parquet"))
        assert len(rows) == len(want) > 0 and set(rows) == want


def test_late_corrected_and_simultaneous_movements(spark):
    header = "id,product_variant_id,location_id,quantity,occurred_at"
    # Made-up movements of one shelf over two deliveries.
    first = [header, "1,7,1,5,2026-01-01 08:00:00", "2,7,1,-5,2026-01-02 08:00:00", "3,7,1,-1,2026-01-02 09:00:00",
             "4,7,1,9,2026-01-04 08:00:00", "5,7,1,-9,2026-01-04 08:00:00", "6,7,2,0,2026-01-01 08:00:00", "8,7,3,-4,2026-01-01 08:00:00"]
    second = [header, "7,7,1,2,2026-01-03 08:00:00", "3,7,1,-1.5,2026-01-02 09:00:00", "8,7,3,NA,2026-01-01 08:00:00"]
    rows = [(f"{folder}/stock_movements.csv", i + 1, x) for folder, lines in (("a", first), ("b", second)) for i, x in enumerate(lines)]
    got = stockout_periods(latest_movements(spark.createDataFrame(rows, "path string, line_number long, line string"))).collect()
    assert {(r.location_id, r.started_at.day, r.ended_at and r.ended_at.day, r.lowest) for r in got} == {
        (1, 2, 3, Decimal("-1.5")), (2, 1, None, Decimal(0)),
    }
