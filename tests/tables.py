"""Small hand-made retail tables for tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quilha.sources.schemas import schema_of


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame with the declared schema of ``table``; missing fields are null."""
    schema = schema_of(table)
    return spark.createDataFrame(
        [tuple(row.get(f.name) for f in schema.fields) for row in rows], schema
    )


def order(id, customer_id, total, created_at="2026-01-10 10:00:00", channel="pos",
          status="paid", updated_at=None, **extra):
    row = {
        "id": id,
        "customer_id": customer_id,
        "total": money(total) if isinstance(total, str) else total,
        "created_at": ts(created_at) if created_at else None,
        "updated_at": ts(updated_at or created_at or "2026-01-01 00:00:00"),
        "channel": channel,
        "status": status,
    }
    row.update(extra)
    return row


def item(id, order_id, variant_id, quantity, line_total=None, **extra):
    row = {
        "id": id,
        "order_id": order_id,
        "product_variant_id": variant_id,
        "quantity": quantity,
        "line_total": money(line_total) if isinstance(line_total, str) else line_total,
    }
    row.update(extra)
    return row


def identity_catalogue(spark, products: dict[int, tuple[str, int]]):
    """Variants equal to products (variant id = product id) and their products.

    ``products`` maps product id to ``(name, category_id)``.
    """
    variants = frame(spark, "product_variants", [{"id": p, "product_id": p} for p in products])
    prods = frame(
        spark,
        "products",
        [{"id": p, "name": n, "category_id": c} for p, (n, c) in products.items()],
    )
    return variants, prods
