"""Declared schemas of the retail tables.

Every column is nullable and no key is declared.  Money is ``decimal(18,2)``,
rates, weights and fractional quantities ``decimal(18,4)``, timestamps carry no
zone.  Digit codes that may start with zero or exceed 64 bits (tax ids, bar
codes, invoice keys, fiscal classification codes) are text.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"
RATE = "decimal(18,4)"

# Column lists of the operational tables, in export order.
TABLE_DDL = {
    "orders": "id bigint, order_number string, channel string, customer_id bigint, salesperson_id bigint, location_id bigint, status string, subtotal decimal(18,2), discount_amount decimal(18,2), total decimal(18,2), placed_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz",
    "order_items": "id bigint, order_id bigint, product_variant_id bigint, quantity bigint, unit_price decimal(18,2), icms_rate decimal(18,4), ipi_rate decimal(18,4), line_total decimal(18,2)",
    "product_variants": "id bigint, product_id bigint, sku string, barcode_ean string, sale_price decimal(18,2), cost_price decimal(18,2), weight_kg decimal(18,4), icms_rate decimal(18,4), ipi_rate decimal(18,4), is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "products": "id bigint, name string, description string, brand_id bigint, category_id bigint, ncm_code string, unit_of_measure string, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "categories": "id bigint, name string, slug string, parent_category_id bigint, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "payments": "id bigint, order_id bigint, method string, installments bigint, amount decimal(18,2), status string, paid_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz",
    "fiscal_invoices": "id bigint, order_id bigint, nfe_number string, nfe_access_key string, series bigint, issued_at timestamp_ntz, status string, total_amount decimal(18,2), xml_storage_uri string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "returns": "id bigint, return_number string, order_id bigint, customer_id bigint, received_at_location_id bigint, status string, reason string, total_refund_amount decimal(18,2), created_at timestamp_ntz, updated_at timestamp_ntz",
    "return_items": "id bigint, return_id bigint, order_item_id bigint, quantity decimal(18,4), action string, exchange_variant_id bigint, unit_refund_amount decimal(18,2)",
    "brands": "id bigint, name string, country string, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "attributes": "id bigint, name string, data_type string",
    "variant_attribute_values": "product_variant_id bigint, attribute_id bigint, value string",
    "customers": "id bigint, person_type string, legal_name string, trade_name string, tax_id string, state_registration string, email string, phone string, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "addresses": "id bigint, customer_id bigint, address_type string, postal_code string, street string, number bigint, complement string, district string, city string, state string, country string, is_primary string",
    "employees": "id bigint, full_name string, cpf string, email string, role string, primary_location_id bigint, hire_date date, termination_date date, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "locations": "id bigint, name string, location_type string, postal_code string, street string, number bigint, complement string, district string, city string, state string, country string, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "suppliers": "id bigint, legal_name string, trade_name string, country string, tax_id string, tax_id_type string, email string, phone string, contact_name string, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "product_suppliers": "product_variant_id bigint, supplier_id bigint, supplier_sku string, last_quoted_cost decimal(18,2), lead_time_days bigint, is_preferred string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "purchase_orders": "id bigint, po_number string, supplier_id bigint, buyer_id bigint, destination_location_id bigint, status string, currency string, subtotal decimal(18,2), total decimal(18,2), placed_at timestamp_ntz, expected_delivery_at date, created_at timestamp_ntz, updated_at timestamp_ntz",
    "purchase_order_items": "id bigint, purchase_order_id bigint, product_variant_id bigint, quantity_ordered bigint, unit_cost decimal(18,2), line_total decimal(18,2)",
    "goods_receipts": "id bigint, purchase_order_id bigint, received_by_employee_id bigint, received_at timestamp_ntz, notes string, created_at timestamp_ntz",
    "goods_receipt_items": "id bigint, goods_receipt_id bigint, purchase_order_item_id bigint, quantity_received decimal(18,4)",
    "stock_levels": "product_variant_id bigint, location_id bigint, quantity_on_hand decimal(18,4), reorder_point string, updated_at timestamp_ntz",
    "stock_movements": "id bigint, product_variant_id bigint, location_id bigint, movement_type string, quantity decimal(18,4), reference_table string, reference_id string, employee_id string, notes string, occurred_at timestamp_ntz, created_at timestamp_ntz",
}

# The exported orders table is stored as ``store_orders``.
TABLE_DDL["store_orders"] = TABLE_DDL["orders"]


def column_types(name: str) -> list[tuple[str, str]]:
    """``(column, type)`` pairs of a declared table, in order (no session needed)."""
    fields = re.split(r",(?![^()]*\))", TABLE_DDL[name])
    return [tuple(field.strip().split(" ", 1)) for field in fields]


def column_names(name: str) -> list[str]:
    """Column names of a declared table, in order."""
    return [column for column, _ in column_types(name)]


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a table."""
    return StructType.fromDDL(TABLE_DDL[name])


def create_tables(spark: SparkSession, location: str, names: list[str] | None = None) -> list[str]:
    """Create the declared tables as empty Parquet tables under ``location``.

    Existing tables are left alone.  Returns the names that were created.
    """
    created = []
    for name in names or sorted(TABLE_DDL):
        if spark.catalog.tableExists(name):
            continue
        spark.catalog.createTable(
            name, path=f"{location.rstrip('/')}/{name}", source="parquet", schema=schema_of(name)
        )
        created.append(name)
    return created
