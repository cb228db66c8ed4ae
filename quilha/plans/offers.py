"""Products to offer to each customer: what fits their purchases and isn't among them.

The fit of a product is the sum of its similarities to all products that the
customer bought, a product of two sparse matrices (purchases and similarities).
Both are cut into blocks, and every task multiplies one block of customers with
one block of products, keeping the best few of each customer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quilha.operators.sales import buyer_pairs, sales_lines
from quilha.operators.similarity import all_pairs_cosine
from quilha.session import stage
from quilha.sources.tables import Tables

TOP_K = 5
FIT_PLACES = 9
PURCHASES = 1_000_000  # customer and product pairs in one block of customers
CELLS = 4_000_000  # similarities in one block of products, if every two products had one


def customer_recommendations(pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best fitting products that each customer of ``pairs`` has not bought.

    ``pairs`` holds distinct ``customer_id`` and ``product_id``.  Returns
    ``customer_id, rank, product_id, fit`` for fits above 0, ties (at nine
    decimals) to the lower product.  Customers for whom nothing is left have no rows.
    """
    pairs = stage(pairs, "buyer-pairs")
    purchases, products = pairs.agg(F.count("*"), F.count_distinct("product_id")).first()
    customer_blocks = purchases // PURCHASES + 1
    product_blocks = products * products // CELLS + 1
    similar = stage(all_pairs_cosine(pairs), "similarities")
    both = similar.select(F.col("product_a").alias("bought"), F.col("product_b").alias("offered"), "score").unionByName(
        similar.select(F.col("product_b").alias("bought"), F.col("product_a").alias("offered"), "score")
    )

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    customers = pairs.select(
        F.pmod(F.xxhash64("customer_id"), F.lit(customer_blocks)).cast("int").alias("customers"),
        every(product_blocks).alias("products"), "customer_id", "product_id",
    )
    scores = both.withColumn("products", F.pmod(F.xxhash64("offered"), F.lit(product_blocks)).cast("int")).select(
        every(customer_blocks).alias("customers"), "products", "bought", "offered", "score"
    )
    key = ["customers", "products"]
    best = customers.groupBy(*key).cogroup(scores.groupBy(*key)).applyInArrow(
        lambda bought, near: _best_offers(bought, near, k), "customer_id long, product_id long, fit double"
    )
    order = Window.partitionBy("customer_id").orderBy(F.round("fit", FIT_PLACES).desc(), "product_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("customer_id", "rank", "product_id", "fit")


def _best_offers(bought: pa.Table, near: pa.Table, k: int) -> pa.Table:
    """Best ``k`` products of one block for each customer of another."""
    found = {"customer_id": [], "product_id": [], "fit": []}
    if bought.num_rows and near.num_rows:
        offered, column = np.unique(near["offered"].to_numpy(), return_inverse=True)
        known, row = np.unique(near["bought"].to_numpy(), return_inverse=True)
        # A last row of zeros stands for products without any similar one in this block.
        scores = np.zeros((len(known) + 1, len(offered)))
        scores[row, column] = near["score"].to_numpy()
        customer, product = bought["customer_id"].to_numpy(), bought["product_id"].to_numpy()
        order = np.lexsort((product, customer))
        customer, product = customer[order], product[order]
        starts = np.flatnonzero(np.diff(customer, prepend=customer[0] - 1))
        for start, end in zip(starts, [*starts[1:], len(customer)]):
            own = product[start:end]
            place = np.searchsorted(known, own)
            place[known[np.minimum(place, len(known) - 1)] != own] = len(known)
            fit = scores[place].sum(axis=0)
            fit[np.isin(offered, own)] = 0
            rounded = np.round(fit, FIT_PLACES)
            # All that may be among the first k, ties included; products are in order of their ids.
            least = np.partition(rounded, -k)[-k] if len(fit) > k else 0
            near_best = np.flatnonzero((rounded >= least) & (fit > 0))
            chosen = near_best[np.argsort(-rounded[near_best], kind="stable")[:k]]
            found["customer_id"].append(np.full(len(chosen), customer[start]))
            found["product_id"].append(offered[chosen])
            found["fit"].append(fit[chosen])
    kinds = {"customer_id": np.int64, "product_id": np.int64, "fit": np.float64}
    return pa.table({name: np.concatenate([np.zeros(0, kinds[name]), *parts]) for name, parts in found.items()})


def run_customer_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_recommendations(buyer_pairs(sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)))
