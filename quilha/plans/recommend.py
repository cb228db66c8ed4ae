"""Product recommendations by item-to-item cosine similarity of purchase vectors.

A customer's purchases are binary: buying a product many times, in many
orders or through different variants counts once.  For every purchased
product the ``k`` most similar other products are returned, ties on the score
(rounded to 12 places) going to the lower id.  When fewer than ``k`` products
share a buyer with the target, products with score 0 fill the list in id
order, as they would in a dense similarity matrix: padding each target with the
``k + 1`` lowest purchased ids is always enough, because at most one of them
is the target and every other one either scores above 0 or is a valid filler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quilha.operators.sales import buyer_pairs, sales_lines
from quilha.operators.similarity import (
    all_pairs_cosine,
    buyer_counts,
    cooccurrence_counts,
    cosine_score,
    target_cosine,
)
from quilha.plans.forecast import DEFAULT_PRODUCT_NAME, first_product_named
from quilha.session import checkpoint_dir, stage
from quilha.sources.tables import Tables

TOP_K = 5
MATRIX_PRODUCTS = 10
SCORE_PLACES = 12


def interactions(lines: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, product_id)`` purchase pairs with a known customer."""
    return buyer_pairs(lines)


def item_buyer_counts(pairs: DataFrame) -> DataFrame:
    return buyer_counts(pairs)


def item_cosine_all_pairs(pairs: DataFrame) -> DataFrame:
    return all_pairs_cosine(pairs)


def lowest_product_ids(pairs: DataFrame, n: int) -> list[int]:
    """The ``n`` lowest purchased product ids (a bounded top-n, not a scan to the driver)."""
    rows = pairs.select("product_id").distinct().orderBy("product_id").limit(n).collect()
    return [r.product_id for r in rows]


def rank_neighbours(
    scores: DataFrame, targets: DataFrame, fillers: list[int], k: int
) -> DataFrame:
    """Top ``k`` neighbours per target from positive ``scores`` plus zero-score fillers.

    ``scores``: ``(product_id, other_id, score)``; ``targets``: ``(product_id)``.
    The per-target window holds at most the products sharing a buyer with the
    target plus ``k + 1`` fillers, and Spark keeps only ``k`` rows per target
    while sorting (a window group limit).
    """
    candidates = scores.select("product_id", "other_id", "score")
    if fillers:
        padding = targets.select(
            "product_id",
            F.explode(F.array(*[F.lit(x).cast("long") for x in fillers])).alias("other_id"),
            F.lit(0.0).alias("score"),
        )
        candidates = candidates.unionByName(padding)
    best = (
        candidates.where(F.col("product_id") != F.col("other_id"))
        .groupBy("product_id", "other_id")
        .agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("product_id").orderBy(
        F.round("score", SCORE_PLACES).desc(), F.col("other_id").asc()
    )
    return best.withColumn("rank", F.row_number().over(order).cast("int")).where(
        F.col("rank") <= k
    )


def attach_names(neighbours: DataFrame, products: DataFrame) -> DataFrame:
    names = products.select(F.col("id").alias("other_id"), F.col("name"))
    return neighbours.join(names, "other_id", "left")


def exact_neighbours(pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(product_id, rank, other_id, score)``: the ``k`` best neighbours of every purchased product."""
    sims = all_pairs_cosine(pairs)
    both = sims.select(
        F.col("product_a").alias("product_id"), F.col("product_b").alias("other_id"), "score"
    ).unionByName(
        sims.select(
            F.col("product_b").alias("product_id"), F.col("product_a").alias("other_id"), "score"
        )
    )
    targets = pairs.select("product_id").distinct()
    return rank_neighbours(both, targets, lowest_product_ids(pairs, k + 1), k)


def recommend_products(pairs: DataFrame, products: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every purchased product, its ``k`` most similar other products."""
    ranked = exact_neighbours(pairs, k)
    return attach_names(ranked, products).select("product_id", "rank", "other_id", "name", "score")


def similar_products(
    pairs: DataFrame, products: DataFrame, targets: DataFrame, k: int = TOP_K
) -> DataFrame:
    """The ``k`` nearest neighbours of selected target products only.

    Only the targets' buyers' purchases are read, so the cost is linear in
    them instead of covering every product pair.  Targets never bought give
    no rows.
    """
    bought = targets.join(pairs.select("product_id").distinct(), "product_id", "left_semi")
    scores = target_cosine(pairs, bought)
    ranked = rank_neighbours(scores, bought, lowest_product_ids(pairs, k + 1), k)
    return attach_names(ranked, products).select("product_id", "rank", "other_id", "name", "score")


def similar_to_named_product(
    pairs: DataFrame, products: DataFrame, name: str = DEFAULT_PRODUCT_NAME, k: int = TOP_K
) -> DataFrame:
    """Neighbours of the lowest product id with ``name``; none for an unknown name."""
    target = first_product_named(products, name)
    return similar_products(pairs, products, target, k).select("rank", "other_id", "name", "score")


def user_item_matrix(pairs: DataFrame, n: int = MATRIX_PRODUCTS) -> DataFrame:
    """Dense 0/1 matrix of customers against the ``n`` products with the most buyers.

    Columns ``top_1`` .. ``top_n`` follow the product list (most buyers first,
    ties to the lower id).  The list is a bounded top-n broadcast into the
    join, and the columns come from conditional aggregation, so the width is
    fixed no matter how large the catalogue is.
    """
    counts = buyer_counts(pairs)
    order = [F.col("buyers").desc(), F.col("product_id").asc()]
    top = counts.orderBy(*order).limit(n).withColumn(
        "_pos", F.row_number().over(Window.orderBy(*order))
    )
    marked = pairs.join(F.broadcast(top.select("product_id", "_pos")), "product_id", "left")
    columns = [
        F.max(F.when(F.col("_pos") == i, 1).otherwise(0)).cast("int").alias(f"top_{i}")
        for i in range(1, n + 1)
    ]
    return marked.groupBy("customer_id").agg(*columns)


def _pairs(t: Tables) -> DataFrame:
    return buyer_pairs(sales_lines(t.store_orders, t.order_items, t.product_variants, t.products))


def run_interactions(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(Tables(spark, root))


def run_item_buyer_counts(spark: SparkSession, root: str) -> DataFrame:
    return item_buyer_counts(_pairs(Tables(spark, root)))


def run_item_cosine_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    return item_cosine_all_pairs(_pairs(Tables(spark, root)))


def _stored_pairs(spark: SparkSession, t: Tables) -> DataFrame:
    """Purchase pairs written once to the checkpoint folder; the whole-catalogue
    jobs read them several times (buyer counts, baskets, targets, fillers)."""
    checkpoint_dir(spark)
    return _pairs(t).checkpoint(eager=True)


def run_recommend_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recommend_products(_stored_pairs(spark, t), t.products)


def run_similar_to_named_product(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return similar_to_named_product(_pairs(t), t.products)


def run_user_item_matrix(spark: SparkSession, root: str) -> DataFrame:
    return user_item_matrix(_pairs(Tables(spark, root)))


# --- approximate neighbours from MinHash signatures -------------------------------

SIGNATURE_SIZE = 128
# Accounts with more products than this, such as the walk-in customer, say little about which ones go together.
MOST_PRODUCTS = 1000


def minhash_signatures(pairs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Per product: buyer count and ``size`` MinHash values of its buyer set.

    One partial + final aggregate of ``size`` minima; a customer who bought
    every product adds one row per product, like anyone else.
    """
    hashes = [F.min(F.xxhash64(F.lit(i), F.col("customer_id"))).alias(f"h{i}") for i in range(size)]
    signed = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), *hashes)
    return signed.select("product_id", "buyers", F.array(*[f"h{i}" for i in range(size)]).alias("signature"))


def nominated_pairs(signatures: DataFrame) -> DataFrame:
    """Product pairs ``product_id < other_id`` that agree in at least one MinHash value.

    Two products whose buyer sets overlap by a share ``j`` agree somewhere with
    probability ``1 - (1 - j) ** size``: 99.8 % at 5 % overlap with 128 values.
    """
    bands = signatures.select("product_id", F.posexplode("signature").alias("band", "value"))
    others = bands.select(F.col("product_id").alias("other_id"), "band", "value")
    pairs = bands.join(others, ["band", "value"]).where("product_id < other_id")
    return pairs.select("product_id", "other_id").distinct()


def neighbours_through_wide_accounts(bought: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """Pairs of every product in ``bought`` with the ``k + 1`` least bought ones of the same account.

    If two products have only such an account in common, their score depends on
    nothing but how many others bought them, so these are the best.
    """
    order = Window.partitionBy("customer_id").orderBy("buyers", "product_id")
    rare = bought.join(counts, "product_id").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    others = rare.select("customer_id", F.col("product_id").alias("other_id"))
    return bought.join(others, "customer_id").where("product_id <> other_id").select("product_id", "other_id")


def approx_similar_products(
    pairs: DataFrame, k: int = TOP_K, size: int = SIGNATURE_SIZE, most: int = MOST_PRODUCTS
) -> DataFrame:
    """Approximate ``k`` nearest neighbours of every purchased product.

    Products that share a MinHash value of their buyer sets are compared exactly.
    Accounts with more than ``most`` products would link the whole catalogue.
    They nominate only the best pairs that have nothing else in common, but count
    as buyers in every score.  All other baskets are short, so the work grows with
    the purchases and not with the square of the catalogue.  Short lists are
    filled with zero-score products by id, as in :func:`recommend_products`.
    Columns: product_id, rank, other_id, score (exact cosine of the pair).
    """
    baskets = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    wide = stage(baskets.where(F.col("_n") > most).select("customer_id"), "wide-accounts")
    everyday = pairs.join(wide, "customer_id", "left_anti")
    by_wide = pairs.join(wide, "customer_id", "left_semi")
    accounts = by_wide.groupBy("product_id").agg(F.collect_list("customer_id").alias("wide"))
    counts = stage(
        buyer_counts(pairs)
        .join(accounts, "product_id", "left")
        .select("product_id", "buyers", F.coalesce("wide", F.array().cast("array<long>")).alias("wide")),
        "product-buyers",
    )
    signatures = stage(minhash_signatures(everyday, size), "product-signatures")
    nominated = nominated_pairs(signatures).unionAll(
        neighbours_through_wide_accounts(by_wide, counts.select("product_id", "buyers"), k)
    )
    candidates = nominated.select(
        F.least("product_id", "other_id").alias("product_a"), F.greatest("product_id", "other_id").alias("product_b")
    ).distinct()
    scored = (
        candidates.join(cooccurrence_counts(everyday), ["product_a", "product_b"], "left")
        .join(counts.toDF("product_a", "_ba", "_wa"), "product_a")
        .join(counts.toDF("product_b", "_bb", "_wb"), "product_b")
        .withColumn("shared", F.coalesce("shared", F.lit(0)) + F.size(F.array_intersect("_wa", "_wb")))
        .select("product_a", "product_b", cosine_score("shared", "_ba", "_bb").alias("score"))
    )
    both = scored.unionAll(scored.select("product_b", "product_a", "score")).toDF("product_id", "other_id", "score")
    ranked = rank_neighbours(both, counts.select("product_id"), lowest_product_ids(pairs, k + 1), k)
    return ranked.select("product_id", "rank", "other_id", "score")


def run_approx_similar_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_similar_products(_stored_pairs(spark, Tables(spark, root)))
