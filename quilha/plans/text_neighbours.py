"""Products with similar names and descriptions, for products that nobody bought yet.

A product is the set of its words, and rare words weigh more.  Neighbours are
found through an index from words to products, rarest words first.  The words a
product has left bound the score that any product not yet met can reach; once the
``k`` neighbours found so far beat that bound, the product is finished.  So common
words are looked up only for products that have nothing better in common with
others, and the result is the same as that of comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quilha.session import stage
from quilha.sources.tables import Tables

TOP_K = 5
SCORE_PLACES = 9
WORD = r"[\p{L}\p{M}\p{Nd}]+"
FIRST_LIMIT = 32  # products that share a word looked up in the first round
STEP = 8  # growth of that number from round to round


def product_words(products: DataFrame) -> DataFrame:
    """``product_id``, ``words`` (word, weight and product count, in word order) and ``size`` (summed weight).

    The weight of a word is ln(products / products that have it), squared.
    Products without words have none, and words that all products have weigh nothing.
    """
    text = F.lower(F.concat_ws(" ", "name", "description"))
    rows = products.select(F.col("id").alias("product_id"), text.alias("text"))
    words = rows.select("product_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("products"))
    weight = F.pow(F.log(products.count() / F.col("products")), 2)
    weighed = words.join(counts.select("word", weight.alias("weight"), "products"), "word")
    kept = weighed.where("weight > 0").groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("word", "weight", "products"))).alias("words")
    )
    return kept.withColumn("size", _weight("words"))


def text_neighbours(products: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most similar other products of every product: ``product_id, rank, other_id, score``.

    The score is the weight of the common words over the geometric mean of both
    products' weights.  Ties, at nine decimals, go to the lower id.  A product
    with fewer than ``k`` others that share a word has fewer rows.
    """
    sets = stage(product_words(products), "product-words")
    most = sets.select(F.explode("words.products").alias("n")).agg(F.max("n")).first()[0] or 0
    index = sets.select(F.col("product_id").alias("other_id"), F.explode("words").alias("w")).select("other_id", "w.word")
    open_, finished, low, high = sets, [], 0, FIRST_LIMIT
    best = None
    while True:
        last = high >= most
        reach = F.filter("words", lambda w: (w["products"] > low) & (w["products"] <= high))
        met = (
            open_.select("product_id", F.explode(F.transform(reach, lambda w: w["word"])).alias("word"))
            .join(index, "word").where("product_id <> other_id").select("product_id", "other_id").distinct()
        )
        scored = _scored(met, sets)
        found = _best(scored if best is None else scored.unionByName(best).distinct(), k)
        # A product not met yet shares only the words left, so its score is at most the root of their share.
        left = F.filter("words", lambda w: w["products"] > high)
        worst = found.where(F.col("rank") == k).select("product_id", F.col("score").alias("worst"))
        bound = F.sqrt(_weight(left) / F.col("size"))
        done = F.lit(last) | (F.size(left) == 0) | F.coalesce(F.col("worst") > bound + 10.0**-SCORE_PLACES, F.lit(False))
        state = open_.join(worst, "product_id", "left").select("product_id", done.alias("done"))
        found = stage(found.join(state, "product_id"), "text-neighbours")
        finished.append(found.where("done").drop("done"))
        if last:
            break
        remaining = stage(state.where("not done").select("product_id"), "open-products")
        if remaining.isEmpty():
            break
        open_ = sets.join(remaining, "product_id", "left_semi")
        best = found.where("not done").select("product_id", "other_id", "score")
        low, high = high, high * STEP
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select("product_id", "rank", "other_id", "score")


def _weight(words: str | Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + w["weight"])


def _scored(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    others = sets.select(F.col("product_id").alias("other_id"), F.col("words").alias("_words"), F.col("size").alias("_size"))
    both = pairs.join(sets, "product_id").join(others, "other_id")
    score = _weight(F.array_intersect("words", "_words")) / F.sqrt(F.col("size") * F.col("_size"))
    return both.select("product_id", "other_id", score.alias("score"))


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("product_id").orderBy(F.round("score", SCORE_PLACES).desc(), "other_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def run_text_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return text_neighbours(Tables(spark, root).products)
