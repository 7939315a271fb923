"""Recommend products from association rules and overall popularity.

A product's score for a user is the summed confidence of the rules linking the user's purchases to
it, scaled down for heavy buyers, plus a weighted popularity term. Candidates are limited to rule
consequents and the most popular products, which avoids scoring each user against the whole
catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    stack,
)

from orderflow.functions.nulls import not_null
from orderflow.operators.baskets import Baskets
from orderflow.operators.documents import order_lines
from orderflow.operators.joins import lookup_join, choose_lookup_join
from orderflow.operators.ordering import with_window_columns, row_counter
from orderflow.session import materialize, shuffle_partitions

MIN_RULE_BASKETS = 2
MIN_CONFIDENCE = 0.02
# Smoothing term added to a product's basket count to down-weight rules with low support.
PRIOR_BASKETS = 10
POPULARITY_WEIGHT = 0.5
# Round scores to this precision so that floating-point summation order can't break ties.
SCORE_DIGITS = 12
RANKS_PER_BLOCK = 10_000


def association_rules(
    baskets: Baskets, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Compute the ``confidence`` that a basket with ``bought`` also contains ``product_id``."""
    both_directions = stack(lit(2), "product_a", "product_b", "product_b", "product_a")
    pairs = baskets.pairs.select(
        both_directions.alias("bought", "product_id"), "baskets"
    )
    confidence = col("baskets") / (col("own_baskets") + PRIOR_BASKETS)
    return (
        lookup_join(pairs, baskets.products.toDF("bought", "own_baskets"), ["bought"])
        .select("bought", "product_id", confidence.alias("confidence"))
        .filter(col("confidence") >= min_confidence)
    )


def recommend(
    orders: DataFrame,
    top: int = 10,
    min_baskets: int = MIN_RULE_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend to each buyer in ``orders`` the ``top`` products that only others have purchased.

    A rule must be supported by ``min_baskets`` baskets and reach ``min_confidence``; set these to
    1 and 0 to use every co-purchase. Products without a rule are still ranked by popularity.
    """
    orders = materialize(
        orders.filter(not_null("user_id")).select(
            "doc_id", "user_id", "line_product_id"
        )
    )
    lines = order_lines(orders, "product_id").filter(not_null("product_id"))
    purchases = materialize(lines.select("user_id", "product_id").distinct())
    buyers = materialize(purchases.groupBy("user_id").agg(count("*").alias("owned")))
    popularity = materialize(_rank_by_popularity(purchases, buyers.count()))
    join_popularity = choose_lookup_join(popularity)

    rules = materialize(association_rules(Baskets(orders, min_baskets), min_confidence))
    rule_candidates = lookup_join(
        purchases.toDF("user_id", "bought"), rules, ["bought"]
    )
    popular_candidates = join_popularity(
        _generate_candidate_ranks(buyers, top), popularity, ["place"]
    )

    candidates = (
        rule_candidates.select("user_id", "product_id", "confidence")
        .union(popular_candidates.select("user_id", "product_id", lit(0.0)))
        .groupBy("user_id", "product_id")
        .agg(F.sum("confidence").alias("evidence"))
        .join(purchases, ["user_id", "product_id"], "left_anti")
    )
    candidates = lookup_join(candidates, buyers, ["user_id"], skewed_like=purchases)
    score = col("evidence") / sqrt("owned") + POPULARITY_WEIGHT * col("buyer_share")
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        join_popularity(candidates, popularity, ["product_id"], skewed_like=purchases)
        .withColumn("score", F.round(score, SCORE_DIGITS))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .select("user_id", "rank_no", "product_id", "score")
    )


def _generate_candidate_ranks(buyers: DataFrame, top: int) -> DataFrame:
    """Generate popularity ranks 1 to ``top + owned`` per user, so at least ``top`` are unpurchased.

    For users who own most of the catalogue, the ranks are split into blocks spread across tasks.
    """
    max_rank = col("owned") + top
    block_starts = explode(sequence(lit(1), max_rank, lit(RANKS_PER_BLOCK)))
    # Set the partition count explicitly, or Spark would size tasks by blocks, not exploded rows.
    num_partitions = shuffle_partitions(buyers.sparkSession)
    blocks = buyers.withColumn("start", block_starts).repartition(
        num_partitions, "user_id", "start"
    )
    ranks = sequence("start", least(col("start") + RANKS_PER_BLOCK - 1, max_rank))
    return blocks.select("user_id", explode(ranks).alias("place"))


def _rank_by_popularity(purchases: DataFrame, buyer_count: int) -> DataFrame:
    """Return each product's ``buyer_share`` and its 1-based popularity rank as ``place``."""
    share = count("*") / max(buyer_count, 1)
    shares = purchases.groupBy("product_id").agg(
        share.alias("buyer_share"), (-share).alias("key")
    )
    return with_window_columns(
        shares, [], ["key", "product_id"], {"place": row_counter()}
    ).drop("key")
