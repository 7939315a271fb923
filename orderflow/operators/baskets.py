"""Market basket analysis with exact frequent itemset counts for baskets of any size.

Enumerating a basket's pairs is quadratic, which is fine for a few lines but too expensive for a
wholesale order. However, if an itemset occurs in ``support`` baskets, one of them is the smallest,
and each of its products also occurs in at least ``support - 1`` larger ones. Each product is
therefore pruned (marked ``set_aside``) from its ``support - 1`` largest bulk baskets. Candidates
are generated from the remaining lines, and the pruned baskets are then checked only for those
candidates. This is prefix filtering (Chaudhuri et al., 2006): it reduces bulk baskets to the
products that recur across bulk orders without changing any count.

Before that check, candidates that can't reach the minimum support even with the pruned baskets are
dropped, first using each product's bulk basket count and then a bitmask of those baskets.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)

from orderflow.operators.graph import label_components, page_rank
from orderflow.operators.joins import lookup_join, choose_lookup_join
from orderflow.schemas import DOUBLE, LONG
from orderflow.session import materialize, shuffle_partitions

MIN_SUPPORT = 3
# Baskets up to this size skip prefix filtering, as they produce at most eight pairs per line.
MAX_SMALL_BASKET = 16
# Number of 64-bit words in each product's bulk basket bitmask.
MASK_WORDS = 8
# Number of product hash buckets. One row per bucket totals a few megabytes for any catalogue size.
PRODUCT_BUCKETS = 2**17

PAIR = ["product_a", "product_b"]
TRIPLE = ["product_a", "product_b", "product_c"]


class Baskets:
    """The distinct products of each order, prepared for frequent itemset mining."""

    def __init__(
        self,
        orders: DataFrame,
        support: int = MIN_SUPPORT,
        max_small: int = MAX_SMALL_BASKET,
    ):
        self.support = support
        items = sort_array(array_distinct(array_compact("line_product_id")))
        self._baskets = materialize(orders.select("doc_id", items.alias("items")))
        self._small = self._baskets.filter(size("items").between(2, max_small))
        bulk_lines = self._baskets.filter(size("items") > max_small).select(
            "doc_id", size("items").alias("size"), explode("items").alias("product_id")
        )
        frequent_products = self.products.filter(col("baskets") >= support)
        bulk_lines = bulk_lines.join(frequent_products, "product_id", "left_semi")
        self._bulk_lines = materialize(_with_pruning_flag(bulk_lines, support))
        self._join_bulk = choose_lookup_join(self._bulk_lines)

    def count(self) -> int:
        """Return the number of non-empty baskets."""
        return self._baskets.filter(size("items") > 0).count()

    @cached_property
    def products(self) -> DataFrame:
        """Each ``product_id`` with the number of ``baskets`` that contain it."""
        lines = self._baskets.select(explode("items").alias("product_id"))
        return materialize(
            lines.groupBy("product_id").agg(F.count("*").alias("baskets"))
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Frequent pairs (product ids ascending) with their support count in ``baskets``."""
        return materialize(self._frequent(self.candidate_pairs(), PAIR))

    def candidate_pairs(self) -> DataFrame:
        """Return potentially frequent pairs; their ``baskets`` count excludes pruned baskets."""
        occurrences = self._stripes.select(
            "product_a", explode("later").alias("product_b"), "weight"
        )
        return self._candidates(occurrences, PAIR)

    @cached_property
    def triples(self) -> DataFrame:
        """Frequent triples (product ids ascending) with their support count in ``baskets``.

        Candidates are generated only from frequent pairs that occur in the same basket.
        """
        stripes = self._stripes.filter(size("later") > 1)
        occurrences = stripes.withColumn("product_b", explode("later")).drop("later")
        paired_products = (
            lookup_join(occurrences, self.pairs.select(PAIR), PAIR)
            .groupBy("doc_id", "weight", "product_a")
            .agg(sort_array(collect_list("product_b")).alias("partners"))
        )
        occurrences = _explode_with_successors(
            paired_products, "partners", "product_b"
        ).select(*PAIR, explode("later").alias("product_c"), "weight")
        return materialize(
            self._frequent(self._candidates(occurrences, TRIPLE), TRIPLE)
        )

    @cached_property
    def _stripes(self) -> DataFrame:
        """Each unpruned product of a basket, with its successors in that basket as ``later``.

        Identical bulk baskets are deduplicated into one with a ``weight``, and its stripes are
        distributed across partitions.
        """
        weighted_baskets = (
            self._bulk_lines.filter(~col("set_aside"))
            .groupBy("doc_id")
            .agg(sort_array(collect_list("product_id")).alias("items"))
            .groupBy("items")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("weight"))
        )
        num_partitions = shuffle_partitions(weighted_baskets.sparkSession)
        partition_ids = explode(
            array_distinct(transform("items", lambda p: _task_id(p, num_partitions)))
        )
        partitioned = weighted_baskets.withColumn(
            "hand", partition_ids
        ).repartitionById(num_partitions, "hand")
        bulk_stripes = _explode_with_successors(partitioned, "items", "product_a")
        bulk_stripes = bulk_stripes.filter(
            _task_id(col("product_a"), num_partitions) == col("hand")
        ).drop("hand")
        small_baskets = self._small.withColumn("weight", lit(1).cast(LONG))
        return _explode_with_successors(
            small_baskets, "items", "product_a"
        ).unionByName(bulk_stripes)

    @cached_property
    def _bulk_ceilings(self) -> DataFrame:
        """The maximum ``bulk_baskets`` count of any product in each hash ``bucket``."""
        counts = self._bulk_lines.groupBy("product_id").count()
        buckets = counts.groupBy(_hash_bucket("product_id").alias("bucket"))
        return materialize(buckets.agg(F.max("count").alias("bulk_baskets")))

    def _candidates(
        self, occurrences: DataFrame, item_cols: Sequence[str]
    ) -> DataFrame:
        """Count itemsets and keep those that could be frequent once pruned baskets are added."""
        candidates = occurrences.groupBy(*item_cols).agg(
            F.sum("weight").alias("baskets")
        )
        # Each product's bulk basket count bounds the support an itemset can gain. The bucket-level
        # bound drops rare itemsets before the next shuffle; the product's own applies after each join.
        can_reach_support = (
            col("baskets") + coalesce("bulk_baskets", lit(0)) >= self.support
        )
        bucket_bounds = broadcast(self._bulk_ceilings)
        for name in item_cols:
            candidates = candidates.join(
                bucket_bounds, _hash_bucket(name) == col("bucket"), "left"
            )
            candidates = candidates.filter(can_reach_support).drop(
                *bucket_bounds.columns
            )
        masks = _build_basket_bitmasks(self._bulk_lines)
        for name in item_cols:
            item_masks = masks.toDF(name, "bulk_baskets", f"{name}_in", f"{name}_aside")
            candidates = (
                candidates.join(item_masks, name, "left")
                .filter(can_reach_support)
                .drop("bulk_baskets")
            )

        def may_contain_itemset(basket_id: Column) -> Column:
            bit = _mask_bit(basket_id)
            words = (get(f"{name}_in", shiftright(bit, 6)) for name in item_cols)
            return least(*(bit_get(coalesce(w, lit(0)), bit % 64) for w in words)) == 1

        empty_array = array().cast("array<string>")
        pruned_ids = concat(
            *(coalesce(f"{name}_aside", empty_array) for name in item_cols)
        )
        upper_bound = col("baskets") + size(
            array_distinct(F.filter(pruned_ids, may_contain_itemset))
        )
        return materialize(
            candidates.filter(upper_bound >= self.support).select(*item_cols, "baskets")
        )

    def _frequent(self, candidates: DataFrame, item_cols: Sequence[str]) -> DataFrame:
        """Add each candidate's support from pruned baskets and return the frequent itemsets."""
        candidate_items = candidates.withColumn("member", explode(array(*item_cols)))
        # Each product has fewer than ``support`` pruned lines.
        pruned_lines = self._bulk_lines.filter("set_aside").select(
            "doc_id", "product_id"
        )
        uncounted = self._join_bulk(
            candidate_items, pruned_lines.toDF("doc_id", "member"), ["member"]
        )
        other_items = array_remove(array(*item_cols), col("member"))
        # If several items were pruned from the same basket, count it once, under the lowest id.
        is_lowest_pruned = ~col("set_aside") | (col("member") < col("product_id"))
        for index in range(len(item_cols) - 1):
            probe_rows = uncounted.withColumn("product_id", other_items[index])
            matched = self._join_bulk(
                probe_rows, self._bulk_lines, ["doc_id", "product_id"]
            )
            uncounted = matched.filter(is_lowest_pruned).select(uncounted.columns)
        is_frequent = col("baskets") >= self.support
        return (
            candidates.filter(is_frequent)
            .unionByName(uncounted, allowMissingColumns=True)
            .groupBy(*item_cols)
            .agg((F.max("baskets") + F.count("doc_id")).alias("baskets"))
            .filter(is_frequent)
        )


def _task_id(product_id: Column, num_partitions: int) -> Column:
    """Assign a product to a partition so its bulk pairs are counted without a large shuffle."""
    return pmod(F.hash(product_id), lit(num_partitions))


def _hash_bucket(product_col: str) -> Column:
    return pmod(F.hash(product_col), lit(PRODUCT_BUCKETS))


def _mask_bit(basket_id: Column | str) -> Column:
    return pmod(F.hash(basket_id), lit(64 * MASK_WORDS))


def _build_basket_bitmasks(lines: DataFrame) -> DataFrame:
    """Return each product's basket count, basket bitmask and short list of pruned basket ids."""
    hashed = lines.withColumn("bit", _mask_bit("doc_id"))
    words = (
        bit_or(when(shiftright("bit", 6) == word, expr("shiftleft(1L, bit % 64)")))
        for word in range(MASK_WORDS)
    )
    pruned_ids = collect_list(when(col("set_aside"), col("doc_id")))
    return hashed.groupBy("product_id").agg(F.count("*"), array(*words), pruned_ids)


def _with_pruning_flag(lines: DataFrame, support: int) -> DataFrame:
    """Flag each product as ``set_aside`` in its ``support - 1`` largest baskets by ``size``."""
    # Spark applies the rank limit before the shuffle, so popular products don't cause skew.
    largest_first = Window.partitionBy("product_id").orderBy(desc("size"), "doc_id")
    pruned_lines = (
        lines.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < support)
        .select("doc_id", "product_id", lit(True).alias("set_aside"))
    )
    flagged_lines = lines.drop("size").join(
        pruned_lines, ["doc_id", "product_id"], "left"
    )
    return flagged_lines.fillna(False, "set_aside")


def _explode_with_successors(
    baskets: DataFrame, array_col: str, output_col: str
) -> DataFrame:
    """Explode all but the last element of a sorted array, with their successors in ``later``."""
    all_but_last = F.slice(array_col, 1, size(array_col) - 1)
    exploded = baskets.select("*", posexplode(all_but_last).alias("place", output_col))
    successors = F.slice(array_col, col("place") + 2, size(array_col))
    return exploded.withColumn("later", successors).drop(array_col, "place")


def _pairs_with_product_counts(baskets: Baskets) -> DataFrame:
    pairs = baskets.pairs.withColumnRenamed("baskets", "pair_orders")
    join = choose_lookup_join(baskets.products)
    for side in "ab":
        counts = baskets.products.toDF(f"product_{side}", f"orders_{side}")
        pairs = join(pairs, counts, [f"product_{side}"], skewed_like=baskets.pairs)
    return pairs.select(*PAIR, "pair_orders", "orders_a", "orders_b")


def find_frequent_pairs(baskets: Baskets) -> DataFrame:
    """Return frequent pairs with ``lift``, the ratio of observed to expected co-occurrence."""
    support_product = col("orders_a").cast(DOUBLE) * col("orders_b")
    lift = col("pair_orders").cast(DOUBLE) * baskets.count() / support_product
    return _pairs_with_product_counts(baskets).withColumn("lift", lift)


def find_frequent_triples(baskets: Baskets) -> DataFrame:
    """Return frequent triples with the highest confidence of their {A, B} -> C rules."""
    triples = baskets.triples.withColumnRenamed("baskets", "bundle_orders")
    triples = triples.withColumn("best_confidence", lit(0.0))
    join = choose_lookup_join(baskets.pairs)
    max_confidence = greatest("best_confidence", col("bundle_orders") / col("baskets"))
    for pair in combinations(TRIPLE, 2):
        counts = baskets.pairs.toDF(*pair, "baskets")
        joined = join(triples, counts, pair, skewed_like=baskets.triples)
        triples = joined.select(
            *TRIPLE, "bundle_orders", max_confidence.alias("best_confidence")
        )
    return triples


def product_groups(baskets: Baskets, min_percent: int = 10) -> DataFrame:
    """Group products into connected components.

    Edges are the frequent pairs found in at least ``min_percent`` of both products' baskets.
    """
    meets_threshold = (
        col("pair_orders") * 100 >= greatest("orders_a", "orders_b") * min_percent
    )
    edges = _pairs_with_product_counts(baskets).filter(meets_threshold).select(PAIR)
    products = baskets.products.select("product_id")
    components = materialize(
        label_components(products, edges, "product_id", "group_id")
    )
    sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(components, sizes, ["group_id"]).select(
        "product_id", *sizes.columns
    )


def product_centrality(baskets: Baskets) -> DataFrame:
    """Compute product PageRank over frequent pairs, weighting each edge by its basket count."""
    return page_rank(baskets.pairs).withColumnRenamed("node", "product_id")
