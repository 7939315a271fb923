"""Test frequent pair and triple mining against brute-force enumeration."""

import random
from collections import Counter
from itertools import combinations

import pytest

from orderflow.operators.baskets import PRODUCT_BUCKETS, Baskets, find_frequent_triples
from orderflow.operators.history import archived_orders
from tests.support import (
    make_df,
    line,
    make_order,
    make_orders_df,
    count_rows_per_shuffle,
    values,
)


def make_baskets(spark, transactions, **options):
    orders = [
        make_order(f"{n:04d}", lines=map(line, ids))
        for n, ids in enumerate(transactions)
    ]
    return Baskets(make_orders_df(spark, orders + [{"doc_id": "blank"}]), **options)


def brute_force_frequent_itemsets(transactions, size, min_support):
    distinct_items = (sorted(set(ids) - {None}) for ids in transactions)
    counts = Counter(
        itemset for ids in distinct_items for itemset in combinations(ids, size)
    )
    return sorted(
        (*itemset, count) for itemset, count in counts.items() if count >= min_support
    )


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(("support", "max_small"), [(1, 4), (2, 1), (3, 4), (5, 16)])
def test_large_basket_threshold_does_not_affect_counts(spark, support, max_small):
    rng = random.Random(support)
    products = [None, -1, 2**40, *range(27)]
    transactions = [
        rng.choices(products, k=rng.choice([0, 1, 2, 3, 5, 9, 30])) for _ in range(40)
    ]
    transactions += [transactions[0]] * 3 + [list(range(20))] * 4
    baskets = make_baskets(spark, transactions, support=support, max_small=max_small)
    assert values(baskets.pairs) == brute_force_frequent_itemsets(
        transactions, 2, support
    )
    assert values(baskets.triples) == brute_force_frequent_itemsets(
        transactions, 3, support
    )


def test_large_baskets_add_support_without_enumerating_combinations(spark):
    large_basket = range(20_000)
    baskets = make_baskets(spark, [large_basket, large_basket, [7, 8, 19_999], [1, -1]])
    assert values(baskets.pairs) == [(7, 8, 3), (7, 19_999, 3), (8, 19_999, 3)]
    assert values(baskets.triples) == [(7, 8, 19_999, 3)]


def test_overlapping_large_baskets_generate_few_infrequent_candidates(spark):
    rng = random.Random(0)
    transactions = [rng.sample(range(600), 80) for _ in range(30)]
    baskets = make_baskets(spark, transactions)
    expected = brute_force_frequent_itemsets(transactions, 2, 3)
    assert values(baskets.pairs) == expected
    assert baskets.candidate_pairs().count() < 2 * len(expected)


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(("buckets", "shuffles"), [(PRODUCT_BUCKETS, 1), (1, 2)])
def test_infrequent_pairs_are_pruned_early_despite_bucket_collisions(
    spark, monkeypatch, buckets, shuffles
):
    monkeypatch.setattr("orderflow.operators.baskets.PRODUCT_BUCKETS", buckets)
    rng = random.Random(1)
    transactions = [rng.sample(range(200), 6) for _ in range(300)] + [
        range(20),
        range(5, 25),
    ]
    baskets = make_baskets(spark, transactions)
    shuffle_row_counts = count_rows_per_shuffle(spark, baskets.candidate_pairs)
    assert values(baskets.pairs) == brute_force_frequent_itemsets(transactions, 2, 3)
    assert values(baskets.triples) == brute_force_frequent_itemsets(transactions, 3, 3)
    total_pairs = len(brute_force_frequent_itemsets(transactions, 2, 1))
    assert (
        sum(row_count > total_pairs / 2 for row_count in shuffle_row_counts) == shuffles
    )


def test_frequent_triples_deduplicate_orders_including_null_ids_and_skip_empty_orders(
    spark,
):
    documents = [
        *[
            make_order(
                "copied",
                lines=[line(3), line(1), line(None), line(2), line(1), line(4)],
            )
        ]
        * 2,
        *[make_order(None, lines=map(line, range(30)))] * 2,
        make_order("wholesale", lines=map(line, [1, 2, 3, *range(10, 30)])),
        make_order("pair", lines=[line(1), None, line(2)]),
        make_order("no products", lines=[line(None)] * 3),
        make_order("no lines"),
        {"doc_id": "blank"},
    ]
    assert values(
        find_frequent_triples(Baskets(archived_orders(make_df(spark, documents))))
    ) == [(1, 2, 3, 3, 1.0)]
