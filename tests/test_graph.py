"""Test connected components and PageRank against in-memory reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from orderflow.operators import graph
from orderflow.schemas import LONG, struct_type
from tests.support import make_df, values

pytestmark = pytest.mark.usefixtures("cluster_like")

EDGE_SCHEMA = struct_type(a=LONG, b=LONG, weight=LONG)


def make_edges_df(spark, edges):
    return make_df(
        spark, [dict(zip(EDGE_SCHEMA.names, edge)) for edge in edges], EDGE_SCHEMA
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(599, leaf) for leaf in range(300, 599)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    edges += [(900, 900), (901, 902), (902, 901)]

    components = {node: {node} for node in range(910)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    edges_df = make_edges_df(spark, edges).drop("weight")
    labelled_df = graph.label_components(spark.range(910), edges_df, "id", "root")
    assert values(labelled_df) == [(node, min(components[node])) for node in range(910)]


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 9), (1, 2, 4), (2, 3, 3), (4, 5, 7)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * weights @ (scores / weights.sum(axis=1))

    ranks = values(graph.page_rank(make_edges_df(spark, edges), steps=7))
    assert [degree for _, degree, _ in ranks] == [2, 2, 3, 1, 1, 1]
    assert [score for _, _, score in ranks] == pytest.approx(scores, rel=1e-12)
