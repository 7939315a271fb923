"""Connected components and PageRank, implemented as joins over an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    stack,
    when,
)

from orderflow.operators.joins import (
    LookupJoin,
    choose_lookup_join,
    prepare_repeated_join,
)
from orderflow.session import materialize

STEPS_PER_CHECKPOINT = 5


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's minimum id.

    Root nodes have no output row. Uses the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): even long chains converge
    in a few iterations, the edge count never grows, and no adjacency list is collected in one task.
    """
    endpoints = (
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = materialize(
        edge_list.select(*endpoints).filter(col("node") != col("root")).distinct()
    )
    join_fn = choose_lookup_join(edges)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges, join_fn)), join_fn)
        )
    return edges


def label_components(
    nodes: DataFrame, edge_list: DataFrame, id_col: str, label_col: str
) -> DataFrame:
    """Add ``label_col``, the minimum id in each node's component. Isolated nodes use their own."""
    roots = connected_components(edge_list).toDF(id_col, label_col)
    return nodes.join(roots, id_col, "left").withColumn(
        label_col, coalesce(label_col, id_col)
    )


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, join_fn: LookupJoin) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = join_fn(edges, _min_roots(edges).toDF("root", "least"), ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, join_fn: LookupJoin) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    joined = join_fn(edges, _min_roots(edges), ["node"])
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        child_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), count("*").alias("edges")
    )
    return degrees.filter((col("is_node") == 1) & (col("edges") > 1)).isEmpty()


def page_rank(
    edge_list: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node``, ``link_count`` and weighted PageRank ``score`` for an undirected graph.

    ``edge_list`` has one row per edge: two ids and a weight. Scores start uniform and sum to 1.
    """
    undirected_edges = edge_list.toDF("a", "b", "weight")
    edges = materialize(
        undirected_edges.select(
            stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"), "weight"
        )
    )
    # Edges are symmetric, so summing over a node's incoming edges also gives its total weight.
    degree_aggs = (
        count("*").alias("link_count"),
        F.sum("weight").alias("total_weight"),
    )
    nodes = materialize(edges.groupBy("node").agg(*degree_aggs))
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.withColumn("score", lit(uniform_score))
    join_edges = prepare_repeated_join(edges, scores, ["node"])
    incoming_score = F.sum(col("score") * col("weight") / col("total_weight"))
    for step in range(1, steps + 1):
        scores = (
            join_edges(scores)
            .groupBy(col("neighbour").alias("node"))
            .agg(
                *degree_aggs,
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                )
            )
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.drop("total_weight")
