"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths
shrink geometrically, and only each node's minimum neighbour is computed, never an adjacency list.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import get_parallelism
from tickloom.sources.scratch import IterationCheckpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    Roots, including isolated nodes, have no output row. ``edge_list`` is scanned several times, so
    it should be materialised.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = edges.filter("node != root")
    edge_checkpoint = IterationCheckpoint()
    node_checkpoint = IterationCheckpoint()
    while not (
        unconverged := node_checkpoint.advance(_find_unconverged_nodes(edges))
    ).isEmpty():
        edges = edge_checkpoint.advance(_small_star(_large_star(edges, unconverged)))
    return edges


def _salt_edges(edges: DataFrame) -> DataFrame:
    """Add a salt for joins on the lower endpoint, which may be heavily skewed."""
    return edges.withColumn(
        "salt", F.pmod(F.xxhash64("node"), get_parallelism(edges.sparkSession))
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes with an outgoing edge and at least one other edge. A star forest has none.

    Returns each as ``root``, with its minimum neighbour (``least``) and incoming edges' ``salts``.
    """
    incoming = _salt_edges(edges).drop("node")
    endpoints = edges.toDF("root", "least").unionByName(
        incoming, allowMissingColumns=True
    )
    aggregates = F.min("least").alias("least"), F.collect_set("salt").alias("salts")
    nodes = endpoints.groupBy("root").agg(*aggregates, F.count("*").alias("edges"))
    return nodes.filter("least is not null and edges > 1")


def _large_star(edges: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    salted_nodes = unconverged.select("root", "least", F.explode("salts").alias("salt"))
    joined = _salt_edges(edges).join(salted_nodes, ["root", "salt"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    min_neighbour = F.min("root").over(Window.partitionBy("node"))
    source_node = F.when(F.col("root") == min_neighbour, F.col("node")).otherwise(
        F.col("root")
    )
    return edges.select(source_node.alias("node"), min_neighbour.alias("root"))
