"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillmark.operators.joins import lookup_join
from tillmark.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map edges ``(a, b)`` to rows ``(node, component)``, identifying each component by one of its nodes.

    Nodes with no edge to another node are omitted. Each iteration maps every node to the lowest-hash
    node among itself and its neighbours. The graph shrinks by a constant fraction each time, so even
    long chains need only logarithmically many iterations, each over less data. Neighbours are
    aggregated rather than collected into adjacency lists, so there is no limit on node degree.
    """
    mappings = []
    edges = _normalize_edges(edges)
    for iteration in count():
        if edges.isEmpty():
            break
        mappings.append(_find_min_neighbours(edges, iteration))
        for endpoint in ("a", "b"):
            relabelled = lookup_join(
                edges, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _normalize_edges(edges)

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.select(
            col("node").alias("component"), col("component").alias("final")
        )
        components = lookup_join(mapping, final_labels, ["component"], "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(components, "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    undirected = without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(undirected.distinct(), "edges")


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    ranked_endpoints = [
        struct(
            xxhash64(lit(iteration), endpoint).alias("rank"), col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("component")),
        "merges",
    )
