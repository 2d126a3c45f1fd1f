"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.runtime.scratch import materialize

# Callers often link each member of a group to its smallest node. The first passes therefore pick
# the smallest neighbour by id, which contracts such a star in one pass; a hash would only halve it.
ORDERED_PASSES = 2


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, the id of a member node.

    Each pass merges every node into the neighbour (or itself) with the smallest hash and
    contracts the graph. The graph shrinks by a constant factor per pass, so even a long chain
    takes a logarithmic number of passes. Adjacency lists are never collected, so high-degree
    nodes are not a bottleneck.
    """
    mappings = []
    edges_df = materialize(edges_df.select("a", "b"))
    while not mappings or not edges_df.isEmpty():
        mappings.append(
            materialize(_find_representatives(edges_df, seed=len(mappings)))
        )
        edges_df = materialize(_contract_edges(edges_df, mappings[-1]))

    components_df = mappings.pop()
    for representatives_df in reversed(mappings):
        merged_df = components_df.selectExpr("node AS component", "component AS merged")
        components_df = representatives_df.join(
            merged_df, "component", "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return components_df


def _find_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    priority_template = "0" if seed < ORDERED_PASSES else f"xxhash64({{}}, {seed})"
    a, b = (
        f"struct({priority_template.format(endpoint)} AS draw, {endpoint} AS node)"
        for endpoint in "ab"
    )
    return (
        edges_df.selectExpr(
            "explode(array(a, b)) AS node", f"least({a}, {b}) AS candidate"
        )
        .groupBy("node")
        .agg(F.expr("min(candidate).node AS component"))
    )


def _contract_edges(edges_df: DataFrame, representatives_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(representatives_df.selectExpr("node AS a", "component AS x"), "a")
        .join(representatives_df.selectExpr("node AS b", "component AS y"), "b")
        .filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
