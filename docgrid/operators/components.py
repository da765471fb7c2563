"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from docgrid.storage import stage


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, leader), where the leader has the lowest seeded hash among the node and its neighbours."""
    candidate_expr = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) as pick"
    endpoints = edges.selectExpr("explode(array(a, b)) as node", candidate_expr)
    return endpoints.groupBy("node").agg(
        expr(f"min_by(pick, xxhash64({seed}, pick)) as leader")
    )


def _follow(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("next"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("next", column))
        .drop("next")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the edge list (a, b). A component's ID is one of its nodes.

    Each iteration contracts every node into its leader. This shrinks any graph by a constant factor in
    expectation, so even a path graph takes a logarithmic number of progressively cheaper iterations. A node's
    neighbours are aggregated, never collected into a list. Every iteration is written to shared storage.
    """
    edges = stage(edges)
    leader_mappings = []
    for seed in count():
        leaders = stage(_find_leaders(edges, seed))
        leader_mappings.append(leaders)
        contracted = _follow(_follow(edges, "a", leaders), "b", leaders)
        edges = stage(
            contracted.filter("a != b")
            .selectExpr("least(a, b) as a", "greatest(a, b) as b")
            .distinct()
        )
        if edges.isEmpty():
            break
    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = _follow(leaders, "leader", components)
    return components.select("node", col("leader").alias("component"))
