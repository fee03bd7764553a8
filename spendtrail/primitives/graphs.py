"""Connected components and chain roots, computed in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.primitives.keyed import skew_join
from spendtrail.storage import materialize, scratch_scope


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node or neighbour with the lowest seeded hash.

    Seed 0 uses the natural node order, so a star from ``build_star_edges`` merges in one iteration.
    """

    def build_sort_key(node: str) -> str:
        hash_expr = f"xxhash64({seed}, {node})" if seed else "0"
        return f"struct({hash_expr} AS draw, {node} AS node)"

    return (
        _symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(
            F.expr(
                f"min(least({build_sort_key('a')}, {build_sort_key('b')})).node AS leader"
            )
        )
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for _ in range(2):
        with_leader = skew_join(edges.selectExpr("a AS node", "b"), leaders, ["node"])
        edges = with_leader.selectExpr("b AS a", "leader AS b")
    return _deduplicate_edges(edges)


def _resolve_final_leaders(edges: DataFrame) -> DataFrame:
    edges = materialize(_deduplicate_edges(edges))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        final_leaders = labels.selectExpr("node AS leader", "leader AS final")
        joined = skew_join(leaders, final_leaders, ["leader"], "left")
        labels = joined.selectExpr("node", "coalesce(final, leader) AS leader")
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``'s minimum node.

    Nodes with only self-loops are excluded. Each iteration merges every node into a leader chosen
    by a reseeded hash. This removes a constant fraction of the nodes regardless of graph topology,
    so later iterations process progressively smaller tables. Labels are then propagated back
    through the merges in reverse order.
    """
    with scratch_scope(edges.sparkSession) as keep:
        labels = keep(_resolve_final_leaders(edges))
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return skew_join(labels, component_ids, ["leader"]).select("node", "component")


def build_star_edges(
    memberships: DataFrame, member_column: str, group_key: list[str]
) -> DataFrame:
    """Build edges ``(a, b)`` from each member of a group to the group's minimum member."""
    hubs = (
        memberships.groupBy(*group_key)
        .agg(F.min(member_column).alias("b"), F.max(member_column).alias("last"))
        .filter("b <> last")
    )
    return skew_join(memberships, hubs, group_key).select(
        F.col(member_column).alias("a"), "b"
    )


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` links, one per node, to ``(node, root, depth)``.

    A root is a parent with no link of its own. ``root`` and ``depth`` are null for a node whose
    path enters a cycle. Pointer jumping doubles the distance covered in each iteration. Depths in a
    forest are contiguous, so once an iteration resolves no new path, all the rest lead into cycles.
    """
    with scratch_scope(links.sparkSession) as keep:
        return keep(_traverse_to_roots(links))


def _traverse_to_roots(links: DataFrame) -> DataFrame:
    paths = materialize(
        links.selectExpr("node", "parent AS reached", "1L AS depth", "false AS done")
    )
    n_done = 0
    while True:
        next_hops = paths.selectExpr(
            "node AS reached", "reached AS next", "depth AS more", "done AS ends"
        )
        extended = skew_join(
            paths.filter("NOT done"), next_hops, ["reached"], "left"
        ).selectExpr(
            "node",
            "coalesce(next, reached) AS reached",
            "depth + coalesce(more, 0) AS depth",
            "coalesce(ends, true) AS done",
        )
        paths = materialize(paths.filter("done").union(extended))
        prev_n_done = n_done
        n_done = paths.filter("done").count()
        if n_done == prev_n_done:
            return paths.selectExpr(
                "node",
                "IF(done, reached, NULL) AS root",
                "IF(done, depth, NULL) AS depth",
            )
