"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
Reseeding the hash shrinks any graph, including long chains, by a constant factor per iteration, so
the first iteration dominates the cost and finished components drop out. High-degree nodes are safe:
they are only used as keys of partial aggregates or of joins whose skewed partitions can be split.
"""

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns
from starloom.operators.lookups import join_lookup
from starloom.operators.staging import checkpoint


def connected_components(
    nodes: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``group_id`` (the component's minimum node id) and ``group_size`` to each row of ``nodes``.

    ``edges`` has two columns of node ids. Direction, duplicate edges and self-loops are ignored.
    """
    with_roots = nodes.join(_roots(edges).toDF(id_column, "_root"), id_column, "left")
    with_roots = checkpoint(
        with_roots.selectExpr(
            "* EXCEPT (_root)", f"coalesce(_root, {id_column}) AS _root"
        )
    )
    groups = with_roots.groupBy("_root").agg(
        *to_named_columns(group_id=f"min({id_column})", group_size="count(*)")
    )
    return join_lookup(with_roots, groups, ["_root"]).drop("_root")


def _roots(raw_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to a ``root`` that uniquely identifies its component."""
    edges = _normalize_edges(raw_edges.toDF("a", "b"))
    mappings = []
    while not edges.isEmpty():
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        priority = _node_priority_sql("node", len(mappings))
        neighbour_min = f"min({_node_priority_sql('neighbour', len(mappings))})"
        mapping = checkpoint(
            adjacency.groupBy("node").agg(
                *to_named_columns(root=f"least({priority}, {neighbour_min}).node")
            )
        )
        mappings.append(mapping)
        edges = join_lookup(edges, mapping.toDF("a", "root_a"), ["a"], "inner")
        edges = join_lookup(edges, mapping.toDF("b", "root_b"), ["b"], "inner")
        edges = _normalize_edges(edges.selectExpr("root_a AS a", "root_b AS b"))
    roots = edges.toDF("node", "root").limit(0)
    for mapping in reversed(mappings):
        joined = join_lookup(mapping, roots.toDF("root", "later_root"), ["root"])
        roots = joined.selectExpr("node", "coalesce(later_root, root) AS root")
    return roots


def _node_priority_sql(id_column: str, seed: int) -> str:
    """Return SQL for a node's (hash, id) priority in one iteration. The id breaks ties on hash collisions."""
    return f"(xxhash64({seed}, {id_column}) AS lot, {id_column} AS node)"


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return checkpoint(ordered.distinct())
