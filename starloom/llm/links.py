"""Group similar rows into connected components without materialising the pairs.

Exact duplicates are first collapsed into one *node*. Each comparison task then emits, per node, the
number of linked rows and the smallest node connected to it. This output is linear in the task's input,
even if all its nodes are similar, and is sufficient to count every link and compute the components.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import checkpoint_and_free_shuffle
from starloom.llm.tasks import Columns
from starloom.operators.components import connected_components
from starloom.operators.lookups import join_lookup

LINK_COUNT_SCHEMA = "node long, n_links long, root long"


class LinkCounter:
    """Per-task link counts and union-find state for ``nodes``, where ``copies`` gives each node's row count."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes = nodes
        self._copies = copies
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the nodes at the given indices. Each pair must be added only once across all tasks."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def columns(self) -> Columns:
        linked = np.flatnonzero(self._links)
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        return [
            self._nodes[linked],
            self._links[linked],
            min_nodes[self._roots[linked]],
        ]


def group_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return each ``row`` and ``id`` with its ``node`` (minimum row per ``digest``) and ``copies`` (group size).

    Rows with a null digest are treated as unique.
    """
    nodes = rows.groupBy("digest").agg(
        F.expr("min(row) AS node"), F.expr("count(*) AS copies")
    )
    members = join_lookup(rows.select("row", "id", "digest"), nodes, ["digest"])
    return checkpoint_and_free_shuffle(
        members.selectExpr(
            "row", "id", "coalesce(node, row) AS node", "coalesce(copies, 1) AS copies"
        )
    )


def assign_components(members: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return each ``row`` and ``id`` with its ``n_links``, its component's ``first_id``, and ``is_first``."""
    link_counts = checkpoint_and_free_shuffle(link_counts)
    # Most nodes in a dense group share a minimum root (hub), so only the few edges between hubs need traversing.
    linked_nodes = checkpoint_and_free_shuffle(
        link_counts.groupBy("node").agg(
            F.expr("sum(n_links) AS outer_links"), F.expr("min(root) AS hub")
        )
    )
    with_hubs = join_lookup(link_counts, linked_nodes, ["node"], "inner")
    hub_edges = join_lookup(
        with_hubs,
        linked_nodes.selectExpr("node AS root", "hub AS other_hub"),
        ["root"],
        "inner",
    )
    hub_components = connected_components(
        linked_nodes.select("hub").distinct(),
        hub_edges.select("hub", "other_hub"),
        "hub",
    )
    components = join_lookup(linked_nodes, hub_components, ["hub"], "inner")
    assigned = join_lookup(members, components, ["node"]).selectExpr(
        "row",
        "id",
        "copies - 1 + coalesce(outer_links, 0) AS n_links",
        "coalesce(group_id, node) AS first_row",
    )
    with_first_id = join_lookup(
        assigned,
        members.selectExpr("row AS first_row", "id AS first_id"),
        ["first_row"],
    )
    return with_first_id.selectExpr(
        "row", "id", "n_links", "first_id", "row = first_row AS is_first"
    )
