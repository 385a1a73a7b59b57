"""Distributed connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.frames import aggregate
from quayside.operators.sizing import coalesce_by_size
from quayside.operators.skew import skew_join
from quayside.session import ScratchFolder


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Label each `node` in `edges` (`a`, `b`, no self-loops) with the smallest reachable node as `component_id`.

    Each iteration contracts the graph: every node takes the label with the smallest hash among itself and its
    neighbours, and the resulting self-loops are dropped. Ordering by hash shrinks even a path graph substantially
    per iteration, and a component contracted to a single node needs no further work.
    """
    edges = scratch.table(_to_undirected_edges(edges))
    label_history = []
    while not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node",
            "if(xxhash64(a) < xxhash64(b), a, b) AS name",
        )
        labels = scratch.table(
            coalesce_by_size(
                aggregate(endpoints, ["node"], name="min_by(name, xxhash64(name))"),
                like=edges,
            )
        )
        label_history.append(labels)
        relabeled = skew_join(edges, labels.toDF("a", "new_a"), ["a"], "inner")
        relabeled = skew_join(relabeled, labels.toDF("b", "new_b"), ["b"], "inner")
        edges = scratch.table(
            coalesce_by_size(
                _to_undirected_edges(relabeled.selectExpr("new_a AS a", "new_b AS b")),
                like=edges,
            )
        )

    final_labels = label_history.pop() if label_history else edges.toDF("node", "name")
    for labels in reversed(label_history):
        joined = skew_join(labels, final_labels.toDF("name", "later"), ["name"])
        final_labels = scratch.table(
            coalesce_by_size(
                joined.selectExpr("node", "coalesce(later, name) AS name"), like=labels
            )
        )
    component_ids = aggregate(final_labels, ["name"], component_id="min(node)")
    return skew_join(final_labels, component_ids, ["name"], "inner").select(
        "node", "component_id"
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
