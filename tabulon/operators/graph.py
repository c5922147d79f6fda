"""Connected components over a bipartite graph, by iterated minimum-label propagation.

Nodes (for example users) are linked through shared *via* values (for example client
addresses). Each round moves labels node -> via value -> node, taking minimums with
grouped aggregations, so no pairs of nodes are ever formed and a via value shared by most
nodes costs one partially aggregated group, not a quadratic fan-out. Labels only
decrease, so the sum of labels stops changing exactly when the labelling is stable.
Every round's labels are written to the shared folder and read back, which keeps lineage
short and lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def _label_sum(labels: DataFrame) -> int:
    row = labels.agg(F.sum(F.col("component").cast("decimal(38,0)")).alias("s")).first()
    return int(row.s or 0)


def min_label_components(nodes: DataFrame, edges: DataFrame, node: str, via: str,
                         max_rounds: int | None = None) -> DataFrame:
    """``node, component``: each node labelled with the least node of its component.

    ``nodes`` holds one row per node (isolated nodes included); ``edges`` holds distinct
    (node, via) pairs. Runs until no label changes (or ``max_rounds``, if given).
    """
    edges = stage(edges.select(node, via), "component-edges")
    labels = stage(nodes.select(F.col(node), F.col(node).alias("component")), "component-labels")
    current = _label_sum(labels)
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        via_label = (edges.join(labels, node, "inner")
                     .groupBy(via).agg(F.min("component").alias("_via_label")))
        proposed = (edges.join(via_label, via, "inner")
                    .groupBy(node).agg(F.min("_via_label").alias("_proposed")))
        # A label is a node too: taking over its own label doubles the distance covered.
        ahead = labels.select(F.col(node).alias("_label"), F.col("component").alias("_ahead"))
        labels = (labels.join(proposed, node, "left")
                  .join(ahead, F.col("component") == F.col("_label"), "left")
                  .select(node, F.least("component", "_proposed", "_ahead").alias("component")))
        labels = stage(labels, "component-labels")
        updated = _label_sum(labels)
        if updated == current:
            break
        current = updated
    return labels
