"""Connected components of a bipartite graph given as an edge table.

Minimum-label propagation: every left node starts labelled with itself, each
round a right node takes the smallest label of its left nodes and each left
node the smallest label of its right nodes.  After each round labels jump to
their label's label, which halves chain-like paths, so the number of rounds
grows with the logarithm of a component's diameter rather than the diameter
itself.  Labels are checkpointed every round, so lineage stays short and a
lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_components(links: DataFrame, left: str, right: str,
                    distinct: bool = True) -> DataFrame:
    """Per distinct ``left`` value: ``label``, the smallest ``left`` value of its component.

    ``links`` holds (left, right) edges; ``left`` must be orderable.  Pass
    ``distinct=False`` for links that are already distinct, non-null and
    checkpointed.  Labels only ever fall, so the rounds end once none changes.
    """
    edges = links.select(left, right)
    if distinct:
        edges = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
        edges = edges.checkpoint(eager=True)
    labels = edges.select(left).distinct().withColumn("label", F.col(left)).checkpoint(
        eager=True)
    while True:
        right_label = edges.join(labels, left).groupBy(right).agg(F.min("label").alias("rl"))
        proposed = edges.join(right_label, right).groupBy(left).agg(F.min("rl").alias("pl"))
        stepped = labels.join(proposed, left, "left").select(
            left, "label", F.least("label", F.coalesce("pl", "label")).alias("new"))
        # Pointer jumping: a node's label is a node of the same component.
        jump = stepped.select(F.col(left).alias("_node"), F.col("new").alias("_via"))
        jumped = stepped.join(jump, stepped["new"] == jump["_node"], "left").select(
            left, "label", F.least("new", F.coalesce("_via", "new")).alias("new"))
        updated = jumped.select(left, F.col("new").alias("label"),
                                (F.col("new") < F.col("label")).alias("_changed")).checkpoint(
            eager=True)
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if not changed:
            return labels
