"""Connected components of a bipartite graph by iterative min-label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.session import ensure_checkpoint_dir


def bipartite_components(edges: DataFrame, left: str, right: str,
                         max_rounds: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Label every left and right node with the smallest left node of its
    component (binary order).

    Each round sends labels left → right → left as two grouped minimums over
    the distinct edges, then shortcuts labels through labels (a node takes
    its label's label), which roughly halves long chains per round. Rounds
    repeat until no label changes. Labels are checkpointed every round so the
    plan stays short. Returns ``(left_labels, right_labels)`` with columns
    ``(node, label)``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint()
    labels = e.select(F.col("l").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        rl = e.join(labels.withColumnRenamed("node", "l"), "l").groupBy("r").agg(
            F.min("label").alias("rlabel"))
        nl = e.join(rl, "r").groupBy(F.col("l").alias("node")).agg(F.min("rlabel").alias("label"))
        hop = nl.select(F.col("node").alias("_via"), F.col("label").alias("_far"))
        nl = nl.join(hop, F.col("label") == F.col("_via"), "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_far"), F.col("label"))).alias("label"))
        nl = nl.checkpoint()
        changed = (nl.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = nl
        if changed == 0:
            break
    else:
        raise RuntimeError("label propagation did not converge")
    right_labels = e.join(labels.withColumnRenamed("node", "l"), "l").groupBy(
        F.col("r").alias("node")).agg(F.min("label").alias("label"))
    return labels, right_labels
