"""Connected components of an undirected graph, as iterated DataFrame joins.

Each round every node takes the least label among itself and its neighbours (one join and one
aggregation keyed by node), then labels jump to their label's label, which halves path lengths.
Rounds go on until no label changes. Each round's labels are written to the shared folder, so
lineage stays short and a lost executor costs one round, not the whole job. The joins are plain
equi-joins, so adaptive execution can split the edges of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import saved


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the least node id of its component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (both ids, either direction).
    Returns (id, component).
    """
    there = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    back = there.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = saved(there.unionByName(back).distinct(), "components")
    labels = nodes.select("id").distinct().withColumn("label", F.col("id"))
    changed = True
    while changed:
        offers = (
            both.join(labels, both["src"] == labels["id"])
            .groupBy(both["dst"].alias("_to"))
            .agg(F.min("label").alias("_offer"))
        )
        stepped = labels.join(offers, labels["id"] == offers["_to"], "left").select(
            "id", F.col("label").alias("_old"), F.least("label", "_offer").alias("label")
        )
        parents = stepped.select(F.col("id").alias("_parent"), F.col("label").alias("_next"))
        jumped = stepped.join(parents, stepped["label"] == parents["_parent"], "left").select(
            "id", "_old", F.least("label", "_next").alias("label")
        )
        jumped = saved(jumped, "components")
        changed = not jumped.where(F.col("label") < F.col("_old")).isEmpty()
        labels = jumped.select("id", "label")
    return labels.withColumnRenamed("label", "component")
