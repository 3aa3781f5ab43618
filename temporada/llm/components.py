"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporada.llm.shared import lookup, stored


def connected(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that links reach, for every node of ``links`` (a, b: long).

    In each round every node takes the smallest label among its neighbours
    and then the label of that label, so labels travel in growing steps. Each
    round is written to the shared folder; the loop ends with the first round
    that changes nothing.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("label")))
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(around, labels["node"] == around["a"], "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        # labels that have a lower label themselves, to be followed
        ahead = labels.where("label < node").select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = stored(lookup(lower, ahead, "label", "node").select("node", "old", F.least("label", "next").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels
