"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label every id in ``links`` (a, b) with the smallest id it can reach.

    Returns (id, component). In each round every vertex, and the vertex it points
    to, take the smallest label that the vertex's neighbours lead to in two steps, so
    trees of pointers merge and halve in depth: long chains need few rounds. A hub
    with very many links costs one partial minimum per task.
    """
    both = links.where("a <> b")
    both = stored(both.select("a", "b").union(both.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
                    .select("id", F.least("id", "least").alias("component")))
    while True:
        above = labels.select(F.col("id").alias("component"), F.col("component").alias("top"))
        led = labels.join(above, "component").select("id", "component", "top")
        offers = (both.join(led.select(F.col("id").alias("b"), "top"), "b").groupBy(F.col("a").alias("id"))
                  .agg(F.min("top").alias("offer")).join(led, "id"))
        offers = offers.select(F.explode(F.array(
            F.struct("id", F.least("offer", "top").alias("component"), F.col("component").alias("before")),
            F.struct(F.col("component").alias("id"), F.col("offer").alias("component"), F.lit(None).cast("long").alias("before"))
        )).alias("o")).select("o.*")
        labels = stored(offers.groupBy("id").agg(F.min(F.least("component", "before")).alias("component"), F.max("before").alias("before")))
        moved = not labels.where("component < before").isEmpty()
        labels = labels.select("id", "component")
        if not moved:
            return labels


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Update ``labels`` (id, component) for further links between their components."""
    merged = components(links).withColumnsRenamed({"id": "old", "component": "new"})
    known = labels.union(merged.select("old", "old")).distinct()
    return stored(known.join(merged, F.col("component") == F.col("old"), "left")
                  .select("id", F.coalesce("new", "component").alias("component")))
