"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored


def _links(pairs: DataFrame) -> DataFrame:
    """Different links, each once, the smaller id first."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return stored(pairs.distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``) that is linked to another.

    The component is the smallest id that can be reached.  In every pass each
    id takes the smallest id among itself and its neighbours, and then what that one took.
    Links are then redrawn between the ids taken; those that join an id with itself are gone, so
    passes soon have little left to do, and end with the last link.  A much-linked id is
    combined in each task before the shuffle.
    """
    links, labels = _links(links), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
        near = stored(near.select("id", F.least("id", "near").alias("near")), "neighbours")
        taken = stored(near.join(near.select(F.col("id").alias("near"), F.col("near").alias("component")), "near").select(
            "id", "component"), "taken")
        labels = taken if labels is None else relabelled(labels, taken)
        for end in ("a", "b"):
            links = links.join(taken.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("component", end)
        links = _links(links)
        if links.isEmpty():
            return labels


def relabelled(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """``labels`` (``id, component``) after ``merged`` (``id, component``) gave some components new ones."""
    merged = merged.select(F.col("id").alias("component"), F.col("component").alias("new"))
    return stored(labels.join(merged, "component", "left").select("id", F.coalesce("new", "component").alias("component")), "labels")
