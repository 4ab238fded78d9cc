"""Connected components of a graph of links, for graphs of any size."""

from __future__ import annotations

import numpy as np
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from logpulse.llm.common import saved


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of count nodes the smallest node that the links reach."""
    label = np.arange(count)
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    return label


def _toward_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace each node's links by links to its smallest neighbour."""
    pairs = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = pairs.join(smallest, "a")
    if both_ways:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(smallest.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node that columns a and b of links name, component being the smallest id.

    Two alternating steps hang all nodes below their smallest neighbours until every component is a
    star. Each step shuffles the links once or twice and keeps their number; long chains shrink fast.
    """
    links = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = saved(_toward_smallest(_toward_smallest(links, both_ways=True), both_ways=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
