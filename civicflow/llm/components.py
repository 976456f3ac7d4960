"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected with.

    ``links`` has the columns ``a`` and ``b``, in either direction. Every round
    ties the larger neighbours of each node to the smallest one it knows, then
    the smaller ones, until nothing changes; the number of rounds grows with
    the logarithm of a component's size. Returns ``node`` and ``component``, without
    a row for the smallest nodes themselves.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(larger.where("a <> b").distinct(), "links")
        least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        smaller = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
