"""Connected components of a link table, kept in Spark throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mailyard.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b) that has a smaller one in reach: doc_id and label, the smallest.

    Alternates two steps until only stars are left: each id hands its larger neighbours
    to its smallest neighbour, then its smaller ones. That keeps the number of links and
    ends in stars, where every id has either one smaller neighbour or only larger ones,
    after a number of rounds that grows with the logarithm of the size of a component.
    Links of an id with itself, nulls and repeats change nothing.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "stars")
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # An id may have very many larger neighbours, so what they are joined with is stored first.
        smaller, larger = F.count(F.when(F.col("b") < F.col("a"), 1)), F.count(F.when(F.col("b") > F.col("a"), 1))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), ((smaller > 1) | ((smaller > 0) & (larger > 0))).alias("open"))
        lowest = stored(lowest, "lowest")
        if not lowest.agg(F.bool_or("open")).first()[0]:
            break
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.withColumn("low", F.min("b").over(W.partitionBy("a")))
        small = low.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        now = stored(small.where("a <> b").distinct(), "stars")
    return now.select(F.col("a").alias("doc_id"), F.col("b").alias("label"))
