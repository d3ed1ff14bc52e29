"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import materialize


def components(links: DataFrame, spark: SparkSession) -> DataFrame:
    """The smallest node, ``root``, of the component of every linked ``node``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; nulls aren't
    allowed. Every round hangs a node's neighbours on the smallest of them, first
    the larger ones, then the smaller ones, until only stars are left. No
    task holds a component; rounds grow with the logarithm of the longest path.
    """
    now = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), spark, "links")
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.where("a != b").distinct(), spark, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        small = large.join(least, F.col("a") == F.col("u")).select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct(F.col("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
        now = materialize(small.where("a != b").distinct(), spark, "links")
        then, state = state, tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
        if then == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
