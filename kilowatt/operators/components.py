"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.plans.storage import ensure_checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the links (a, b), where component is the least node that links reach.

    Alternates between tying the greater neighbours of each node, and then the
    lesser ones, to the least of them, until only stars are left.  Each round at
    least halves long chains, moves two values for each link, and never gathers the
    neighbours of a node.  Links to itself and repeated ones do no harm.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("_node")).agg(F.least(F.min("b"), F.first("a")).alias("_least"))
        greater = both.join(least, F.col("a") == F.col("_node")).where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        least = greater.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))
        lesser = greater.join(least, F.col("a") == F.col("_node")).select(F.explode(F.array(F.struct("a", F.col("_least").alias("b")), F.struct(F.col("b").alias("a"), F.col("_least").alias("b")))).alias("link"))
        links = lesser.select("link.a", "link.b").where("a > b").distinct().checkpoint()
        before, state = state, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
