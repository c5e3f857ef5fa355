"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of ``links`` (columns ``a`` and ``b``, of type long);
    nodes are connected exactly if they have the same root.

    In each round every node moves to its smallest neighbour, if that is smaller than itself,
    and the links follow.  Ids should be in random order, as hashes are: then the links shrink
    by a factor each round.  Links and nodes stay in Spark tables throughout.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return materialize(df.where(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    links = tidy(links)
    roots = materialize(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                        .withColumn("root", F.col("node")))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = materialize(both.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to"))
                            .withColumn("to", F.least("from", "to")))
        roots = materialize(roots.join(moves, F.col("root") == F.col("from"), "left")
                            .select("node", F.coalesce("to", "root").alias("root")))
        links = tidy(links.join(moves, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
                     .join(moves, F.col("b") == F.col("from")).select("a", F.col("to").alias("b")))
    return roots
