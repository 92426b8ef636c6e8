"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsbeam.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node`` and ``root``, once per node.

    ``links`` has the columns ``a`` and ``b``. Each round ties the neighbours of a node to
    the smallest of them, first the larger neighbours, then the smaller ones, until every
    node hangs directly on its root. Minima are combined before the shuffle, so a node with
    very many neighbours is no more work than others.
    """
    checkpoint_dir(links.sparkSession)

    def ends(df: DataFrame, one: tuple, other: tuple) -> DataFrame:
        return df.select(F.explode(F.array(F.struct(*one), F.struct(*other))).alias("end")).select("end.*")

    def stored(df: DataFrame) -> DataFrame:
        return df.filter("a <> b").distinct().checkpoint()

    def settled() -> bool:
        """Whether each node but the roots has one link, which leads to its root."""
        up, down = (F.col("a").alias("node"), F.lit(1).alias("up")), (F.col("b").alias("node"), F.lit(0).alias("up"))
        nodes = ends(links, up, down).groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
        return nodes.filter("up > 0 and n > 1").isEmpty()

    # every link runs from the larger node a to the smaller b
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not settled():
        both = ends(links, (F.col("a"), F.col("b")), (F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        near = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = near.groupBy("a").agg(F.min("b").alias("root"))
        links = stored(ends(near.join(least, "a"), (F.col("a"), F.col("root").alias("b")),
                            (F.col("b").alias("a"), F.col("root").alias("b"))))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
