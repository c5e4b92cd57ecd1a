"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links (a, b)`` that is
    not itself the smallest node of its component.

    Alternating star contraction: every node passes the smallest node that it
    knows on to its larger neighbours, then to its smaller ones, until each
    hangs directly below the smallest of its component. Work per step is a
    sum per node and a join, both of which Spark splits for hot nodes.
    """
    pairs = checkpointed(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct())
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                          ).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        up = (both.where("b > a").join(low, "a")
              .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").select("a", "b", "low")
        pairs = checkpointed(
            down.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
                                  ).alias("x")).select("x.a", "x.b").where("a > b").distinct())
