"""Item-code lineages: codes joined by previous-code links, across ledgers.

Each row that holds both a code and its previous code links the two. A
lineage is a connected component of those undirected links, named by its
smallest code (binary order). Components are found with DataFrame rounds of
minimum-label propagation plus pointer jumping (each label is replaced by
its own label's label), which shortens long chains geometrically. Every
round is checkpointed to the shared folder, and the loop runs until no
label changes - no cap on rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.exact import round_half_even_ratio
from stockflow.operators.consumption import DAYS_PER_YEAR
from stockflow.session import ensure_checkpoint_dir

def node_code(c: str | Column) -> Column:
    """A code as a graph node: trimmed; NULL, empty and ``nan`` are no node."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when((t != "") & (t != "nan"), t)


def code_links(*ledgers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes ``(node)`` and undirected links ``(src, dst)`` of the ledgers'
    ``codigo`` / ``codigo_anterior`` columns."""
    pairs = None
    for ledger in ledgers:
        p = ledger.select(node_code("codigo").alias("a"), node_code("codigo_anterior").alias("b"))
        pairs = p if pairs is None else pairs.unionByName(p)
    nodes = (pairs.select(F.col("a").alias("node"))
             .unionByName(pairs.select(F.col("b").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    linked = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    edges = (linked.select(F.col("a").alias("src"), F.col("b").alias("dst"))
             .unionByName(linked.select(F.col("b").alias("src"), F.col("a").alias("dst")))
             .distinct())
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: label is the smallest node of the node's component.

    Each round offers every node its neighbours' labels, keeps the minimum,
    then jumps each label to its own label's label. The previous label
    travels with the row, so the convergence test reads the checkpointed
    round instead of joining two rounds."""
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = edges.checkpoint(eager=True)
    # Seed: the smallest of each node and its direct neighbours, one aggregate.
    seed = (nodes.select("node", F.col("node").alias("label"))
            .unionByName(edges.select(F.col("src").alias("node"), F.col("dst").alias("label"))))
    labels = seed.groupBy("node").agg(F.min("label").alias("label")).checkpoint(eager=True)
    while True:
        offered = (edges.join(labels.withColumnRenamed("node", "dst"), "dst")
                   .select(F.col("src").alias("node"), "label", F.lit(None).cast("string").alias("_old")))
        best = (labels.select("node", "label", F.col("label").alias("_old"))
                .unionByName(offered).groupBy("node")
                .agg(F.min("label").alias("label"), F.max("_old").alias("_old")))
        parent = best.select(F.col("node").alias("label"), F.col("label").alias("_grand"))
        jumped = (best.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("_grand", "label")).alias("label"),
                          "_old")
                  .checkpoint(eager=True))
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("_old")).limit(1).count() == 0:
            return labels


def resolve_code_lineage(*ledgers: DataFrame) -> DataFrame:
    """One row per code node: its lineage root (smallest code) and the
    number of codes in the lineage."""
    nodes, edges = code_links(*ledgers)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("miembros"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("codigo"), F.col("label").alias("raiz"), "miembros"))


def demand_by_lineage(movements: DataFrame, lineage: DataFrame, days: int) -> DataFrame:
    """Yearly need summed over each code lineage, so a recoded item is not
    split in two: trimmed codes are mapped to their root, the item text is
    ignored, and the need is half-even on the exact value."""
    rows = movements.where(F.col("fecha").isNotNull()).select(
        F.trim("codigo").alias("codigo"), "qty").groupBy("codigo").agg(F.sum("qty").alias("qty"))
    mapping = lineage.select("codigo", "raiz")
    joined = rows.join(mapping, "codigo", "left").withColumn(
        "raiz", F.coalesce("raiz", "codigo"))
    agg = joined.groupBy("raiz").agg(F.count("codigo").alias("codigos"),
                                     F.sum("qty").alias("_c"))
    return agg.select("raiz", "codigos", F.col("_c").cast("double").alias("consumo_periodo"),
                      round_half_even_ratio(F.col("_c") * DAYS_PER_YEAR, F.lit(days))
                      .alias("necesidad_anual"))
