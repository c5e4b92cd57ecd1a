"""Merkle tree over the rows of a dataset: one root per source and one for all.

Every node is the SHA-256 digest, in hexadecimal, of its children's digests in a
row. A row's proof is the list of its ancestors' other children, from which its
own digest leads to the root again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.storage import checkpointed, stored

FANOUT = 3
#: Levels of the tree inside one block of rows.
BLOCK_LEVELS = 6
PROOF = "array<struct<left string, right string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: each value with its length in bytes, ``-`` for a null."""
    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[field(c) for c in columns])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, x: digest(x["left"], node, x["right"]))


def _join(digests: Column) -> Column:
    return F.array_join(digests, "")


def _positions(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place`` of each leaf in its group, and the group's ``size``.

    Leaves are sorted in ranges. The number of each group's leaves in each range
    says where the next range goes on, so a large group is many tasks' work."""
    keys = ["group", *order, "leaf"]
    row = F.monotonically_increasing_id()
    # The last key parts equal rows, which may be many.
    ranged = leaves.withColumn("_row", row).repartitionByRange(*keys, "_row")
    tagged = stored(ranged.sortWithinPartitions(*keys, "_row").withColumn("_row", row), "merkle")
    tagged = tagged.withColumn("_range", F.shiftright("_row", 33))
    counts = tagged.groupBy("group", "_range").agg(F.count(F.lit(1)).alias("n"),
                                                   F.min("_row").alias("_first"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("group", "_range", "_first", F.sum("n").over(group).alias("size"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return (tagged.join(starts, ["group", "_range"])
            .withColumn("place", F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_range", "_row", "_first", "_before"))


def _blocks(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows ``group, block, blocks, members, levels, root``: each block holds an
    aligned run of leaves and the nodes above them, up to its own root."""
    size = FANOUT ** BLOCK_LEVELS
    placed = _positions(leaves, order)
    members = F.struct("place", *[c for c in leaves.columns if c != "group"])
    blocks = placed.groupBy(
        "group", F.floor(F.col("place") / size).alias("block"),
        F.ceil(F.col("size") / size).alias("blocks")).agg(
            F.array_sort(F.collect_list(members)).alias("members"))

    def above(nodes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT)),
                           lambda i: F.sha2(_join(F.slice(nodes, i * FANOUT + 1, FANOUT)), 256))

    blocks = blocks.withColumn("_0", F.col("members.leaf"))
    for level in range(1, BLOCK_LEVELS + 1):
        below = F.col(f"_{level - 1}")
        # A group's only block is done when one node is left.
        done = (F.col("blocks") == 1) & (F.size(below) <= 1)
        blocks = blocks.withColumn(f"_{level}", F.when(~done, above(below)).otherwise(
            F.array().cast("array<string>")))
    levels = F.filter(F.array(*[f"_{i}" for i in range(BLOCK_LEVELS + 1)]), lambda x: F.size(x) > 0)
    return stored(blocks.select("group", "block", "blocks", "members", levels.alias("levels"))
                  .withColumn("root", F.element_at(F.element_at("levels", -1), 1)), "merkle")


def _exchange(blocks: DataFrame) -> DataFrame:
    """Rows ``group, block, root, path``: the group's root, and the proof that
    leads there from the block's own.

    A butterfly exchange. Before each round, all blocks of an aligned run know
    the root above that run. In the round each block asks one block of every
    neighbouring run for theirs, and computes the node above them itself. So
    every block gets its whole path on the way up.
    """
    state = blocks.select("group", "block", "blocks", "root", F.lit(None).cast(PROOF).alias("path"))
    state = state.withColumn("path", F.array().cast(PROOF))
    most, step = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while step < most:
        own = F.floor(F.col("block") / step)
        first = F.floor(own / FANOUT) * FANOUT
        runs = F.filter(F.sequence(first, first + FANOUT - 1),
                        lambda run: (run != own) & (run * step < F.col("blocks")))
        # Askers spread over the members of a run that is cut short.
        asked = F.col("run") * step + F.col("block") % step % F.least(
            F.lit(step), F.col("blocks") - F.col("run") * step)
        asks = (state.select("*", own.alias("own"), F.explode_outer(runs).alias("run"))
                .withColumn("asked", asked))
        answers = state.select("group", F.col("block").alias("asked"), F.col("root").alias("other"))
        met = (asks.join(answers, ["group", "asked"], "left").groupBy("group", "block").agg(
            *[F.first(c).alias(c) for c in ("blocks", "root", "path", "own")],
            F.array_sort(F.collect_list(F.when(F.col("run").isNotNull(), F.struct("run", "other"))))
            .alias("others")))

        def side(test) -> Column:
            return _join(F.filter("others", test)["other"])

        beside = F.struct(side(lambda x: x["run"] < F.col("own")).alias("left"),
                          side(lambda x: x["run"] > F.col("own")).alias("right"))
        going = F.col("blocks") > step
        met = met.withColumn("beside", beside)
        state = checkpointed(met.select(
            "group", "block", "blocks",
            F.when(going, digest(F.col("beside.left"), F.col("root"), F.col("beside.right")))
            .otherwise(F.col("root")).alias("root"),
            F.when(going, F.concat("path", F.array("beside"))).otherwise(F.col("path")).alias("path")))
        step *= FANOUT
    return state.drop("blocks")


def _members(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Every leaf with its columns, ``root`` and ``proof``."""
    def beside(level: Column, nodes: Column, place: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(FANOUT), level)).cast("int")
        digit = own % FANOUT
        first = own - digit + 1
        return F.struct(_join(F.slice(nodes, first, digit)).alias("left"),
                        _join(F.slice(nodes, own + 2, FANOUT - 1 - digit)).alias("right"))

    place = F.col("member.place") % FANOUT ** BLOCK_LEVELS
    # The last level is the block's root.
    inner = F.transform(F.slice("levels", 1, F.size("levels") - 1),
                        lambda nodes, level: beside(level, nodes, place))
    return (blocks.drop("root").join(paths, ["group", "block"])
            .select("*", F.explode("members").alias("member"))
            .select("member.*", "subroot", "root", F.concat(inner, "path").alias("proof"))
            .drop("place"))


def merkle_manifest(docs: DataFrame, columns: Sequence[str], source: str = "source",
                    order: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """A digest, the roots and a proof for every row.

    A leaf is the digest of a row's ``columns``. The leaves of each ``source``
    lie in the order of the column ``order``; every three neighbours make a node,
    until one is left. The nodes of all sources, by name with null first, make
    the tree's root in the same way.

    Returns ``order``, the columns ``carry``, ``leaf``, ``subroot`` (the node
    of the row's source), ``root`` and ``proof``: per level the digests to the
    left and to the right. :func:`fold_proof` leads from a leaf to the root.

    Blocks of 729 leaves are trees of their own, and exchange their roots in
    rounds whose number grows with the logarithm of the largest source. Rows with
    the same key follow their digests, and null keys come first. Equal rows are
    leaves of their own. An empty table gives no rows.
    """
    # Null comes first, so names start with a character after it.
    named = F.coalesce(F.concat(F.lit("+"), F.col(source).cast("string")), F.lit(""))
    leaves = stored(docs.select(named.alias("group"), F.col(order).alias("key"),
                                row_digest(columns).alias("leaf"),
                                *[F.col(c).alias(f"_carry{i}") for i, c in enumerate(carry)]), "merkle")
    blocks = _blocks(leaves, ["key"])
    paths = _exchange(blocks)
    sources = paths.where("block = 0").select(F.lit("").alias("group"), F.col("group").alias("source"),
                                              F.col("root").alias("leaf"))
    above = _blocks(sources, ["source"])
    tops = _members(above, _exchange(above).withColumn("subroot", F.lit(None))).select(
        F.col("source").alias("group"), F.col("leaf").alias("subroot"), "root",
        F.col("proof").alias("above"))
    whole = paths.drop("root").join(tops, "group").select(
        "group", "block", "subroot", "root", F.concat("path", "above").alias("path"))
    return _members(blocks, whole).select(
        F.col("key").alias(order), *[F.col(f"_carry{i}").alias(c) for i, c in enumerate(carry)],
        "leaf", "subroot", "root", "proof")
