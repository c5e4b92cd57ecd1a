"""Global order without bringing all rows into one task.

The operators here range-partition by the sort key, cut the lineage with a
reliable checkpoint (so the buckets cannot change if a task is re-run), and
turn per-bucket counts and sums - one row per bucket - into offsets. Rows come
out in order, so no second sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1
_BUCKET_BYTES = 256 << 20


def _bucket_count(df: DataFrame) -> int:
    """As many buckets as a shuffle has, and more if they would grow large."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    by_size = min(100_000, int(str(size)) // _BUCKET_BYTES)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), by_size)


def _ranged(df: DataFrame, order: list[Column], buckets: int | None) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(buckets or _bucket_count(df), *order)
    row = F.monotonically_increasing_id()
    return (ranged.sortWithinPartitions(*order).checkpoint(eager=True).withColumn("_mid", row)
            .withColumn("_bucket", F.shiftright("_mid", _ROW_BITS))
            .withColumn("_row", F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))))


def with_positions(df: DataFrame, order: list[Column], name: str = "posicion",
                   buckets: int | None = None) -> DataFrame:
    """The rows in ``order``, with the 1-based position of each (``order`` must
    be total for positions to be unique and repeatable)."""
    tagged = _ranged(df, order, buckets)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, so small enough to broadcast.
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_before"))
    out = tagged.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(name, (F.col("_before") + F.col("_row") + 1).cast("long"))
    return out.drop("_mid", "_bucket", "_row", "_before")


def with_running_total(df: DataFrame, order: list[Column], value: str,
                       total_name: str, position_name: str | None = None,
                       buckets: int | None = None) -> DataFrame:
    """Add the running sum of ``value`` along ``order`` (inclusive), and
    optionally the 1-based position, using per-bucket offsets."""
    tagged = _ranged(df, order, buckets)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                          F.sum(value).alias("_s"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"))
    within = Window.partitionBy("_bucket").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(total_name, F.col("_s_before") + F.sum(value).over(within))
    if position_name:
        out = out.withColumn(position_name,
                             (F.col("_n_before") + F.col("_row") + 1).cast("long"))
    return out.drop("_mid", "_bucket", "_row", "_n_before", "_s_before")


def with_group_running_total(df: DataFrame, group: str, order: list[Column], value: str,
                             name: str, buckets: int | None = None) -> DataFrame:
    """Add the running sum of ``value`` within each ``group`` (inclusive).

    ``order`` must start with the group. A large group spreads over several
    buckets, each of which starts from the sum of the group's earlier ones.
    """
    tagged = _ranged(df, order, buckets)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(group, "_bucket").agg(F.sum(value).alias("_s"))
               .select(group, "_bucket", F.coalesce(F.sum("_s").over(before), F.lit(0))
                       .alias("_s_before")))
    within = Window.partitionBy(group, "_bucket").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(offsets, [group, "_bucket"])
    out = out.withColumn(name, F.col("_s_before") + F.sum(value).over(within))
    return out.select(*df.columns, name)


def scalar(df: DataFrame, column: str):
    """The single value of a one-row aggregate (None when there is no row)."""
    row = df.select(column).first()
    return None if row is None else row[0]
