"""Time between issues, kept current while issue lines stream in.

The state of an item code holds one entry for each of its days and item names, so
it is bounded by the calendar, not by the number of lines. A line that comes
late splits the gap that its day falls into. Only codes with new lines are worked
out again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockflow.functions.exact import round_half_even_ratio
from stockflow.operators.consumption import dated, issue_movements
from stockflow.streaming.imports import BATCH_COLUMN

TOTALS = "codigo string, item string, lineas long, dias long, pausas long"
_DAYS = "codigo string, item string, dia int, id long, lineas long"
_HELD_DAYS = 500_000
_STATE = "items array<string>, dias array<int>, ids array<long>, lineas array<long>"


def _merged(days: pa.Table) -> pa.Table:
    """One row per code, item and day: its first id and number of lines."""
    found = days.group_by(["codigo", "item", "dia"]).aggregate([("id", "min"), ("lineas", "sum")])
    return found.rename_columns({"id_min": "id", "lineas_sum": "lineas"}).select(
        ["codigo", "item", "dia", "id", "lineas"])


def _days(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the lines of a task by day before they are sent to their code's state."""
    held, limit = None, _HELD_DAYS
    for batch in batches:
        new = _merged(pa.Table.from_batches([batch]))
        held = new if held is None else pa.concat_tables([held, new])
        if held.num_rows > limit:
            held = _merged(held)
            if held.num_rows > limit / 2:
                yield from held.to_batches()
                held = None
    if held is not None:
        yield from _merged(held).to_batches()


def _gap_totals(key: tuple, rows: Iterable[pd.DataFrame], seen: GroupState) -> Iterator[pd.DataFrame]:
    """Lines, days between issues and number of gaps for each item name of a code."""
    names = ["item", "dia", "id", "lineas"]
    parts = [x[names] for x in rows]
    if seen.exists:
        parts.append(pd.DataFrame(dict(zip(names, seen.get, strict=True))))
    days = (pd.concat(parts).groupby(["item", "dia"], dropna=False)
            .agg(id=("id", "min"), lineas=("lineas", "sum")).reset_index().sort_values(["dia", "id"]))
    days["item"] = days["item"].astype(object).where(days["item"].notna(), None)
    seen.update(tuple(days[c].tolist() for c in names))
    # The first line of a day ends the gap since the day before; others have a gap of 0.
    first = ~days["dia"].duplicated()
    gaps = days["dia"].diff().where(first, 0)
    days["dias"] = gaps.fillna(0).astype("int64")
    days["pausas"] = days["lineas"] - gaps.isna()
    totals = days.groupby("item", dropna=False)[["lineas", "dias", "pausas"]].sum().reset_index()
    totals.insert(0, "codigo", key[0])
    yield totals.astype({"codigo": object, "item": object})


def follow_issue_gaps(lines: DataFrame, store: str, checkpoint: str) -> None:
    """Take in the issue lines that a stream has brought since the last call, then stop.

    ``lines`` are ledger rows; ids tell which line of a day came first. Lines
    without a code or a readable date are left out. Each batch stores the totals of
    the codes that it changed. A batch repeated after a crash replaces its own
    folder, and its state starts from the batch before.
    """
    days = dated(issue_movements(lines)).select(
        "codigo", "item", F.unix_date("fecha").alias("dia"), "id", F.lit(1).cast("long").alias("lineas"))
    totals = days.mapInArrow(_days, _DAYS).groupBy("codigo").applyInPandasWithState(
        _gap_totals, TOTALS, _STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/{BATCH_COLUMN}={number}")

    (totals.writeStream.outputMode("update").foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def current_mtbo(spark: SparkSession, store: str, min_issues: int = 2) -> DataFrame:
    """Mean time between issues per item, as of the last lines taken in."""
    last = F.max_by(F.struct("lineas", "dias", "pausas"), BATCH_COLUMN)
    totals = (spark.read.schema(f"{TOTALS}, {BATCH_COLUMN} long").parquet(store)
              .where("item is not null").groupBy("codigo", "item").agg(last.alias("x"))
              .select("codigo", "item", "x.*"))
    mean = round_half_even_ratio(F.col("dias") * 10, F.col("pausas"), scale=0) / F.lit(10.0)
    return (totals.where(F.col("lineas") >= min_issues)
            .select("codigo", "item", F.col("lineas").alias("total_veces_solicitado"),
                    F.when(F.col("pausas") > 0, mean).cast("double").alias("promedio_dias_entre_salidas"))
            .orderBy("promedio_dias_entre_salidas", "codigo", "item"))
