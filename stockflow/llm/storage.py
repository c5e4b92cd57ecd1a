"""Tables kept in the cluster's shared folder while a job runs."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import ensure_checkpoint_dir, run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    What follows then starts from the table: a lost executor repeats little,
    and values such as row numbers stay what they were when first computed.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a narrow table with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A table of a few rows known to the driver, as part of the query itself."""
    values = F.from_json(F.lit(json.dumps([list(r) for r in rows])), "array<array<string>>")
    names = [x.split() for x in schema.split(",")]
    return (spark.range(1).select(F.explode(values).alias("x"))
            .select(*[F.col("x")[i].cast(kind).alias(name)
                      for i, (name, kind) in enumerate(names)]))
