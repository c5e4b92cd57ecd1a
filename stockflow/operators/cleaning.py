"""Row and column cleaning of tables that arrive with named columns (a CSV
export, a legacy text table): drop rows without a key, map export headers
to ledger columns, stringify, fill blank dimensions, drop incomplete rows.

The workbook staging in :mod:`stockflow.sources.sheets` applies the same
rules to positional cells; these operators serve tables whose columns are
already named.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_keyless_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with no document code; a table without that column is
    returned unchanged."""
    if key not in df.columns:
        return df
    return df.where(F.col(key).isNotNull())


def map_headers(df: DataFrame, mapping: Sequence[tuple[str, str | None]],
                keep_missing: bool = True) -> DataFrame:
    """Rename exact-match export headers to ledger columns, in the ledger's
    order. Headers mapped to ``None`` (the sheet's row number) and unknown
    headers are dropped; with ``keep_missing`` absent columns are NULL."""
    out = []
    for header, column in mapping:
        if column is None:
            continue
        if header in df.columns:
            out.append(F.col(f"`{header}`").alias(column))
        elif keep_missing:
            out.append(F.lit(None).cast("string").alias(column))
    return df.select(*out)


def stringify_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Every column (or the given ones) as text; NULL stays NULL."""
    chosen = set(columns) if columns is not None else set(df.columns)
    return df.select(*[F.col(c).cast("string").alias(c) if c in chosen else F.col(c)
                       for c in df.columns])


def null_text_tokens(df: DataFrame, tokens: Sequence[str] = ("nan", "NaT", "None"),
                     columns: Iterable[str] | None = None) -> DataFrame:
    """Legacy text tables stored missing cells as ``nan``/``NaT``: turn those
    exact tokens back into NULL."""
    chosen = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[F.when(~F.col(c).isin(list(tokens)), F.col(c)).alias(c) if c in chosen
                       else F.col(c) for c in df.columns])


def fill_blank_dimensions(df: DataFrame,
                          columns: Sequence[str] = ("grupo", "partida", "ubicacion")) -> DataFrame:
    """NULL group, budget line and location become ``''`` so that such rows
    still form a group."""
    present = [c for c in columns if c in df.columns]
    return df.fillna("", subset=present) if present else df


def drop_incomplete(df: DataFrame, columns: Sequence[str], required: Sequence[str]) -> DataFrame:
    """Keep the analysis columns and drop rows missing a required value."""
    return df.select(*columns).dropna(subset=list(required))
