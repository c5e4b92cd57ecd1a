"""Raw workbook rows: the first sheet of every landed spreadsheet, one row per
sheet row (``path, row_no, arrived, cells``).

Staging maps each file's own header row onto the ledger columns. Headers
vary between files (columns missing, swapped, extra or misspelt), so the
header of every file is reduced to one small row of column positions and
joined back to that file's data rows; the cells are then picked by
position, entirely inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.parsing import read_decimal
from stockflow.functions.text import clean_dashes, clean_issue_cells
from stockflow.schemas import (
    CATALOG_HEADERS,
    OVERHAUL_PLAN_HEADERS,
    SUPPLY_PARAMETER_HEADERS,
    LedgerKind,
)
from stockflow.sources.tables import read_table

EXPORT_HEADER_ROW = 8   # exports: 7 preamble rows, then the header
PLAIN_HEADER_ROW = 1    # catalogue and planning sheets
CATALOG_PATH = "catalogo/partidas.xlsx"
SUPPLY_PARAMETERS_PATH = "planificacion/parametros_suministro.xlsx"
OVERHAUL_PLAN_PATH = "planificacion/plan_reparaciones_mayores.xlsx"


class MissingColumnsError(ValueError):
    """A workbook lacks columns the job cannot do without."""


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``sheet_rows`` table of a warehouse folder."""
    return read_table(spark, data_dir, "sheet_rows")


def has_content(cells: str | Column) -> Column:
    """True when at least one cell is neither empty nor missing."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.exists(cells, lambda c: c.isNotNull() & (c != ""))


def workbook_rows(rows: DataFrame, prefix: str | None = None,
                  path: str | None = None) -> DataFrame:
    """Rows of the workbooks under ``prefix`` (or the single ``path``),
    hash-partitioned by file: a workbook is never split, and the per-file
    steps that follow (deduplication, header lookup) need no further
    shuffle. Repeated deliveries of one ``(path, row_no)`` count once."""
    if path is not None:
        rows = rows.where(F.col("path") == path)
    if prefix is not None:
        rows = rows.where(F.col("path").startswith(prefix))
    return rows.repartition("path").dropDuplicates(["path", "row_no"])


def with_header(files: DataFrame, header_row: int = EXPORT_HEADER_ROW) -> DataFrame:
    """Attach each file's header row (NULL when that row is missing or
    empty) to all of its rows, with a window over the file's own rows."""
    is_header = (F.col("row_no") == header_row) & has_content("cells")
    header = F.first(F.when(is_header, F.col("cells")), ignorenulls=True)
    return files.withColumn("_header", header.over(Window.partitionBy("path")))


def stage_exports(rows: DataFrame, kind: LedgerKind, prefix: str | None = None,
                  header_row: int = EXPORT_HEADER_ROW) -> DataFrame:
    """Export rows as ledger text rows, cleaned, keeping their origin.

    Files are those under ``prefix``, by default the kind's landing folder.
    Output: ``path, row_no, arrived`` and the ledger's text columns. Files
    without a usable header give nothing; blank rows are dropped, and so are
    rows without a document code when the file has that column. Columns the
    file lacks, and missing trailing cells, are NULL. One shuffle (by file)
    serves deduplication, the header lookup and the cell mapping.
    """
    files = with_header(workbook_rows(rows, prefix=prefix or kind.landing_prefix), header_row)
    data = files.where((F.col("row_no") > header_row) & has_content("cells")
                       & F.col("_header").isNotNull())
    mapped = [c for _, c in kind.headers if c is not None]
    positions = {c: F.array_position("_header", text) for text, c in kind.headers if c is not None}

    def cell(column: str) -> Column:
        pos = positions[column]
        return F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))

    doc = cell(kind.document_column)
    data = data.where((positions[kind.document_column] == 0)
                      | (doc.isNotNull() & (doc != "")))
    values = F.array(*[cell(c) for c in mapped])
    if kind.name == "salidas":
        cleaned = clean_issue_cells(values)
    else:
        cleaned = F.transform(values, clean_dashes)
    staged = data.select("path", "row_no", "arrived", cleaned.alias("_v"))
    out = [F.col("_v")[i].alias(c) for i, c in enumerate(mapped)]
    out += [F.lit(None).cast("string").alias(c) for c in kind.unfilled]
    staged = staged.select("path", "row_no", "arrived", *out)
    return staged.select("path", "row_no", "arrived", *kind.text_columns)


def file_status(rows: DataFrame, staged: DataFrame, prefix: str = "landing/",
                header_row: int = EXPORT_HEADER_ROW) -> DataFrame:
    """One row per landed file: ledger (second path segment), ``procesado``
    or ``error``, rows given, and an explanation on error."""
    files = workbook_rows(rows, prefix=prefix)
    per_file = files.groupBy("path").agg(
        F.max(F.when((F.col("row_no") == header_row) & has_content("cells"), 1)
              .otherwise(0)).alias("_has_header"),
        (F.max("mensaje") if "mensaje" in rows.columns else F.lit(None).cast("string"))
        .alias("_mensaje"))
    counts = staged.groupBy("path").agg(F.count(F.lit(1)).alias("_filas"))
    ok = F.col("_has_header") == 1
    return (per_file.join(counts, "path", "left")
            .select("path",
                    F.split("path", "/").getItem(1).alias("ledger"),
                    F.when(ok, "procesado").otherwise("error").alias("estado"),
                    F.when(ok, F.coalesce("_filas", F.lit(0))).otherwise(0)
                    .cast("long").alias("filas"),
                    F.when(ok, F.lit(None).cast("string"))
                    .otherwise(F.coalesce("_mensaje", F.lit(
                        f"no header row (row {header_row} is missing or empty)")))
                    .alias("mensaje")))


def _collect_header(rows: DataFrame, path: str, header_row: int) -> list[str | None]:
    # One header row of one workbook: metadata, not table data.
    head = (rows.where((F.col("path") == path) & (F.col("row_no") == header_row))
            .select("cells").first())
    return [] if head is None else list(head["cells"] or [])


def _plain_sheet(rows: DataFrame, path: str, headers, required: bool,
                 header_row: int = PLAIN_HEADER_ROW) -> DataFrame:
    sheet = workbook_rows(rows, path=path)
    header = _collect_header(sheet, path, header_row)
    missing = [text for text, _ in headers if text not in header]
    if missing and required:
        raise MissingColumnsError(f"{path}: missing columns {missing}")
    picks = []
    for text, column in headers:
        if text in header:
            picks.append(F.try_element_at("cells", F.lit(header.index(text) + 1)).alias(column))
        else:
            picks.append(F.lit(None).cast("string").alias(column))
    return (sheet.where((F.col("row_no") > header_row) & has_content("cells"))
            .select("row_no", *picks))


def load_budget_catalog(rows: DataFrame, path: str = CATALOG_PATH) -> DataFrame:
    """The six-column budget catalogue, cells as text unchanged (an empty
    cell is NULL); fails with :class:`MissingColumnsError` when a catalogue
    column is missing."""
    sheet = _plain_sheet(rows, path, CATALOG_HEADERS, required=True)
    return sheet.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for _, c in CATALOG_HEADERS])


def _whole_number(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def load_supply_parameters(rows: DataFrame, path: str = SUPPLY_PARAMETERS_PATH) -> DataFrame:
    """Lead time (whole days) and risk factor (fraction) per trimmed item
    code; the last row of a repeated code wins."""
    sheet = _plain_sheet(rows, path, SUPPLY_PARAMETER_HEADERS, required=True)
    typed = sheet.select(
        "row_no", F.trim("codigo").alias("codigo"),
        _whole_number(F.col("lead_time_dias")).alias("lead_time_dias"),
        read_decimal("factor_riesgo", "decimal(5,2)").alias("factor_riesgo"))
    latest = (typed.where(F.col("codigo").isNotNull() & (F.col("codigo") != ""))
              .groupBy("codigo")
              .agg(F.max_by(F.struct("lead_time_dias", "factor_riesgo"), "row_no").alias("_p")))
    return latest.select("codigo", "_p.lead_time_dias", "_p.factor_riesgo")


def load_overhaul_plan(rows: DataFrame, path: str = OVERHAUL_PLAN_PATH) -> DataFrame:
    """Distinct ``(codigo, anio)`` pairs of planned major overhauls."""
    sheet = _plain_sheet(rows, path, OVERHAUL_PLAN_HEADERS, required=True)
    typed = sheet.select(F.trim("codigo").alias("codigo"),
                         _whole_number(F.col("anio")).alias("anio"))
    return (typed.where(F.col("codigo").isNotNull() & (F.col("codigo") != "")
                        & F.col("anio").isNotNull())
            .distinct())
