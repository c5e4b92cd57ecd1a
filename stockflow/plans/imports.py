"""Batch import of landed export workbooks and loading of the catalogue and
planning sheets.

An import stages every landed workbook of one ledger, gives the kept rows
new keys above the ledger's current maximum, appends them to a ledger table
partitioned by movement year, records one status row per file, and returns
the rows it appended.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.filters import filter_budget_codes as _filter_codes
from stockflow.operators.imports import assign_row_ids, typed_ledger
from stockflow.schemas import ISSUES, LEDGERS, RECEIPTS, LedgerKind
from stockflow.session import run_folder
from stockflow.sources import sheets
from stockflow.sources.database_files import scan_database_files
from stockflow.sources.fallback import scan_with_fallback
from stockflow.sources.jdbc import jdbc_reader_from_conf
from stockflow.sources.ledger_store import (
    append_ledger,
    ensure_ledger,
    max_id,
    read_ledger,
    write_partitioned,
)
from stockflow.sources.tables import ledger, read_table
from stockflow.sources.xlsx import parse_workbooks

# Budget lines listed by the catalogue's example code filter.
EXAMPLE_BUDGET_CODES = ("31120", "34110", "39890")


def import_workbooks(spark: SparkSession, rows: DataFrame, kind: LedgerKind,
                     current_ledger: DataFrame, target: str, status_path: str,
                     prefix: str | None = None) -> DataFrame:
    """Stage, key and append one ledger's landed workbooks; return the
    appended rows. ``current_ledger`` supplies the key to continue from."""
    # Staged rows feed the key offsets, the ledger and the file status:
    # kept (memory, then disk) so the cleaning runs once.
    staged = sheets.stage_exports(rows, kind, prefix).persist(StorageLevel.MEMORY_AND_DISK)
    # The target may hold rows of earlier imports.
    ensure_ledger(spark, target, kind)
    start = max(max_id(current_ledger), max_id(read_ledger(spark, target, kind)))
    keyed = assign_row_ids(staged, start)
    append_ledger(keyed, target, kind)
    prefix = prefix or kind.landing_prefix
    status = sheets.file_status(rows.where(F.col("path").startswith(prefix)), staged, prefix)
    status.write.mode("append").parquet(status_path)
    staged.unpersist()
    return read_ledger(spark, target, kind).where(F.col("id") > start)


def _import(spark: SparkSession, data_dir: str, kind: LedgerKind,
            target: str | None) -> DataFrame:
    folder = run_folder(spark, f"import_{kind.name}")
    return import_workbooks(spark, sheets.read_sheet_rows(spark, data_dir), kind,
                            ledger(spark, data_dir, kind.name),
                            target or f"{folder}/{kind.name}", f"{folder}/status")


def import_issues(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Import every landed issues workbook (cleaned as issues text)."""
    return _import(spark, data_dir, ISSUES, target)


def import_receipts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Import every landed receipts workbook (dashes cleaned)."""
    return _import(spark, data_dir, RECEIPTS, target)


def read_uploaded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows of every uploaded Excel file, or why it can't be read."""
    return parse_workbooks(read_table(spark, data_dir, "workbooks"))


def import_uploads(spark: SparkSession, data_dir: str, kind: LedgerKind, current: DataFrame,
                   target: str, status_path: str) -> DataFrame:
    """Import one ledger's uploaded Excel files; return the new rows."""
    files = read_table(spark, data_dir, "workbooks")
    prefix = f"uploads/{kind.name}/"
    # Kept, as both the rows and the status of the files come from it.
    rows = parse_workbooks(files.where(F.col("path").startswith(prefix))).persist(
        StorageLevel.MEMORY_AND_DISK)
    new = import_workbooks(spark, rows, kind, current, target, status_path, prefix)
    rows.unpersist()
    return new


def import_issues_from_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every uploaded issues workbook into a ledger of its own."""
    folder = run_folder(spark, "import_xlsx")
    return import_uploads(spark, data_dir, ISSUES, ledger(spark, data_dir, ISSUES.name),
                          f"{folder}/salidas", f"{folder}/status")


def refresh_live_receipts_ledger(spark: SparkSession, data_dir: str, target: str | None = None,
                                 status_path: str | None = None) -> DataFrame:
    """Import the uploaded receipts workbooks into the ledger in use, and
    return that whole ledger. A ``target`` without a ledger first gets the
    warehouse's receipts."""
    folder = run_folder(spark, "live_receipts")
    target = target or f"{folder}/ingresos"
    ensure_ledger(spark, target, RECEIPTS)
    current = ledger(spark, data_dir, RECEIPTS.name)
    if read_ledger(spark, target, RECEIPTS).isEmpty():
        append_ledger(current, target, RECEIPTS)
    import_uploads(spark, data_dir, RECEIPTS, current, target, status_path or f"{folder}/status")
    return read_ledger(spark, target, RECEIPTS)


def staged_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed issues rows as they would be imported, with their origin."""
    staged = sheets.stage_exports(sheets.read_sheet_rows(spark, data_dir), ISSUES)
    return staged.drop("arrived")


def import_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed workbook: imported or failed, and the rows it gives."""
    rows = sheets.read_sheet_rows(spark, data_dir)
    staged = (sheets.stage_exports(rows, ISSUES).select("path")
              .unionByName(sheets.stage_exports(rows, RECEIPTS).select("path")))
    return sheets.file_status(rows, staged)


def load_budget_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget-line catalogue workbook as a six-column text table."""
    return sheets.load_budget_catalog(sheets.read_sheet_rows(spark, data_dir))


def filter_budget_codes(spark: SparkSession, data_dir: str,
                        codes=EXAMPLE_BUDGET_CODES) -> DataFrame:
    """Catalogue lines whose code is in ``codes``."""
    return _filter_codes(load_budget_catalog(spark, data_dir), codes)


def budget_catalog_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue from its workbook, else from the database configured
    under ``stockflow.catalog.jdbc.*``, else an empty catalogue."""
    readers = [lambda: load_budget_catalog(spark, data_dir)]
    from_db = jdbc_reader_from_conf(spark, "stockflow.catalog")
    if from_db is not None:
        readers.append(from_db)
    empty_schema = ", ".join(f"{c} string" for _, c in sheets.CATALOG_HEADERS)
    return scan_with_fallback(spark, readers, empty_schema)


def load_supply_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier lead times and risk factors per item code."""
    return sheets.load_supply_parameters(sheets.read_sheet_rows(spark, data_dir))


def load_overhaul_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned major overhauls: item code and year."""
    return sheets.load_overhaul_plan(sheets.read_sheet_rows(spark, data_dir))


def _typed(spark: SparkSession, data_dir: str, kind: LedgerKind) -> DataFrame:
    typed = typed_ledger(ledger(spark, data_dir, kind.name), kind)
    path = f"{run_folder(spark, f'typed_{kind.name}')}/{kind.name}"
    return write_partitioned(typed, path, kind.date_column)


def typed_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The issues ledger with proper types, saved partitioned by year."""
    return _typed(spark, data_dir, LEDGERS["salidas"])


def typed_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receipts ledger with proper types, saved partitioned by year."""
    return _typed(spark, data_dir, LEDGERS["ingresos"])


def office_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every issue line in the database files that single offices keep, and an
    error message for each file that can't be read."""
    return scan_database_files(read_table(spark, data_dir, "ledger_databases"), ISSUES)
