"""Maintenance extracts from the work-order schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import maintenance as M
from stockflow.operators.search_index import build_search_index, search_by_index
from stockflow.session import run_folder
from stockflow.sources.tables import ledger, read_table

MAINTENANCE_TABLES = ["unplanned", "work_orders", "classifiers", "assets", "base",
                      "structures", "locations", "subsystems", "systems"]


def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t) for t in MAINTENANCE_TABLES]


def unplanned_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unplanned job with its line, structure, place, category, system
    and subsystem, in job id order."""
    return M.unplanned_work_orders(*_tables(spark, data_dir))


def unplanned_counts_by_line_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs, open jobs and downtime per line, system and report month."""
    return M.unplanned_counts(M.enrich_unplanned(*_tables(spark, data_dir)))


def asset_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly availability of each asset, against the 99.5 % that is demanded."""
    return M.asset_availability(read_table(spark, data_dir, "unplanned"),
                                read_table(spark, data_dir, "assets"))


def line_upkeep_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures, stopped time and issued spare parts per transport line and month."""
    tables = [read_table(spark, data_dir, t) for t in ("unplanned", "work_orders", "locations")]
    return M.line_upkeep_by_month(*tables, ledger(spark, data_dir, "salidas"))


def search_past_jobs(spark: SparkSession, data_dir: str, index: str | None = None) -> DataFrame:
    """For every work order title, the unplanned jobs that mention all its words.
    The index of the descriptions is stored in the folder ``index``."""
    index = index or run_folder(spark, "job_index")
    jobs = read_table(spark, data_dir, "unplanned").select("id", "reported_at", "description")
    build_search_index(jobs, "id", "description", index)
    titles = read_table(spark, data_dir, "work_orders").select("title")
    return search_by_index(jobs, titles, index, "id", "description", query_col="title").select(
        "title", "id", "reported_at")
