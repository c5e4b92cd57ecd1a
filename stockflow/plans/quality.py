"""Ledger quality and code-lineage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import consumption as C
from stockflow.operators import lineage as L
from stockflow.operators import quality as Q
from stockflow.plans.consumption import scoped_issues
from stockflow.sources.tables import ledger


def duplicate_import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue lines imported more than once (equal in all but the key)."""
    return Q.duplicate_import_audit(ledger(spark, data_dir, "salidas"))


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable dates and quantities, empty codes and repeats per ledger."""
    return Q.ledger_quality_report(ledger(spark, data_dir, "salidas"),
                                   ledger(spark, data_dir, "ingresos"))


def approx_distinct_items_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct items issued per month and store."""
    return Q.approx_distinct_items_by_month(ledger(spark, data_dir, "salidas"))


def resolve_code_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code lineages across both ledgers, named by their smallest code."""
    return L.resolve_code_lineage(ledger(spark, data_dir, "salidas"),
                                  ledger(spark, data_dir, "ingresos"))


def demand_by_code_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly need of maintenance chemicals summed per code lineage."""
    movements = scoped_issues(spark, data_dir)
    days = C.window_days(movements) or 1
    return L.demand_by_lineage(movements, resolve_code_lineage(spark, data_dir), days)
