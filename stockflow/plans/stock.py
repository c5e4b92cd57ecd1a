"""Item master and stock card of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import spellings
from stockflow.operators import stock as S
from stockflow.sources.tables import ledger


def item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current description, unit, group and budget line of every item code."""
    return S.item_master(ledger(spark, data_dir, "ingresos"), ledger(spark, data_dir, "salidas"))


def stock_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receipt and issue of each item with the running stock on hand."""
    return S.stock_card(ledger(spark, data_dir, "ingresos"), ledger(spark, data_dir, "salidas"))


def item_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item description of both ledgers with the one that stands for it."""
    return spellings.item_spellings(ledger(spark, data_dir, "ingresos"), ledger(spark, data_dir, "salidas"))


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and value of the stock on hand, by the receipts it still comes from."""
    return S.stock_ageing(ledger(spark, data_dir, "ingresos"), ledger(spark, data_dir, "salidas"))


def stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each item was out of stock, and what was asked for meanwhile."""
    return S.stockouts(ledger(spark, data_dir, "ingresos"), ledger(spark, data_dir, "salidas"))
