"""Keyword search over the document corpus (description = ``source``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import search as S
from stockflow.sources.tables import read_table

# Sample queries of the search page.
ALL_TERMS_QUERY = "attion eriner"
ANY_TERM_QUERY = "thtion eriner zzqx"
REGISTRY_QUERY = "Eriner"


def search_all_terms(spark: SparkSession, data_dir: str, query: str = ALL_TERMS_QUERY) -> DataFrame:
    """Documents containing every term, ignoring case."""
    docs = read_table(spark, data_dir, "documents")
    return S.search_all_terms(docs, query).select("doc_id", "source")


def search_any_term(spark: SparkSession, data_dir: str, query: str = ANY_TERM_QUERY) -> DataFrame:
    """Documents containing at least one term, ignoring case."""
    docs = read_table(spark, data_dir, "documents")
    return S.search_any_term(docs, query).select("doc_id", "source")


def search_registry(spark: SparkSession, data_dir: str, query: str = REGISTRY_QUERY) -> DataFrame:
    """Registry rows of documents matching a case-sensitive, text-only search."""
    docs = read_table(spark, data_dir, "documents")
    matches = S.search_all_terms(docs, query, case_sensitive=True, include_description=False)
    registry = docs.select("doc_id", "source", "lang", "n_chars")
    return S.filter_registry(registry, matches)
