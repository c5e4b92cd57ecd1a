"""Keyword search over a text corpus and its registry.

A document's searchable text is its description, a newline, then its text.
Terms are the query split on white space; each must (AND) or may (OR)
appear as a literal substring. The whole search is one filtered scan; no
index is built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def query_terms(query: str) -> list[str]:
    """Terms of a keyword query: the query split on white space."""
    return query.split()


def _searchable(text_col: str, description_col: str, include_description: bool) -> Column:
    text = F.coalesce(F.col(text_col), F.lit(""))
    if not include_description:
        return text
    return F.concat(F.coalesce(F.col(description_col), F.lit("")), F.lit("\n"), text)


def _predicate(query: str, combine, case_sensitive: bool, include_description: bool,
               text_col: str, description_col: str) -> Column | None:
    terms = query_terms(query)
    if not terms:
        return None
    haystack = _searchable(text_col, description_col, include_description)
    if not case_sensitive:
        haystack = F.lower(haystack)
    tests = [haystack.contains(F.lit(t) if case_sensitive else F.lower(F.lit(t))) for t in terms]
    return reduce(combine, tests)


def search_all_terms(docs: DataFrame, query: str, case_sensitive: bool = False,
                     include_description: bool = True, text_col: str = "text",
                     description_col: str = "source") -> DataFrame:
    """Documents containing every term; a query without terms matches all."""
    pred = _predicate(query, lambda a, b: a & b, case_sensitive, include_description,
                      text_col, description_col)
    return docs if pred is None else docs.where(pred)


def search_any_term(docs: DataFrame, query: str, case_sensitive: bool = False,
                    include_description: bool = True, text_col: str = "text",
                    description_col: str = "source") -> DataFrame:
    """Documents containing at least one term; a query without terms matches all."""
    pred = _predicate(query, lambda a, b: a | b, case_sensitive, include_description,
                      text_col, description_col)
    return docs if pred is None else docs.where(pred)


def filter_registry(registry: DataFrame, matches: DataFrame, key: str = "doc_id") -> DataFrame:
    """Registry (metadata) rows of the matched documents."""
    ids = matches.select(key).distinct()
    return registry.join(ids, key, "left_semi")
