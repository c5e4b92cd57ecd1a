"""One entry for each item, however its description is spelled."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.lineage import connected_components

LEAST_SHARED = 80   # per cent of all trigrams of two texts
_OTHERS = re.compile("[^a-z0-9]+")


def plain_form(text: str) -> str:
    """Lower-case ASCII letters and digits; accents go, all else is a space."""
    letters = unicodedata.normalize("NFKD", text).lower()
    return _OTHERS.sub(" ", "".join(c for c in letters if unicodedata.category(c) != "Mn")).strip()


def _forms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms = [plain_form(x) for x in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forms, pa.string())],
                                         ["item", "filas", "forma"])


def _trigrams(form: Column) -> Column:
    padded = F.concat(F.lit(" "), form, F.lit(" "))
    # The shortest forms, padded, have fewer than three characters.
    return F.array_distinct(F.when(F.length(padded) < 3, F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
                    lambda i: F.substring(padded, i, 3))))


def similar_forms(forms: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of forms (``forma``, distinct) that hold the same digits and
    share at least 80 % of the trigrams found in either.

    Two such forms must share one of the few rarest trigrams of each, so only forms
    that meet there are compared. A trigram that most forms hold is never among
    them, unless a form has no other."""
    grams = forms.select("forma", F.regexp_replace("forma", "[^0-9]", "").alias("digitos"),
                         _trigrams(F.col("forma")).alias("todos"))
    each = grams.select("forma", "digitos", F.size("todos").alias("n"), F.explode("todos").alias("g"))
    counts = each.groupBy("digitos", "g").agg(F.count(F.lit(1)).alias("veces")).where("veces > 1")
    # Trigrams of one form only come first; they take up places but meet no other.
    ranked = (each.join(counts, ["digitos", "g"], "left").groupBy("forma", "digitos", "n")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("veces", F.lit(1)), "g"))).alias("por")))
    # Of n trigrams, at least ceil(0.8 n) are shared, so one of the first n - ceil(0.8 n) + 1.
    first = F.col("n") - F.ceil(F.col("n") * LEAST_SHARED / 100).cast("int") + 1
    probes = ranked.select("forma", "digitos", "n", F.explode(F.slice("por", 1, first)["g"]).alias("g"))
    a, b = (probes.select("digitos", "g", F.col("forma").alias(x), F.col("n").alias(f"n_{x}"))
            for x in "ab")
    near = (F.col("a") < F.col("b")) & (F.col("n_a") * 100 >= F.col("n_b") * LEAST_SHARED) & (
        F.col("n_b") * 100 >= F.col("n_a") * LEAST_SHARED)
    met = a.join(b, ["digitos", "g"]).where(near).select("a", "b").distinct()
    shared = F.size(F.array_intersect(_trigrams(F.col("a")), _trigrams(F.col("b"))))
    either = F.size(F.array_union(_trigrams(F.col("a")), _trigrams(F.col("b"))))
    return met.where(shared * 100 >= either * LEAST_SHARED)


def item_spellings(*ledgers: DataFrame) -> DataFrame:
    """Every item description of the ledgers with the one that stands for it.

    Descriptions of equal or similar form are one item, also through others
    between them. The most frequent spelling stands for all (of several, the
    first in byte order). ``variantes`` counts the spellings."""
    texts = ledgers[0].select("item")
    for other in ledgers[1:]:
        texts = texts.union(other.select("item"))
    rows = texts.where("item is not null").groupBy("item").agg(F.count(F.lit(1)).alias("filas"))
    formed = rows.mapInArrow(_forms, "item string, filas long, forma string")
    forms = formed.select("forma").distinct()
    pairs = similar_forms(forms)
    links = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(pairs.select("b", "a"))
    groups = connected_components(forms.withColumnRenamed("forma", "node"), links).select(
        F.col("node").alias("forma"), F.col("label").alias("grupo"))
    grouped = formed.join(groups, "forma")
    entries = grouped.groupBy("grupo").agg(
        F.min(F.struct(-F.col("filas"), "item"))["item"].alias("entrada"),
        F.count(F.lit(1)).alias("variantes"))
    return grouped.join(entries, "grupo").select("item", "entrada", "variantes")
