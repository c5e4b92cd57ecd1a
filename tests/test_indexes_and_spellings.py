"""Searches and pages by their indexes against full scans, and item spellings
against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from stockflow.operators import search_index
from stockflow.operators.browse import list_ledger
from stockflow.operators.pages import index_pages, indexed_page, indexed_rows
from stockflow.operators.search import search_all_terms, search_any_term
from stockflow.operators.search_index import build_search_index, search_by_index
from stockflow.operators.spellings import item_spellings, plain_form
from stockflow.sources.tables import ledger, read_table


def test_search_by_index_equals_a_scan(spark, sf0001, scratch):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text", "source")
    docs = docs.union(spark.createDataFrame([(-1, None, "n"), (-2, "", "n"), (-3, "A%_b É", "n"), (-4, "q", "n")],
                                            docs.schema))
    rng = random.Random(2)
    words = [w for r in docs.collect() for w in (r.text or "").split()]
    queries = [" ".join(w[i:i + rng.randrange(1, 9)] for w in rng.sample(words, k) for i in [rng.randrange(2)])
               for k in (1, 1, 1, 2, 2, 3) for _ in range(3)]
    queries += ["", " \t", "%", "_B é", "zzqxj", "Q", "é"]
    build_search_index(docs, "doc_id", "text", scratch)
    asked = spark.createDataFrame([(q,) for q in [*queries, queries[0], None]], "query string")
    for any_term, scan in ((False, search_all_terms), (True, search_any_term)):
        got = search_by_index(docs, asked, scratch, "doc_id", "text", any_term=any_term).collect()
        expected = [(q, r.doc_id) for q in set(queries) if q.split() or not any_term
                    for r in scan(docs, q, include_description=False).select("doc_id").collect()]
        found = [(r.query, r.doc_id) for r in got if r.query.split() or not any_term]
        assert sorted(found) == sorted(expected)


def test_more_texts_get_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(search_index, "_CHARACTERS_PER_TASK", 1000)
    monkeypatch.setattr(search_index, "_ROWS_PER_TASK", 100)
    texts = spark.range(2000).select("id", F.concat(F.lit("Falla "), "id").alias("text"))
    build_search_index(texts, "id", "text", scratch)
    assert len(spark.read.parquet(f"{scratch}/postings").inputFiles()) > 16
    asked = spark.createDataFrame([("falla 19",), ("FALLA",)], "query string")
    found = search_by_index(texts, asked, scratch, "id", "text")
    assert found.rdd.getNumPartitions() > 20
    expected = [("FALLA", i) for i in range(2000)] + [("falla 19", i) for i in range(2000) if "19" in str(i)]
    assert sorted((r.query, r.id) for r in found.collect()) == expected


def test_indexed_pages_equal_the_listing(spark, sf0001, scratch):
    rows = ledger(spark, sf0001, "salidas")
    middle = rows.agg(F.expr("percentile(id, 0.6)").cast("long")).first()[0]
    listed = {r.posicion: r.id for r in list_ledger(rows.select("id")).collect()}
    index_pages(rows.where(F.col("id") <= middle), scratch, range_rows=100)
    assert 0 < indexed_rows(spark, scratch) < len(listed)
    for _ in range(2):              # the second time there is nothing new
        index_pages(rows, scratch, range_rows=100)
        assert indexed_rows(spark, scratch) == len(listed)
    last = (len(listed) - 1) // 15
    for page in [0, 1, last, last + 1, *random.Random(1).sample(range(last), 5)]:
        got = {r.posicion: r.id for r in indexed_page(rows, scratch, page).collect()}
        assert got == {p: i for p, i in listed.items() if page * 15 < p <= page * 15 + 15}
    plan = indexed_page(rows, scratch, last // 2)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(id" in plan and "LessThanOrEqual(id" in plan
    assert indexed_page(rows, f"{scratch}/none", 0).count() == 0


def spellings_plainly(texts: Counter) -> dict:
    forms = {t: plain_form(t) for t in texts}
    grams = {f: {f" {f} "[i:i + 3] for i in range(len(f))} for f in forms.values()}
    digits = {f: "".join(filter(str.isdigit, f)) for f in grams}
    group = {f: f for f in grams}
    for a, b in combinations(grams, 2):
        shared, either = len(grams[a] & grams[b]), len(grams[a] | grams[b])
        if digits[a] == digits[b] and 100 * shared >= 80 * either and group[a] != group[b]:
            old, new = group[a], group[b]
            group = {f: new if g == old else g for f, g in group.items()}
    members: dict = {}
    for t, f in forms.items():
        members.setdefault(group[f], []).append(t)
    return {t: (min(m, key=lambda x: (-texts[x], x.encode())), len(m)) for m in members.values() for t in m}


def test_spellings_match_a_comparison_of_all_pairs(spark, odd):
    rng = random.Random(9)
    bases = ["Aceite hidráulico ISO 46", "ACEITE HIDRAULICO ISO 68", "Grasa litio", "rodamiento 6204-2RS", "a", "", "Ø½ - µ",
             "cable de acero trenzado galvanizado para linea"]
    texts = []
    for _ in range(300):
        t = [*rng.choice(bases)]
        for _ in range(rng.randrange(4)):
            t.insert(rng.randrange(len(t) + 1), rng.choice("aeé -7.Ñ"))
        texts.append("".join(t))
    made = spark.createDataFrame([(t,) for t in [*texts, *texts[:50], None]], "item string")
    stored = ledger(spark, odd, "ingresos").select("item")
    for table in (made, stored):
        got = {r.item: (r.entrada, r.variantes) for r in item_spellings(table, table.limit(0)).collect()}
        assert got == spellings_plainly(Counter(r.item for r in table.collect() if r.item is not None))
