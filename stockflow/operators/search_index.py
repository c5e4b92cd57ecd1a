"""Keyword search by a stored index of three-character sequences.

The index says which texts hold each sequence. A search looks up its rarest one,
and compares its terms with the texts found there only. So it finds the same
rows as a scan of all texts, substrings of words included, and many searches
share one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 3
# Sorts and joins get more tasks as the texts grow. Their rows compress so well that
# Spark, going by bytes, would put far too many of them into one task.
_CHARACTERS_PER_TASK = 2_000_000
_ROWS_PER_TASK = 250_000
# Text that ends here still begins a sequence at its last character.
_PADDING = "\0" * (GRAM - 1)


def _grams(text: Column) -> Column:
    """The different sequences of a text, and those of its end, padded."""
    padded = F.concat(text, F.lit(_PADDING))
    starts = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, GRAM)))


def search_terms(query: Column) -> Column:
    """The different lower-case terms of a query, split on white space."""
    return F.array_distinct(F.filter(F.split(F.lower(query), r"(?U)\s+"), lambda x: x != ""))


def build_search_index(texts: DataFrame, id_col: str, text_col: str, path: str) -> None:
    """Store the index of ``texts`` at ``path``: ``postings`` (which texts hold a
    sequence, sorted by it) and ``grams`` (how many do). Ids must be unique; a
    null text holds nothing."""
    postings = texts.select(F.explode(_grams(F.lower(text_col))).alias("gram"), F.col(id_col).alias("id"))
    characters = texts.agg(F.sum(F.length(text_col))).first()[0] or 0
    # A frequent sequence may fill several ranges.
    (postings.repartitionByRange(1 + characters // _CHARACTERS_PER_TASK, "gram", "id").sortWithinPartitions("gram", "id")
     .write.mode("overwrite").parquet(f"{path}/postings"))
    (texts.sparkSession.read.parquet(f"{path}/postings").groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(f"{path}/grams"))


def _candidates(spark: SparkSession, path: str, searches: DataFrame, n_texts: int) -> tuple[DataFrame, int]:
    """Rows ``search, terms, id``: texts that hold the rarest sequence of each
    search (``search, terms``). They are dealt out by id to as many tasks as their
    join with all ``n_texts`` texts needs, which is returned too."""
    postings, known = (spark.read.parquet(f"{path}/{name}") for name in ("postings", "grams"))
    # A term that is shorter than a sequence is the beginning of some.
    beginnings = known.select("gram", "n", F.explode(F.array(
        *[F.substring("gram", 1, i) for i in range(1, GRAM)], F.col("gram"))).alias("probe"))
    sizes = beginnings.groupBy("probe").agg(F.sum("n").alias("n"))
    probes = F.flatten(F.transform("terms", lambda term: F.when(F.length(term) < GRAM, F.array(term))
                                   .otherwise(F.transform(F.sequence(F.lit(1), F.length(term) - GRAM + 1),
                                                          lambda i: F.substring(term, i, GRAM)))))
    # What no text holds has no size, and is the rarest of all.
    rarest = (searches.select("search", "terms", F.explode(probes).alias("probe"))
              .join(sizes, "probe", "left").groupBy("search", "terms")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "probe")).alias("least"))
              .select("search", "terms", "least.*"))
    tasks = 1 + (n_texts + (rarest.agg(F.sum("n")).first()[0] or 0)) // _ROWS_PER_TASK
    wanted = rarest.join(beginnings.select("probe", "gram"), "probe").select("search", "terms", "gram")
    # The searches are held in memory, and the postings stream past them unsorted.
    found = wanted.hint("shuffle_hash").join(postings, "gram").select("search", "terms", "id")
    return found.repartition(tasks, "id").distinct(), tasks


def search_by_index(texts: DataFrame, queries: DataFrame, path: str, id_col: str, text_col: str,
                    query_col: str = "query", any_term: bool = False) -> DataFrame:
    """For each different query, the texts that hold all of its terms (or, with
    ``any_term``, at least one).

    ``path`` has the index of ``texts`` by :func:`build_search_index`. Returns the
    query and the matching rows of ``texts``. Case, order and repetition of
    terms don't matter, and wildcards have no meaning. A query without terms
    matches every text, null ones too. A null query matches none."""
    asked = queries.select(F.col(query_col).alias("search")).where("search is not null").distinct()
    asked = asked.withColumn("terms", search_terms(F.col("search")))
    searches = asked.where(F.size("terms") > 0)
    if any_term:
        searches = searches.select("search", F.explode("terms").alias("t")).select(
            "search", F.array("t").alias("terms"))
    found, tasks = _candidates(texts.sparkSession, path, searches, texts.count())
    found = found.withColumnRenamed("id", id_col)
    text = F.lower(text_col)
    # Spark moves a forall() over columns of both sides below the join, but not this.
    all_found = F.aggregate("terms", F.lit(True), lambda found, x: found & F.contains(text, x))
    matches = found.join(texts.repartition(tasks, id_col), id_col).where(all_found)
    rows = matches.select(F.col("search").alias(query_col), *texts.columns)
    if any_term:
        rows = rows.dropDuplicates([query_col, id_col])
    # These ask for every row, so each of them meets all texts.
    open_queries = asked.where(F.size("terms") == 0).select(F.col("search").alias(query_col))
    return rows.union(open_queries.crossJoin(texts))
