"""Corpus jobs over the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.alignment import align_tokens, pair_counts, score_links
from stockflow.llm.embeddings import near_vectors
from stockflow.llm.licences import find_licences
from stockflow.llm.minhash import near_duplicates
from stockflow.llm.mixing import mix_sources, word_count
from stockflow.llm.packing import ID_BYTES, pack_texts
from stockflow.llm.repetition import repetition_rules
from stockflow.llm.secrets import find_secrets
from stockflow.llm.sharding import shuffle_into_shards
from stockflow.llm.storage import stored
from stockflow.llm.suffix_tree import score_texts
from stockflow.llm.urls import UNWANTED, UrlRule, judge_urls
from stockflow.sources.tables import read_table


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of repetition in each document, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repetition_rules(docs).select("doc_id", "quality.*")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores; a seventh of the documents is held out."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_texts(read_table(spark, data_dir, "documents"), remainder != 2)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of a document lies in sequences of 2048 tokens."""
    pieces = pack_texts(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", F.floor(F.octet_length("tokens") / ID_BYTES).alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of the sources takes."""
    docs = read_table(spark, data_dir, "documents")
    mixture, sources = mix_sources(docs, texts=False)
    taken = mixture.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
            .join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0).cast("long")).alias("taken")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document in a uniform shuffle."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


#: Which hosts' pages to keep: the longest rule that fits a url decides.
PAGE_RULES = (
    UrlRule("block", "net/"),
    UrlRule("allow", "example.net/en/"),
    UrlRule("block", "example.com/de/"),
    UrlRule("allow", "org/fr/"),
)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, going by its url. Where no rule fits, pages
    of spam, gambling, advertising and tracking are blocked."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES, general=UNWANTED).select(
        "page_id", "host", "path", "rule", "verdict")


def licences_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in each document."""
    return find_licences(read_table(spark, data_dir, "documents"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings in each document that may be credentials, and which are."""
    return find_secrets(read_table(spark, data_dir, "documents"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in each document, and how
    common the pairs of tokens are that end together."""
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    aligned = stored(
        align_tokens(read_table(spark, data_dir, "documents"))
        .withColumn("groups_sha256", digest).drop("groups"), "alignment")
    # Tokens that end together close a group, so there are as many links as groups.
    return score_links(aligned, pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best",
        "count_sum", "groups_sha256")
