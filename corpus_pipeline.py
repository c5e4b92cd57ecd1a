"""From raw documents to packed training sequences.

Each stage takes and returns documents (``doc_id, text, lang, source,
n_chars``). Source mixing returns parts of documents and their places in the
mixture, and packing, the last, pieces of token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.minhash import near_duplicates
from stockflow.llm.mixing import mix_sources
from stockflow.llm.packing import pack_texts
from stockflow.llm.repetition import repetition_rules
from stockflow.llm.secrets import mask_secrets
from stockflow.llm.storage import stored
from stockflow.sources.tables import read_table


SEQUENCE_TOKENS = 2048
#: A sequence holds about this many words of English.
MIXED_WORDS = SEQUENCE_TOKENS * 3 // 4
#: Where a part of a document lies in the mixture.
PLACE = ("shard", "slot", "place")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves too much. A null or empty
    text is too short. Repeated rows and ids are judged one by one."""
    return repetition_rules(docs).where("quality.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles. Texts
    without words are like no other and stay. Rows that share an id stay or go
    together, and rows without an id stay."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials; the documents stay. Null texts stay null, and every row is
    searched, whether its id is null or repeated."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw blocks so that sources have their target shares of all words. A
    row is a part of a document, with its place in the output shards and
    whether the document ends there. Texts without words are in no block;
    repeated rows are drawn like others."""
    mixture, _ = mix_sources(docs, block_words=MIXED_WORDS)
    mixture = mixture.withColumn("n_chars", F.length("text").cast("long"))
    return mixture.select(*docs.columns, *PLACE, "ends")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize all texts in the order of the mixture and cut them into
    sequences of 2048 tokens. Every row is packed, a null or empty text as its end."""
    return pack_texts(docs, length=SEQUENCE_TOKENS, end_col="ends", order=PLACE)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each from a stored table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
