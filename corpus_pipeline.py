"""From raw documents to packed training sequences.

STAGES lists the stages in order. Each takes (spark, docs, folder) and returns a DataFrame; all but
the last return the columns of `docs`. `run` applies them to the documents table of a folder and
writes every stage's result, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import line_dedup, mixing, near_dedup, packing, quality_rules
from feedwright.llm.columns import unused_name
from feedwright.llm.queries import CAPACITY, tokenizer_json
from feedwright.llm.rows import keep_rows
from feedwright.session import checkpoint


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject short, repetitive and outlying documents."""
    return keep_rows(docs, quality_rules.judge_documents)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out of all documents but the first that holds them."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    sizes = {"n_chars": F.char_length(cleaned["text"]).cast("long")}
    return cleaned.select(*(sizes[c].alias(c) if c in sizes else cleaned[c] for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies, and one of several equal rows."""
    return keep_rows(docs, near_dedup.near_duplicates)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents towards even shares of sources, languages and topics.

    The draw goes by doc_id, so it is the same in every run. Documents without one go by their text;
    of those that share one, all stay or none.
    """
    key = unused_name(docs, "_drawn_by")
    named = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", "lang", "source")))
    verdicts = mixing.mix_sources(named.withColumn("doc_id", F.col(key)))
    rejected = verdicts.where("not kept").select(F.col("doc_id").alias(key)).distinct()
    return named.join(rejected, key, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay out the remaining documents as token sequences, with the ids of every piece."""
    return packing.pack_documents(docs, tokenizer_json(), CAPACITY)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, folder))
    return docs
