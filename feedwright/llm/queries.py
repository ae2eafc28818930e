"""The corpus operators applied to whole tables, one function of (spark, folder) each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import (
    centroids,
    fingerprints,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    passage_dedup,
    phrase_dedup,
    quality_model,
    quality_rules,
    source_divergence,
    web_archive,
)
from feedwright.session import checkpoint_dir

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_part(parts: int, part: int):
    """Documents whose hashed id falls into one of `parts` parts; such splits never move a document."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content; `folder` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once all passages of 400 bytes that occur twice are removed."""
    return passage_dedup.drop_repeated_passages(_table(spark, folder, "documents"), span=400)


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    held_out = _in_part(4, 2)
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places and checksums of all documents in token sequences of at most CAPACITY ids, as few as possible."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_json(), CAPACITY).drop("ids")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out third."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _in_part(3, 1)
    network = quality_model.train(docs.select("doc_id", "text"), labels.where(~held_out))
    found = quality_model.score_quality(docs, network)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their 4-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), width=4, percent=80)


def mix_to_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and draw of every document, for even sources, languages and topics."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives, indexed, and read back by their URLs."""
    pages = _table(spark, folder, "pages")
    target = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    index = web_archive.write_index(web_archive.write_archives(pages, target), target)
    return web_archive.look_up(pages, index)


def fingerprint_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how like they are."""
    return fingerprints.fingerprint_documents(_table(spark, folder, "documents"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses to earlier ones, and a digest of the text that stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"))


def remove_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once all phrases of 35 words that occur twice are removed."""
    kept = phrase_dedup.drop_repeated_phrases(_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding of 64 components, and how tight the clusters are."""
    found = centroids.cluster_vectors(_table(spark, folder, "embeddings"), size=64, k=16, rounds=3, scale=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from the other sources of its language, and its most typical terms."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"), min_docs=3, top=200)
