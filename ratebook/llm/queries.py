"""Runnable jobs over the tables ``documents``, ``pages`` and ``benchmark`` of a folder.

Each takes a session and the folder and returns a DataFrame that covers the whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import (decontamination, filter_audit, language_id, lm_scoring, packing, pii, sharding, simhash,
                          token_counts, url_filter)
from ratebook.llm.common import text_key
from ratebook.sources.scratch import saved
from ratebook.sources.store import new_work_folder
from ratebook.sources.tables import table_path

#: Host, beginning of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
TOKENIZER = "byte_bpe_50k.json"
CONTEXT, SEQUENCE, SHARDS = 1024, 2048, 24
#: Where a session keeps the secret of its pseudonyms.
KEY_SETTING = "spark.ratebook.pseudonymKey"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret, or a random one, whose pseudonyms no other run repeats and nobody can undo."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow and block, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's tokens are, given their neighbours, by a model of all documents."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return lm_scoring.with_pseudo_likelihood(documents, lm_scoring.train(documents)).select("doc_id", "fluency.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(documents.filter(~held_out))
    return (language_id.with_language(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a model's context.

    The cache is new, so every distinct text is encoded; pass a lasting folder to
    ``with_token_counts`` to encode only what is new.
    """
    counts = token_counts.with_token_counts(read(spark, folder, "documents"), tokenizer_path(),
                                            new_work_folder(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack(packing.pieces(read(spark, folder, "documents"), tokenizer_path(), SEQUENCE), SEQUENCE)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pii.pseudonymise(read(spark, folder, "documents"), pseudonym_key(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, word for word or with other values."""
    leaks = decontamination.leaked_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return leaks.drop("text_key")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in shards of near-equal size."""
    rows = saved(read(spark, folder, "documents").select(
        "doc_id", sharding.row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), text_key().alias("key")), "shard-rows")
    return (sharding.assign_shards(rows, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it is in."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes, by language, in every order they could run in."""
    counts = filter_audit.failure_counts(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return filter_audit.audit(saved(counts, "failure-counts"))
