"""From raw documents to packed training sequences, in stages that are stored one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.llm import decontamination, language_id, packing, pii, queries, simhash
from ratebook.sources.store import new_work_folder


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language_id.keep_identified(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the table ``benchmark``."""
    return decontamination.keep_uncontaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def pseudonymised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pii.pseudonymise(docs, queries.pseudonym_key(spark))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into pieces and place these in training sequences."""
    return packing.pack(packing.pieces(docs, queries.tokenizer_path(), queries.SEQUENCE, with_ids=True), queries.SEQUENCE)


STAGES = [("language", identified), ("near_duplicates", deduplicated), ("benchmark", decontaminated),
          ("personal_data", pseudonymised), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
