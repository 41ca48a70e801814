"""Token counts through a cache of content digests, so that no text is ever encoded twice.

The cache is a Parquet table with a row per tokenizer version and content digest. A run joins the
documents' digests to it, encodes one text of each digest that is missing, and appends the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import tokens
from ratebook.llm.common import slices, spread_join
from ratebook.sources.scratch import saved
from ratebook.sources.tables import table_exists

CACHE_COLUMNS = "digest string, n_tokens long, tokenizer string"


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(digest, n_tokens) stored for one tokenizer version; runs side by side may store one twice."""
    if not table_exists(spark, cache):
        return spark.createDataFrame([], "digest string, n_tokens long")
    stored = spark.read.schema(CACHE_COLUMNS).parquet(cache).filter(F.col("tokenizer") == version)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(texts: DataFrame, definition: str) -> DataFrame:
    """(digest, n_tokens) of each row of ``texts`` (digest, text)."""
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(shared.value)
        for batch in slices(batches):
            counts = [len(encoder.ids(t)) // 4 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())],
                                             names=["digest", "n_tokens"])

    return texts.mapInArrow(run, "digest string, n_tokens long")


def with_token_counts(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the machine that starts the job,
    ``cache`` a folder that all executors reach. NULL counts as the empty text. Special tokens
    are only counted where their strings stand in a text.
    """
    spark = documents.sparkSession
    definition = tokens.read_definition(tokenizer)
    version = tokens.version(definition)
    content = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", F.octet_length(content).cast("long").alias("n_bytes"),
                             F.left(F.sha2(content, 256), F.lit(32)).alias("digest"), content.alias("text"))
    rows = saved(keyed.drop("text"), "text-digests")
    # One document stands for all with its digest.
    missing = (rows.groupBy("digest").agg(F.min("doc_id").alias("owner"))
               .join(cached_counts(spark, cache, version), "digest", "left_anti")
               .withColumnRenamed("digest", "owned"))
    mine = keyed.doc_id.eqNullSafe(missing.owner) & (keyed.digest == missing.owned)
    texts = keyed.join(missing.hint("shuffle_hash"), mine, "left_semi").select("digest", "text")
    (count_tokens(texts, definition).dropDuplicates(["digest"]).withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache))
    return spread_join(rows, cached_counts(spark, cache, version), "digest", derive=F.reverse).drop("digest")
