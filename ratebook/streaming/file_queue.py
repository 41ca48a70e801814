"""Validating tariff files as they arrive in the registered-file stream.

The file table is read as a stream of Parquet files. Each micro-batch takes
the pending files it carries, drops those already judged (by the verdict table
or earlier in the batch), validates them against the staged lines and the
mapping, and appends one verdict per file. The stream's checkpoint records
which input files were read, and the verdict table records which tariff files
were judged, so a restart neither repeats nor loses a file, and a file that
arrives twice is judged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions import columns as C
from ratebook.operators import validate
from ratebook.sources import tables

VERDICTS = "file_verdicts"
VERDICT_SCHEMA = "file_id bigint, status int"


def _judged(spark: SparkSession, sink: str) -> DataFrame:
    if tables.table_exists(spark, sink):
        return spark.read.schema(VERDICT_SCHEMA).parquet(sink).select("file_id")
    return spark.createDataFrame([], VERDICT_SCHEMA).select("file_id")


def judge_batch(batch: DataFrame, lines: DataFrame, mapping: DataFrame, sink: str) -> None:
    """Validate the new pending files of one micro-batch and append their verdicts."""
    spark = batch.sparkSession
    files = (batch.filter(F.col("status") == C.PENDING).select("file_id").distinct()
             .join(_judged(spark, sink), "file_id", "left_anti"))
    verdicts = validate.validate_files(lines, mapping, files)["verdicts"].select("file_id", "status")
    verdicts.write.mode("append").parquet(sink)


def poll_file_queue(spark: SparkSession, files: str, lines: DataFrame,
                    mapping: DataFrame, work: str) -> DataFrame:
    """Run the stream over every file that has arrived, then return all verdicts.

    ``files`` is the table tariff_files, one Parquet file or a folder that gains more; ``work`` is a shared folder for the stream checkpoint and the
    verdict table. Rerunning with the same ``work`` resumes where it stopped.
    """
    sink = f"{work}/{VERDICTS}"
    # As a pattern, the path may be a single file as well as a folder.
    pattern = f"{files[:-1]}[{files[-1]}]"
    stream = spark.readStream.schema(schemas.TARIFF_FILES).parquet(pattern)
    query = (stream.writeStream
             .foreachBatch(lambda batch, _: judge_batch(batch, lines, mapping, sink))
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.schema(VERDICT_SCHEMA).parquet(sink)
