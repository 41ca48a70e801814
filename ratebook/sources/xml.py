"""Exporting and importing tables as XML documents, one element per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import schemas

ROW_TAG = "row"
TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def chosen_tables(names, include=(), exclude=()) -> list[str]:
    """Tables to move: the included ones (all when none is named) minus the excluded."""
    return [n for n in names if (not include or n in include) and n not in exclude]


def export_xml_tables(tables: dict[str, DataFrame], path: str, include=(), exclude=()) -> DataFrame:
    """Write each chosen table to ``<path>/<table>`` as XML; returns (table_name, row_count).

    The documents are compressed, as tags take many times more room than the values. Each document has its
    rows in the order of their texts: these take most of the room that is left, and repeats pack best side by side.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in chosen_tables(list(tables), include, exclude):
        df = tables[name]
        texts = [column for column, kind in df.dtypes if kind == "string"]
        (df.sortWithinPartitions(*texts) if texts else df).write.mode("overwrite").option("rootTag", name).option("rowTag", ROW_TAG) \
            .option("timestampNTZFormat", TIMESTAMP).option("compression", "gzip") \
            .xml(f"{path}/{name}")
        written = read_xml_table(spark, path, name)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_xml_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<path>/<name>`` with its declared schema."""
    declared = schemas.TABLES[name]
    return (spark.read.schema(declared).option("rowTag", ROW_TAG)
            .option("timestampNTZFormat", TIMESTAMP)
            .option("ignoreSurroundingSpaces", "false")
            .xml(f"{path}/{name}")
            .select(*declared.fieldNames()))


def import_xml_tables(spark: SparkSession, path: str, names, include=(), exclude=()) -> dict[str, DataFrame]:
    """Read the chosen tables back from XML with their declared schemas."""
    return {n: read_xml_table(spark, path, n) for n in chosen_tables(list(names), include, exclude)}
