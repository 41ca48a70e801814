"""Tables of several files, one of which doesn't fit the declared schema."""

import pytest
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.sources.tables import SchemaMismatch, scan_table


def stored(spark, folder, name, change):
    """A table of two files: one as declared, with NULLs and values, and one after ``change``."""
    nulls = spark.createDataFrame([tuple(None for _ in schemas.TABLES[name])], schemas.TABLES[name])
    rows = nulls.unionByName(nulls.select([F.lit("1").cast(f.dataType).alias(f.name) if f.dataType.simpleString() != "timestamp_ntz"
                                           else F.col(f.name) for f in nulls.schema])).coalesce(1)
    rows.write.parquet(f"{folder}/{name}.parquet")
    change(rows).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_files_with_all_columns_are_read(spark, tmp_path):
    assert scan_table(spark, stored(spark, tmp_path, "rate_entries", lambda rows: rows), "rate_entries").count() == 4


@pytest.mark.parametrize("name, column", [
    ("tariff_lines", "file_id"), ("tariff_lines", "destination"), ("tariff_lines", "tariff"), ("tariff_lines", "status"),
    ("tariff_files", "loaded_at"), ("rate_entries", "external_charge")])
def test_a_column_missing_in_one_file_is_an_error(spark, tmp_path, name, column):
    folder = stored(spark, tmp_path, name, lambda rows: rows.drop(column))
    with pytest.raises(SchemaMismatch, match=column):
        scan_table(spark, folder, name)


@pytest.mark.parametrize("column, other", [("status", "long"), ("file_id", "int"), ("tariff", "double"), ("tariff", "decimal(12,6)")])
def test_another_type_in_one_file_is_an_error(spark, tmp_path, column, other):
    folder = stored(spark, tmp_path, "tariff_lines", lambda rows: rows.withColumn(column, F.col(column).cast(other)))
    with pytest.raises(SchemaMismatch):
        scan_table(spark, folder, "tariff_lines")
