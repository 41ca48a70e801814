"""Reading stored tables with their declared schemas, and the catalogue state.

A table is a Parquet dataset named ``<name>.parquet`` (a file or a folder) under
a root folder. Types are checked against the declared schema and never cast.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException, PySparkException

from ratebook import schemas
from ratebook.sources.scratch import saved


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


#: Values no table holds, by type. Read as the default of a column, they mark files that lack it.
MARKS = {T.StringType(): "'\u0001missing'", T.LongType(): "-9223372036854775808L", T.IntegerType(): "-2147483648",
         T.TimestampNTZType(): "TIMESTAMP_NTZ'0001-01-01 00:00:00'"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Fail when a declared column is missing or stored with another type."""
    have = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def files_lacking(spark: SparkSession, path: str, field: T.StructField) -> DataFrame:
    """(column, file), repeated, for each file under ``path`` that has rows but not this column.

    Spark reads a column's default where a file lacks it. Looking for a default that no row holds
    reads little: files that have the column are skipped by their statistics.
    """
    def read_with(default: str) -> DataFrame:
        marked = T.StructField(field.name, field.dataType, True, {"EXISTS_DEFAULT": default, "CURRENT_DEFAULT": default})
        return (spark.read.schema(T.StructType([marked])).parquet(path)
                .select(F.lit(field.name).alias("column"), F.col("_metadata.file_path").alias("file"),
                        F.col(field.name).eqNullSafe(F.expr(default)).alias("is_default")))

    if field.dataType == T.BooleanType():  # has no spare value, but can't be all true and all false
        both = read_with("true").unionByName(read_with("false"))
        return both.groupBy("column", "file").agg(F.every("is_default").alias("lacks")).filter("lacks").drop("lacks")
    if isinstance(field.dataType, T.DecimalType):
        digits = "9" * (field.dataType.precision - field.dataType.scale) + "." + "9" * field.dataType.scale
        return read_with(f"CAST('-{digits}' AS {field.dataType.simpleString()})").filter("is_default").drop("is_default")
    return read_with(MARKS[field.dataType]).filter("is_default").drop("is_default")


def check_files(spark: SparkSession, path: str, name: str) -> None:
    """Fail when any file of a stored table lacks a declared column or stores it with another type.

    A narrower decimal of the same scale holds the same values and passes.
    """
    declared = schemas.TABLES[name]
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: files store a column with different types") from error
    check_schema(name, merged, declared)
    lacking = functools.reduce(DataFrame.unionByName, [files_lacking(spark, path, field) for field in declared])
    for column, file in lacking.groupBy("column").agg(F.min("file")).collect():
        raise SchemaMismatch(f"{name}: column {column} is missing in {file}")


def read_parquet(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read Parquet paths as table ``name`` with its declared columns and types."""
    declared = schemas.TABLES[name]
    stored = spark.read.parquet(*paths).schema
    check_schema(name, stored, declared)
    return spark.read.schema(declared).parquet(*paths).select(*declared.fieldNames())


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` under ``root`` with its declared schema.

    Every stored row is returned, repeats included, with exactly the declared
    columns; text is returned as stored. Every file of the table must have the declared columns.
    """
    path = table_path(root, name)
    rows = read_parquet(spark, [path], name)
    if len(rows.inputFiles()) > 1:
        check_files(spark, path, name)
    return rows


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


@dataclasses.dataclass(frozen=True)
class Catalogue:
    """The job's whole state as DataFrames: staging, mapping, queue and catalogue.

    Updates never mutate: they return a new ``Catalogue`` whose frames are new
    DataFrames.
    """

    tariff_files: DataFrame
    tariff_lines: DataFrame
    tariff_mapping: DataFrame
    catalogue_codes: DataFrame
    map_versions: DataFrame
    plan_links: DataFrame
    pack_versions: DataFrame
    pack_zones: DataFrame
    rate_entries: DataFrame
    rate_elements: DataFrame
    rate_params: DataFrame
    _derived: dict = dataclasses.field(default_factory=dict, init=False, repr=False, compare=False)

    def derived(self, key: str, build) -> DataFrame:
        """A frame derived from this state, built and saved once.

        Small shared pieces (the resolved mapping, current links and versions)
        are used by several steps of one plan; saving them keeps the plan
        from re-reading and re-joining their inputs at every use.
        """
        if key not in self._derived:
            self._derived[key] = saved(build(), "derived")
        return self._derived[key]

    @property
    def spark(self) -> SparkSession:
        return self.tariff_files.sparkSession

    def replace(self, **frames: DataFrame) -> "Catalogue":
        return dataclasses.replace(self, **frames)

    def sharing(self, other: "Catalogue", *derived: str) -> "Catalogue":
        """This state with frames that were derived from another one and hold for both."""
        self._derived.update({name: other._derived[name] for name in derived if name in other._derived})
        return self

    def frames(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in dataclasses.fields(self) if f.init}


#: Tables that join others of their own size. Spark judges a table by its stored size, but their rows repeat so
#: much that they take up to 200 times more in memory: a copy sent to every executor would fill the driver.
NEVER_COPIED = ("pack_zones", "rate_elements", "rate_params")


def catalogue_of(read: Callable[[str], DataFrame]) -> Catalogue:
    """The catalogue with the tables that ``read`` gives by name; its largest are joined by sorting both sides."""
    frames = {name: read(name) for name in schemas.CATALOGUE_TABLES}
    return Catalogue(**frames | {name: frames[name].hint("merge") for name in NEVER_COPIED})


def load_catalogue(spark: SparkSession, root: str) -> Catalogue:
    """Read every catalogue table stored under ``root``."""
    return catalogue_of(lambda name: scan_table(spark, root, name))
