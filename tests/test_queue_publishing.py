"""Queue runs that publish, on a small hand-built catalogue."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.operators import reports
from ratebook.sources import scratch, tables, xml
from ratebook.streaming import file_queue
from small_catalogue import build

D = dt.datetime


def with_rows(cat, **tables_rows):
    spark = cat.spark
    return cat.replace(**{n: getattr(cat, n).unionByName(spark.createDataFrame(rows, schemas.TABLES[n]))
                          for n, rows in tables_rows.items()})


def pending(cat, *more):
    files = cat.tariff_files.withColumn("status", F.lit(0))
    return with_rows(cat.replace(tariff_files=files), tariff_files=list(more)) if more else cat.replace(tariff_files=files)


def prices(cat, version):
    cells = (cat.rate_entries.filter(F.col("version") == version).join(cat.rate_elements, "entry_id")
             .join(cat.rate_params.filter("slot = 4 AND tier = 1"), "element_id"))
    return {r.zone_id: r.value for r in cells.collect()}


def second_zone(cat):
    """Zone 200 of the same pack, priced by the service Data; its draft holds 9, the published version 1."""
    entry = lambda eid, version: (eid, 10, version, 1, 1, 200, 1, 1, 1, 1, 1, "Y", Decimal("1"), False)
    return with_rows(
        cat, tariff_mapping=[("Data", "ALFA", "PK", "SV", "ZN BETA", "Any", "OUT", "BASE", 0)],
        catalogue_codes=[("zone", 200, "ZN BETA")], rate_entries=[entry(1100, 1), entry(2100, 0)],
        rate_elements=[(1101, 1100, 1, 1, 10, Decimal("1"), "P", 1), (2101, 2100, 1, 1, 10, Decimal("1"), "P", 1)],
        rate_params=[(1101, 4, 1, Decimal("1")), (2101, 4, 1, Decimal("9"))])


def test_drift_of_a_pack_whose_published_version_has_no_cells(spark):
    cat = build(spark)
    assert reports.draft_drift(cat).count() == 0
    emptied = cat.replace(rate_entries=cat.rate_entries.filter("version = 0"))
    rows = reports.draft_drift(emptied).collect()
    assert len(rows) == 4 and all(r.pack_id == 10 and r.published_value is None for r in rows)


def test_xml_keeps_microseconds(spark, tmp_path):
    moment = D(2024, 1, 2, 3, 4, 5, 678901)
    files = spark.createDataFrame([(1, "f", moment, None, 0, None)], schemas.TARIFF_FILES)
    xml.export_xml_tables({"tariff_files": files}, str(tmp_path))
    assert xml.import_xml_tables(spark, str(tmp_path), ["tariff_files"])["tariff_files"].first().loaded_at == moment


def test_xml_documents_are_compressed(spark, tmp_path):
    xml.export_xml_tables({"tariff_files": tables.empty_table(spark, "tariff_files").union(
        spark.createDataFrame([(1, "f", None, None, 0, None)], schemas.TABLES["tariff_files"]))}, str(tmp_path))
    assert {p.suffix for p in (tmp_path / "tariff_files").glob("part-*")} == {".gz"}


def test_stream_reads_a_table_stored_as_folder_and_resumes(spark, tmp_path):
    cat = pending(build(spark))
    path, work = str(tmp_path / "tariff_files.parquet"), scratch.new_work_folder(spark, "stream")
    poll = lambda: sorted(map(tuple, file_queue.poll_file_queue(
        spark, path, cat.tariff_lines, cat.tariff_mapping, work).collect()))
    cat.tariff_files.write.parquet(path)
    assert poll() == [(1, 2)]
    cat.tariff_files.withColumn("file_id", F.lit(2).cast("long")).write.mode("append").parquet(path)
    assert poll() == [(1, 2), (2, 2)]


def test_replaced_table_gives_the_new_answer(spark, tmp_path):
    cat = build(spark)
    for name, rows in cat.frames().items():
        rows.write.parquet(tables.table_path(str(tmp_path), name))
    latest = lambda: tables.load_catalogue(spark, str(tmp_path)).derived(
        "latest", lambda: spark.read.parquet(tables.table_path(str(tmp_path), "tariff_files"))).first().file_name
    assert latest() == "f1"
    cat.tariff_files.withColumn("file_name", F.lit("new")).write.mode("overwrite").parquet(
        tables.table_path(str(tmp_path), "tariff_files"))
    assert latest() == "new"
