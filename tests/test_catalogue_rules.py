"""Rules of the catalogue on small hand-built tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions import columns as C
from ratebook.operators import draft, publish, validate, versions


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def test_price_slot_and_tier_rules(spark):
    df = spark.createDataFrame([(3, 1, 1), (1, 0, 2), (None, None, 3), (2, 2, 1)],
                               "module_id bigint, map_tier int, cell_tier int")
    rows = df.select(C.price_slot("module_id").alias("slot"),
                     F.coalesce(C.tier_matches(F.col("map_tier"), F.col("cell_tier")), F.lit(False))
                     .alias("m")).collect()
    assert [(r.slot, r.m) for r in rows] == [(1, True), (4, True), (4, True), (4, False)]


def test_latest_version_follows_numbers_not_dates(spark):
    pv = frame(spark, "pack_versions", [
        (10, 1, dt.datetime(2025, 1, 1), "P", None, None, None, None, None, None),
        (10, 2, dt.datetime(2022, 1, 1), "P", None, None, None, None, None, None),
        (10, 0, dt.datetime(2024, 1, 1), "W", None, None, None, None, None, None),
        (20, 0, None, "W", None, None, None, None, None, None),
    ])
    rows = versions.latest_version(pv).collect()
    assert [(r.pack_id, r.latest_version, r.valid_from.year, r.has_draft) for r in rows] == [(10, 2, 2022, True)]
    nv = {r.pack_id: r.next_version for r in versions.next_version(pv).collect()}
    assert nv == {10: 3, 20: 1}
    assert versions.version_order_anomalies(pv).count() == 1


def test_flag_lines_overwrite_rules(spark):
    lines = frame(spark, "tariff_lines", [
        (1, "Voice", "ALFA", Decimal("1.5"), None),
        (1, "Voice", "ALFA", Decimal("1.5"), 30),
        (1, "Msg", "*", None, 2),
        (2, "Voice", "ALFA", Decimal("1.5"), None),
    ])
    flags = spark.createDataFrame([(1, "Voice", "ALFA", 20), (1, "Msg", "*", 10)],
                                  "file_id bigint, service string, destination string, code int")
    out = sorted((r.file_id, r.service, r.status if r.status is not None else -1)
                 for r in validate.flag_lines(lines, flags).collect())
    assert out == [(1, "Msg", 10), (1, "Voice", 20), (1, "Voice", 30), (2, "Voice", -1)]


def test_winning_rate_prefers_staged_then_same_element_then_highest(spark):
    targets = spark.createDataFrame([
        (1, 7, 4, 1, Decimal("2.0"), False, True),
        (1, 7, 4, 1, Decimal("1.0"), True, False),
        (1, 8, 4, 1, Decimal("5.0"), False, False),
        (1, 8, 4, 1, Decimal("3.0"), False, True),
        (1, 9, 4, 1, Decimal("3.0"), False, False),
        (1, 9, 4, 1, Decimal("4.0"), False, False),
    ], "file_id bigint, element_id bigint, slot int, tier int, rate decimal(20,8), staged boolean, "
       "same_element boolean")
    got = {r.element_id: float(r.rate) for r in draft.winning_rates(targets).collect()}
    assert got == {7: 1.0, 8: 3.0, 9: 4.0}


def test_patch_never_adds_cells(spark):
    cells = frame(spark, "rate_params", [(7, 4, 1, Decimal("1")), (7, 4, 2, None)])
    winners = spark.createDataFrame([(7, 4, 2, Decimal("9")), (7, 4, 3, Decimal("9"))],
                                    "element_id bigint, slot int, tier int, rate decimal(20,8)")
    got = sorted((r.tier, float(r.value)) for r in draft.patch_cells(cells, winners).collect())
    assert got == [(1, 1.0), (2, 9.0)]


def test_new_ids_unique_above_max_and_stable(spark):
    entries = frame(spark, "rate_entries", [
        (100 + i, 10 + i % 3, 0, 1, 1, i, 1, 1, 1, 1, 1, "Y", Decimal("1"), False) for i in range(20)
    ] + [(500, 10, 1, 1, 1, 1, 1, 1, 1, 1, 1, "Y", Decimal("1"), False)])
    a = {r.entry_id: r.new_id for r in publish.draft_entry_ids(entries).collect()}
    b = {r.entry_id: r.new_id for r in publish.draft_entry_ids(entries.repartition(7)).collect()}
    assert a == b
    assert len(set(a.values())) == 20 and min(a.values()) > 500
