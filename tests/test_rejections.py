"""Every kind of fault of a pending file, on a small hand-built catalogue."""

import datetime as dt
from decimal import Decimal

from ratebook import schemas
from ratebook.plans import rejections
from small_catalogue import several_packs

D = dt.datetime


def test_each_fault_is_named(spark):
    june = D(2024, 6, 1)
    files = {1: (june, {1: "1"}), 2: (june, {1: "1"}), 3: (june, {2: "1"}), 4: (june, {4: "1", 1: "2"}), 5: (june, {5: "2"}),
             6: (None, {1: "3"}), 7: (june, {}), 8: (june, {3: "4"})}
    cat = several_packs(spark, files)
    lines = [(1, "Unknown", "ALFA", None, None), (2, "S1", "ALFA", Decimal("9"), None)]
    cat = cat.replace(tariff_lines=cat.tariff_lines.union(spark.createDataFrame(lines, schemas.TARIFF_LINES)),
                      catalogue_codes=cat.catalogue_codes.union(spark.createDataFrame([("service", 99, "SV2")], schemas.CATALOGUE_CODES)))
    got = rejections.rejection_report(cat)
    assert [tuple(v for v in row if v is not None) for row in got.orderBy("file_id").collect()] == [
        (1, 10, "Unknown", "ALFA"), (2, 40, "S1", "ALFA"), (3, 0, "S2", "ALFA"), (4, 20, "S4", "ALFA", 4),
        (5, 30, "S5", "ALFA", 5, 5, 1, 1, 3, Decimal("2"), Decimal("1")), (6, 50, 1), (7, 60)]
    assert got.columns == list(rejections.COLUMNS)
