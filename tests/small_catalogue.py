"""A hand-built catalogue with one pack, its draft and one validated file."""

import datetime as dt
from decimal import Decimal

from ratebook import schemas
from ratebook.sources import scratch, tables
from ratebook.sources.store import Store
from ratebook.sources.tables import Catalogue

D = dt.datetime


def build(spark):
    def t(name, rows):
        return spark.createDataFrame(rows, schemas.TABLES[name])
    entry = lambda eid, version: (eid, 10, version, 1, 1, 100, 1, 1, 1, 1, 1, "Y", Decimal("1"), False)
    return Catalogue(
        tariff_files=t("tariff_files", [(1, "f1", D(2024, 5, 1), D(2024, 6, 1), 2, None)]),
        tariff_lines=t("tariff_lines", [(1, "Voice", "ALFA", Decimal("1.5"), None)]),
        tariff_mapping=t("tariff_mapping", [("Voice", "ALFA", "PK", "SV", "ZN ALFA", "Any", "OUT", "BASE", 0)]),
        catalogue_codes=t("catalogue_codes", [
            ("package", 1, "PK"), ("service", 2, "SV"), ("usage", 3, "OUT"), ("zone", 100, "ZN ALFA"),
            ("time_band", 1, "Any"), ("rate_type", 1, "BASE")]),
        map_versions=t("map_versions", [("plan", 7, 1, None), ("zone_map", 1, 1, None), ("time_map", 1, 1, None)]),
        plan_links=t("plan_links", [(7, 1, 1, 2, 3, 10)]),
        pack_versions=t("pack_versions", [
            (10, 1, D(2024, 1, 1), "P", "u", None, 5, 1, None, None),
            (10, 0, D(2024, 1, 1), "W", "u", None, 5, 1, None, None)]),
        pack_zones=t("pack_zones", [(10, 1, 1, 1, 100, "N", "S", "N"), (10, 0, 1, 1, 100, "N", "S", "N")]),
        rate_entries=t("rate_entries", [entry(1000, 1), entry(2000, 0)]),
        rate_elements=t("rate_elements", [
            (1001, 1000, 1, 1, 10, Decimal("1"), "P", 1), (2001, 2000, 1, 1, 10, Decimal("1"), "P", 1)]),
        rate_params=t("rate_params", [
            (e, slot, tier, Decimal("1.0") if slot == 4 else Decimal("60"))
            for e in (1001, 2001) for slot in (1, 4) for tier in (1, 2)]),
    )


def stored(cat, folder):
    """A store over ``cat``, whose tables are written below ``folder``."""
    for name, rows in cat.frames().items():
        rows.write.parquet(tables.table_path(str(folder), name))
    return Store(cat.spark, scratch.new_work_folder(cat.spark, "store"), base=str(folder))


def several_packs(spark, files):
    """Packs 1 to 5, each priced by its own service S1 to S5, and pending files.

    ``files`` maps an id to its date and its prices by pack. Pack 4 has a version of 2024-08, and the
    draft of pack 5 has a tier that its published version lacks.
    """
    def t(name, rows):
        return spark.createDataFrame(rows, schemas.TABLES[name])
    packs = range(1, 6)
    entry = lambda p, version: (100 * p + 10 * (1 - version), p, version, 1, 1, p, 1, 1, 1, 1, 1, "Y", Decimal("1"), False)
    element = lambda p, version: (100 * p + 10 * (1 - version) + 1, 100 * p + 10 * (1 - version), 1, 1, 10, Decimal("1"), "P", 1)
    return Catalogue(
        tariff_files=t("tariff_files", [(f, f"f{f}", D(2024, 5, 1), date, 0, None) for f, (date, _) in files.items()]),
        tariff_lines=t("tariff_lines", [(f, f"S{p}", "ALFA", Decimal(price), None) for f, (_, prices) in files.items()
                                        for p, price in prices.items()]),
        tariff_mapping=t("tariff_mapping", [(f"S{p}", "ALFA", "PK", f"SV{p}", f"ZN {p}", "Any", "OUT", "BASE", 0) for p in packs]),
        catalogue_codes=t("catalogue_codes", [("package", 1, "PK"), ("usage", 3, "OUT"), ("time_band", 1, "Any"), ("rate_type", 1, "BASE")]
                          + [("service", p, f"SV{p}") for p in packs] + [("zone", p, f"ZN {p}") for p in packs]),
        map_versions=t("map_versions", [("plan", 7, 1, None), ("zone_map", 1, 1, None), ("time_map", 1, 1, None)]),
        plan_links=t("plan_links", [(7, 1, 1, p, 3, p) for p in packs]),
        pack_versions=t("pack_versions", [(p, v, D(2024, 8 if p == 4 else 1, 1), "P" if v else "W", "u", None, 5, 1, None, None)
                                          for p in packs for v in (0, 1)]),
        pack_zones=t("pack_zones", [(p, v, 1, 1, p, "N", "S", "N") for p in packs for v in (0, 1)]),
        rate_entries=t("rate_entries", [entry(p, v) for p in packs for v in (0, 1)]),
        rate_elements=t("rate_elements", [element(p, v) for p in packs for v in (0, 1)]),
        rate_params=t("rate_params", [(element(p, v)[0], 4, tier, Decimal("1")) for p in packs for v in (0, 1) for tier in (1, 2, 3)
                                      if tier < 3 or (p == 5 and v == 0)]))
