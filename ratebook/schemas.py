"""Declared schemas of every stored table.

Types are fixed and never inferred: prices are decimals so that comparisons
between a staged tariff and a stored cell are exact, and timestamps carry no
time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
TARIFF = T.DecimalType(10, 4)
VALUE = T.DecimalType(20, 8)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TARIFF_UPLOADS = _schema(
    ("file_name", _S), ("line_no", _I), ("service", _S), ("destination", _S),
    ("tariff", _S), ("effective_on", _S), ("received_at", _TS),
)
TARIFF_FILES = _schema(
    ("file_id", _L), ("file_name", _S), ("loaded_at", _TS), ("effective_at", _TS),
    ("status", _I), ("error_text", _S),
)
TARIFF_LINES = _schema(
    ("file_id", _L), ("service", _S), ("destination", _S), ("tariff", TARIFF), ("status", _I),
)
TARIFF_MAPPING = _schema(
    ("service", _S), ("destination", _S), ("package_code", _S), ("service_code", _S),
    ("zone_name", _S), ("time_band_name", _S), ("usage_code", _S), ("rate_type_code", _S),
    ("tier", _I),
)
CATALOGUE_CODES = _schema(("kind", _S), ("code_id", _L), ("code", _S))
MAP_VERSIONS = _schema(("kind", _S), ("map_id", _L), ("version", _I), ("valid_from", _TS))
PLAN_LINKS = _schema(
    ("plan_id", _L), ("version", _I), ("package_id", _L), ("service_id", _L), ("usage_id", _L),
    ("pack_id", _L),
)
PACK_VERSIONS = _schema(
    ("pack_id", _L), ("version", _I), ("valid_from", _TS), ("status", _S), ("modified_by", _S),
    ("modified_at", _TS), ("drop_input_threshold", _L), ("rec_version", _I), ("up_id", _L),
    ("up_version", _I),
)
PACK_ZONES = _schema(
    ("pack_id", _L), ("version", _I), ("zone_map_id", _L), ("zone_map_version", _I),
    ("zone_id", _L), ("time_split", _S), ("interconnect_mode", _S), ("qos_split", _S),
)
RATE_ENTRIES = _schema(
    ("entry_id", _L), ("pack_id", _L), ("version", _I), ("zone_map_id", _L),
    ("zone_map_version", _I), ("zone_id", _L), ("time_map_id", _L), ("time_map_version", _I),
    ("time_band_id", _L), ("rate_type_id", _L), ("rec_version", _I), ("perform_rating", _S),
    ("external_scale", VALUE), ("external_charge", _B),
)
RATE_ELEMENTS = _schema(
    ("element_id", _L), ("entry_id", _L), ("quantity_id", _L), ("module_id", _L),
    ("logical_quantity_id", _L), ("scale", VALUE), ("pricing_type", _S), ("pricing_alt_id", _L),
)
RATE_PARAMS = _schema(("element_id", _L), ("slot", _I), ("tier", _I), ("value", VALUE))

# Lines of finished files, moved out of staging; same columns as the staging table.
TARIFF_LINES_HISTORY = TARIFF_LINES
# Upload records that failed a typing or key rule, with the first rule broken.
UPLOAD_QUARANTINE = _schema(("file_name", _S), ("line_no", _I), ("reason", _S))
# Staged tariffs that a file's patched draft did not hold.
DRAFT_MISMATCHES = _schema(
    ("file_id", _L), ("service", _S), ("destination", _S), ("pack_id", _L), ("zone_id", _L),
    ("time_band_id", _L), ("rate_type_id", _L), ("tier", _I), ("tariff", TARIFF), ("value", VALUE),
)
# Statuses set on staged lines, and values set on draft cells with the time in microseconds; the last one counts.
LINE_FLAGS = _schema(("file_id", _L), ("service", _S), ("destination", _S), ("code", _I))
DRAFT_PRICES = _schema(("element_id", _L), ("slot", _I), ("tier", _I), ("rate", VALUE), ("set_at", _L))
# Steps of publishing a file that are done, and the folder with the rows of all its steps.
PUBLISH_STEPS = _schema(("file_id", _L), ("step", _S), ("folder", _S))

TABLES: dict[str, T.StructType] = {
    "tariff_uploads": TARIFF_UPLOADS,
    "tariff_files": TARIFF_FILES,
    "tariff_lines": TARIFF_LINES,
    "tariff_mapping": TARIFF_MAPPING,
    "catalogue_codes": CATALOGUE_CODES,
    "map_versions": MAP_VERSIONS,
    "plan_links": PLAN_LINKS,
    "pack_versions": PACK_VERSIONS,
    "pack_zones": PACK_ZONES,
    "rate_entries": RATE_ENTRIES,
    "rate_elements": RATE_ELEMENTS,
    "rate_params": RATE_PARAMS,
    "tariff_lines_history": TARIFF_LINES_HISTORY,
    "upload_quarantine": UPLOAD_QUARANTINE,
    "draft_mismatches": DRAFT_MISMATCHES,
    "line_flags": LINE_FLAGS,
    "draft_prices": DRAFT_PRICES,
    "publish_steps": PUBLISH_STEPS,
}

# Tables that make up the job's state; the order is the order of a commit,
# with the file queue last so that a file's status is never ahead of its data.
CATALOGUE_TABLES = (
    "tariff_lines", "tariff_mapping", "catalogue_codes", "map_versions", "plan_links",
    "pack_versions", "pack_zones", "rate_entries", "rate_elements", "rate_params", "tariff_files",
)

# Column groups used throughout.
SOURCE_KEY = ("service", "destination")
TARGET_KEY = ("package_code", "service_code", "zone_name", "time_band_name", "usage_code",
              "rate_type_code", "tier")
MAPPING_COLUMNS = SOURCE_KEY + TARGET_KEY
CELL_KEY = ("element_id", "slot", "tier")
# The eleven attributes on which draft entries collapse into one published entry.
ENTRY_ATTRIBUTES = ("pack_id", "zone_map_id", "zone_map_version", "zone_id", "time_map_id",
                    "time_map_version", "time_band_id", "rate_type_id", "rec_version",
                    "perform_rating", "external_scale")
