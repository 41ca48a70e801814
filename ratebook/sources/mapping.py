"""Building the mapping from service templates and the catalogue's zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import schemas

TEMPLATE_COLUMNS = ("service", "per_zone", "package_code", "service_code", "time_band_name",
                    "usage_code", "rate_type_code", "tier")
ZONE_PREFIX = "ZN "


def templates_from_mapping(mapping: DataFrame, prefix: str = ZONE_PREFIX) -> DataFrame:
    """Service templates that a stored mapping follows: one per service and target codes.

    A template is per zone when its rows name destinations rather than '*'.
    """
    return (mapping.select(
        "service", (F.col("destination") != "*").alias("per_zone"), "package_code", "service_code",
        "time_band_name", "usage_code", "rate_type_code", "tier")
        .filter(F.col("service").isNotNull() & F.col("per_zone").isNotNull())
        .distinct())


def build_mapping(templates: DataFrame, catalogue_codes: DataFrame, prefix: str = ZONE_PREFIX) -> DataFrame:
    """One mapping row per distinct template and zone whose code starts with ``prefix``.

    The destination is '*' for templates priced the same everywhere, else the
    zone code without the prefix, kept exactly. Zones are a dictionary of the
    catalogue; templates and zones meet on a shared constant key, so every
    template row is paired with every zone.
    """
    zones = (catalogue_codes.filter((F.col("kind") == "zone") & F.col("code").startswith(prefix))
             .select(F.col("code").alias("zone_name")).distinct()
             .withColumn("_k", F.lit(1)))
    rows = templates.select(*TEMPLATE_COLUMNS).distinct().withColumn("_k", F.lit(1))
    built = rows.join(F.broadcast(zones), "_k")
    return built.select(
        "service",
        F.when(F.col("per_zone"), F.expr(f"substring(zone_name, {len(prefix) + 1})"))
        .otherwise(F.lit("*")).alias("destination"),
        "package_code", "service_code", "zone_name", "time_band_name", "usage_code",
        "rate_type_code", F.col("tier").cast("int").alias("tier")).distinct()
