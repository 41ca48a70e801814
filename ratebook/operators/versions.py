"""Current versions of packs, plans and maps, and the entries and cells they hold.

"Current" always means the highest version number, whatever its date or
status. Maxima are taken from the version tables, never from child rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions import columns as C


def latest_version(pack_versions: DataFrame) -> DataFrame:
    """Each pack's current published version: the highest version above 0.

    Columns: pack_id, latest_version, valid_from (of that version), has_draft.
    Packs with only a draft are left out.
    """
    published = F.when(F.col("version") > 0, F.col("version"))
    return (pack_versions
            .groupBy("pack_id")
            .agg(F.max(published).alias("latest_version"),
                 F.max_by("valid_from", published).alias("valid_from"),
                 F.bool_or(F.col("version") == 0).alias("has_draft"))
            .filter(F.col("latest_version").isNotNull()))


def current_map_versions(map_versions: DataFrame) -> DataFrame:
    """Current version of every plan, zone map and time map, with its start date."""
    return (map_versions
            .groupBy("kind", "map_id")
            .agg(F.max("version").alias("current_version"),
                 F.max_by("valid_from", "version").alias("valid_from")))


def current_versions_of(map_versions: DataFrame, kind: str) -> DataFrame:
    """(map_id, current_version) for one kind of map."""
    return (map_versions.filter(F.col("kind") == kind)
            .groupBy("map_id").agg(F.max("version").alias("current_version")))


def next_version(pack_versions: DataFrame) -> DataFrame:
    """The version a pack would publish next: its highest version, draft included, plus 1."""
    return pack_versions.groupBy("pack_id").agg((F.max("version") + 1).cast("int").alias("next_version"))


def current_plan_links(plan_links: DataFrame, map_versions: DataFrame) -> DataFrame:
    """Plan links at each plan's current version; plans without versions drop out."""
    plans = current_versions_of(map_versions, "plan")
    return (plan_links
            .join(plans, (plan_links.plan_id == plans.map_id)
                  & (plan_links.version == plans.current_version), "left_semi"))


def on_current_maps(entries: DataFrame, map_versions: DataFrame) -> DataFrame:
    """Keep entries whose zone map and time map versions are current."""
    zone_maps = current_versions_of(map_versions, "zone_map")
    time_maps = current_versions_of(map_versions, "time_map")
    return (entries
            .join(zone_maps, (entries.zone_map_id == zone_maps.map_id)
                  & (entries.zone_map_version == zone_maps.current_version), "left_semi")
            .join(time_maps, (entries.time_map_id == time_maps.map_id)
                  & (entries.time_map_version == time_maps.current_version), "left_semi"))


def published_entries(rate_entries: DataFrame, pack_versions: DataFrame) -> DataFrame:
    """Entries of each pack's current published version, on any map version."""
    latest = latest_version(pack_versions).select("pack_id", F.col("latest_version").alias("version"))
    return rate_entries.join(latest, ["pack_id", "version"], "left_semi")


def draft_entries(rate_entries: DataFrame) -> DataFrame:
    """Draft entries (version 0), whether or not the pack has a draft header."""
    return rate_entries.filter(F.col("version") == 0)


def current_entries(rate_entries: DataFrame, pack_versions: DataFrame,
                    map_versions: DataFrame) -> DataFrame:
    """Published-current and draft entries on current zone-map and time-map versions.

    Keeps every rate_entries column and adds ``side`` ('published' or 'draft').
    """
    published = published_entries(rate_entries, pack_versions).withColumn("side", F.lit("published"))
    draft = draft_entries(rate_entries).withColumn("side", F.lit("draft"))
    return on_current_maps(published.unionByName(draft), map_versions)


def element_cells(entries: DataFrame, rate_elements: DataFrame, rate_params: DataFrame) -> DataFrame:
    """Walk entries to their elements and the cells in each element's price slot.

    Keeps the entry's columns plus element_id, quantity_id, pricing_alt_id,
    module_id, slot, tier and value.
    """
    elements = rate_elements.select("element_id", "entry_id", "quantity_id", "pricing_alt_id",
                                    "module_id", C.price_slot("module_id").alias("slot"))
    return (entries.join(elements, "entry_id")
            .join(rate_params, ["element_id", "slot"]))


def price_cells(rate_entries: DataFrame, pack_versions: DataFrame, map_versions: DataFrame,
                rate_elements: DataFrame, rate_params: DataFrame) -> DataFrame:
    """Price-slot cells of current entries (published side and draft side)."""
    entries = current_entries(rate_entries, pack_versions, map_versions)
    return (element_cells(entries, rate_elements, rate_params)
            .select("side", "pack_id", "zone_id", "time_band_id", "rate_type_id", "entry_id",
                    "element_id", "tier", "value"))


def classify_packs(pack_versions: DataFrame, effective_at) -> DataFrame:
    """Mark each published pack 'ADD' or 'ERR' against an effective date.

    ``effective_at`` is a datetime or None; 'ERR' when the latest version
    starts after it.
    """
    latest = latest_version(pack_versions)
    e = F.lit(effective_at).cast("timestamp_ntz")
    return latest.select("pack_id", F.col("latest_version").alias("version"), "valid_from",
                         C.pack_action(F.col("valid_from"), e).alias("action"))


def version_order_anomalies(pack_versions: DataFrame) -> DataFrame:
    """Packs whose current version is dated earlier than one of its older versions.

    Also listed: a current version without a date while another version has one.
    """
    published = pack_versions.filter(F.col("version") > 0)
    per_pack = (published.groupBy("pack_id")
                .agg(F.max("version").alias("latest_version"),
                     F.max_by("valid_from", "version").alias("latest_valid_from"),
                     F.max("valid_from").alias("max_valid_from")))
    return per_pack.filter(
        (F.col("latest_valid_from") < F.col("max_valid_from"))
        | (F.col("latest_valid_from").isNull() & F.col("max_valid_from").isNotNull()))
