"""Keeping drafts in order between tariff files, and the price history that the versions hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions import columns as C
from ratebook.operators import publish, versions

#: What identifies a price across the versions of a pack, besides slot and tier; NULLs count as equal.
PRICE_KEY = ["pack_id", "zone_id", "time_band_id", "rate_type_id", "quantity_id"]


def _cells(cat, entries: DataFrame) -> DataFrame:
    """Every parameter cell of the given entries, with the entry's columns and module_id."""
    elements = cat.rate_elements.select("element_id", "entry_id", "quantity_id", "module_id")
    return entries.join(elements, "entry_id").join(cat.rate_params, "element_id")


def reset_draft_prices(cat) -> DataFrame:
    """Each draft cell with the value that the pack's current published version gives it.

    Of several published cells the highest value counts. A draft cell without a published one
    keeps its value. Columns: element_id, slot, tier, old_value, value, changed.
    """
    key = [*PRICE_KEY, "slot", "tier"]
    published = (_cells(cat, versions.published_entries(cat.rate_entries, cat.pack_versions))
                 .groupBy(*key).agg(F.max("value").alias("published"))
                 .withColumn("found", F.lit(True)))
    drafts = _cells(cat, versions.draft_entries(cat.rate_entries))
    same = C.null_safe_join([F.col(f"d.{k}") for k in key], [F.col(f"p.{k}") for k in key])
    return (drafts.alias("d").join(published.alias("p"), same, "left")
            .select("element_id", "d.slot", "d.tier", F.col("d.value").alias("old_value"),
                    F.when(F.col("found"), F.col("published")).otherwise(F.col("d.value")).alias("value"))
            .withColumn("changed", ~F.col("old_value").eqNullSafe(F.col("value"))))


def copied_versions(cat, sources: DataFrame) -> dict[str, DataFrame]:
    """Zones, entries, elements and parameters of pack versions, copied under another version with new ids.

    ``sources`` holds pack_id, source_version and version, the one that gets the copies. Elements and
    parameters carry their pack_id too.
    """
    def copied(table: DataFrame) -> DataFrame:
        # Without the hint Spark may send the whole table to every executor instead of the few versions.
        own = table.withColumnRenamed("version", "source_version").hint("merge").join(sources, ["pack_id", "source_version"])
        return own.select(*table.columns)

    entries = publish.assign_ids(copied(cat.rate_entries), ["entry_id"],
                                 publish.max_id(cat.rate_entries, "entry_id"), "new_entry_id")
    elements = publish.assign_ids(
        cat.rate_elements.join(entries.select("entry_id", "new_entry_id", "pack_id"), "entry_id"),
        ["element_id"], publish.max_id(cat.rate_elements, "element_id"), "new_element_id")
    params = cat.rate_params.join(elements.select("element_id", "new_element_id", "pack_id"), "element_id")
    return {
        "pack_zones": copied(cat.pack_zones),
        "rate_entries": entries.withColumn("entry_id", F.col("new_entry_id")).drop("new_entry_id"),
        "rate_elements": (elements.withColumn("entry_id", F.col("new_entry_id"))
                          .withColumn("element_id", F.col("new_element_id"))
                          .drop("new_entry_id", "new_element_id")),
        "rate_params": params.withColumn("element_id", F.col("new_element_id")).drop("new_element_id"),
    }


def missing_drafts(cat) -> dict[str, DataFrame]:
    """What gives every published pack without a draft header a draft.

    ``packs`` lists them (pack_id, source_version); the other frames hold the rows to add to each
    table. A pack that has draft zones or entries already gets a header only.
    """
    packs = (versions.latest_version(cat.pack_versions).filter(~F.col("has_draft"))
             .select("pack_id", F.col("latest_version").alias("source_version")))
    begun = (cat.pack_zones.select("pack_id", "version")
             .unionByName(cat.rate_entries.select("pack_id", "version")).filter("version = 0"))
    bare = packs.join(begun, "pack_id", "left_anti").withColumn("version", F.lit(0))
    current = packs.withColumnRenamed("source_version", "version")
    headers = cat.pack_versions.join(current, ["pack_id", "version"], "left_semi")
    return {"packs": packs, "pack_versions": headers.withColumns({"version": F.lit(0), "status": F.lit("W")}),
            **copied_versions(cat, bare)}


def undone_publications(cat, since: dt.datetime, user: str, now: dt.datetime) -> dict[str, DataFrame]:
    """What takes back all versions published at ``since`` or later.

    Each pack gets a new version that copies its last one from before and applies from the earliest
    date of the versions it undoes. ``packs`` lists the packs with such versions (pack_id,
    source_version, version, valid_from), with NULLs where nothing earlier can be brought back; the
    other frames hold the rows to add to each table.
    """
    published = cat.pack_versions.filter("version > 0")
    good = (published.filter(F.col("modified_at").isNull() | (F.col("modified_at") < F.lit(since)))
            .groupBy("pack_id").agg(F.max("version").alias("source_version")))
    packs = (published.join(good, "pack_id", "left").filter(F.col("version") > F.coalesce("source_version", F.lit(0)))
             .groupBy("pack_id", "source_version").agg(F.min("valid_from").alias("valid_from"))
             .join(versions.next_version(cat.pack_versions), "pack_id"))
    restored = F.col("source_version").isNotNull()
    packs = packs.select("pack_id", "source_version", F.when(restored, F.col("next_version")).alias("version"),
                         F.when(restored, F.col("valid_from")).alias("valid_from"))
    source = cat.pack_versions.withColumnRenamed("version", "source_version").drop("valid_from")
    headers = (source.join(packs.filter(restored), ["pack_id", "source_version"])
               .withColumns({"status": F.lit("P"), "modified_by": F.lit(user), "modified_at": F.lit(now).cast("timestamp_ntz")}))
    return {"packs": packs, "pack_versions": headers.select(*cat.pack_versions.columns),
            **copied_versions(cat, packs.filter(restored).drop("valid_from"))}


def moves_to_current_maps(cat) -> DataFrame:
    """Current and draft entries left on old zone-map or time-map versions, and the versions they move to.

    Of entries that would meet on the same cells only the one on the newest versions moves, so that
    no price gets a rival. Versions of maps that aren't listed stay. Columns: entry_id, pack_id,
    version, zone_map_id, zone_id, zone_map_version, time_map_version, old_zone_map_version.
    """
    place = ["pack_id", "version", "zone_map_id", "zone_id", "time_map_id", "time_band_id", "rate_type_id"]
    entries = (versions.published_entries(cat.rate_entries, cat.pack_versions)
               .unionByName(versions.draft_entries(cat.rate_entries)))
    # NULLs sort lowest in a struct, and count as equal in a grouping.
    newest = (entries.groupBy(*place).agg(F.max(F.struct("zone_map_version", "time_map_version", "entry_id")).alias("top"))
              .select(*place, "top.*"))
    moved, changed = newest, F.lit(False)
    for kind in ("zone_map", "time_map"):
        current = versions.current_versions_of(cat.map_versions, kind).withColumnRenamed("map_id", f"{kind}_id")
        old, new = F.col(f"old_{kind}_version"), F.col(f"{kind}_version")
        moved = (moved.join(current, f"{kind}_id", "left").withColumn(f"old_{kind}_version", new)
                 .withColumn(f"{kind}_version", F.greatest(new, "current_version")).drop("current_version"))
        changed = changed | ~old.eqNullSafe(new)
    return moved.filter(changed).select("entry_id", "pack_id", "version", "zone_map_id", "zone_id",
                                        "zone_map_version", "time_map_version", "old_zone_map_version")


def _zones_for(pack_zones: DataFrame, moves: DataFrame) -> DataFrame:
    """The zone rows that moved entries lack on their new zone-map versions, copied from those they had."""
    zone = ["pack_id", "version", "zone_map_id", "zone_id"]
    settings = ["time_split", "interconnect_mode", "qos_split"]
    had = pack_zones.withColumnRenamed("zone_map_version", "source")
    own = F.coalesce(F.col("source") == F.col("old_zone_map_version"), F.lit(False))
    return (had.join(moves, zone).groupBy(*zone, "zone_map_version")
            .agg(F.max(F.struct(own.alias("own"), "source", *settings)).alias("had"))
            .select(*zone, "zone_map_version", *[f"had.{c}" for c in settings])
            .join(pack_zones, [*zone, "zone_map_version"], "left_anti").select(*pack_zones.columns))


def moved_to_current_maps(cat, moves: DataFrame, user: str, now: dt.datetime) -> dict[str, DataFrame]:
    """What carries out ``moves``: the rows to add to each table, and ``drafts``, all entries with moved drafts.

    Draft entries move in place. A pack with moving published entries gets a new version from the same
    date, a copy of its current one with these entries moved, so every price stays as it was.
    """
    packs = (moves.filter("version > 0").select("pack_id", F.col("version").alias("source_version")).distinct()
             .join(versions.next_version(cat.pack_versions).withColumnRenamed("next_version", "version"), "pack_id"))
    to = moves.select("entry_id", F.struct("zone_map_version", "time_map_version").alias("to"))
    moved = cat.rate_entries.join(to.hint("merge"), "entry_id", "left").withColumns(
        {c: F.when(F.col("to").isNotNull(), F.col(f"to.{c}")).otherwise(F.col(c)) for c in ("zone_map_version", "time_map_version")})
    zones = _zones_for(cat.pack_zones, moves)
    added = copied_versions(cat.replace(rate_entries=moved.select(*cat.rate_entries.columns),
                                        pack_zones=cat.pack_zones.unionByName(zones)), packs)
    headers = (cat.pack_versions.withColumnRenamed("version", "source_version").join(packs, ["pack_id", "source_version"])
               .withColumns({"status": F.lit("P"), "modified_by": F.lit(user), "modified_at": F.lit(now).cast("timestamp_ntz")}))
    drafts = cat.rate_entries.filter("version IS NULL OR version <> 0").unionByName(
        moved.filter("version = 0").select(*cat.rate_entries.columns))
    return {**added, "pack_versions": headers.select(*cat.pack_versions.columns), "drafts": drafts,
            "pack_zones": added["pack_zones"].unionByName(zones.filter("version = 0"))}


def added_rows(added: dict[str, DataFrame]) -> DataFrame:
    """One row per listed pack, with the rows that each table gains."""
    report = added["packs"]
    for name, table in (("zones", "pack_zones"), ("entries", "rate_entries"),
                        ("elements", "rate_elements"), ("params", "rate_params")):
        report = report.join(added[table].groupBy("pack_id").agg(F.count("*").alias(name)), "pack_id", "left").fillna(0, [name])
    return report


def applied_versions(pack_versions: DataFrame) -> DataFrame:
    """When each published version applied: (pack_id, version, valid_from, valid_to, step).

    At any time the highest version that has begun applies, so a version ends when a higher one
    begins, and never applies if that was no later than its own date. ``step`` numbers a pack's
    applied versions without gaps.
    """
    higher = Window.partitionBy("pack_id").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    return (pack_versions.filter("version > 0 AND valid_from IS NOT NULL")
            .select("pack_id", "version", "valid_from", F.min("valid_from").over(higher).alias("valid_to"))
            .filter("valid_to IS NULL OR valid_from < valid_to")
            .withColumn("step", F.row_number().over(Window.partitionBy("pack_id").orderBy("version"))))


def price_history(cat) -> DataFrame:
    """Every unbroken period in which a price stayed the same, across the versions of its pack.

    Of repeated cells in one version the highest value counts. Columns: the price's key, tier,
    valid_from, valid_to (exclusive, NULL while valid), version that began the period, price.
    """
    key = [*PRICE_KEY, "tier"]
    applied = applied_versions(cat.pack_versions)
    prices = (_cells(cat, cat.rate_entries.join(applied.select("pack_id", "version"), ["pack_id", "version"], "left_semi"))
              .filter(F.col("slot") == C.price_slot("module_id")).select(*key, "version", "value")
              # Dealt out first: the cells hardly repeat, and a task that joins them has no room to group them as well.
              .repartition(*key).groupBy(*key, "version").agg(F.max("value").alias("price"))
              .join(applied, ["pack_id", "version"]))
    in_time = Window.partitionBy(*key).orderBy("step")
    goes_on = ((F.lag("step").over(in_time) == F.col("step") - 1)
               & F.lag("price").over(in_time).eqNullSafe(F.col("price")))
    return (prices.withColumn("begins", F.when(goes_on, 0).otherwise(1))
            .withColumn("period", F.sum("begins").over(in_time))
            .groupBy(*key, "period")
            .agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "step").alias("valid_to"),
                 F.min("version").alias("version"), F.max("price").alias("price"))
            .drop("period"))
