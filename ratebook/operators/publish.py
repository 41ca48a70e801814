"""Publishing pack drafts as new versions: header, zones, entries, elements, cells.

A publish copies each pack's whole draft, changed or not. Draft entries that
share their eleven attributes collapse into one published entry; children are
re-linked by carrying old ids through the copy, never by matching natural
keys, so NULL attributes and repeated keys neither drop nor multiply rows.

New ids are unique, above every existing id and reproducible: the highest
existing id, plus a per-pack offset (a running total over the published packs
in pack order), plus a row number within the pack in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.operators import versions
from ratebook.operators.numbering import with_running_total
from ratebook.sources.scratch import saved


def publishable_elements(rate_entries: DataFrame, rate_elements: DataFrame) -> DataFrame:
    """Draft elements a publish may copy: with a module, or of an externally charged entry.

    Columns: element_id, entry_id, pack_id, has_module.
    """
    drafts = versions.draft_entries(rate_entries).select("entry_id", "pack_id", "external_charge")
    return (rate_elements.join(drafts, "entry_id")
            .filter(F.col("module_id").isNotNull()
                    | (F.col("module_id").isNull() & F.coalesce(F.col("external_charge"), F.lit(False))))
            .select("element_id", "entry_id", "pack_id",
                    F.col("module_id").isNotNull().alias("has_module")))


def distinct_entries(rate_entries: DataFrame, rate_elements: DataFrame) -> DataFrame:
    """Draft entries with a publishable element, grouped on their eleven attributes.

    Columns: the attributes, entry_count, old_entry_ids (sorted).
    Grouping treats NULLs as equal.
    """
    with_element = publishable_elements(rate_entries, rate_elements).select("entry_id").distinct()
    drafts = versions.draft_entries(rate_entries).join(with_element, "entry_id", "left_semi")
    return (drafts.groupBy(*schemas.ENTRY_ATTRIBUTES)
            .agg(F.count("*").alias("entry_count"),
                 F.array_sort(F.collect_list("entry_id")).alias("old_entry_ids")))


def id_offsets(per_pack_counts: DataFrame, base: int) -> DataFrame:
    """Start offset of each pack's block of new ids.

    ``per_pack_counts`` has (pack_id, n); ``base`` is the highest id in use.
    """
    return (with_running_total(per_pack_counts, [F.col("pack_id")], "end", F.col("n"))
            .select("pack_id", (F.lit(base).cast("long") + F.col("end") - F.col("n")).alias("start")))


def assign_ids(rows: DataFrame, order_cols: list[str], existing_max: int,
               new_col: str = "new_id") -> DataFrame:
    """Give each row a new id: base + pack offset + row number within the pack.

    ``rows`` needs pack_id and the columns in ``order_cols`` (which must order
    rows within a pack uniquely). ``existing_max`` is the highest id in use.
    """
    counts = rows.groupBy("pack_id").agg(F.count("*").alias("n"))
    starts = id_offsets(counts, existing_max)
    within = Window.partitionBy("pack_id").orderBy(*order_cols)
    return (rows.join(starts, "pack_id")
            .withColumn(new_col, (F.col("start") + F.row_number().over(within)).cast("long"))
            .drop("start"))


def max_id(df: DataFrame, col: str) -> int:
    """Highest value of an id column, 0 for an empty table (a one-row aggregate)."""
    return int(df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long")).first()[0])


def draft_entry_ids(rate_entries: DataFrame) -> DataFrame:
    """New ids for every draft entry (one per entry), as (entry_id, new_id)."""
    drafts = versions.draft_entries(rate_entries).select("entry_id", "pack_id")
    return assign_ids(drafts, ["entry_id"], max_id(rate_entries, "entry_id")) \
        .select("entry_id", "new_id")


def highest_ids(cat) -> tuple[int, int]:
    """The highest entry id and element id in use."""
    return max_id(cat.rate_entries, "entry_id"), max_id(cat.rate_elements, "element_id")


def publish_plan(cat, publish_packs: DataFrame, patched_params: DataFrame, user: str, now,
                 highest: tuple[int, int] | None = None) -> dict[str, DataFrame]:
    """All rows a publish appends, for packs published together.

    ``publish_packs`` holds (pack_id, effective_at), one row per pack.
    ``patched_params`` are the draft cells after patching. Returns a dict of
    DataFrames: headers, zones, entries, elements, params, relink; elements
    and params carry old ids and the pack_id besides the stored columns. New ids
    start above the highest ids in the catalogue; if ``cat`` is only a part of it, ``highest`` holds these.
    """
    entry_base, element_base = highest or highest_ids(cat)
    packs = publish_packs.select("pack_id", "effective_at")
    nextv = versions.next_version(cat.pack_versions).join(packs, "pack_id")

    draft_headers = cat.pack_versions.filter(F.col("version") == 0)
    headers = (draft_headers.join(nextv, "pack_id")
               .select("pack_id", F.col("next_version").alias("version"),
                       F.col("effective_at").alias("valid_from"), F.lit("P").alias("status"),
                       F.lit(user).alias("modified_by"),
                       F.lit(now).cast("timestamp_ntz").alias("modified_at"),
                       "drop_input_threshold", "rec_version", "up_id", "up_version"))

    zones = (cat.pack_zones.filter(F.col("version") == 0).join(nextv, "pack_id")
             .withColumn("version", F.col("next_version"))
             .select(*schemas.PACK_ZONES.fieldNames()))

    groups = (distinct_entries(cat.rate_entries.join(packs, "pack_id", "left_semi"),
                               cat.rate_elements)
              .withColumn("_first", F.element_at("old_entry_ids", 1)))
    groups = saved(assign_ids(groups, ["_first"], entry_base, "entry_id"), "new-entries")
    entries = (groups.join(nextv.select("pack_id", "next_version"), "pack_id")
               .select(*schemas.ENTRY_ATTRIBUTES, "entry_id",
                       F.col("next_version").alias("version"),
                       F.lit(False).alias("external_charge")))
    entry_map = groups.select(F.explode("old_entry_ids").alias("old_entry_id"),
                              F.col("entry_id").alias("new_entry_id"))

    publishable = (publishable_elements(cat.rate_entries, cat.rate_elements)
                   .join(packs, "pack_id", "left_semi"))
    elements_src = (cat.rate_elements.join(publishable.select("element_id", "pack_id"), "element_id")
                    .join(entry_map, F.col("entry_id") == F.col("old_entry_id")))
    elements_ids = saved(assign_ids(elements_src, ["element_id"], element_base, "new_element_id"), "new-elements")
    elements = elements_ids.select(
        F.col("element_id").alias("old_element_id"), F.col("new_element_id").alias("element_id"),
        F.col("new_entry_id").alias("entry_id"), "quantity_id", "module_id",
        "logical_quantity_id", "scale", "pricing_type", "pricing_alt_id", "pack_id")

    with_module = (elements.filter(F.col("module_id").isNotNull())
                   .select(F.col("old_element_id").alias("element_id"),
                           F.col("element_id").alias("new_element_id"), "pack_id"))
    params = (patched_params.select(*schemas.CELL_KEY, "value").join(with_module, "element_id")
              .select(F.col("element_id").alias("old_element_id"), "slot", "tier", "value",
                      "new_element_id", "pack_id"))

    relink = (entry_map.select(F.lit("entry").alias("kind"), F.col("old_entry_id").alias("old_id"),
                               F.col("new_entry_id").alias("new_id"))
              .unionByName(elements.select(F.lit("element").alias("kind"),
                                           F.col("old_element_id").alias("old_id"),
                                           F.col("element_id").alias("new_id"))))
    return {"headers": headers, "zones": zones, "entries": entries, "elements": elements,
            "params": params, "relink": relink}
