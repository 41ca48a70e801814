"""Read-only reports on the queue, the mapping and the catalogue."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions import columns as C
from ratebook.functions.columns import null_safe_join
from ratebook.operators import draft, resolve, versions
from ratebook.sources.scratch import saved


def key_violations_mapping(mapping: DataFrame) -> DataFrame:
    """Mapping target keys that repeat or have a NULL part, with row and source counts."""
    key = list(schemas.TARGET_KEY)
    any_null = None
    for k in key:
        part = F.col(k).isNull()
        any_null = part if any_null is None else any_null | part
    grouped = (mapping.groupBy(*key)
               .agg(F.count("*").alias("row_count"),
                    F.count_distinct(F.struct("service", "destination")).alias("source_count")))
    return grouped.filter((F.col("row_count") > 1) | any_null)


def key_violations_lines(lines: DataFrame) -> DataFrame:
    """Staged lines whose (file_id, service, destination) repeats or is incomplete."""
    key = ["file_id", "service", "destination"]
    any_null = F.col("file_id").isNull() | F.col("service").isNull() | F.col("destination").isNull()
    return (lines.groupBy(*key)
            .agg(F.count("*").alias("line_count"), F.count_distinct("tariff").alias("tariff_count"))
            .filter((F.col("line_count") > 1) | any_null))


def ambiguous_codes(codes: DataFrame) -> DataFrame:
    """Codes of one kind that several ids carry, with the sorted ids."""
    return (codes.groupBy("kind", "code")
            .agg(F.count_distinct("code_id").alias("id_count"),
                 F.array_sort(F.collect_set("code_id")).alias("code_ids"))
            .filter(F.col("id_count") > 1))


def unresolved_mapping_codes(mapping: DataFrame, codes: DataFrame) -> DataFrame:
    """Mapping codes the catalogue does not know, with the rows and sources using them."""
    rows = resolve.distinct_mapping(mapping)
    parts = []
    for kind, code_col, _ in resolve.CODE_KINDS:
        known = codes.filter(F.col("kind") == kind).select(F.col("code").alias(code_col)).distinct()
        missing = rows.join(known, code_col, "left_anti")
        parts.append(missing.select(F.lit(kind).alias("kind"), F.col(code_col).alias("code"),
                                    *schemas.MAPPING_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("kind", "code")
            .agg(F.count(F.lit(1)).alias("mapping_rows"),
                 F.count_distinct(F.struct("service", "destination")).alias("sources")))


def mapping_fanout(mapping: DataFrame) -> DataFrame:
    """Per source key: distinct targets (NULL tier as a value) and distinct zones."""
    rows = resolve.distinct_mapping(mapping)
    return (rows.groupBy("service", "destination")
            .agg(F.count("*").alias("targets"), F.count_distinct("zone_name").alias("zones")))


def file_status_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files and staged lines per file status, NULL status as its own row."""
    per_file = lines.filter(F.col("file_id").isNotNull()).groupBy("file_id").agg(F.count("*").alias("n"))
    return (files.select("file_id", "status").join(per_file, "file_id", "left")
            .groupBy("status")
            .agg(F.count("*").alias("files"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines")))


def line_status_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per registered file: line counts, open lines, flagged lines per code, source keys."""
    def flagged(code):
        return F.count(F.when(F.col("status") == code, 1)).alias(f"flagged_{code}")
    key, counts = ["file_id", *schemas.SOURCE_KEY], ["lines", "open_lines", "flagged_10", "flagged_20", "flagged_30", "flagged_40"]
    # Few keys repeat within a file: grouped before they are dealt out, they would fill a task's memory with its whole input.
    per_key = (lines.filter(F.col("file_id").isNotNull()).select(*key, "status").repartition(*key).groupBy(*key)
               .agg(F.count("*").alias("lines"),
                    F.count(F.when(C.is_open(), 1)).alias("open_lines"),
                    flagged(10), flagged(20), flagged(30), flagged(40)))
    per_file = per_key.groupBy("file_id").agg(*[F.sum(c).alias(c) for c in counts], F.count("*").alias("source_keys"))
    counts.append("source_keys")
    return (files.select("file_id").join(per_file, "file_id", "left")
            .select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]))


def current_price_list(cat) -> DataFrame:
    """Every current published price cell with readable zone, time band and rate type."""
    entries = versions.on_current_maps(
        versions.published_entries(cat.rate_entries, cat.pack_versions), cat.map_versions)
    cells = versions.element_cells(entries, cat.rate_elements, cat.rate_params)

    def names(kind, id_col, name_col):
        return (cat.catalogue_codes.filter(F.col("kind") == kind)
                .groupBy(F.col("code_id").alias(id_col)).agg(F.min("code").alias(name_col)))
    return (cells.join(names("zone", "zone_id", "zone_name"), "zone_id", "left")
            .join(names("time_band", "time_band_id", "time_band_name"), "time_band_id", "left")
            .join(names("rate_type", "rate_type_id", "rate_type_code"), "rate_type_id", "left")
            .select("pack_id", "version", "zone_name", "time_band_name", "rate_type_code",
                    "element_id", "quantity_id", "tier", F.col("value").alias("price")))


def draft_drift(cat) -> DataFrame:
    """Cells where a pack's draft differs from its current published version.

    A cell is (pack, zone, time band, rate type, quantity, slot, tier); any map version.
    """
    key = ["pack_id", "zone_id", "time_band_id", "rate_type_id", "quantity_id", "slot", "tier"]

    def cells(entries, value_name):
        elements = cat.rate_elements.select("element_id", "entry_id", "quantity_id")
        return (entries.select("entry_id", "pack_id", "zone_id", "time_band_id", "rate_type_id")
                .join(elements, "entry_id").join(cat.rate_params, "element_id")
                .select(*key, F.col("value").alias(value_name)))
    published = cells(versions.published_entries(cat.rate_entries, cat.pack_versions), "published_value")
    drafts = cells(versions.draft_entries(cat.rate_entries), "draft_value")
    released = cat.pack_versions.filter("version > 0").select("pack_id").distinct()
    a = published.join(drafts.select("pack_id").distinct(), "pack_id", "left_semi").alias("a")
    b = drafts.join(released, "pack_id", "left_semi").alias("b")
    same = null_safe_join([F.col(f"a.{k}") for k in key], [F.col(f"b.{k}") for k in key])
    return (a.join(b, same, "full_outer")
            .filter(~F.col("published_value").eqNullSafe(F.col("draft_value")))
            .select(*[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in key], "published_value", "draft_value").distinct())


def catalogue_orphans(cat) -> DataFrame:
    """Child rows whose parent row is missing, for each parent-child link."""
    spark = cat.spark
    # Merged like the other parents, as headers grow with the catalogue too.
    headers = cat.pack_versions.select("pack_id", "version").distinct().hint("merge")
    rows = [
        ("rate_entries", "pack_versions",
         cat.rate_entries.join(headers, ["pack_id", "version"], "left_anti")),
        ("pack_zones", "pack_versions",
         cat.pack_zones.join(headers, ["pack_id", "version"], "left_anti")),
        ("rate_elements", "rate_entries",
         cat.rate_elements.join(cat.rate_entries.select("entry_id"), "entry_id", "left_anti")),
        ("rate_params", "rate_elements",
         cat.rate_params.join(cat.rate_elements.select("element_id"), "element_id", "left_anti")),
        ("plan_links", "pack_versions",
         cat.plan_links.join(headers.select("pack_id"), "pack_id", "left_anti")),
    ]
    out = None
    for child, parent, orphans in rows:
        one = orphans.agg(F.count("*").alias("orphan_rows")).select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "orphan_rows")
        out = one if out is None else out.unionByName(one)
    return out


def pending_reach(cat) -> tuple[DataFrame, DataFrame]:
    """Reached packs per pending file (several ids per code match each).

    Returns (pending files with effective_at, (file_id, pack_id, valid_from,
    err, has_draft) per reached pack with a published version).
    """
    pending = cat.tariff_files.filter(F.col("status") == C.PENDING).select("file_id", "effective_at")
    reached = (resolve.file_lines(cat.tariff_lines, pending).select("file_id", *schemas.SOURCE_KEY).distinct()
               .join(resolve.source_packs(cat), list(schemas.SOURCE_KEY)).select("file_id", "pack_id").distinct())
    latest = versions.latest_version(cat.pack_versions)
    rows = (reached.join(latest, "pack_id").join(pending, "file_id")
            .select("file_id", "pack_id", "effective_at", "has_draft",
                    (F.col("valid_from") > F.col("effective_at")).alias("err")))
    return pending, rows


def pending_file_reach(cat) -> DataFrame:
    """For each pending file: reached packs, back-dated packs and packs lacking a draft."""
    pending, rows = pending_reach(cat)
    per_file = rows.groupBy("file_id").agg(
        F.count("*").alias("reached_packs"),
        F.count(F.when(F.coalesce(F.col("err"), F.lit(False)), 1)).alias("err_packs"),
        F.count(F.when(~F.col("has_draft"), 1)).alias("no_draft_packs"))
    cols = ["reached_packs", "err_packs", "no_draft_packs"]
    return (pending.join(per_file, "file_id", "left")
            .select("file_id", "effective_at",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]))


def pack_touch_counts(cat) -> DataFrame:
    """Per reached pack: pending files reaching it and the span of their dates."""
    _, rows = pending_reach(cat)
    return (rows.groupBy("pack_id")
            .agg(F.count_distinct("file_id").alias("pending_files"),
                 F.min("effective_at").alias("first_effective_at"),
                 F.max("effective_at").alias("last_effective_at")))


def match_tier(mapping: DataFrame, params: DataFrame) -> DataFrame:
    """Every distinct mapping tier against every distinct cell tier, and whether it selects it.

    Both sides are small distinct sets of tier numbers.
    """
    m = mapping.select(F.col("tier").alias("mapping_tier")).distinct()
    c = params.filter(F.col("tier").isNotNull()).select(F.col("tier").alias("cell_tier")).distinct()
    return (m.join(F.broadcast(c), how="cross")
            .withColumn("matches", F.coalesce(C.tier_matches(F.col("mapping_tier"), F.col("cell_tier")),
                                              F.lit(False))))


#: What a price passes on its way from the mapping to a draft, and the reason when nothing gets past.
LOSSES = ("unknown_code", "no_link", "no_version", "no_entry", "old_map", "no_cell", "no_draft_cell")


def lost_targets(cat) -> DataFrame:
    """Mapping rows whose tariffs never reach a price, with the first step at which each is lost.

    A row is followed through every id of its codes and every pack; it counts as lost only where none
    gets further. Columns: the mapping's nine and reason.
    """
    targets = saved(resolve.distinct_mapping(cat.tariff_mapping).withColumn("target", F.monotonically_increasing_id()), "targets")
    known = targets
    for kind, code_col, id_col in resolve.CODE_KINDS:
        known = known.join(resolve.codes_of(cat.catalogue_codes, kind, code_col, id_col), code_col)
    linked = saved(resolve.link_packs(known, cat.plan_links, cat.map_versions)
                   .select("target", F.col("tier").alias("map_tier"), *draft.ENTRY_KEY).distinct(), "linked")
    latest = versions.latest_version(cat.pack_versions).select("pack_id", F.col("latest_version").alias("version"))
    versioned = linked.join(latest, "pack_id")
    # Merged, as the entries are too many to be sent to every executor.
    entered = versioned.join(cat.rate_entries.hint("merge"), [*draft.ENTRY_KEY, "version"])
    current = saved(versions.on_current_maps(entered, cat.map_versions).select("target", "map_tier", *draft.ENTRY_KEY, "entry_id"), "current")
    cells = lambda entries: versions.element_cells(entries, cat.rate_elements, cat.rate_params)
    priced = cells(current).filter(C.tier_matches(F.col("map_tier"), F.col("tier"))).select("target", *draft.ENTRY_KEY, "tier").distinct()
    drafts = cells(versions.draft_entries(cat.rate_entries)).select(*draft.ENTRY_KEY, "tier").distinct()
    passed = [known, linked, versioned, entered, current, priced, priced.join(drafts, [*draft.ENTRY_KEY, "tier"], "left_semi")]
    steps = functools.reduce(DataFrame.unionByName, [rows.select("target", F.lit(step).alias("step")) for step, rows in enumerate(passed, 1)])
    reached = steps.groupBy("target").agg(F.max("step").alias("step"))
    return (targets.join(reached, "target", "left").fillna(0, ["step"]).filter(F.col("step") < len(LOSSES))
            .select(*schemas.MAPPING_COLUMNS, F.get(F.array(*map(F.lit, LOSSES)), F.col("step")).alias("reason")))
