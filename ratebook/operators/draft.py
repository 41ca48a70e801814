"""Patching pack drafts with a file's prices and verifying them against the file.

Patching is driven by published cells: a file's proposed rates are computed on
each pack's current published version, then written into the draft cells of
the same pack, zone, time band and rate type. Verification reads the draft
side. All operators take ``files`` (file_id, effective_at) so that a batch of
files that touch disjoint packs is handled by one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions import columns as C
from ratebook.operators import resolve, versions

ENTRY_KEY = ["pack_id", "zone_id", "time_band_id", "rate_type_id"]


def resolved_packs(cat) -> DataFrame:
    """Distinct mapping rows resolved to ids and, through current plan links, to packs.

    Columns: service, destination, pack_id, zone_id, time_band_id, rate_type_id, tier.
    A code with several ids matches each. The rows are joined by sorting both sides, as a copy of them
    for every executor would fill the driver.
    """
    def build():
        resolved = resolve.resolve_codes(cat.tariff_mapping, cat.catalogue_codes)
        return (resolve.link_packs(resolved, cat.plan_links, cat.map_versions)
                .select("service", "destination", *ENTRY_KEY, F.col("tier").alias("map_tier"))
                .distinct())
    return cat.derived("resolved_packs", build).hint("merge")


def proposed_candidates(cat, files: DataFrame, add_packs: DataFrame) -> DataFrame:
    """Every way a file's overlay reaches a published price cell of its ADD packs.

    ``add_packs`` holds (file_id, pack_id). Rows staged by the file carry its
    tariff (``staged`` when not NULL); mapping rows whose service no file
    stages carry none and reset the cell to its published value.
    Columns: file_id, pack_id, zone_id, time_band_id, rate_type_id, tier,
    rate, staged, pub_quantity_id, pub_pricing_alt_id.
    """
    targets = resolved_packs(cat)
    lines = (resolve.file_lines(cat.tariff_lines, files)
             .select("file_id", "service", "destination", "tariff"))
    staged = (lines.join(targets, list(schemas.SOURCE_KEY))
              .join(add_packs, ["file_id", "pack_id"], "left_semi"))
    staged_services = cat.derived("staged_services", lambda: resolve.staged_services(cat.tariff_lines))
    unstaged = (targets.join(staged_services, "service", "left_anti")
                .join(add_packs, "pack_id")
                .withColumn("tariff", F.lit(None).cast(schemas.TARIFF)))
    rows = staged.unionByName(unstaged)

    entries = versions.on_current_maps(
        versions.published_entries(cat.rate_entries, cat.pack_versions)
        .join(add_packs.select("pack_id").distinct(), "pack_id", "left_semi"),
        cat.map_versions)
    cells = (versions.element_cells(entries, cat.rate_elements, cat.rate_params)
             .select(*ENTRY_KEY, "tier", "value", F.col("quantity_id").alias("pub_quantity_id"),
                     F.col("pricing_alt_id").alias("pub_pricing_alt_id")))
    joined = rows.join(cells, ENTRY_KEY).filter(C.tier_matches(F.col("map_tier"), F.col("tier")))
    return joined.select(
        "file_id", *ENTRY_KEY, "tier",
        C.effective_rate(F.col("tariff"), F.col("value")).alias("rate"),
        F.col("tariff").isNotNull().alias("staged"),
        "pub_quantity_id", "pub_pricing_alt_id")


def proposed_rates(cat, files: DataFrame, add_packs: DataFrame) -> DataFrame:
    """Distinct (file_id, pack_id, zone_id, time_band_id, rate_type_id, tier, rate)."""
    return (proposed_candidates(cat, files, add_packs)
            .select("file_id", *ENTRY_KEY, "tier", "rate").distinct())


def target_candidates(cat, candidates: DataFrame) -> DataFrame:
    """Send each proposed rate to every draft element of the same pack, zone, band and type.

    Draft entries on any map version count, header or not. The slot follows
    the draft element's module. ``same_element`` tells whether the published
    element that gave the rate has the draft element's quantity and pricing
    alternative.
    """
    drafts = (versions.draft_entries(cat.rate_entries)
              .join(candidates.select("pack_id").distinct(), "pack_id", "left_semi")
              .select("entry_id", *ENTRY_KEY))
    elements = cat.rate_elements.select(
        "element_id", "entry_id", "quantity_id", "pricing_alt_id",
        C.price_slot("module_id").alias("slot"))
    draft_elements = drafts.join(elements, "entry_id")
    joined = candidates.join(draft_elements, ENTRY_KEY)
    same = ((F.col("pub_quantity_id") == F.col("quantity_id"))
            & F.col("pub_pricing_alt_id").eqNullSafe(F.col("pricing_alt_id")))
    return joined.select("file_id", "element_id", "slot", "tier", "rate", "staged",
                         F.coalesce(same, F.lit(False)).alias("same_element"))


def draft_targets(cat, files: DataFrame, add_packs: DataFrame) -> DataFrame:
    """Distinct (file_id, element_id, slot, tier, rate) a file's proposed rates are written to."""
    return (target_candidates(cat, proposed_candidates(cat, files, add_packs))
            .select("file_id", "element_id", "slot", "tier", "rate").distinct())


def winning_rates(targets: DataFrame) -> DataFrame:
    """One rate per (file, cell): staged first, then the same element, then the highest rate.

    A partial aggregation on the cell key, not a window, so each cell's
    candidates are combined map-side before the shuffle.
    """
    best = F.max(F.struct(F.col("staged"), F.col("same_element"), F.col("rate")))
    return (targets.groupBy("file_id", "element_id", "slot", "tier")
            .agg(best.alias("_w"))
            .select("file_id", "element_id", "slot", "tier", F.col("_w.rate").alias("rate")))


def draft_cells(cat) -> DataFrame:
    """Every rate_params row of draft elements, with the element's pack."""
    drafts = versions.draft_entries(cat.rate_entries).select("entry_id", "pack_id")
    elements = cat.rate_elements.select("element_id", "entry_id").join(drafts, "entry_id")
    return cat.rate_params.join(elements.select("element_id", "pack_id"), "element_id")


def patch_cells(cells: DataFrame, winners: DataFrame) -> DataFrame:
    """Overwrite existing cells that a winner targets; never add a cell.

    ``cells`` has element_id, slot, tier, value; ``winners`` element_id, slot,
    tier, rate for a single file or for files with disjoint packs.
    """
    w = winners.select(*schemas.CELL_KEY, "rate", F.lit(True).alias("_hit"))
    return (cells.join(w, list(schemas.CELL_KEY), "left")
            .withColumn("value", F.when(F.col("_hit"), F.col("rate")).otherwise(F.col("value"))
                        .cast(schemas.VALUE))
            .drop("rate", "_hit"))


def rate_mismatches(cat, files: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Staged tariffs that disagree with the draft cells they map to.

    With ``winners`` (file_id, element_id, slot, tier, rate) each file sees
    its own patched draft; without, the stored draft. Reached packs count
    whether ADD or ERR. Columns: file_id, service, destination, pack_id,
    zone_id, time_band_id, rate_type_id, tier, tariff, value.
    """
    lines = (resolve.file_lines(cat.tariff_lines, files)
             .filter(F.col("tariff").isNotNull())
             .select("file_id", "service", "destination", "tariff").distinct())
    reach = lines.join(resolved_packs(cat), list(schemas.SOURCE_KEY))
    entries = versions.on_current_maps(
        versions.draft_entries(cat.rate_entries)
        .join(reach.select("pack_id").distinct(), "pack_id", "left_semi"),
        cat.map_versions)
    cells = (versions.element_cells(entries, cat.rate_elements, cat.rate_params)
             .select(*ENTRY_KEY, "element_id", "slot", "tier", "value"))
    joined = reach.join(cells, ENTRY_KEY).filter(C.tier_matches(F.col("map_tier"), F.col("tier")))
    if winners is not None:
        w = winners.select("file_id", *schemas.CELL_KEY, "rate", F.lit(True).alias("_hit"))
        joined = (joined.join(w, ["file_id", *schemas.CELL_KEY], "left")
                  .withColumn("value", F.when(F.col("_hit"), F.col("rate"))
                              .otherwise(F.col("value")).cast(schemas.VALUE)))
    return (joined.filter(F.col("value").isNotNull()
                          & (F.col("value") != F.col("tariff").cast(schemas.VALUE)))
            .select("file_id", "service", "destination", *ENTRY_KEY, "tier", "tariff", "value")
            .distinct())


def stale_lines(cat, files: DataFrame, affected: DataFrame) -> DataFrame:
    """Open lines of each file that reach one of its ERR packs.

    Columns: file_id, service, destination (distinct).
    """
    err = affected.filter(F.col("action") == "ERR").select("file_id", "pack_id")
    open_keys = (resolve.file_lines(cat.tariff_lines, files).filter(C.is_open())
                 .select("file_id", "service", "destination").distinct())
    keyed = resolve.lookup_unique(cat.tariff_lines.filter(C.is_open()), cat.tariff_mapping,
                                  cat.catalogue_codes, files)
    mapping = resolve.distinct_mapping(cat.tariff_mapping).select(
        "service", "destination", "package_code", "service_code", "usage_code").distinct()
    by_codes = (open_keys.join(mapping, list(schemas.SOURCE_KEY))
                .join(keyed, ["file_id", "package_code", "service_code", "usage_code"]))
    return (resolve.link_packs(by_codes, cat.plan_links, cat.map_versions)
            .join(err, ["file_id", "pack_id"], "left_semi")
            .select("file_id", "service", "destination").distinct())


def verify_draft(cat, files: DataFrame, stale: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open lines whose tariff the patched draft does not hold, and the mismatches.

    Returns (lines, mismatches): lines are distinct (file_id, service,
    destination) of open, non-stale lines with a mismatch.
    """
    mismatches = rate_mismatches(cat, files, winners)
    open_keys = (resolve.file_lines(cat.tariff_lines, files).filter(C.is_open())
                 .select("file_id", "service", "destination").distinct())
    flagged = (open_keys.join(stale, ["file_id", "service", "destination"], "left_anti")
               .join(mismatches.select("file_id", "service", "destination"),
                     ["file_id", "service", "destination"], "left_semi"))
    return flagged, mismatches


def entry_cells(cat) -> DataFrame:
    """Draft price cells on current maps, with ``patchable``: whether a published cell of that tier exists.

    Prices reach a draft only through published cells, so other cells keep what they hold.
    """
    latest = versions.published_entries(cat.rate_entries, cat.pack_versions)
    sides = [versions.element_cells(versions.on_current_maps(entries, cat.map_versions), cat.rate_elements, cat.rate_params)
             for entries in (versions.draft_entries(cat.rate_entries), latest)]
    published = sides[1].select(*ENTRY_KEY, "tier").distinct().withColumn("patchable", F.lit(True))
    return (sides[0].select(*ENTRY_KEY, *schemas.CELL_KEY, "value").join(published, [*ENTRY_KEY, "tier"], "left")
            .fillna(False, ["patchable"]))


def rival_prices(cat, prices: DataFrame) -> DataFrame:
    """Prices of one file that may meet in a cell and differ: only these can lose against each other.

    ``prices`` holds distinct (file_id, service, destination, tariff). Prices meet where a source key
    comes twice in a file or where several source keys lead to one entry; an index of such entries
    keeps all other lines from fanning out. Adds the entry's key and ``map_tier``.
    """
    targets = resolved_packs(cat)
    several = (targets.select(*ENTRY_KEY, *schemas.SOURCE_KEY).distinct()
               .groupBy(*ENTRY_KEY).agg(F.count("*").alias("_sources")).filter("_sources > 1"))
    shared = targets.join(several, ENTRY_KEY, "left_semi")
    key = ["file_id", *schemas.SOURCE_KEY]
    twice = prices.groupBy(*key).agg(F.count("*").alias("_prices")).filter("_prices > 1")
    meeting = (prices.join(shared, list(schemas.SOURCE_KEY))
               .unionByName(prices.join(twice, key, "left_semi").join(targets, list(schemas.SOURCE_KEY))).distinct())
    differing = (meeting.groupBy("file_id", *ENTRY_KEY).agg(F.min("tariff").alias("_low"), F.max("tariff").alias("_high"))
                 .filter("_low <> _high"))
    return meeting.join(differing, ["file_id", *ENTRY_KEY], "left_semi")


def unheld_prices(cat, prices: DataFrame, rivals: DataFrame) -> DataFrame:
    """Prices that the patched drafts would not hold, with the cell and the value it would have.

    For source keys that reach no pack with a later version these are the rows of ``rate_mismatches``,
    found without patching anything: a price is lost where the draft has a cell that no patch reaches
    and that holds another value, or where a higher price of the file takes the cell.
    """
    cells = cat.derived("entry_cells", lambda: entry_cells(cat)).hint("merge")
    fits = C.tier_matches(F.col("map_tier"), F.col("tier"))
    found = ["file_id", *schemas.SOURCE_KEY, *ENTRY_KEY, "tier", "tariff", "value"]
    kept = (cells.filter("NOT patchable AND value IS NOT NULL").join(resolved_packs(cat), ENTRY_KEY).filter(fits)
            .select(*schemas.SOURCE_KEY, *ENTRY_KEY, "tier", "value").distinct())
    unreached = prices.join(kept, list(schemas.SOURCE_KEY)).filter(F.col("tariff").cast(schemas.VALUE) != F.col("value"))
    meeting = rivals.join(cells.filter("patchable").drop("value"), ENTRY_KEY).filter(fits)
    cell = ["file_id", *schemas.CELL_KEY]
    highest = meeting.groupBy(*cell).agg(F.max("tariff").cast(schemas.VALUE).alias("value"))
    beaten = meeting.join(highest, cell).filter(F.col("tariff").cast(schemas.VALUE) < F.col("value"))
    return unreached.select(*found).unionByName(beaten.select(*found)).distinct()


def redate_drafts(pack_versions: DataFrame, add_packs: DataFrame) -> DataFrame:
    """Move draft headers of ADD packs to their file's effective date.

    ``add_packs`` holds (pack_id, effective_at) with one file per pack.
    Packs without a draft header gain no row.
    """
    moves = add_packs.select("pack_id", F.col("effective_at").alias("_e"),
                             F.lit(True).alias("_hit")).distinct()
    cols = pack_versions.columns
    return (pack_versions.join(moves, "pack_id", "left")
            .withColumn("valid_from",
                        F.when(F.col("_hit") & (F.col("version") == 0), F.col("_e"))
                        .otherwise(F.col("valid_from")))
            .select(*cols))


def packs_without_draft(pack_versions: DataFrame, affected: DataFrame) -> DataFrame:
    """ADD packs of each file without a draft header carrying the file's date after redating.

    That is: ADD packs without a version 0 header, and every ADD pack of a
    file without a date. Columns: file_id, pack_id.
    """
    headers = pack_versions.filter(F.col("version") == 0).select("pack_id").distinct() \
        .withColumn("_has", F.lit(True))
    add = affected.filter(F.col("action") == "ADD")
    return (add.join(headers, "pack_id", "left")
            .filter(F.col("_has").isNull() | F.col("effective_at").isNull())
            .select("file_id", "pack_id"))


def reached_published_cells(cat, files: DataFrame) -> DataFrame:
    """Published price cells each line of the files reaches, whether or not it would change.

    Lines meet distinct mapping rows with their source key, codes resolve to
    ids (several ids match each), current plan links give the pack, and the
    pack's current published entries on current map versions give the cells.
    Columns: file_id, service, destination, tariff, pack_id, zone_id,
    time_band_id, rate_type_id, tier, value.
    """
    lines = (resolve.file_lines(cat.tariff_lines, files)
             .select("file_id", "service", "destination", "tariff").distinct())
    reach = lines.join(resolved_packs(cat), list(schemas.SOURCE_KEY))
    entries = versions.on_current_maps(
        versions.published_entries(cat.rate_entries, cat.pack_versions)
        .join(reach.select("pack_id").distinct(), "pack_id", "left_semi"),
        cat.map_versions)
    cells = (versions.element_cells(entries, cat.rate_elements, cat.rate_params)
             .select(*ENTRY_KEY, "tier", "value"))
    return (reach.join(cells, ENTRY_KEY).filter(C.tier_matches(F.col("map_tier"), F.col("tier")))
            .select("file_id", "service", "destination", "tariff", *ENTRY_KEY, "tier", "value"))
