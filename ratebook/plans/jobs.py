"""Runnable jobs: each takes a SparkSession and the folder holding the stored tables.

Jobs that work on one tariff file take its ``file_id``. Without one they take the
next file in the queue (the first pending file by effective date, then id), and
``apply_file`` and ``write_result`` the first validated file. Jobs that change tables take a ``store`` to read from and commit to.
Without one they use a fresh store layered over the given folder, below the
session's shared checkpoint folder, so the input folder is never written.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions import columns as C
from ratebook.operators import draft, publish, reports, resolve, upkeep, validate, versions
from ratebook.operators.numbering import with_running_total
from ratebook.plans import apply as apply_plan
from ratebook.plans import queue, rejections, steps
from ratebook.sources import ingest, mapping, tables, xml
from ratebook.sources import store as store_mod
from ratebook.sources.scratch import saved
from ratebook.sources.store import APPEND, REPLACE
from ratebook.sources.tables import Catalogue
from ratebook.streaming import file_queue

# Fixed publication stamp so that repeated runs give equal rows.
RUN_USER = "ratebook"
RUN_TIME = dt.datetime(2026, 12, 31, 0, 0, 0)


def catalogue(spark: SparkSession, root: str) -> Catalogue:
    return tables.load_catalogue(spark, root)


def writable(spark, root, store=None) -> store_mod.Store:
    """The store that a job changes: the given one, or a fresh one layered over ``root``."""
    return store or store_mod.Store(spark, store_mod.new_work_folder(spark, "store"), base=root)


def _flags(keys: DataFrame, code: int) -> tuple[str, DataFrame]:
    """The change that sets ``code`` on the lines with these keys."""
    return APPEND, validate.flags_for(keys, code)


def next_file(cat: Catalogue, status: int = C.PENDING) -> int | None:
    """First file with ``status`` in queue order (date, NULLs last, then id)."""
    row = (cat.tariff_files.filter(F.col("status") == status)
           .orderBy(*validate.queue_order()).select("file_id").first())
    return None if row is None else int(row.file_id)


def chosen_file(cat: Catalogue, file_id: int | None = None, status: int = C.PENDING) -> DataFrame:
    """(file_id, effective_at) of the file that a job works on: the one asked for, or the next with ``status``."""
    def build():
        f = next_file(cat, status) if file_id is None else file_id
        return apply_plan.files_frame(cat, [] if f is None else [f])
    return cat.derived(f"file_{status}_{file_id}", build)


def _id_of(files: DataFrame) -> int | None:
    row = files.first()
    return None if row is None else int(row.file_id)


def _add_packs(cat, files):
    affected = cat.derived("affected", lambda: resolve.affected_packs(cat, files))
    return affected, affected.filter(F.col("action") == "ADD").select("file_id", "pack_id")


# Reading and upkeep -----------------------------------------------------------

def scan_table(spark, root):
    return tables.scan_table(spark, root, "tariff_lines")


def distinct_mapping(spark, root):
    return resolve.distinct_mapping(tables.scan_table(spark, root, "tariff_mapping"))


def key_violations_mapping(spark, root):
    return reports.key_violations_mapping(tables.scan_table(spark, root, "tariff_mapping"))


def key_violations_lines(spark, root):
    return reports.key_violations_lines(tables.scan_table(spark, root, "tariff_lines"))


# Versions and current state -----------------------------------------------------

def latest_version(spark, root):
    return versions.latest_version(tables.scan_table(spark, root, "pack_versions"))


def current_map_versions(spark, root):
    return versions.current_map_versions(tables.scan_table(spark, root, "map_versions"))


def next_version(spark, root):
    return versions.next_version(tables.scan_table(spark, root, "pack_versions"))


def current_plan_links(spark, root):
    return versions.current_plan_links(tables.scan_table(spark, root, "plan_links"),
                                       tables.scan_table(spark, root, "map_versions"))


def current_entries(spark, root):
    cat = catalogue(spark, root)
    return (versions.current_entries(cat.rate_entries, cat.pack_versions, cat.map_versions)
            .select("entry_id", "pack_id", "version", "zone_id", "time_band_id", "rate_type_id", "side"))


def price_cells(spark, root):
    cat = catalogue(spark, root)
    return versions.price_cells(cat.rate_entries, cat.pack_versions, cat.map_versions,
                                cat.rate_elements, cat.rate_params)


def price_slot(spark, root):
    return tables.scan_table(spark, root, "rate_elements").select(
        "element_id", "module_id", C.price_slot("module_id").alias("price_slot"))


def match_tier(spark, root):
    return reports.match_tier(tables.scan_table(spark, root, "tariff_mapping"),
                              tables.scan_table(spark, root, "rate_params"))


def classify_packs(spark, root, file_id=None):
    cat = catalogue(spark, root)
    row = chosen_file(cat, file_id).first()
    return versions.classify_packs(cat.pack_versions, row.effective_at if row else None)


def version_order_anomalies(spark, root):
    return versions.version_order_anomalies(tables.scan_table(spark, root, "pack_versions"))


def pending_files(spark, root):
    return validate.pending_files(tables.scan_table(spark, root, "tariff_files"))


def resolve_codes(spark, root):
    return resolve.resolve_codes(tables.scan_table(spark, root, "tariff_mapping"),
                                 tables.scan_table(spark, root, "catalogue_codes"))


def unmapped_lines(spark, root):
    return resolve.unmapped_lines(tables.scan_table(spark, root, "tariff_lines"),
                                  tables.scan_table(spark, root, "tariff_mapping"))


def publishable_elements(spark, root):
    return publish.publishable_elements(tables.scan_table(spark, root, "rate_entries"),
                                        tables.scan_table(spark, root, "rate_elements"))


def distinct_entries(spark, root):
    return publish.distinct_entries(tables.scan_table(spark, root, "rate_entries"),
                                    tables.scan_table(spark, root, "rate_elements"))


def assign_ids(spark, root):
    return publish.draft_entry_ids(tables.scan_table(spark, root, "rate_entries"))


# One file -----------------------------------------------------------------------

def open_lines(spark, root, file_id=None):
    cat = catalogue(spark, root)
    return validate.open_lines(cat.tariff_lines, _id_of(chosen_file(cat, file_id)))


def validated_file(spark, root, file_id=None):
    cat = catalogue(spark, root)
    f = next_file(cat, C.OPEN) if file_id is None else file_id
    return validate.validated_file(cat.tariff_files, -1 if f is None else f)


def expand_lines(spark, root, file_id=None):
    cat = catalogue(spark, root)
    return resolve.expand_lines(cat.tariff_lines, cat.tariff_mapping, chosen_file(cat, file_id)).drop("file_id")


def overlay_lines(spark, root, file_id=None):
    cat = catalogue(spark, root)
    return resolve.overlay_lines(cat.tariff_lines, cat.tariff_mapping, _id_of(chosen_file(cat, file_id)))


def lookup_unique(spark, root, file_id=None):
    cat = catalogue(spark, root)
    return resolve.lookup_unique(cat.tariff_lines, cat.tariff_mapping, cat.catalogue_codes,
                                 chosen_file(cat, file_id)).drop("file_id")


def affected_packs(spark, root, file_id=None):
    cat = catalogue(spark, root)
    return resolve.affected_packs(cat, chosen_file(cat, file_id)).drop("file_id")


def stale_lines(spark, root, file_id=None):
    cat = catalogue(spark, root)
    files = chosen_file(cat, file_id)
    return draft.stale_lines(cat, files, resolve.affected_packs(cat, files))


def conflicting_targets(spark, root, file_id=None):
    cat = catalogue(spark, root)
    return validate.conflicting_targets(cat.tariff_lines, cat.tariff_mapping, chosen_file(cat, file_id)).drop("file_id")


def conflicting_sources(spark, root, file_id=None):
    cat = catalogue(spark, root)
    return validate.conflicting_sources(cat.tariff_lines, cat.tariff_mapping, chosen_file(cat, file_id)).drop("file_id")


def validate_mapping(spark, root, store=None, file_id=None):
    """Flag 10 the file's lines without a mapping; returns the verdict."""
    store = writable(spark, root, store)
    cat = store.catalogue()
    files = chosen_file(cat, file_id)
    unmapped = saved(resolve.unmapped_lines(resolve.file_lines(cat.tariff_lines, files), cat.tariff_mapping), "unmapped")
    store.commit({"line_flags": _flags(unmapped, C.UNMAPPED)})
    n = unmapped.agg(F.count("*").alias("n"))
    return n.select(F.lit(_id_of(files)).cast("long").alias("file_id"),
                    F.when(F.col("n") == 0, 1).otherwise(0).cast("int").alias("valid"),
                    F.col("n").cast("long").alias("flagged_lines"))


def validate_unique_tariff(spark, root, store=None, file_id=None):
    """Flag 40 the file's open lines that give one target several tariffs; returns the verdict."""
    store = writable(spark, root, store)
    cat = store.catalogue()
    files = chosen_file(cat, file_id)
    sources = saved(validate.conflicting_sources(cat.tariff_lines, cat.tariff_mapping, files), "sources")
    flagged = (resolve.file_lines(cat.tariff_lines, files).filter(C.is_open())
               .join(sources, ["file_id", "service", "destination"], "left_semi"))
    counts = saved(sources.agg(F.count("*").alias("s")).join(flagged.agg(F.count("*").alias("n")), how="inner"), "counts")
    store.commit({"line_flags": _flags(sources, C.SEVERAL_TARIFFS)})
    return counts.select(F.lit(_id_of(files)).cast("long").alias("file_id"),
                         F.when(F.col("s") > 0, 1).otherwise(0).cast("int").alias("conflict"),
                         F.col("n").cast("long").alias("flagged_lines"))


def flag_lines(spark, root, file_id=None):
    """Flag 40 the lines of the file whose tariff is missing (an example key set)."""
    cat = catalogue(spark, root)
    keys = (resolve.file_lines(cat.tariff_lines, chosen_file(cat, file_id)).filter(F.col("tariff").isNull())
            .select("file_id", "service", "destination"))
    return validate.flag_lines(cat.tariff_lines, validate.flags_for(keys, C.SEVERAL_TARIFFS))


def set_file_status(spark, root, file_id=None, code=C.PUBLISHED, text="published"):
    cat = catalogue(spark, root)
    return validate.set_one_file_status(cat.tariff_files, _id_of(chosen_file(cat, file_id)), code, text)


def redate_drafts(spark, root, file_id=None):
    cat = catalogue(spark, root)
    affected, _ = _add_packs(cat, chosen_file(cat, file_id))
    add = affected.filter(F.col("action") == "ADD").select("pack_id", "effective_at")
    return draft.redate_drafts(cat.pack_versions, add)


def packs_without_draft(spark, root, file_id=None):
    cat = catalogue(spark, root)
    affected, _ = _add_packs(cat, chosen_file(cat, file_id))
    return draft.packs_without_draft(cat.pack_versions, affected).select("pack_id")


def proposed_rates(spark, root, file_id=None):
    cat = catalogue(spark, root)
    files = chosen_file(cat, file_id)
    _, add = _add_packs(cat, files)
    return draft.proposed_rates(cat, files, add).drop("file_id")


def draft_targets(spark, root, file_id=None):
    cat = catalogue(spark, root)
    files = chosen_file(cat, file_id)
    _, add = _add_packs(cat, files)
    return draft.draft_targets(cat, files, add).drop("file_id").distinct()


def _winners(cat, files):
    return apply_plan.file_winners(cat, files, _add_packs(cat, files)[1])


def patch_draft_rates(spark, root, store=None, file_id=None):
    """Draft cells with the file's prices; the changed ones are stored only if the file would publish."""
    store = writable(spark, root, store)
    cat = store.catalogue()
    files = chosen_file(cat, file_id)
    winners = saved(_winners(cat, files), "winners")
    cells = saved(draft.patch_cells(draft.draft_cells(cat), winners.drop("file_id")), "cells")
    judgement = apply_plan.judge(cat, apply_plan.read_requests(cat, files), files)
    if not judgement.outcomes.filter(F.col("status") == C.PUBLISHED).isEmpty():
        store.commit({"draft_prices": (APPEND, apply_plan.draft_prices(cat, winners))})
    return cells.select(*schemas.CELL_KEY, "value")


def rate_mismatches(spark, root, file_id=None):
    cat = catalogue(spark, root)
    return draft.rate_mismatches(cat, chosen_file(cat, file_id)).drop("file_id")


def verify_draft(spark, root, store=None, file_id=None):
    """Flag 30 the file's lines that its patched draft does not hold, and store each mismatch."""
    store = writable(spark, root, store)
    cat = store.catalogue()
    files = chosen_file(cat, file_id)
    stale = draft.stale_lines(cat, files, resolve.affected_packs(cat, files))
    flagged, mismatches = draft.verify_draft(cat, files, stale, _winners(cat, files))
    flagged = saved(flagged, "flagged")
    store.commit({"line_flags": _flags(flagged, C.DRAFT_MISMATCH), "draft_mismatches": (APPEND, mismatches)})
    return flagged


def effective_rate(spark, root, file_id=None):
    cat = catalogue(spark, root)
    return draft.reached_published_cells(cat, chosen_file(cat, file_id)).select(
        "pack_id", "zone_id", "time_band_id", "rate_type_id", "tier", "service", "destination",
        "tariff", "value",
        C.effective_rate(F.col("tariff"), F.col("value")).alias("rate")).distinct()


def preview_file_changes(spark, root, file_id=None):
    cat = catalogue(spark, root)
    cells = draft.reached_published_cells(cat, chosen_file(cat, file_id)).filter(F.col("tariff").isNotNull())
    new = F.col("tariff").cast(schemas.VALUE)
    return (cells.filter(F.col("value").isNull() | (F.col("value") != new))
            .select("pack_id", "zone_id", "time_band_id", "rate_type_id", "tier",
                    F.col("value").alias("old_value"), new.alias("new_value")).distinct())


def _apply(cat, file_id=None):
    return apply_plan.apply_files(cat, chosen_file(cat, file_id), user=RUN_USER, now=RUN_TIME)


def _publish_step(spark, root, store, file_id, step: str) -> DataFrame:
    store = writable(spark, root, store)
    return steps.publish_step(store, _id_of(chosen_file(store.catalogue(), file_id)), step, RUN_USER, RUN_TIME)


def publish_headers(spark, root, store=None, file_id=None):
    """Add the new version headers of the file's packs; with the other four steps this publishes the file."""
    return _publish_step(spark, root, store, file_id, "headers")


def publish_zones(spark, root, store=None, file_id=None):
    return _publish_step(spark, root, store, file_id, "zones")


def publish_entries(spark, root, store=None, file_id=None):
    return _publish_step(spark, root, store, file_id, "entries")


def publish_elements(spark, root, store=None, file_id=None):
    return _publish_step(spark, root, store, file_id, "elements").drop("pack_id")


def publish_params(spark, root, store=None, file_id=None):
    return _publish_step(spark, root, store, file_id, "params").select("old_element_id", "slot", "tier", "value")


def relink_children(spark, root, store=None, file_id=None):
    """The new id of every copied draft entry and element; the publish steps on ``store`` use the same."""
    store = writable(spark, root, store)
    return steps.id_map(store, _id_of(chosen_file(store.catalogue(), file_id)), RUN_USER, RUN_TIME)


def change_counts(spark, root, file_id=None):
    return _apply(catalogue(spark, root), file_id).counts.drop("file_id")


def run_report(spark, root, store=None, file_id=None):
    """What the file does to each pack it reaches; a summary goes to its error text, its status stays."""
    store = writable(spark, root, store)
    cat = store.catalogue()
    result = _apply(cat, file_id)
    # Nothing is published here, so the status has to stay and the text must not claim otherwise.
    texts = apply_plan.OUTCOME_TEXT | {C.PUBLISHED: "ready to be published"}
    summary = (apply_plan.trace_text(result.judgement.affected, result.judgement.outcomes.select("file_id", "status"), texts)
               .drop("status").join(cat.tariff_files.select("file_id", "status"), "file_id"))
    store.commit({"tariff_files": (REPLACE, validate.set_file_status(cat.tariff_files, summary))})
    return result.report


# Upkeep of drafts -----------------------------------------------------------------

def reset_draft_prices(spark, root, store=None):
    """Return every draft cell to its published value, so that no leftover edit gets published."""
    store = writable(spark, root, store)
    cells = saved(upkeep.reset_draft_prices(store.catalogue()), "reset")
    changed = cells.filter("changed").select(*schemas.CELL_KEY, F.col("value").alias("rate"), apply_plan.stamp())
    store.commit({"draft_prices": (APPEND, changed)})
    return cells


def open_missing_drafts(spark, root, store=None):
    """Give published packs without a draft header a draft; returns what each pack gained."""
    store = writable(spark, root, store)
    added = {name: saved(rows, name) for name, rows in upkeep.missing_drafts(store.catalogue()).items()}
    store.commit({name: (APPEND, rows) for name, rows in added.items() if name != "packs"})
    return upkeep.added_rows(added)


def undo_publications(spark, root, since=dt.datetime(2023, 1, 1), store=None):
    """Take back every version published at ``since`` or later; returns what each pack gained."""
    store = writable(spark, root, store)
    added = {name: saved(rows, name) for name, rows in
             upkeep.undone_publications(store.catalogue(), since, RUN_USER, RUN_TIME).items()}
    store.commit({name: (APPEND, rows) for name, rows in added.items() if name != "packs"})
    return upkeep.added_rows(added)


def move_to_current_maps(spark, root, store=None):
    """Carry entries left on old zone-map and time-map versions over to the current ones, where tariffs reach them.

    Returns the moved entries by their stored id, with the pack version that has them now (0 for drafts).
    """
    store = writable(spark, root, store)
    cat = store.catalogue()
    moves = saved(upkeep.moves_to_current_maps(cat), "moves")
    if not moves.isEmpty():
        changes = upkeep.moved_to_current_maps(cat, moves, RUN_USER, RUN_TIME)
        entries = changes.pop("drafts").unionByName(changes.pop("rate_entries").select(*cat.rate_entries.columns))
        store.commit({"rate_entries": (REPLACE, entries)} | {name: (APPEND, rows) for name, rows in changes.items()})
    version = F.when(F.col("version") == 0, 0).otherwise(F.col("next_version")).alias("version")
    return (moves.join(versions.next_version(cat.pack_versions), "pack_id", "left")
            .select("entry_id", "pack_id", version, "zone_map_version", "time_map_version"))


# Reports ------------------------------------------------------------------------

def current_price_list(spark, root):
    return reports.current_price_list(catalogue(spark, root))


def price_history(spark, root):
    return upkeep.price_history(catalogue(spark, root))


def draft_drift(spark, root):
    return reports.draft_drift(catalogue(spark, root))


def lost_targets(spark, root):
    """Mapping rows whose tariffs get lost without an error, and where."""
    return reports.lost_targets(catalogue(spark, root))


def catalogue_orphans(spark, root):
    return reports.catalogue_orphans(catalogue(spark, root))


def ambiguous_codes(spark, root):
    return reports.ambiguous_codes(tables.scan_table(spark, root, "catalogue_codes"))


def unresolved_mapping_codes(spark, root):
    return reports.unresolved_mapping_codes(tables.scan_table(spark, root, "tariff_mapping"),
                                            tables.scan_table(spark, root, "catalogue_codes"))


def file_status_summary(spark, root):
    return reports.file_status_summary(tables.scan_table(spark, root, "tariff_files"),
                                       tables.scan_table(spark, root, "tariff_lines"))


def line_status_summary(spark, root):
    return reports.line_status_summary(tables.scan_table(spark, root, "tariff_files"),
                                       tables.scan_table(spark, root, "tariff_lines"))


def mapping_fanout(spark, root):
    return reports.mapping_fanout(tables.scan_table(spark, root, "tariff_mapping"))


def pending_file_reach(spark, root):
    return reports.pending_file_reach(catalogue(spark, root))


def pack_touch_counts(spark, root):
    return reports.pack_touch_counts(catalogue(spark, root))


# The queue ----------------------------------------------------------------------

def validate_pending_files(spark, root, store=None):
    """Judge every pending file and store the verdicts and the flags on faulty lines."""
    return queue.validate_pending_files(writable(spark, root, store))


def rejection_report(spark, root):
    """Why pending files would fail, fault by fault, each judged as if it were next in the queue."""
    return rejections.rejection_report(catalogue(spark, root))


def requeue_stranded_files(spark, root, store=None):
    """Return files that a stopped run left validated to the queue; returns the whole queue."""
    store = writable(spark, root, store)
    listed, files = validate.requeue_stranded_files(store.read("tariff_files"))
    store.commit({"tariff_files": (REPLACE, files)})
    return listed


def preview_pending_files(spark, root, store=None):
    return queue.preview_pending_files(writable(spark, root, store), user=RUN_USER, now=RUN_TIME)


def load_pending_files(spark, root, store=None):
    return queue.load_pending_files(writable(spark, root, store), user=RUN_USER, now=RUN_TIME)


def _apply_validated(store, file_id=None, preview: bool = False) -> apply_plan.ApplyResult:
    """Apply a validated file and, unless this is a preview, commit all it changes."""
    cat = store.catalogue()
    f = next_file(cat, C.OPEN) if file_id is None else file_id
    validate.validated_file(cat.tariff_files, -1 if f is None else f)
    result = _apply(cat, f)
    if not preview:
        store.commit({"draft_mismatches": (APPEND, result.mismatches), **result.changes})
    return result


def apply_file(spark, root, store=None, preview: bool = False, file_id=None):
    """Apply a validated file, by default the first; a preview returns the same row and stores nothing."""
    result = _apply_validated(writable(spark, root, store), file_id, preview)
    return result.outcomes.select("file_id", "status", "packs", "new_versions")


# Uploads, staging upkeep and table transfer -------------------------------------

def conform_upload_records(spark, root):
    return ingest.conform_upload_records(tables.scan_table(spark, root, "tariff_uploads"))


def ingest_tariff_uploads(spark, root, store=None):
    """Type the uploads, register their files and stage the good lines."""
    store = writable(spark, root, store)
    uploads, files = store.read("tariff_uploads"), store.read("tariff_files")
    accepted, quarantine = ingest.ingest_tariff_uploads(uploads)
    registered = ingest.register_upload_files(uploads, files, publish.max_id(files, "file_id"))
    store.commit({
        "upload_quarantine": (APPEND, quarantine),
        "tariff_lines": (APPEND, ingest.staged_lines(accepted, registered)),
        "tariff_files": (APPEND, registered.withColumn("error_text", F.lit(None).cast("string"))),
    })
    return accepted


def register_upload_files(spark, root, store=None):
    """Add every uploaded file to the queue as a pending one; returns the new rows."""
    store = writable(spark, root, store)
    files = store.read("tariff_files")
    new = saved(ingest.register_upload_files(store.read("tariff_uploads"), files,
                                             publish.max_id(files, "file_id")), "registered")
    store.commit({"tariff_files": (APPEND, new.withColumn("error_text", F.lit(None).cast("string")))})
    return new


def load_delimited_files(spark, root, path, effective_at, store=None, name=None):
    """Stage the delimited tariff files below ``path`` that haven't been loaded yet.

    Each becomes a pending file of the date ``effective_at``; its faulty records go to the quarantine.
    Returns every record of the new files with what is wrong with it. ``name`` is described at
    ``ingest.read_delimited``.
    """
    store = writable(spark, root, store)
    files = store.read("tariff_files")
    loaded = files.select("file_name", "loaded_at").distinct()
    records = ingest.read_delimited(spark, path, name).join(loaded, ["file_name", "loaded_at"], "left_anti")
    records = saved(ingest.judged_records(saved(records, "records")), "judged-records")
    new = with_running_total(records.select("file_name", "loaded_at").distinct(), [F.col("file_name"), F.col("loaded_at")], "position")
    new = saved(new.withColumn("file_id", F.col("position") + publish.max_id(files, "file_id")), "new-files")
    good = records.filter("reason IS NULL").join(new, ["file_name", "loaded_at"])
    store.commit({
        "upload_quarantine": (APPEND, records.filter("reason IS NOT NULL").withColumnRenamed("record_no", "line_no")),
        "tariff_lines": (APPEND, good.withColumn("status", F.lit(None))),
        "tariff_files": (APPEND, new.select("*", F.lit(effective_at).alias("effective_at"), F.lit(C.PENDING).alias("status"),
                                            F.lit(None).alias("error_text")))})
    return records.select("file_name", "record_no", "service", "destination", "tariff", "reason")


def archive_finished_lines(spark, root, store=None):
    """Move lines of finished files to the history table; returns the lines moved."""
    store = writable(spark, root, store)
    store.merge_changes()  # the history takes lines with the status they have now
    history, remaining = ingest.archive_finished_lines(store.read("tariff_lines"), store.read("tariff_files"))
    history = saved(history, "history")
    store.commit({"tariff_lines_history": (APPEND, history), "tariff_lines": (REPLACE, remaining)})
    return history


def build_mapping(spark, root, store=None):
    """Rebuild the mapping from the templates the stored mapping follows and store it."""
    store = writable(spark, root, store)
    templates = mapping.templates_from_mapping(store.read("tariff_mapping"))
    built = mapping.build_mapping(templates, store.read("catalogue_codes"))
    store.commit({"tariff_mapping": (REPLACE, built)})
    return store.read("tariff_mapping")


def reload_table(spark, root, store=None, name="tariff_mapping", rows=None):
    """Empty a table and load ``rows``, by default those stored below ``root``; returns what is stored."""
    store = writable(spark, root, store)
    store.commit({name: (REPLACE, tables.scan_table(spark, root, name) if rows is None else rows)})
    return store.read(name)


def export_xml_tables(spark, root):
    cat = catalogue(spark, root)
    return xml.export_xml_tables(cat.frames(), store_mod.new_work_folder(spark, "xml"))


def import_xml_tables(spark, root, store=None):
    """Export the mapping as XML, read it back and store it; returns the rows read."""
    folder = store_mod.new_work_folder(spark, "xml")
    xml.export_xml_tables({"tariff_mapping": tables.scan_table(spark, root, "tariff_mapping")}, folder)
    back = xml.import_xml_tables(spark, folder, ["tariff_mapping"])["tariff_mapping"]
    store = writable(spark, root, store)
    store.commit({"tariff_mapping": (REPLACE, back)})
    return store.read("tariff_mapping")


def poll_file_queue(spark, root, work=None):
    """Judge every pending file of the registered-file stream once; returns file_id, status.

    ``work`` keeps the stream's progress and verdicts: another call with it goes on from there.
    """
    work = work or store_mod.new_work_folder(spark, "queue-stream")
    return file_queue.poll_file_queue(spark, tables.table_path(root, "tariff_files"),
                                      tables.scan_table(spark, root, "tariff_lines"),
                                      tables.scan_table(spark, root, "tariff_mapping"), work)


def publish_file_versions(spark, root, store=None, file_id=None):
    """Copy the drafts of the packs a file reaches into new versions; rows added per table."""
    store = writable(spark, root, store)
    result = _apply(store.catalogue(), file_id)
    store.commit(result.changes)
    table = F.create_map(*[F.lit(x) for pair in apply_plan.PUBLISH_STEPS.items() for x in pair])[F.col("step")]
    return result.counts.select(table.alias("table_name"), "row_count").filter("table_name IS NOT NULL")


def write_result(spark, root, store=None, file_id=None):
    """Apply a validated file and save all it changes, the file queue last.

    Returns the stored row count of every table that a file can change.
    """
    store = writable(spark, root, store)
    _apply_validated(store, file_id)
    counts = [store.read(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
              for name in ("tariff_lines", *apply_plan.PUBLISH_STEPS.values(), "draft_mismatches", "tariff_files")]
    return functools.reduce(DataFrame.unionByName, counts)
