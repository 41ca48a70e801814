"""Applying validated tariff files: judge them, patch drafts, publish, record outcomes.

What files ask for is read once (``read_requests``). ``judge`` then tells how each file would end on
the present prices; it looks only at prices that could be lost, so many files are judged in one plan.
``publish`` copies the drafts of packs into new versions, for files that share no pack. ``apply_files``
does all of it for a few files; ``plans.queue`` works through the whole queue.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions import columns as C
from ratebook.operators import draft, publish as publishing, resolve, validate
from ratebook.sources.scratch import saved
from ratebook.sources.store import APPEND, REPLACE
from ratebook.sources.tables import NEVER_COPIED, Catalogue

DEFAULT_USER = "ratebook"
# What a file's error_text says of each outcome, before the packs it reaches.
OUTCOME_TEXT = {
    C.DRAFT_MISMATCH: "draft prices differ from the file",
    C.LATER_VERSION: "a newer price version is in force",
    C.NO_DRAFT: "a pack lacks a draft for the file's date",
    C.NOTHING_TO_APPLY: "the file reaches no pack",
    C.PUBLISHED: "new price versions created",
}
# The steps of a publish and the table that each adds rows to.
PUBLISH_STEPS = {"headers": "pack_versions", "zones": "pack_zones", "entries": "rate_entries",
                 "elements": "rate_elements", "params": "rate_params"}
# Frames derived from the mapping and the staged services, which no publish changes.
LASTING = ("resolved_packs", "source_packs", "staged_services")


@dataclasses.dataclass
class Requests:
    """What a set of files asks for; it stays the same while files are applied."""

    keys: DataFrame            # file_id, service, destination, is_open
    prices: DataFrame          # distinct file_id, service, destination, tariff without NULL tariffs
    rivals: DataFrame          # prices that may take a cell from each other
    reach: DataFrame           # file_id, pack_id


@dataclasses.dataclass
class Judgement:
    """How files would end on the present prices."""

    affected: DataFrame        # file_id, pack_id, version, valid_from, effective_at, action
    stale: DataFrame           # file_id, service, destination of lines that reach a later version
    unheld: DataFrame          # file_id, service, destination of lines that the draft would not hold
    outcomes: DataFrame        # file_id, status, packs, error_text


@dataclasses.dataclass
class ApplyResult:
    """Outcome of applying a few files."""

    judgement: Judgement
    outcomes: DataFrame        # file_id, status, packs, new_versions, error_text
    report: DataFrame          # file_id, pack_id, action, prior_version, prior_valid_from, new_version
    counts: DataFrame          # file_id, step, row_count
    mismatches: DataFrame      # file_id, service, destination, pack_id, zone..., tier, tariff, value
    published: dict[str, DataFrame]
    winners: DataFrame         # file_id, element_id, slot, tier, rate each file gives draft cells
    reached: Catalogue         # the state before, with the contents of the reached packs alone
    changes: dict              # what to commit to a store


def files_frame(cat: Catalogue, file_ids: list[int]) -> DataFrame:
    """(file_id, effective_at) of the given files, read from the queue table."""
    return (cat.tariff_files.filter(F.col("file_id").isin(file_ids))
            .select("file_id", "effective_at").dropDuplicates(["file_id"]))


def published_rows(plan: dict[str, DataFrame], step: str) -> DataFrame:
    """The rows that a step of a publish adds to its table."""
    rows = plan[step]
    if step == "params":
        rows = rows.withColumnRenamed("new_element_id", "element_id")
    return rows.select(*schemas.TABLES[PUBLISH_STEPS[step]].fieldNames())


def _count_by_file(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("file_id").agg(F.count("*").alias(name))


def trace_text(affected: DataFrame, outcomes: DataFrame, texts: dict[int, str] | None = None) -> DataFrame:
    """Summary text per file: the outcome, then each pack with its action and present date.

    Only the length of the text limits the packs it names.
    """
    w = Window.partitionBy("file_id").orderBy("pack_id")
    item = F.concat_ws(" ", F.col("pack_id").cast("string"), F.lower("action"), F.date_format("valid_from", "yyyy-MM-dd"))
    # A text of n characters has no room for more than n packs.
    traces = (affected.withColumn("_n", F.row_number().over(w))
              .filter(F.col("_n") <= validate.TEXT_LIMIT)
              .groupBy("file_id")
              .agg(F.array_join(F.array_sort(F.collect_list(F.struct("pack_id", item.alias("t"))))
                                .getField("t"), ", ").alias("_trace")))
    prefix = F.lit(None).cast("string")
    for code, text in (texts or OUTCOME_TEXT).items():
        prefix = F.when(F.col("status") == code, F.lit(text)).otherwise(prefix)
    return (outcomes.join(traces, "file_id", "left")
            .withColumn("error_text", F.substring(
                F.concat_ws(": ", prefix, F.col("_trace")), 1,
                validate.TEXT_LIMIT))
            .drop("_trace"))


def read_requests(cat: Catalogue, files: DataFrame) -> Requests:
    """Read the lines of ``files`` and which packs they reach.

    Codes that several ids carry match each of them; check for them first.
    """
    key = ["file_id", *schemas.SOURCE_KEY]
    lines = resolve.file_lines(cat.tariff_lines, files)
    keys = saved(lines.groupBy(*key).agg(F.bool_or(C.is_open()).alias("is_open")), "keys")
    prices = saved(lines.filter(F.col("tariff").isNotNull()).select(*key, "tariff").distinct(), "prices")
    reach = keys.join(resolve.known_source_packs(cat), list(schemas.SOURCE_KEY))
    return Requests(keys, prices, saved(draft.rival_prices(cat, prices), "rivals"),
                    saved(reach.select("file_id", "pack_id").distinct(), "reach").hint("merge"))


def only_packs(cat: Catalogue, packs: DataFrame) -> Catalogue:
    """``cat`` with the mapping, zones, entries, elements and price cells of ``packs`` (pack_id) alone.

    Every step of applying files looks at these tables again. They are read whole once, here.
    """
    packs = saved(packs.select("pack_id").distinct(), "packs")
    codes = saved(resolve.pack_codes(cat, packs), "codes")
    mapping = saved(resolve.only(cat.tariff_mapping, codes, codes.columns), "mapping")
    zones = saved(resolve.only(cat.pack_zones, packs, ["pack_id"]), "zones")
    entries = saved(resolve.only(cat.rate_entries, packs, ["pack_id"]), "entries")
    elements = saved(resolve.only(cat.rate_elements, entries, ["entry_id"]), "elements")
    params = saved(resolve.only(cat.rate_params, elements, ["element_id"]), "params")
    part = {"tariff_mapping": mapping, "pack_zones": zones, "rate_entries": entries, "rate_elements": elements, "rate_params": params}
    return cat.replace(**{name: rows.select(*getattr(cat, name).columns).hint("merge") if name in NEVER_COPIED else rows
                          for name, rows in part.items()}).sharing(cat, "staged_services", "latest_version")


def only_files(cat: Catalogue, files: DataFrame) -> Catalogue:
    """``cat`` with the lines of ``files`` and the mapping of their source keys alone.

    Which services any file stages is worked out before, as it decides which prices are reset.
    """
    cat.derived("staged_services", lambda: resolve.staged_services(cat.tariff_lines))
    lines = saved(resolve.file_lines(cat.tariff_lines, files), "lines")
    keys = saved(lines.select(*schemas.SOURCE_KEY).distinct(), "source-keys")
    mapping = saved(resolve.only(cat.tariff_mapping, keys, list(schemas.SOURCE_KEY)), "mapping")
    return cat.replace(tariff_lines=lines, tariff_mapping=mapping).sharing(cat, "staged_services", "latest_version")


def judge(cat: Catalogue, requests: Requests, files: DataFrame) -> Judgement:
    """How each of ``files`` (file_id, effective_at) would end if it were applied to ``cat`` alone.

    The status is 30 when the patched draft disagrees with an open line, else 60 without affected
    packs, else 20 with an ERR pack, else 50 with an ADD pack lacking a draft header on the file's
    date, else 100 (published).
    """
    key = ["file_id", *schemas.SOURCE_KEY]
    # Rows by file and pack, or by line, take far more memory than their files: copies would fill the driver.
    affected = saved(resolve.with_action(cat, requests.reach, files), "affected").hint("merge")
    open_keys = requests.keys.join(files.select("file_id"), "file_id", "left_semi").filter("is_open").select(*key)
    later = affected.filter(F.col("action") == "ERR").select("file_id", "pack_id")
    stale = saved(open_keys.join(resolve.known_source_packs(cat), list(schemas.SOURCE_KEY))
                  .join(later, ["file_id", "pack_id"], "left_semi").select(*key).distinct(), "stale").hint("merge")
    unheld = saved(open_keys.join(draft.unheld_prices(cat, requests.prices, requests.rivals), key, "left_semi")
                   .join(stale, key, "left_anti"), "unheld")
    per_file = (files.select("file_id")
                .join(affected.groupBy("file_id").agg(F.count("*").alias("packs"),
                                                      F.count_if(F.col("action") == "ERR").alias("err")), "file_id", "left")
                .join(_count_by_file(draft.packs_without_draft(cat.pack_versions, affected), "no_draft"), "file_id", "left")
                .join(_count_by_file(unheld, "unheld"), "file_id", "left")
                .fillna(0, ["packs", "err", "no_draft", "unheld"]))
    status = (F.when(F.col("unheld") > 0, F.lit(C.DRAFT_MISMATCH))
              .when(F.col("packs") == 0, F.lit(C.NOTHING_TO_APPLY))
              .when(F.col("err") > 0, F.lit(C.LATER_VERSION))
              .when(F.col("no_draft") > 0, F.lit(C.NO_DRAFT))
              .otherwise(F.lit(C.PUBLISHED)).cast("int"))
    outcomes = saved(trace_text(affected, per_file.select("file_id", status.alias("status"), "packs")), "outcomes")
    return Judgement(affected, stale, unheld, outcomes)


def file_winners(cat: Catalogue, files: DataFrame, add_packs: DataFrame) -> DataFrame:
    """The rate that each file gives every draft cell it targets on its ADD packs."""
    return draft.winning_rates(draft.target_candidates(cat, draft.proposed_candidates(cat, files, add_packs)))


def draft_prices(cat: Catalogue, winners: DataFrame) -> DataFrame:
    """The change of draft cells to the rates of ``winners``; cells that a draft lacks are left out."""
    return draft.draft_cells(cat).join(winners, list(schemas.CELL_KEY)).select(*schemas.CELL_KEY, "rate", stamp())


def stamp() -> Column:
    """When a change is written."""
    return F.unix_micros(F.current_timestamp()).alias("set_at")


def publish(cat: Catalogue, packs: DataFrame, winners: DataFrame, user: str, now: dt.datetime,
            highest: tuple[int, int] | None = None) -> tuple[dict, dict]:
    """Publish the patched drafts of ``packs`` (file_id, pack_id, effective_at), each named once.

    Returns the rows of every step and the changes to commit. ``winners`` are the files' rates. ``highest``
    is described at ``publish_plan``.
    """
    drafts = draft.draft_cells(cat).join(packs.select("pack_id"), "pack_id", "left_semi")
    winners = winners.join(packs.select("file_id").distinct(), "file_id", "left_semi").drop("file_id")
    patched = draft.patch_cells(drafts.select(*schemas.CELL_KEY, "value"), winners)
    plan = publishing.publish_plan(cat, packs.select("pack_id", "effective_at"), patched, user, now, highest)
    headers = draft.redate_drafts(cat.pack_versions, packs).unionByName(published_rows(plan, "headers"))
    changes = {table: (APPEND, published_rows(plan, step)) for step, table in PUBLISH_STEPS.items()}
    return plan, {**changes, "pack_versions": (REPLACE, headers), "draft_prices": (APPEND, draft_prices(cat, winners))}


def outcome_changes(cat: Catalogue, judgement: Judgement, outcomes: DataFrame) -> dict:
    """The changes that record how files ended: flags on their lines and, last, their status and text."""
    flags = (validate.flags_for(judgement.stale, C.LATER_VERSION)
             .unionByName(validate.flags_for(judgement.unheld, C.DRAFT_MISMATCH)).join(outcomes, "file_id", "left_semi"))
    return {"line_flags": (APPEND, flags),
            "tariff_files": (REPLACE, validate.set_file_status(cat.tariff_files, outcomes.select("file_id", "status", "error_text")))}


def apply_files(cat: Catalogue, files: DataFrame, user: str = DEFAULT_USER, now: dt.datetime | None = None) -> ApplyResult:
    """Judge ``files`` (file_id, effective_at) and publish those that may be; nothing is stored yet.

    Files that publish may not share packs. A package, service or usage code that several ids carry
    is an error.
    """
    now = now or dt.datetime.now().replace(microsecond=0)
    files = saved(files.select("file_id", "effective_at"), "files")
    asked = only_files(cat, files)
    ambiguous = resolve.ambiguous_keys(asked, files).first()
    if ambiguous:
        raise resolve.AmbiguousCode(f"file {ambiguous.file_id}: several catalogue ids carry a code of "
                                    f"{ambiguous.service!r}, {ambiguous.destination!r}")
    highest = publishing.highest_ids(cat)
    cat = only_packs(cat.replace(tariff_lines=asked.tariff_lines).sharing(asked, "staged_services", "latest_version"),
                     resolve.source_packs(asked))
    requests = read_requests(cat, files)
    judgement = judge(cat, requests, files)
    affected = judgement.affected
    add = affected.filter(F.col("action") == "ADD")
    winners = saved(file_winners(cat, files, add.select("file_id", "pack_id")), "winners")
    done = judgement.outcomes.filter(F.col("status") == C.PUBLISHED)
    packs = saved(affected.join(done, "file_id", "left_semi").select("file_id", "pack_id", "effective_at"), "publishing")
    plan, changes = publish(cat, packs, winners, user, now, highest)
    if packs.isEmpty():
        changes = {}
    new_versions = plan["headers"].select("pack_id", F.col("version").alias("new_version"))
    report = (affected.join(new_versions, "pack_id", "left")
              .select("file_id", "pack_id", "action", F.col("version").alias("prior_version"),
                      F.col("valid_from").alias("prior_valid_from"),
                      F.when(F.col("action") == "ADD", F.col("new_version")).alias("new_version")))
    outcomes = (judgement.outcomes.join(report.groupBy("file_id").agg(F.count("new_version").alias("new_versions")), "file_id", "left")
                .fillna(0, ["new_versions"]))
    mismatches = draft.rate_mismatches(cat, files, winners)
    return ApplyResult(judgement, outcomes, report, step_counts(cat, files, judgement, winners, packs, plan), mismatches, plan,
                       winners, cat, changes | outcome_changes(cat, judgement, judgement.outcomes))


def step_counts(cat: Catalogue, files: DataFrame, judgement: Judgement, winners: DataFrame, packs: DataFrame,
                plan: dict[str, DataFrame]) -> DataFrame:
    """(file_id, step, row_count): rows that each step of applying a file flags, patches or adds."""
    patched = winners.join(draft.draft_cells(cat).select(*schemas.CELL_KEY), list(schemas.CELL_KEY))
    by_step = {"stale_lines": judgement.stale, "patched_cells": patched, "mismatch_lines": judgement.unheld,
               **{step: plan[step].join(packs.select("pack_id", "file_id"), "pack_id") for step in PUBLISH_STEPS}}
    steps = F.explode(F.array(*map(F.lit, by_step))).alias("step")
    found = [rows.select("file_id", F.lit(step).alias("step"), F.lit(1).alias("n")) for step, rows in by_step.items()]
    nothing = files.select("file_id", steps).withColumn("n", F.lit(0))
    return (functools.reduce(DataFrame.unionByName, found, nothing)
            .groupBy("file_id", "step").agg(F.sum("n").alias("row_count")))
