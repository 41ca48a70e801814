"""Publishing one file step by step: headers, zones, entries, elements and prices.

The first step works out everything the file adds, with all new ids, and saves it. The others take
their rows from there, so that children point at their parents' new ids whatever was stored in between.
The last step, whichever it is, also updates the drafts and records how the file ended: then the
tables are the same as after applying the file at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators import draft, validate
from ratebook.plans import apply as apply_plan
from ratebook.sources.scratch import new_work_folder
from ratebook.sources.store import APPEND, REPLACE, Store


def _prepared(store: Store, file_id: int | None, user: str, now: dt.datetime) -> str:
    """Save all that publishing the file changes; returns the folder."""
    cat = store.catalogue()
    result = apply_plan.apply_files(cat, apply_plan.files_frame(cat, [] if file_id is None else [file_id]), user, now)
    folder = new_work_folder(store.spark, "publication")
    packs = result.judgement.affected.join(result.published["headers"].select("pack_id"), "pack_id", "left_semi")
    frames = {**result.published, "packs": packs, "outcomes": result.judgement.outcomes, "line_flags": result.changes["line_flags"][1],
              "draft_prices": apply_plan.draft_prices(result.reached, result.winners.join(packs, "file_id", "left_semi"))}
    for name, rows in frames.items():
        rows.write.parquet(f"{folder}/{name}")
    return folder


def _done(store: Store, file_id: int | None) -> dict[str, str]:
    """The steps of a file that are done, at most five, and the folder they took their rows from."""
    rows = store.read("publish_steps").filter(F.col("file_id") == F.lit(file_id)).collect()
    return {row.step: row.folder for row in rows}


def publish_step(store: Store, file_id: int | None, step: str, user: str, now: dt.datetime) -> DataFrame:
    """Add to its table what one step of publishing the file adds; returns the step's rows.

    Repeating a step adds nothing. A file that may not be published adds no rows.
    """
    spark, done = store.spark, _done(store, file_id)
    folder = next(iter(done.values()), None) or _prepared(store, file_id, user, now)
    prepared = lambda name: spark.read.parquet(f"{folder}/{name}")
    if step not in done:
        table = apply_plan.PUBLISH_STEPS[step]
        rows = apply_plan.published_rows({step: prepared(step)}, step)
        record = spark.range(1).select(F.lit(file_id).alias("file_id"), F.lit(step).alias("step"), F.lit(folder).alias("folder"))
        changes = {table: (APPEND, rows), "publish_steps": (APPEND, record)}
        if step == "headers":
            changes[table] = REPLACE, draft.redate_drafts(store.read(table), prepared("packs")).unionByName(rows)
        if len(done) + 1 == len(apply_plan.PUBLISH_STEPS):
            outcomes = prepared("outcomes").select("file_id", "status", "error_text")
            changes |= {"line_flags": (APPEND, prepared("line_flags")), "draft_prices": (APPEND, prepared("draft_prices").withColumn("set_at", apply_plan.stamp())),
                        "tariff_files": (REPLACE, validate.set_file_status(store.read("tariff_files"), outcomes))}
        store.commit(changes)
    return prepared(step)


def id_map(store: Store, file_id: int | None, user: str, now: dt.datetime) -> DataFrame:
    """(kind, old_id, new_id) of every draft entry and element that publishing the file copies."""
    folder = next(iter(_done(store, file_id).values()), None) or _prepared(store, file_id, user, now)
    return store.spark.read.parquet(f"{folder}/relink")
