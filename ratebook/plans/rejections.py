"""Why pending files would fail, down to the line, pack and price cell.

Every pending file is judged alone on the stored tables, as if it were next in the queue. A file that
isn't in the report would be published.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions import columns as C
from ratebook.operators import draft, resolve, validate
from ratebook.plans import apply as apply_plan
from ratebook.sources.scratch import saved
from ratebook.sources.tables import Catalogue

#: The code of a fault that stops the whole run and leaves its file pending.
STOPS_THE_RUN = 0
COLUMNS = {"file_id": "long", "code": "int", "service": "string", "destination": "string", "pack_id": "long", "zone_id": "long",
           "time_band_id": "long", "rate_type_id": "long", "tier": "int", "tariff": "decimal(10,4)", "draft_value": "decimal(20,8)"}


def _faults(rows: DataFrame, code: int) -> DataFrame:
    """``rows`` as report rows with ``code``; columns that they lack are NULL."""
    return rows.withColumn("code", F.lit(code)).select(*[
        (F.col(name) if name in rows.columns or name == "code" else F.lit(None)).cast(kind).alias(name) for name, kind in COLUMNS.items()])


def rejection_report(cat: Catalogue) -> DataFrame:
    """One row per fault of a pending file, with the columns that name it.

    By code: 10 a source key without mapping; 40 one that gives a target several tariffs; 0 one whose
    catalogue code several ids carry, which stops the run. A file with one of these has no other rows,
    in this order. Then all that hold: 20 a source key and a pack with a later version that it
    reaches; 30 a price, the draft cell that would not hold it and that cell's value; 50 a pack
    without a draft for the file's date; 60 no pack is reached.
    """
    key = ["file_id", *schemas.SOURCE_KEY]
    pending = saved(cat.tariff_files.filter(F.col("status") == C.PENDING).select("file_id", "effective_at"), "pending")
    checks = validate.validate_files(cat.tariff_lines, cat.tariff_mapping, pending)
    valid = saved(pending.join(checks["verdicts"].filter(F.col("status") == C.OPEN), "file_id", "left_semi"), "valid")
    ambiguous = saved(resolve.ambiguous_keys(cat, valid), "ambiguous")
    files = saved(valid.join(ambiguous, "file_id", "left_anti"), "files")

    requests = apply_plan.read_requests(cat, files)
    judgement = apply_plan.judge(cat, requests, files)
    later = judgement.affected.filter(F.col("action") == "ERR").select("file_id", "pack_id")
    stale = (requests.keys.select(*key).join(resolve.known_source_packs(cat), list(schemas.SOURCE_KEY))
             .join(later, ["file_id", "pack_id"], "left_semi"))
    unheld = (draft.unheld_prices(cat, requests.prices, requests.rivals).join(judgement.unheld, key, "left_semi")
              .withColumnRenamed("value", "draft_value"))
    faults = {C.UNMAPPED: checks["unmapped"].select(*key), C.SEVERAL_TARIFFS: checks["conflicts"], STOPS_THE_RUN: ambiguous,
              C.LATER_VERSION: stale, C.DRAFT_MISMATCH: unheld,
              C.NO_DRAFT: draft.packs_without_draft(cat.pack_versions, judgement.affected),
              C.NOTHING_TO_APPLY: files.join(judgement.affected, "file_id", "left_anti").select("file_id")}
    return functools.reduce(DataFrame.unionByName, [_faults(rows, code) for code, rows in faults.items()]).distinct()
