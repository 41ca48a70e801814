"""Checks on staged files before anything is applied, and the status updates they make.

Status codes: 10 a line has no mapping, 40 a target gets several tariffs,
2 validated. Lines at NULL or 2 are open; code 10 overwrites any line status,
other codes touch open lines only. Everything is scoped by file id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions import columns as C
from ratebook.operators import resolve
from ratebook.operators.numbering import with_running_total
from ratebook.sources.scratch import saved

TEXT_LIMIT = 256
UNMAPPED_TEXT = "the catalogue has no place for some of the prices"
SEVERAL_TARIFFS_TEXT = "the file gives one catalogue price different values"


def open_lines(lines: DataFrame, file_id: int) -> DataFrame:
    """Lines of one file that are not yet flagged (status NULL or 2); repeats kept."""
    return lines.filter((F.col("file_id") == F.lit(file_id)) & C.is_open())


def conflicting_targets(lines: DataFrame, mapping: DataFrame, files: DataFrame) -> DataFrame:
    """Targets that a file's lines give more than one distinct non-NULL tariff.

    Grouped per file on the seven target columns, NULL tier as its own group.
    Columns: file_id, the target columns, tariff_count.
    """
    return (resolve.expand_lines(lines, mapping, files)
            .groupBy("file_id", *schemas.TARGET_KEY)
            .agg(F.count_distinct("tariff").alias("tariff_count"))
            .filter(F.col("tariff_count") > 1))


def conflicting_sources(lines: DataFrame, mapping: DataFrame, files: DataFrame) -> DataFrame:
    """Source keys aimed at a conflicting target of a file, staged by it or not.

    Target columns match by plain equality, so a NULL-tier conflict gives no source.
    Columns: file_id, service, destination.
    """
    targets = conflicting_targets(lines, mapping, files).select("file_id", *schemas.TARGET_KEY)
    return (resolve.distinct_mapping(mapping)
            .join(targets, list(schemas.TARGET_KEY))
            .select("file_id", "service", "destination").distinct())


def flag_lines(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Set status codes on lines.

    ``flags`` holds (file_id, service, destination, code), one code per key.
    Code 10 overwrites any status; other codes change only open lines.
    """
    f = flags.select("file_id", "service", "destination", F.col("code").alias("_code")).distinct()
    cols = lines.columns
    hit = F.col("_code").isNotNull() & ((F.col("_code") == C.UNMAPPED) | C.is_open())
    return (lines.join(f, ["file_id", "service", "destination"], "left")
            .withColumn("status", F.when(hit, F.col("_code")).otherwise(F.col("status")).cast("int"))
            .select(*cols))


def flags_for(keys: DataFrame, code: int) -> DataFrame:
    return keys.select("file_id", "service", "destination").distinct() \
        .withColumn("code", F.lit(code).cast("int"))


def set_file_status(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Record outcomes (file_id, status, error_text) on the file queue.

    Texts are cut to their first 256 characters; other rows are unchanged.
    """
    o = outcomes.select("file_id", F.col("status").alias("_status"),
                        F.col("error_text").alias("_text"), F.lit(True).alias("_hit"))
    cols = files.columns
    return (files.join(o, "file_id", "left")
            .withColumn("status", F.when(F.col("_hit"), F.col("_status")).otherwise(F.col("status"))
                        .cast("int"))
            .withColumn("error_text", F.when(F.col("_hit"), F.substring(F.col("_text"), 1, TEXT_LIMIT))
                        .otherwise(F.col("error_text")))
            .select(*cols))


def set_one_file_status(files: DataFrame, file_id: int, code: int | None, text: str | None) -> DataFrame:
    """Record one file's outcome code and error text."""
    hit = F.col("file_id") == F.lit(file_id)
    return (files
            .withColumn("status", F.when(hit, F.lit(code).cast("int")).otherwise(F.col("status")))
            .withColumn("error_text", F.when(hit, F.substring(F.lit(text).cast("string"), 1, TEXT_LIMIT))
                        .otherwise(F.col("error_text"))))


class FileNotValidated(LookupError):
    """No single file with the given id has status 2."""


def validated_file(files: DataFrame, file_id: int) -> DataFrame:
    """The one file with this id and status 2: file_id, file_name, effective_at.

    Raises when there is none or several.
    """
    rows = (files.filter((F.col("file_id") == F.lit(file_id)) & (F.col("status") == C.OPEN))
            .select("file_id", "file_name", "effective_at").limit(2).collect())
    if len(rows) != 1:
        raise FileNotValidated(
            f"expected one validated file with id {file_id}, found {'several' if rows else 'none'}")
    return files.sparkSession.createDataFrame(
        rows, "file_id bigint, file_name string, effective_at timestamp_ntz")


def queue_order() -> list:
    return [F.col("effective_at").asc_nulls_last(), F.col("file_id").asc()]


def queued(files: DataFrame) -> DataFrame:
    """``files`` with their position in the queue."""
    return (with_running_total(files, queue_order(), "queue_pos")
            .withColumn("queue_pos", F.col("queue_pos").cast("int")))


def pending_files(files: DataFrame) -> DataFrame:
    """Status-0 files with their 1-based queue position: by date (NULLs last), then id."""
    pending = files.filter(F.col("status") == C.PENDING).select("file_id", "file_name", "effective_at")
    return queued(pending)


def requeue_stranded_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return validated-but-unfinished files (status 2) to the queue.

    Returns (queue, files): the queue lists files at 0 or 2 with was_stranded
    and queue_pos; ``files`` is the queue table with 2 rewritten to 0.
    """
    queue = queued(files.filter(F.col("status").isin(C.PENDING, C.OPEN))
                   .select("file_id", "file_name", "effective_at",
                           (F.col("status") == C.OPEN).alias("was_stranded")))
    updated = files.withColumn(
        "status", F.when(F.col("status") == C.OPEN, F.lit(C.PENDING)).otherwise(F.col("status")))
    return queue, updated


def suspect_keys(lines: DataFrame, mapping: DataFrame, files: DataFrame, shared: DataFrame) -> DataFrame:
    """Source keys of the files' lines that may be faulty: without mapping, priced twice or leading to a shared target.

    ``shared`` holds the mapping rows of targets that several source keys lead to. Lines are sent around once, by
    source key: repeats within a file and the mapping of a key are then in one place. Columns: file_id, service,
    destination, lines, lowest, highest (tariff), tiered (whether a target has a tier; NULL without mapping), is_shared.
    """
    key = ["file_id", *schemas.SOURCE_KEY]
    known = (mapping.groupBy(*schemas.SOURCE_KEY).agg(F.bool_or(F.col("tier").isNotNull()).alias("tiered"))
             .join(shared.select(*schemas.SOURCE_KEY, F.lit(True).alias("is_shared")).distinct(), list(schemas.SOURCE_KEY), "left")
             .fillna(False, ["is_shared"]))
    # Few keys repeat, so grouping before the lines are sent would only fill memory.
    keys = (resolve.file_lines(lines, files).select(*key, "tariff").repartition(*schemas.SOURCE_KEY).groupBy(*key)
            .agg(F.count("*").alias("lines"), F.min("tariff").alias("lowest"), F.max("tariff").alias("highest")))
    return (keys.join(known.hint("merge"), list(schemas.SOURCE_KEY), "left")
            .filter("tiered IS NULL OR is_shared OR (tiered AND lowest <> highest)"))


def conflict_keys(suspects: DataFrame, shared: DataFrame) -> DataFrame:
    """Distinct (file_id, service, destination) of lines that reach a target with several tariffs in their file.

    Only two things can give a target several tariffs: a source key that the file prices twice, or a
    target that several source keys share, so that lines fan out to those alone. Targets without a
    tier never conflict. ``suspects`` are those of ``suspect_keys``.
    """
    reaching = suspects.filter("is_shared").join(shared, list(schemas.SOURCE_KEY))
    contested = (reaching.groupBy("file_id", *schemas.TARGET_KEY)
                 .agg(F.min("lowest").alias("_lowest"), F.max("highest").alias("_highest")).filter("_lowest <> _highest"))
    return (reaching.join(contested, ["file_id", *schemas.TARGET_KEY], "left_semi")
            .select("file_id", *schemas.SOURCE_KEY)
            .unionByName(suspects.filter("tiered AND lowest <> highest").select("file_id", *schemas.SOURCE_KEY)).distinct())


def validate_files(lines: DataFrame, mapping: DataFrame, files: DataFrame) -> dict[str, DataFrame]:
    """Validate a set of files against the mapping.

    Returns frames: ``verdicts`` (file_id, status, unmapped_lines, conflict_keys, error_text),
    ``unmapped`` (keys whose lines to flag 10) and ``conflicts`` (keys whose open lines to flag 40, only for files
    that are not already rejected with 10). Faulty lines are found once and saved.
    """
    file_ids = files.select("file_id").distinct()
    targets = resolve.distinct_mapping(mapping).filter(F.col("tier").isNotNull())
    several = targets.groupBy(*schemas.TARGET_KEY).agg(F.count("*").alias("_sources")).filter("_sources > 1")
    shared = saved(targets.join(several, list(schemas.TARGET_KEY), "left_semi"), "shared-targets")
    suspects = saved(suspect_keys(lines, mapping, file_ids, shared), "suspects")
    unmapped = suspects.filter("tiered IS NULL").select("file_id", *schemas.SOURCE_KEY, "lines")
    unmapped_counts = unmapped.groupBy("file_id").agg(F.sum("lines").alias("unmapped_lines"))
    conflicts = saved(conflict_keys(suspects.join(unmapped_counts, "file_id", "left_anti"), shared), "conflicts")
    key_counts = conflicts.groupBy("file_id").agg(F.count("*").alias("conflict_keys"))

    status = (F.when(F.col("unmapped_lines") > 0, F.lit(C.UNMAPPED))
              .when(F.col("conflict_keys") > 0, F.lit(C.SEVERAL_TARIFFS))
              .otherwise(F.lit(C.OPEN)))
    text = (F.when(F.col("unmapped_lines") > 0, F.lit(UNMAPPED_TEXT))
            .when(F.col("conflict_keys") > 0, F.lit(SEVERAL_TARIFFS_TEXT)))
    verdicts = (file_ids.join(unmapped_counts, "file_id", "left").join(key_counts, "file_id", "left")
                .fillna(0, ["unmapped_lines", "conflict_keys"])
                .select("file_id", status.cast("int").alias("status"), "unmapped_lines", "conflict_keys",
                        text.alias("error_text")))
    return {"verdicts": verdicts, "unmapped": unmapped, "conflicts": conflicts}


def apply_validation(lines: DataFrame, files_table: DataFrame, result: dict[str, DataFrame]):
    """Flag lines and record verdicts; returns (lines, files)."""
    flags = flags_for(result["unmapped"], C.UNMAPPED).unionByName(
        flags_for(result["conflicts"], C.SEVERAL_TARIFFS))
    new_lines = flag_lines(lines, flags)
    new_files = set_file_status(files_table, result["verdicts"].select("file_id", "status", "error_text"))
    return new_lines, new_files
