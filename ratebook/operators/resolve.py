"""From staged lines to catalogue ids: the mapping, code lookups and pack reach.

Source keys (service, destination) compare as exact text; ``'*'`` is a literal
destination, not a wildcard. Every operator here works on a set of files at
once: ``files`` is a DataFrame with a ``file_id`` column (and ``effective_at``
where dates matter), so the same plan serves one file or a batch of files.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions import columns as C
from ratebook.operators import versions

# Catalogue code kinds and the mapping column each one resolves.
CODE_KINDS = (
    ("package", "package_code", "package_id"),
    ("service", "service_code", "service_id"),
    ("usage", "usage_code", "usage_id"),
    ("zone", "zone_name", "zone_id"),
    ("time_band", "time_band_name", "time_band_id"),
    ("rate_type", "rate_type_code", "rate_type_id"),
)
LINK_KINDS = CODE_KINDS[:3]


#: Keys that are no more than this are sent to every executor; they take a few MB each time.
FEW_KEYS = 100_000


class AmbiguousCode(RuntimeError):
    """A code that several catalogue ids carry was needed for a lookup."""


def distinct_mapping(mapping: DataFrame) -> DataFrame:
    """The mapping's nine columns with repeated rows removed (NULL tier equals NULL tier)."""
    return mapping.select(*schemas.MAPPING_COLUMNS).distinct()


def codes_of(catalogue_codes: DataFrame, kind: str, code_col: str, id_col: str) -> DataFrame:
    return (catalogue_codes.filter(F.col("kind") == kind)
            .select(F.col("code").alias(code_col), F.col("code_id").alias(id_col)))


def resolve_codes(mapping: DataFrame, catalogue_codes: DataFrame) -> DataFrame:
    """Turn the six codes of each distinct mapping row into catalogue ids.

    Inner joins: a row with an unknown code drops out; a code carried by
    several ids gives one row per id.
    """
    df = distinct_mapping(mapping)
    for kind, code_col, id_col in CODE_KINDS:
        df = df.join(codes_of(catalogue_codes, kind, code_col, id_col), code_col)
    return df.select("service", "destination", "package_id", "service_id", "usage_id", "zone_id",
                     "time_band_id", "rate_type_id", "tier").distinct()


def code_id_counts(catalogue_codes: DataFrame, kind: str, code_col: str) -> DataFrame:
    """(code, number of distinct ids, smallest id) for one kind of code."""
    return (catalogue_codes.filter(F.col("kind") == kind)
            .groupBy(F.col("code").alias(code_col))
            .agg(F.count_distinct("code_id").alias(f"_{code_col}_n"),
                 F.min("code_id").alias(f"_{code_col}_id")))


def unique_id(kind: str, code_col: str) -> Column:
    """The id looked up for a code, raising an error when several ids carry it.

    Evaluated after the lookup join, so only codes actually needed can fail.
    """
    message = F.concat(F.lit(f"ambiguous {kind} code '"), F.col(code_col),
                       F.lit("' is carried by several catalogue ids"))
    return (F.when(F.col(f"_{code_col}_n") > 1, F.raise_error(message))
            .otherwise(F.col(f"_{code_col}_id")).cast("long"))


def file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Staged lines of the given files; lines with NULL file_id belong to no file."""
    return lines.join(files.select("file_id"), "file_id", "left_semi")


def expand_lines(lines: DataFrame, mapping: DataFrame, files: DataFrame) -> DataFrame:
    """Fan each line of the files out to every mapping target of its source key.

    One row per line and distinct mapping row; repeated lines repeat.
    """
    return (file_lines(lines, files).select("file_id", "service", "destination", "tariff")
            .join(distinct_mapping(mapping), list(schemas.SOURCE_KEY)))


def keys_with_codes(lines: DataFrame, mapping: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct (file_id, service, destination) of the files' lines with the codes that decide their packs.

    A key fans out to its distinct codes here, not to every zone it covers.
    """
    codes = mapping.select(*schemas.SOURCE_KEY, "package_code", "service_code", "usage_code").distinct()
    keys = file_lines(lines, files).select("file_id", *schemas.SOURCE_KEY).distinct()
    return keys.join(codes, list(schemas.SOURCE_KEY))


def lookup_unique(lines: DataFrame, mapping: DataFrame, catalogue_codes: DataFrame,
                  files: DataFrame) -> DataFrame:
    """Package, service and usage ids of the mapping rows the files' lines reach.

    No match gives NULL; a code with several ids fails the query.
    Columns: file_id, package_code, service_code, usage_code and the three ids.
    """
    codes = (keys_with_codes(lines, mapping, files)
             .select("file_id", "package_code", "service_code", "usage_code").distinct())
    for kind, code_col, _ in LINK_KINDS:
        codes = codes.join(code_id_counts(catalogue_codes, kind, code_col), code_col, "left")
    return codes.select("file_id", "package_code", "service_code", "usage_code",
                        *[unique_id(kind, code_col).alias(id_col) for kind, code_col, id_col in LINK_KINDS])


def link_packs(keyed: DataFrame, plan_links: DataFrame, map_versions: DataFrame) -> DataFrame:
    """Attach pack_id through current plan links on package, service and usage ids."""
    links = (versions.current_plan_links(plan_links, map_versions)
             .select("package_id", "service_id", "usage_id", "pack_id"))
    return keyed.join(links, ["package_id", "service_id", "usage_id"])


def reached_packs(cat, files: DataFrame) -> DataFrame:
    """(file_id, pack_id) for every pack the files' lines reach through current plan links.

    A code carried by several ids is an error.
    """
    keyed = lookup_unique(cat.tariff_lines, cat.tariff_mapping, cat.catalogue_codes, files)
    return (link_packs(keyed, cat.plan_links, cat.map_versions)
            .select("file_id", "pack_id").distinct())


def only(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The ``rows`` whose columns ``on`` occur in ``keys``, which should be saved as it is counted first.

    Few keys go to every executor, so that the rows, however many, stay where they are read.
    """
    keys = keys.select(*on)
    return rows.join(F.broadcast(keys) if keys.count() <= FEW_KEYS else keys.hint("merge"), on, "left_semi")


def pack_codes(cat, packs: DataFrame) -> DataFrame:
    """Distinct (package_code, service_code, usage_code) of mapping rows that lead to ``packs`` (pack_id)."""
    codes = versions.current_plan_links(cat.plan_links, cat.map_versions).join(packs, "pack_id", "left_semi")
    for kind, code_col, id_col in LINK_KINDS:
        codes = codes.join(codes_of(cat.catalogue_codes, kind, code_col, id_col), id_col)
    return codes.select(*[code_col for _, code_col, _ in LINK_KINDS]).distinct()


def source_packs(cat) -> DataFrame:
    """Distinct (service, destination, pack_id): the packs a source key reaches; several ids match each."""
    keyed = cat.tariff_mapping.select(*schemas.SOURCE_KEY, "package_code", "service_code", "usage_code").distinct()
    for kind, code_col, id_col in LINK_KINDS:
        keyed = keyed.join(codes_of(cat.catalogue_codes, kind, code_col, id_col), code_col)
    return (link_packs(keyed, cat.plan_links, cat.map_versions)
            .select(*schemas.SOURCE_KEY, "pack_id").distinct())


def known_source_packs(cat) -> DataFrame:
    """``source_packs``, worked out once for ``cat`` and joined by sorting: a copy for every executor would fill the driver."""
    return cat.derived("source_packs", lambda: source_packs(cat)).hint("merge")


def ambiguous_keys(cat, files: DataFrame) -> DataFrame:
    """Distinct (file_id, service, destination) whose package, service or usage code several ids carry."""
    keys, found = keys_with_codes(cat.tariff_lines, cat.tariff_mapping, files), []
    for kind, code_col, _ in LINK_KINDS:
        several = code_id_counts(cat.catalogue_codes, kind, code_col).filter(F.col(f"_{code_col}_n") > 1)
        found.append(keys.join(several, code_col, "left_semi").select("file_id", *schemas.SOURCE_KEY))
    return functools.reduce(DataFrame.unionByName, found).distinct()


def affected_packs(cat, files: DataFrame) -> DataFrame:
    """Packs each file reaches, with the latest published version, its date and the action.

    ``files`` carries file_id and effective_at. Packs without a published
    version drop out. action is 'ERR' when that version starts after the
    file's date, else 'ADD'.
    """
    return with_action(cat, reached_packs(cat, files), files)


def with_action(cat, reach: DataFrame, files: DataFrame) -> DataFrame:
    """``affected_packs`` for packs that are known to be reached (file_id, pack_id)."""
    latest = cat.derived("latest_version", lambda: versions.latest_version(cat.pack_versions)).select(
        "pack_id", F.col("latest_version").alias("version"), "valid_from")
    return (reach.join(latest, "pack_id")
            .join(files.select("file_id", "effective_at"), "file_id")
            .select("file_id", "pack_id", "version", "valid_from", "effective_at",
                    C.pack_action(F.col("valid_from"), F.col("effective_at")).alias("action")))


def unmapped_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Lines with a file id whose source key has no mapping row; repeats kept."""
    keys = mapping.select(*schemas.SOURCE_KEY).distinct()
    return (lines.filter(F.col("file_id").isNotNull())
            .join(keys, list(schemas.SOURCE_KEY), "left_anti")
            .select(*lines.columns))


def staged_services(lines: DataFrame) -> DataFrame:
    """Services staged by any line of any file (lines with NULL file_id are ignored)."""
    return lines.filter(F.col("file_id").isNotNull()).select("service").distinct()


def overlay_staged(lines: DataFrame, mapping: DataFrame, files: DataFrame) -> DataFrame:
    """Overlay rows for mapping keys that the files stage: one per line, with its tariff."""
    return (expand_lines(lines, mapping, files)
            .select("file_id", *schemas.MAPPING_COLUMNS, "tariff")
            .withColumn("staged", F.lit(True)))


def overlay_unstaged(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Overlay rows for mapping rows whose service no line of any file stages.

    These rows carry no tariff, so the cell is reset to its published value.
    They do not depend on the file.
    """
    return (distinct_mapping(mapping)
            .join(staged_services(lines), "service", "left_anti")
            .withColumn("tariff", F.lit(None).cast(schemas.TARIFF))
            .withColumn("staged", F.lit(False)))


def overlay_lines(lines: DataFrame, mapping: DataFrame, file_id: int) -> DataFrame:
    """Lay one file's staged tariffs over the whole mapping.

    For each distinct mapping row: the file's lines with that source key
    (staged, tariff possibly NULL); else, when no line of any file has the
    service, one row without tariff (the cell resets to its published value);
    else no row, so an earlier draft edit stays.
    """
    files = lines.sparkSession.range(1).select(F.lit(file_id).cast("long").alias("file_id"))
    staged = overlay_staged(lines, mapping, files).drop("file_id")
    return staged.unionByName(overlay_unstaged(lines, mapping)).distinct()
