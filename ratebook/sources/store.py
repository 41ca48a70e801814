"""Tables that runs change, with one plain folder of Parquet per run.

Layout::

    <root>/run-000001/pack_versions.parquet        the whole table, as the run left it
    <root>/run-000001/rate_entries-added.parquet   rows that the run added
    <root>/run-000001/_FINISHED                    written last

Single changes to the two largest tables are kept beside them: ``line_flags`` sets the status of staged
lines and ``draft_prices`` the value of draft cells. Reading applies them, so a run writes only what it
changes; ``merge_changes`` rewrites both tables now and then.

Tables that no run changed are read from the folder ``base``, which is never written. A run writes
the file queue last of its tables; a run without ``_FINISHED`` was stopped and is ignored, so doing
it again repairs it. One writer at a time is assumed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.operators import draft, validate
from ratebook.sources import tables
from ratebook.sources.scratch import new_work_folder
from ratebook.sources.tables import Catalogue

APPEND = "append"
REPLACE = "replace"
WHOLE, ADDED, FINISHED = ".parquet", "-added.parquet", "_FINISHED"


class Store:
    """The tables below ``base`` as changed by the runs ``earlier`` and then by those below ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None, earlier: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.earlier = earlier
        self._known: dict[str, bool] = {}  # whether base has a table, whose schema was checked then

    def trial(self) -> "Store":
        """A store with the same tables, whose changes leave this one as it is."""
        return Store(self.spark, new_work_folder(self.spark, "trial"), self.base, tuple(self._runs()))

    # Reading -------------------------------------------------------------
    def _listed(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(str(f.getPath()) for f in found or ())

    def _runs(self) -> list[str]:
        """Folders of finished runs, oldest first."""
        return [*self.earlier, *(f.rsplit("/", 1)[0] for f in self._listed(f"{self.root}/run-*/{FINISHED}"))]

    def _in_base(self, name: str) -> bool:
        if name not in self._known:
            path = tables.table_path(self.base, name) if self.base else None
            self._known[name] = bool(path and self._listed(path))
            if self._known[name]:
                tables.read_parquet(self.spark, [path], name)
        return self._known[name]

    def _paths(self, name: str, files: list[str]) -> list[str]:
        paths = [tables.table_path(self.base, name)] if self._in_base(name) else []
        for file in files:
            if file.endswith(f"/{name}{WHOLE}"):
                paths = [file]
            elif file.endswith(f"/{name}{ADDED}"):
                paths.append(file)
        return paths

    def _files(self) -> list[str]:
        return [file for run in self._runs() for file in self._listed(f"{run}/*.parquet")]

    def read(self, name: str) -> DataFrame:
        """The table as the last finished run left it, with its declared schema."""
        return self._read(name, self._files())

    def _read(self, name: str, files: list[str]) -> DataFrame:
        paths, declared = self._paths(name, files), schemas.TABLES[name]
        if not paths:
            return tables.empty_table(self.spark, name)
        rows = self.spark.read.schema(declared).parquet(*paths).select(*declared.fieldNames())
        kept_beside = {"tariff_lines": "line_flags", "rate_params": "draft_prices"}.get(name)
        if not kept_beside or not self._paths(kept_beside, files):
            return rows
        changes = self._read(kept_beside, files)
        if name == "tariff_lines":
            # A line without mapping keeps that code, the lowest, whatever else is found.
            return validate.flag_lines(rows, changes.groupBy("file_id", *schemas.SOURCE_KEY).agg(F.min("code").alias("code")))
        return draft.patch_cells(rows, changes.groupBy(*schemas.CELL_KEY).agg(F.max_by("rate", "set_at").alias("rate")))

    def catalogue(self) -> Catalogue:
        files = self._files()
        return tables.catalogue_of(lambda name: self._read(name, files))

    # Writing -------------------------------------------------------------
    def commit(self, changes: dict[str, tuple[str, DataFrame]]) -> str:
        """Store the changes of one run; returns its folder.

        ``changes`` maps a table name to (APPEND or REPLACE, rows). Rows are written in their declared
        column order; an empty frame replaces a table with nothing.
        """
        started = self._listed(f"{self.root}/run-*")
        number = int(started[-1].rsplit("-", 1)[1]) + 1 if started else 1
        run = f"{self.root}/run-{number:06d}"

        def write(name: str) -> None:
            mode, rows = changes[name]
            declared = schemas.TABLES[name]
            (rows.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
             .write.parquet(f"{run}/{name}{ADDED if mode == APPEND else WHOLE}"))

        # Tables are written side by side, as most changes are small; the file queue comes after them.
        with ThreadPoolExecutor(len(changes)) as pool:
            list(pool.map(write, changes.keys() - {"tariff_files"}))
        if "tariff_files" in changes:
            write("tariff_files")
        # The marker makes all of it visible at once.
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{run}/{FINISHED}")
        done.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(done).close()
        return run

    def merge_changes(self) -> None:
        """Write flags and draft prices that are kept beside their tables into them."""
        files, merged = self._files(), {}
        for name, beside in (("tariff_lines", "line_flags"), ("rate_params", "draft_prices")):
            if self._paths(beside, files) and not self._read(beside, files).isEmpty():
                merged |= {name: (REPLACE, self._read(name, files)), beside: (REPLACE, tables.empty_table(self.spark, beside))}
        if merged:
            self.commit(merged)
