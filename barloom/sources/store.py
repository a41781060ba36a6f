"""Versioned tables with atomic commits.

Every write goes to a new version folder, such as ``<table>/v000001``, and becomes visible only once its
``_COMMIT`` file exists. Readers use the latest committed version, so a failed job leaves the previous version
readable and a job can overwrite the table it is reading. Only one writer per table is supported.

A run deletes the versions it wrote once neither the current nor the previous commit references them. It never
deletes versions written by another run; use ``superseded`` to list those.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.errors import NoDataError
from barloom.operators.bars import latest_versions
from barloom.operators.columns import ColumnGroups, pack_columns, unpack_columns
from barloom.session import temporary_write_conf, run_concurrently
from barloom.sources.csv_panel import csv_reader, csv_writer
from barloom.sources.folders import Folder
from barloom.sources.landing import validate_schema
from barloom.sources.scratch import (
    DENSE_PAGES,
    parquet_writer,
    create_scratch_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

COMMIT_FILE = "_COMMIT"
PREVIEW_ROWS = 50
# Compaction threshold: the maximum number of parts in a merge-on-read table.
MAX_PARTS = 8
# Lookups of up to this many symbols push down an IN filter, which lets Parquet skip other symbols' pages.
MAX_NAMED_SYMBOLS = 1000

# Callables that each build one batch of a table's rows.
BatchBuilders = Sequence[Callable[[], DataFrame]]

_folders_written_this_run: dict[str, list[Folder]] = defaultdict(list)


class Table:
    """A versioned Parquet or CSV table that is overwritten atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._last_commit() is not None

    def tag(self) -> str | None:
        """Return the tag of the current version, if any."""
        return (self._last_commit() or {}).get("tag")

    def locations(self) -> list[str]:
        """Return the data paths of the current version, for use by external readers."""
        return [f"{self.folder.path}/{part}" for part in self._current()["parts"]]

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions that a retention policy may delete."""
        parts = self._current()["parts"]
        unused = (
            name
            for name in map(_version_name, self._versions())
            if name < parts[-1] and name not in parts
        )
        return [f"{self.folder.path}/{name}" for name in unused]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version. If ``schema`` is given, validate and select only its columns."""
        df = self._rows(self._current())
        return (
            df
            if schema is None
            else df.to(validate_schema(df.schema, schema, self.folder.path))
        )

    def replace(
        self,
        data: DataFrame | BatchBuilders,
        *,
        csv: bool = False,
        tag: str | None = None,
        if_empty: str | None = None,
        packs: ColumnGroups | None = None,
        dense: bool = False,
    ) -> DataFrame:
        """Overwrite the table and read it back. If ``if_empty`` is set, empty data raises with that message.

        Parquet compresses each column independently, so columns that share values are much smaller when grouped
        in ``packs``: each group is stored as one array column and unpacked on read.
        ``dense`` trades slower writes for higher compression. Both options are lossless.

        If ``data`` is a sequence of batch builders, batches are written sequentially, and each batch's scratch tables
        and shuffle files are cleaned up before the next starts. The commit happens only after all are written.
        """
        part = None
        for build_batch in [lambda: data] if isinstance(data, DataFrame) else data:
            with scratch_scope():
                batch_df = build_batch()
                stored_df = pack_columns(batch_df, packs) if packs else batch_df
                part = self._write(stored_df, csv, dense, part)
        commit = {
            "schema": stored_df.schema.jsonValue(),
            "parts": [part],
            "csv": csv,
            "tag": tag,
        }
        if packs:
            commit |= {"packs": dict(packs), "columns": batch_df.columns}
        if if_empty and self._rows(commit).isEmpty():
            raise NoDataError(if_empty)
        return self._commit(commit)

    def _versions(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self.folder.names()
            if re.fullmatch(r"v[0-9]{6,}", name)
        )

    def _last_commit(self) -> dict | None:
        for version in reversed(self._versions()):
            if commit_json := self.folder.read_text(
                f"{_version_name(version)}/{COMMIT_FILE}"
            ):
                return json.loads(commit_json)
        return None

    def _current(self) -> dict:
        if commit := self._last_commit():
            return commit
        raise NoDataError(f"no finished table in {self.folder.path}")

    def _writer(self, df: DataFrame, csv: bool) -> DataFrameWriter:
        return csv_writer(df) if csv else parquet_writer(df)

    def _write(
        self,
        df: DataFrame,
        csv: bool = False,
        dense: bool = False,
        part: str | None = None,
    ) -> str:
        part = part or self._new_part()
        with temporary_write_conf(df.sparkSession):
            writer = self._writer(df, csv).options(**(DENSE_PAGES if dense else {}))
            writer.mode("append").save(f"{self.folder.path}/{part}")
        return part

    def _new_part(self) -> str:
        name = _version_name(max(self._versions(), default=0) + 1)
        _folders_written_this_run[self.folder.path].append(
            (self.folder / name).create()
        )
        return name

    def _commit(self, commit: dict) -> DataFrame:
        previous_commit = self._last_commit() or commit
        referenced_paths = {
            f"{self.folder.path}/{part}"
            for part in (*previous_commit["parts"], *commit["parts"])
        }
        (self.folder / commit["parts"][-1]).write_text(COMMIT_FILE, json.dumps(commit))
        log.info("saved %s/%s", self.folder.path, commit["parts"][-1])
        written_folders = _folders_written_this_run[self.folder.path]
        for stale_folder in [
            folder for folder in written_folders if folder.path not in referenced_paths
        ]:
            stale_folder.discard()
            written_folders.remove(stale_folder)
        return self._rows(commit)

    def _rows(self, commit: dict) -> DataFrame:
        return self._scan(commit, commit["parts"][0])

    def _scan(self, commit: dict, part: str) -> DataFrame:
        reader = (
            csv_reader(self.spark)
            if commit["csv"]
            else self.spark.read.format("parquet")
        )
        stored_df = reader.schema(StructType.fromJson(commit["schema"])).load(
            f"{self.folder.path}/{part}"
        )
        return (
            unpack_columns(stored_df, commit["packs"], commit["columns"])
            if "packs" in commit
            else stored_df
        )


class MergedTable(Table):
    """A merge-on-read Parquet table with one row per ``key``. An upsert writes only the incoming rows.

    Each merge appends a part. Reads deduplicate by key, keeping the row with the highest ``recency`` (by default,
    the one merged last). Parts are sorted by the key, whose first column is the symbol. Compaction combines parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        recency: str = "part_no",
    ):
        super().__init__(spark, path)
        self._key, self._recency = list(key), recency

    def merge(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the updated table."""
        if not (commit := self._last_commit()):
            return self.replace(df)
        return self._commit(commit | {"parts": [*commit["parts"], self._write(df)]})

    def newest_part(self) -> DataFrame:
        """Return the rows of the latest merge, plus any that have since been compacted into the same part."""
        commit = self._current()
        return self._scan(commit, commit["parts"][-1])

    def versions_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return all row versions, with ``part_no``, for joining to ``lookup_df``. May include other symbols."""
        versions_df = self._all_versions(self._current())
        symbol_col = self._key[0]
        symbols = [
            row[0]
            for row in lookup_df.select(symbol_col)
            .distinct()
            .take(MAX_NAMED_SYMBOLS + 1)
        ]
        return (
            versions_df.where(F.col(symbol_col).isin(symbols))
            if len(symbols) <= MAX_NAMED_SYMBOLS
            else versions_df
        )

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate row versions, keeping the latest for each key."""
        return latest_versions(versions_df, self._key, self._recency).select(
            versions_df.drop("part_no").columns
        )

    def compact(self, max_parts: int = MAX_PARTS) -> None:
        """Compact the newest parts into one if the table has more than ``max_parts``.

        Compaction is size-tiered: an older part is included only once the newer parts together reach its size, so
        each row is rewritten only a logarithmic number of times.
        """
        commit = self._current()
        if len(parts := commit["parts"]) <= max_parts:
            return
        sizes = [(self.folder / part).size() for part in parts]
        cutoff = max_parts - 1
        while cutoff and sizes[cutoff - 1] <= sum(sizes[cutoff:]):
            cutoff -= 1
        self._commit(
            commit
            | {
                "parts": [
                    *parts[:cutoff],
                    self._write(self._rows(commit | {"parts": parts[cutoff:]})),
                ]
            }
        )

    def _writer(self, df: DataFrame, csv: bool) -> DataFrameWriter:
        # Spark skips this shuffle if the data is already partitioned by symbol, as a computed panel is.
        return super()._writer(
            df.repartition(self._key[0]).sortWithinPartitions(self._key), csv
        )

    def _all_versions(self, commit: dict) -> DataFrame:
        part_dfs = (
            self._scan(commit, part).withColumn("part_no", F.lit(i))
            for i, part in enumerate(commit["parts"])
        )
        return reduce(DataFrame.unionByName, part_dfs)

    def _rows(self, commit: dict) -> DataFrame:
        return (
            super()._rows(commit)
            if len(commit["parts"]) == 1
            else self.resolve(self._all_versions(commit))
        )


def _version_name(number: int) -> str:
    return f"v{number:06}"


class Outputs:
    """The output directory for a job's tables and reports. Defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/")
            if path
            else create_scratch_folder(spark, "outputs").path
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.path}/{name}")

    def merged(
        self, name: str, key: Sequence[str], recency: str = "part_no"
    ) -> MergedTable:
        """Return a handle to the named merge-on-read table."""
        return MergedTable(self.spark, f"{self.path}/{name}", key, recency)

    def stage(
        self,
        name: str,
        tag: str,
        build_fn: Callable[[], DataFrame | BatchBuilders],
        schema: str | None = None,
        packs: ColumnGroups | None = None,
        *,
        dense: bool = False,
    ) -> DataFrame:
        """Read a cached stage, building and saving it first unless its stored tag matches ``tag``."""
        table = self._stage_table(name, tag)
        if table.tag() == tag:
            log.info("%s is up to date", name)
        else:
            table.replace(build_fn(), tag=tag, packs=packs, dense=dense)
        return table.read(schema)

    def _stage_table(self, name: str, tag: str) -> Table:
        return self.table(name)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        return self.table(name).replace(df)

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several Parquet tables concurrently."""
        return self._each(self.save, tables)

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV table, including a header row, and read it back."""
        return self.table(name).replace(df, csv=True)

    def report(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Save the full report under ``reports/`` and log a preview of its first rows."""
        saved_df = self.table(f"reports/{name}").replace(df, tag=tag)
        if log.isEnabledFor(logging.INFO):
            preview = saved_df.limit(PREVIEW_ROWS).toPandas()
            log.info(
                "%s\n%s",
                name,
                "(none)" if preview.empty else preview.to_string(index=False),
            )
        return saved_df

    def report_all(self, **reports: DataFrame) -> dict[str, DataFrame]:
        """Save several reports concurrently."""
        return self._each(self.report, reports)

    def _each(
        self,
        write_fn: Callable[[str, DataFrame], DataFrame],
        tables: dict[str, DataFrame],
    ) -> dict[str, DataFrame]:
        saved_dfs = run_concurrently(
            self.spark, [partial(write_fn, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, saved_dfs, strict=True))


class StageCache(Outputs):
    """Job outputs that cache each stage per tag, so runs with different settings can reuse common stages."""

    def _stage_table(self, name: str, tag: str) -> Table:
        return self.table(f"{name}/{tag}")
