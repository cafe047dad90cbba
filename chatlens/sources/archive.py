"""Versioned Parquet tables with atomic multi-table commits.

A job writes its rows to new folders and then publishes a small versioned manifest that lists the folders of
every table. Readers use the latest manifest. Nothing is overwritten or deleted, so an interrupted job leaves
the tables unchanged, and a DataFrame read before a commit stays valid after it.

Streaming writes would accumulate small folders, so commits periodically merge recent ones into their own
output (tiered compaction). This bounds the folder count without rewriting the bulk of a table.

This provides the few Delta Lake or Iceberg features that the jobs need, without the extra jars.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.schemas import Table
from chatlens.session import run_concurrently
from chatlens.sources.folders import HadoopFolder
from chatlens.sources.key_filter import KeyFilter
from chatlens.sources.scratch import ScratchFolder

Changes = Mapping[Table, DataFrame]

# Compaction threshold: this many folders with the same commit count are merged into one.
FOLD_AT = 16

_MANIFEST_FILE = "contents.json"
_COMPACTED = "-compact-"


class ConcurrentCommitError(RuntimeError):
    """Another job changed the archive after this one opened it. No changes were applied; retry the job."""


class _Part(NamedTuple):
    path: str
    mode: str
    version: int
    commits: int = 1


class Archive:
    """A snapshot of the tables under ``path``, as of the latest version when opened or this instance's last commit.

    Jobs that work on the archive store their intermediate results in its ``scratch`` folder.
    """

    def __init__(
        self, spark: SparkSession, path: str, scratch: ScratchFolder | None = None
    ):
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self.path = self._folder.uri
        self.scratch = scratch or ScratchFolder(spark)
        self.version = self._newest_version()
        manifest_path = f"{_version_folder(self.version)}/{_MANIFEST_FILE}"
        manifest = (
            json.loads(self._folder.read_text(manifest_path)) if self.version else {}
        )
        self._parts = {
            name: [_Part(*part) for part in parts]
            for name, parts in manifest.get("tables", {}).items()
        }
        self.marks: dict[str, int] = manifest.get("marks", {})

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self._current(table, lambda df: df)

    def read_sorted(self, table: Table, sort_cols: Sequence[str]) -> DataFrame:
        """Return the current rows, range-partitioned and sorted by ``sort_cols``.

        The sort columns must include the key and must not be revisable. Revisions are sorted along with their
        rows instead of joined to them, so full rows are shuffled only once.
        """
        if not (parts := self._parts_of(table, "revise")):
            return (
                self.read(table)
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
            )
        key, df = list(table.key), self._stored(table)
        revisions_df = _latest_per_key(
            self._scan(table, parts), key, table.revisable
        ).join(df.select(*sort_cols), key)
        combined_df = df.unionByName(
            revisions_df, allowMissingColumns=True
        ).repartitionByRange(*sort_cols)
        latest_revision = F.max("newest").over(Window.partitionBy(*sort_cols))
        paired_df = combined_df.withColumns(
            {"is_row": F.isnull("newest"), "newest": latest_revision}
        ).where("is_row")
        return _apply_revisions(paired_df, table).sortWithinPartitions(*sort_cols)

    def lookup(
        self, table: Table, batch_df: DataFrame, key: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows whose key, or the given key prefix, occurs in the batch.

        Stored rows and their changes are filtered before they are merged, so the cost scales with the batch size.
        """
        return self._current(table, KeyFilter(batch_df, key or table.key))

    def state_where(self, table: Table, condition: Column | str) -> DataFrame:
        """Return the key and revisable columns of the current rows that match a condition on those columns.

        Stored rows and revisions are filtered separately, so only the matching stored rows are shuffled.
        """
        key = list(table.key)
        df = self._stored(table).select(*key, *table.revisable).where(condition)
        if not (parts := self._parts_of(table, "revise")):
            return df
        revisions_df = self._scan(table, parts)
        revised_df = (
            _latest_per_key(revisions_df, key, table.revisable)
            .select(*key, "newest.*")
            .where(condition)
        )
        return df.join(revisions_df, key, "left_anti").unionByName(revised_df)

    def appended_since(self, table: Table, version: int) -> DataFrame:
        """Incrementally read the rows appended after ``version``, as originally written."""
        if self.replaced_at(table) > version:
            raise ValueError(f"{table.name} was rewritten after version {version}")
        parts = [
            part for part in self._parts_of(table, "append") if part.version > version
        ]
        return (
            self._scan(table, parts).where(f"_version > {version:d}").drop("_version")
        )

    def replaced_at(self, table: Table) -> int:
        """Return the version of the table's last full rewrite, or 0 if there was none."""
        return max(
            (part.version for part in self._parts_of(table, "replace")), default=0
        )

    def part_count(self, table: Table) -> int:
        """Return the number of folders merged when reading the table."""
        return len(self._parts.get(table.name, []))

    def obsolete_folders(self) -> list[str]:
        """List the folders orphaned by compaction, resets and interrupted jobs, for the archive's owner to delete."""
        active_paths = {part.path for parts in self._parts.values() for part in parts}

        def is_superseded(table: str, name: str) -> bool:
            """Return whether a committed version supersedes the folder.

            A compaction can keep running across other commits, so only a full rewrite supersedes its folder.
            """
            base_version = max(
                (part.version for part in self._parts[table] if part.mode == "replace"),
                default=0,
            )
            return name[:8].isdigit() and int(name[:8]) <= (
                base_version if _COMPACTED in name else self.version
            )

        return [
            f"{self.path}/{table}/{name}"
            for table in self._parts
            for name in self._folder.names_in(table)
            if f"{table}/{name}" not in active_paths and is_superseded(table, name)
        ]

    def commit(
        self,
        *,
        replace: Changes | None = None,
        append: Changes | None = None,
        upsert: Changes | None = None,
        revise: Changes | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Commit all changes atomically as one new version, writing only the given rows.

        ``replace`` overwrites a table, and ``append`` adds rows whose keys must be new. ``upsert`` inserts or
        overwrites full rows; tables with revisable columns use ``revise`` instead, which updates only those columns
        and must reference existing rows. Keys must be unique within each DataFrame. ``marks`` records job progress.
        """
        if any(table.revisable for table in upsert or {}):
            raise ValueError(
                "a table with revisable columns is changed by append and revise"
            )
        version = self.version + 1
        parts = dict(self._parts)
        writes = []
        for mode, changes in (
            ("replace", replace),
            ("append", append),
            ("upsert", upsert),
            ("revise", revise),
        ):
            for table, df in (changes or {}).items():
                to_compact = _select_parts_to_compact(
                    [
                        part
                        for part in parts.get(table.name, [])
                        if part.mode == mode != "replace"
                    ]
                )
                path = f"{table.name}/{version:08d}-{mode}-{uuid.uuid4().hex[:12]}"
                new_part = _Part(
                    path, mode, version, 1 + sum(part.commits for part in to_compact)
                )
                retained_parts = (
                    []
                    if mode == "replace"
                    else [
                        part
                        for part in parts.get(table.name, [])
                        if part not in to_compact
                    ]
                )
                parts[table.name] = [*retained_parts, new_part]
                writes.append(
                    partial(
                        self._write,
                        table,
                        df,
                        new_part,
                        to_compact,
                        table.clustered or bool(to_compact),
                    )
                )
        run_concurrently(self.spark, writes)
        self._publish(parts, self.marks | dict(marks or {}))

    def attach(self, paths: Mapping[Table, str]) -> None:
        """Register existing Parquet files as table contents without copying them. The files must never change."""
        uris = {
            table.name: HadoopFolder(self.spark, path).uri
            for table, path in paths.items()
        }
        attached_parts = {
            name: [_Part(uri, "replace", self.version + 1)]
            for name, uri in uris.items()
        }
        self._publish(self._parts | attached_parts, self.marks)

    def compact(self, table: Table) -> None:
        """Rewrite a table as one folder clustered by key, so reads are plain scans that support data skipping.

        Streams and jobs may write concurrently: their commits are applied on top of the compacted folder. Only a
        concurrent replace of the same table aborts the compaction.
        """
        source_parts = self._parts.get(table.name, [])
        base_parts = self._parts_of(table, "replace")
        version = self.version + 1
        compacted_part = _Part(
            f"{table.name}/{version:08d}{_COMPACTED}{uuid.uuid4().hex[:12]}",
            "replace",
            version,
        )
        self._write(table, self.read(table), compacted_part, [], cluster=True)
        while (snapshot := Archive(self.spark, self.path))._parts_of(
            table, "replace"
        ) == base_parts:
            self.version, self._parts, self.marks = (
                snapshot.version,
                snapshot._parts,
                snapshot.marks,
            )
            concurrent_parts = [
                part
                for part in self._parts.get(table.name, [])
                if part not in source_parts
            ]
            with suppress(ConcurrentCommitError):
                self._publish(
                    self._parts | {table.name: [compacted_part, *concurrent_parts]},
                    self.marks,
                )
                return
        raise ConcurrentCommitError(
            f"{table.name} in {self.path} was replaced while it was being compacted"
        )

    def _current(
        self, table: Table, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        key = list(table.key)
        df = row_filter(self._stored(table))
        if upsert_parts := self._parts_of(table, "upsert"):
            upserts_df = row_filter(self._scan(table, upsert_parts))
            latest_df = (
                upserts_df
                if len(upsert_parts) == 1
                else _latest_per_key(upserts_df, key, table.values).select(
                    *key, "newest.*"
                )
            )
            df = df.join(upserts_df, key, "left_anti").unionByName(
                latest_df, allowMissingColumns=True
            )
        if revision_parts := self._parts_of(table, "revise"):
            # Spark optimizes this join away when the query uses no revisable column.
            df = df.join(
                _latest_per_key(
                    row_filter(self._scan(table, revision_parts)), key, table.revisable
                ),
                key,
                "left",
            )
            return _apply_revisions(df, table)
        return df.selectExpr(*table.columns)

    def _stored(self, table: Table) -> DataFrame:
        """Return the base and appended rows, without applying upserts or revisions.

        A tiered compaction that runs during a full compaction may duplicate rows already in the new base,
        so those rows are filtered out by version.
        """
        base_parts = self._parts_of(table, "replace")
        append_parts = self._parts_of(table, "append")
        if all(part.commits == 1 for part in append_parts):
            return self._scan(table, base_parts + append_parts)
        appended_df = self._scan(table, append_parts).where(
            f"_version >= {self.replaced_at(table):d}"
        )
        return self._scan(table, base_parts).unionByName(appended_df)

    def _parts_of(self, table: Table, *modes: str) -> list[_Part]:
        return [part for part in self._parts.get(table.name, []) if part.mode in modes]

    def _scan(self, table: Table, parts: list[_Part]) -> DataFrame:
        schema = f"{table.ddl}, _version bigint"
        if not parts:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
            )
        paths = [
            part.path if ":/" in part.path else f"{self.path}/{part.path}"
            for part in parts
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        part: _Part,
        to_compact: list[_Part],
        cluster: bool,
    ) -> None:
        value_cols = table.revisable if part.mode == "revise" else table.values
        cast_exprs = [
            f"CAST({name} AS {table.columns[name]}) AS {name}"
            for name in (*table.key, *value_cols)
        ]
        version_expr = f"{part.version}L AS _version"
        df = df.selectExpr(*cast_exprs, version_expr)
        if to_compact:
            df = df.union(self._scan(table, to_compact).select(*df.columns))
        if cluster:
            df = df.repartitionByRange(*table.key)
        if to_compact and part.mode != "append":
            df = _latest_per_key(df, table.key, value_cols).selectExpr(
                *table.key, "newest.*", version_expr
            )
        df.sortWithinPartitions(*table.key).write.parquet(f"{self.path}/{part.path}")

    def _publish(self, parts: dict[str, list[_Part]], marks: dict[str, int]) -> None:
        manifest_json = json.dumps({"tables": parts, "marks": marks})
        if not self._folder.claim(
            _version_folder(self.version + 1), _MANIFEST_FILE, manifest_json
        ):
            raise ConcurrentCommitError(
                f"{self.path} has moved on from version {self.version}"
            )
        self._parts, self.marks = parts, marks
        self.version += 1

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers having no gaps."""

        def is_missing(version: int) -> bool:
            return not self._folder.contains(_version_folder(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _select_parts_to_compact(parts: list[_Part]) -> list[_Part]:
    """Select the parts in each tier that the next commit would fill, cascading up from the lowest tier."""
    to_compact, commits_per_part = [], 1
    while (
        len(tier_parts := [part for part in parts if part.commits == commits_per_part])
        >= FOLD_AT - 1
    ):
        to_compact, commits_per_part = (
            to_compact + tier_parts,
            commits_per_part * FOLD_AT,
        )
    return to_compact


def _latest_per_key(
    changes_df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the latest values of ``value_cols`` in the ``newest`` struct."""
    return changes_df.groupBy(*key).agg(
        F.expr(f"max_by(struct({', '.join(value_cols)}), _version) AS newest")
    )


def _apply_revisions(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, taking revisable values from the ``newest`` struct when it is not null."""
    revised_cols = {
        name: F.expr(f"IF(newest IS NULL, {name}, newest.{name})")
        for name in table.revisable
    }
    return df.withColumns(revised_cols).selectExpr(*table.columns)


def _version_folder(version: int) -> str:
    return f"versions/{version:08d}"
