"""Versioned Parquet tables with atomic batch commits."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.errors import InputError
from rarescore.operators.joins import lookup_join
from rarescore.packing import pack_features, stack, unpack_features
from rarescore.session import checkpoint, run_concurrently
from rarescore.sources import files

# Reduces packed rows to one per key, keeping the same columns. Must be associative and commutative.
MergeFunction = Callable[[DataFrame], DataFrame]

# Batches between compactions, which merge a table's recent folders without changing its live rows.
COMPACTION_INTERVAL = 16

# Columns that identify a superseded row in a tombstone: its key hash and the version that wrote it.
ADDRESS = ["_key_hash", "_version"]


@dataclass(frozen=True)
class TableChange:
    """Rows to append to a table, or to overwrite it with if ``replace`` is set."""

    rows: DataFrame
    replace: bool = False


@dataclass(frozen=True)
class BatchStore:
    """A single-writer store of tables that are committed together, one batch at a time.

    A batch writes ``<table>/version=N`` for each table, then the commit record ``_commits/N.json``.
    Readers use the latest record, so an interrupted batch leaves the last committed state visible.
    Replaced versions stay on disk for readers that are still using them.
    """

    spark: SparkSession
    path: str

    def last_commit(self) -> dict | None:
        """Return the latest commit record: ``version``, ``batch_id`` and live table versions."""
        commit_path = files.last_glob_match(
            self.spark, f"{self.path}/_commits/[0-9]*.json"
        )
        return files.read_json(self.spark, commit_path) if commit_path else None

    def read(self, table: str) -> DataFrame:
        """Read the latest committed snapshot of a table."""
        folders = self._live_folders(table)
        if _superseded_table_name(table) in self.last_commit()["live"]:
            return unpack_features(self.read_packed(table))
        return self.spark.read.parquet(*folders)

    def read_packed(self, table: str) -> DataFrame:
        """Read a table maintained by ``upsert`` in packed form, with one complete row per key."""
        return self._live_rows(table).drop(*ADDRESS)

    def upsert(
        self, table: str, packed: DataFrame, key: Sequence[str], merge_fn: MergeFunction
    ) -> dict[str, TableChange]:
        """Build the changes that upsert packed rows by key into a table stored in wide format.

        Only rows whose keys appear in the batch are merged. They are written as complete rows,
        along with tombstones for the stored rows that they supersede.
        """
        key_hash = F.xxhash64(*key).alias("_key_hash")
        address_cols = [key_hash, F.lit(self._next_version()).alias("_version")]
        if not self.last_commit():
            merged_df = merge_fn(packed).select("*", *address_cols)
            return {
                table: TableChange(unpack_features(merged_df)),
                _superseded_table_name(table): TableChange(merged_df[ADDRESS].limit(0)),
            }
        batch_df = checkpoint(packed)
        live_df = self._live_rows(table)
        join_batch_keys = partial(
            lookup_join, live_df, batch_df.select(key_hash).distinct(), ["_key_hash"]
        )
        superseded_df = checkpoint(
            join_batch_keys(spread_by="_version", how="left_semi")
        )
        merged_df = merge_fn(stack(superseded_df.drop(*ADDRESS), batch_df)).select(
            "*", *address_cols
        )
        if should_compact := self.compacts_next():
            merged_df, superseded_df = stack(
                merged_df, join_batch_keys(spread_by="_version", how="left_anti")
            ), merged_df.limit(0)
        return {
            table: TableChange(unpack_features(merged_df), replace=should_compact),
            _superseded_table_name(table): TableChange(
                superseded_df[ADDRESS], replace=should_compact
            ),
        }

    def compacts_next(self) -> bool:
        """Return whether the next commit triggers compaction."""
        return self._next_version() % COMPACTION_INTERVAL == 0

    def commit(
        self, changes: Mapping[str, TableChange], batch_id: int | None = None
    ) -> None:
        """Atomically commit one change to each table in the store.

        Appended folders use tiered compaction, so both the folders per table and the rewrites per
        row grow logarithmically with the number of batches.
        """
        previous_commit = self.last_commit() or {
            "version": 0,
            "live": dict.fromkeys(changes, ()),
        }
        if set(changes) != set(previous_commit["live"]):
            raise InputError(
                f"{self.path} holds other tables: {', '.join(previous_commit['live'])}"
            )
        version, compaction_span = previous_commit["version"] + 1, 1
        while version % (compaction_span * COMPACTION_INTERVAL) == 0:
            compaction_span *= COMPACTION_INTERVAL

        def write_version(table: str) -> tuple[str, list[int]]:
            df = changes[table].rows
            live_versions = (
                [] if changes[table].replace else previous_commit["live"][table]
            )
            if folders_to_compact := [
                self._folder(table, v)
                for v in live_versions
                if v > version - compaction_span
            ]:
                df = self.spark.read.parquet(*folders_to_compact).unionByName(df)
            folder = self._folder(table, version)
            files.archive_path(self.spark, folder, f"{self.path}/_unfinished/{table}")
            df.write.parquet(folder)
            return table, [
                *(v for v in live_versions if v <= version - compaction_span),
                version,
            ]

        versions_by_table = dict(
            run_concurrently(
                self.spark, (partial(write_version, table) for table in changes)
            )
        )
        commit_record = {
            "version": version,
            "batch_id": batch_id,
            "live": versions_by_table,
        }
        files.write_json(
            self.spark, f"{self.path}/_commits/{version:010d}.json", commit_record
        )

    def _next_version(self) -> int:
        return (self.last_commit() or {"version": 0})["version"] + 1

    def _folder(self, table: str, version: int) -> str:
        return f"{self.path}/{table}/version={version}"

    def _live_folders(self, table: str) -> list[str]:
        commit_record = self.last_commit()
        if not commit_record:
            raise InputError(f"no batch has been committed to {self.path}")
        return [
            self._folder(table, version) for version in commit_record["live"][table]
        ]

    def _live_rows(self, table: str) -> DataFrame:
        """Read non-superseded rows, packing each version separately as feature types may differ."""
        version_dfs = [
            pack_features(self.spark.read.parquet(folder))
            for folder in self._live_folders(table)
        ]
        if len(version_dfs) == 1:
            return version_dfs[0]
        stored_df = reduce(stack, version_dfs)
        superseded_df = self.read(_superseded_table_name(table))
        return lookup_join(
            stored_df, superseded_df, ADDRESS, spread_by="_key_hash", how="left_anti"
        )


def _superseded_table_name(table: str) -> str:
    return f"{table}.superseded"
