"""Upserts and deletes on plain Parquet directories."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.types import StructType

from ebbroute.functions.cells import CELLS_PER_DEGREE
from ebbroute.operators.ordered import get_latest_rows
from ebbroute.sources.datasets import content_hash, is_complete, list_names, make_folder
from ebbroute.workspace import session_settings, stage

# Sharding expressions: by one-degree square, or by ranges of a few million ids.
SHARD_BY_POSITION = "floor(lat) * 1000 + floor(lon)"
SHARD_BY_CELL = f"floor(cell_row / {CELLS_PER_DEGREE}) * 1000 + floor(cell_col / {CELLS_PER_DEGREE})"
SHARD_BY_ID = "pmod(shiftright(id, 22), 16384)"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of snapshots partitioned by `shard`, plus numbered delta commits.

    Upsert cost scales with the size of the change, and lookup cost with the shards of the requested
    keys. Every `snapshot_every`-th commit compacts the deltas into new directories for the affected
    shards, which keeps reads fast; older directories are immutable.
    A commit becomes visible once its write completes, and reusing a commit number overwrites it,
    so an interrupted write can be retried safely. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: list[str]
    shard: str = "0"

    snapshot_every = 16

    def last_commit(self) -> int | None:
        """Return the latest completed commit number, or None if the table has no commits."""
        return max(self._live_commits(), default=None)

    def commit_before(self, batch_df: DataFrame) -> int:
        """Return the latest commit as of the first call with the same batch content.

        The first call records that commit in a marker directory named after the content hash.
        """
        marker_prefix = f"delivery-{content_hash(batch_df)}-after"
        if not (recorded_commits := self._numbers(self.path, f"{marker_prefix}-")):
            recorded_commits = [self.last_commit()]
            make_folder(
                self.spark, f"{self.path}/{marker_prefix}-{recorded_commits[0]}"
            )
        return recorded_commits[0]

    def create_if_missing(self, df: DataFrame) -> None:
        """Write `df` as commit 0 if the table does not exist. Duplicate keys are allowed."""
        if self.last_commit() is None:
            self.upsert(df, commit=0)

    def upsert(
        self, df: DataFrame, commit: int | None = None, delete_if: Column | None = None
    ) -> None:
        """Replace each key's stored rows with its one row in `df`, or delete them on `delete_if`.

        Streaming jobs pass their own `commit` numbers, which must increase without gaps.
        """
        if commit is None:
            commit = max(self._live_commits(), default=-1) + 1
        is_tombstone = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        changes = df.select(
            *StructType.fromDDL(self.schema).names, is_tombstone.alias("_removed")
        )
        if not self._is_snapshot(commit):
            changes.write.mode("overwrite").parquet(self._folder(commit))
            return
        if prior_commits := self._live_commits(commit - 1):
            changes = stage(self._latest([changes, *self._changes(prior_commits)]))
            changes = self._apply(
                self._shards(prior_commits, self._shards_of(changes)), changes
            )
        # Stateful streaming disables adaptive query execution. Without it, Spark ignores the
        # rebalance hint and every task writes a file to every shard.
        with session_settings(
            changes.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            sharded = changes.withColumn("shard", expr(self.shard)).hint(
                "rebalance", "shard"
            )
            sharded.write.mode("overwrite").partitionBy("shard").parquet(
                self._folder(commit)
            )

    def read(
        self,
        as_of: int | None = None,
        near: DataFrame | None = None,
        since: int | None = None,
    ) -> DataFrame:
        """Read the table at commit `as_of` (default: latest). A table with no commits is empty.

        `near` prunes the scan and the result to the shards containing that DataFrame's keys.
        `since` keeps only rows written after that commit, whether by a delta or a snapshot.
        """
        commits = [n for n in self._live_commits(as_of) if since is None or n > since]
        shard_ids = None if near is None else self._shards_of(near)
        df, deltas = self._shards(commits, shard_ids), self._changes(commits)
        if shard_ids is not None:
            shard_filter = (
                f"{self.shard} IN ({', '.join(map(str, shard_ids)) or 'NULL'})"
            )
            deltas = [delta.filter(shard_filter) for delta in deltas]
        if deltas:
            df = self._apply(df, self._latest(deltas))
        return df.filter("NOT _removed").drop("_removed")

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = base_df.filter("NOT _removed").join(
            changes, self.key, "left_anti"
        )
        return unchanged_df.select(*base_df.columns).unionByName(changes)

    def _latest(self, deltas_newest_first: list[DataFrame]) -> DataFrame:
        if len(deltas_newest_first) == 1:
            return deltas_newest_first[0]
        ranked = (
            df.withColumn("_order", lit(-i)) for i, df in enumerate(deltas_newest_first)
        )
        return get_latest_rows(
            reduce(DataFrame.unionByName, ranked), self.key, ["_order"]
        ).drop("_order")

    def _changes(self, commits: list[int]) -> list[DataFrame]:
        return [
            self._load(self._folder(n)) for n in commits if not self._is_snapshot(n)
        ]

    def _shards(self, commits: list[int], shard_ids: set[int] | None) -> DataFrame:
        """Load the latest snapshot of each requested shard. Tombstones keep shards non-empty."""
        latest_paths = {
            shard: f"{self._folder(commit)}/shard={shard}"
            for commit in filter(self._is_snapshot, reversed(commits))
            for shard in self._numbers(self._folder(commit), "shard=")
            if shard_ids is None or shard in shard_ids
        }
        return self._load(*latest_paths.values())

    def _shards_of(self, keys: DataFrame) -> set[int]:
        return set(keys.agg(collect_set(expr(self.shard))).first()[0])

    def _live_commits(self, as_of: int | None = None) -> list[int]:
        """List completed commits, newest first: all snapshots and the deltas after the latest."""
        live_commits, seen_snapshot = [], False
        for commit in sorted(self._numbers(self.path, "commit-"), reverse=True):
            in_range = as_of is None or commit <= as_of
            is_needed = self._is_snapshot(commit) or not seen_snapshot
            if in_range and is_needed and is_complete(self.spark, self._folder(commit)):
                live_commits.append(commit)
                seen_snapshot |= self._is_snapshot(commit)
        return live_commits

    def _numbers(self, path: str, prefix: str) -> list[int]:
        matches = (
            re.fullmatch(rf"{prefix}(-?\d+)", name)
            for name in list_names(self.spark, path)
        )
        return [int(match[1]) for match in matches if match]

    def _is_snapshot(self, commit: int) -> bool:
        return commit % self.snapshot_every == 0

    def _folder(self, commit: int) -> str:
        return f"{self.path}/commit-{commit:08d}"

    def _load(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, _removed boolean").parquet(
            *paths
        )
