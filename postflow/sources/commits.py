"""File-based tables with atomic, idempotent writes.

Spark's file sink provides these guarantees for a stream with one append-only output. Jobs with
multiple outputs or row updates instead write each batch to a hidden staging directory, then rename
it to the next numbered ``commit=...`` directory. Each commit has an idempotency token, and a write
whose token is already committed is skipped. Commits are never modified or deleted.

Like Spark's streaming checkpoints, this requires a single writer and an atomic rename.
"""

import uuid
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from enum import StrEnum, auto
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.operators.joins import prefilter_by_keys, exclude_keys
from postflow.operators.ranking import last_per_key
from postflow.session import default_settings, materialize
from postflow.sources.storage import Folder

COMMIT_COLUMN = "commit"
MAX_LIVE_COMMITS = 32

_KEY = "_key"
_COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


class CommitMode(StrEnum):
    """How a commit affects previously committed rows.

    ``MERGES`` is a compaction that supersedes all commits between the base commit and itself.
    """

    ADDS = auto()
    CHANGES = auto()
    MERGES = auto()
    REPLACES = auto()


@dataclass(frozen=True)
class Commit:
    """A completed write. All of its metadata is encoded in its directory name."""

    number: int
    effect: CommitMode
    token: str

    @property
    def name(self) -> str:
        return f"{COMMIT_COLUMN}={self.number:010d}-{self.effect}-{self.token}"

    @classmethod
    def named(cls, name: str) -> "Commit":
        number, effect, token = name.removeprefix(f"{COMMIT_COLUMN}=").split("-", 2)
        return cls(int(number), CommitMode(effect), token)


class CommitLog:
    """A directory of numbered commits, independent of file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [Commit.named(name) for name in self.folder.names(f"{COMMIT_COLUMN}=")]

    def tokens(self) -> set[str]:
        return {commit.token for commit in self.commits()}

    def live_commits(self) -> list[Commit]:
        """Return the base commit and the delta commits that make up the current table state."""
        base, *deltas = _commits_from_last(self.commits(), CommitMode.REPLACES) or [
            None
        ]
        return [base, *_commits_from_last(deltas, CommitMode.MERGES)] if base else []

    def superseded_commits(self) -> list[Commit]:
        """Return the commits that new readers do not need and a retention policy can expire."""
        commits = self.commits()
        live = set(self.live_commits())
        return [commit for commit in commits if commit not in live]

    def commit(
        self,
        write_fn: Callable[[str], None],
        token: str | None = None,
        effect: CommitMode = CommitMode.ADDS,
    ) -> None:
        """Stage the output of ``write_fn`` and publish it, unless ``token`` is already committed."""
        commits = self.commits()
        if any(commit.token == token for commit in commits):
            return
        attempt_id = uuid.uuid4().hex
        staging_dir = self.folder.child(f"_pending/{attempt_id}")
        write_fn(staging_dir.path)
        number = commits[-1].number + 1 if commits else 0
        staging_dir.publish_as(
            self.folder.child(Commit(number, effect, token or attempt_id).name)
        )


class FolderTable(CommitLog):
    """A Parquet table that supports appends and full overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def append(self, df: DataFrame, token: str | None = None) -> None:
        self.commit(self._writer(df), token)

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        self.commit(self._writer(df), token, CommitMode.REPLACES)

    def read(self) -> DataFrame:
        """Read the current table state; later commits do not affect the returned DataFrame."""
        return self.read_commits(self.live_commits())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by ``commits``."""
        return self._scan([commit.name for commit in commits]).drop(COMMIT_COLUMN)

    def needs_compaction(self) -> bool:
        return len(self.live_commits()) > MAX_LIVE_COMMITS

    def _scan(self, subdirs: Sequence[str]) -> DataFrame:
        """Read ``subdirs``, including a ``commit`` column that sorts in commit order."""
        schema = StructType(self.schema.fields[:]).add(COMMIT_COLUMN, "string")
        if not subdirs:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        paths = [f"{self.folder.path}/{name}" for name in subdirs]
        return reader.parquet(*paths).select(*schema.names)

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        output = self._arranged(df.select(*self.schema.names))
        return output.write.partitionBy(*self.partition_by).parquet

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Return ``df`` in write order. Subclasses can override this to control data layout."""
        return df


class KeyedTable(FolderTable):
    """A table with one row per key. Use ``append`` only for keys that are known to be new.

    ``replace`` may add columns. Upserts that use an older schema preserve those columns' values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, token: str | None = None) -> None:
        """Upsert ``df`` as a merge-on-read delta commit. It must have one row per key."""
        if token in self.tokens():
            return
        self.compact_if_due()
        full_table = self.with_all_columns()
        if added_columns := full_table.schema.names[len(self.schema) :]:
            join_key = F.struct(*self.keys).alias(_KEY)
            df = materialize(df.select(join_key, *self.schema.names))
            stored = prefilter_by_keys(
                full_table.read().select(join_key, *added_columns), df.select(_KEY)
            )
            df = df.join(stored, _KEY, "left")
        self.commit(full_table._writer(df), token, CommitMode.CHANGES)

    def with_all_columns(self) -> Self:
        """Return a view of this table with any extra stored columns appended to ``schema``."""
        full_table = copy(self)
        if live := self.live_commits():
            stored_schema = self.spark.read.parquet(
                self.folder.child(live[0].name).path
            ).schema
            added_fields = [
                field for field in stored_schema if field.name not in self.schema.names
            ]
            full_table.schema = StructType([*self.schema, *added_fields])
        return full_table

    def compact_if_due(self) -> None:
        """Compact delta commits if needed, rewriting the base only once they reach its size."""
        if not self.needs_compaction():
            return
        base, *deltas = (commit.name for commit in self.live_commits())
        base_bytes, *delta_bytes = (
            self.folder.child(name).size_bytes() for name in (base, *deltas)
        )
        full_table = self.with_all_columns()
        if sum(delta_bytes) >= base_bytes:
            full_table.replace(full_table.read())
        else:
            merged = last_per_key(full_table._scan(deltas), self.keys, [COMMIT_COLUMN])
            self.commit(full_table._writer(merged), effect=CommitMode.MERGES)

    def read(self) -> DataFrame:
        unchanged, upserted = self.read_apart()
        return unchanged.unionByName(upserted)

    def read_apart(
        self, replaced: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unchanged rows and the rows upserted since the base commit, separately.

        A caller that knows every key those upserts overwrote can pass them as ``replaced``, which
        avoids scanning the keys of all upserted rows.
        """
        live = self.live_commits()
        upsert_dirs = [
            commit.name for commit in live[1:] if commit.effect is not CommitMode.ADDS
        ]
        base = self.read_commits(
            [commit for commit in live if commit.name not in upsert_dirs]
        )
        if not upsert_dirs:
            return base, base.limit(0)
        changes = self._scan(upsert_dirs)
        superseded_keys = (changes if replaced is None else replaced).select(*self.keys)
        unchanged = exclude_keys(base, superseded_keys)
        if len(upsert_dirs) > 1:
            changes = last_per_key(changes, self.keys, [COMMIT_COLUMN])
        return unchanged, changes.drop(COMMIT_COLUMN)


class DayPartitionedTable(FolderTable):
    """A table with one live partition per day, updated by overwriting whole partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, day_column: str
    ):
        super().__init__(spark, path, schema, partition_by=[day_column])
        self.day = day_column

    def replace_days(self, df: DataFrame, token: str | None = None) -> None:
        """Atomically overwrite only the day partitions present in ``df``."""
        # Rebalancing writes one file per small day and splits large days across tasks. Coalescing
        # small days into one task would serialize their writes without reducing the file count.
        rebalanced = df.hint("rebalance", self.day)
        with default_settings(self.spark, {_COALESCE_PARTITIONS_SETTING: "false"}):
            self.commit(self._writer(rebalanced), token, CommitMode.CHANGES)

    def day_folders(self) -> dict[str, str]:
        """Map each day's partition name to its live directory, relative to the table root."""
        return {
            partition: f"{commit.name}/{partition}"
            for commit in self.live_commits()
            for partition in self.folder.child(commit.name).names(f"{self.day}=")
        }

    def read(self) -> DataFrame:
        return self._scan(list(self.day_folders().values())).drop(COMMIT_COLUMN)


def _commits_from_last(commits: Sequence[Commit], effect: CommitMode) -> list[Commit]:
    matching_indices = [
        index for index, commit in enumerate(commits) if commit.effect is effect
    ]
    return list(commits[max(matching_indices, default=0) :])
