"""Output tables with idempotent writes, so a failed job can retry without creating duplicates."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickscale.folders import Folder
from tickscale.functions.aggregates import latest_by

# Number of batches between full rewrites of a streaming job's table.
COMPACTION_INTERVAL = 64

SUPERSEDED_DIR = "_superseded"


def replace_output(
    df: DataFrame, output_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Replace the plain Parquet table at `output_dir/name` with `df` and read it back.

    Existing output is never deleted. It is moved to `output_dir/_superseded` for manual cleanup,
    and restored if the write fails.
    """
    spark = df.sparkSession
    table = Folder(spark, output_dir) / name
    backup_dir = Folder(spark, output_dir) / SUPERSEDED_DIR
    backup = backup_dir / f"{name}-{uuid.uuid4().hex}"
    if table.exists():
        backup_dir.create()
        table.move_to(backup)
    try:
        df.write.partitionBy(*partition_by).parquet(table.path)
    except Exception:
        if backup.exists():
            table.remove()
            backup.move_to(table)
        raise
    return spark.read.schema(df.schema).parquet(table.path).to(df.schema.toNullable())


class VersionedTable:
    """Numbered versions of a Parquet table in one directory, each written once by a single writer.

    Each attempt writes directly to `attempt=x/version=n`, then commits with the empty marker file
    `_commits/n-x`. Commits are therefore atomic, even on storage that implements rename as a copy.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.folder = Folder(spark, path)
        self._commits = self.folder / "_commits"
        self._schema = schema
        self._written: dict[int, str] = {}

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(self._attempts())

    def write(self, version: int, df: DataFrame, *partition_by: str) -> None:
        """Write and commit `df` as `version`, which must not exist yet."""
        attempt = f"x{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(self._data(version, attempt).path)
        (self._commits / f"{version}-{attempt}").write_bytes(b"")
        self._schema, self._written[version] = df.schema, attempt

    def read(self, *versions: int) -> DataFrame:
        """Read the given versions, with a `version` column."""
        attempts = self._attempts()
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        if self._schema is not None:
            reader = reader.schema(
                StructType(list(self._schema)).add("version", "long")
            )
        paths = (self._data(version, attempts[version]).path for version in versions)
        return reader.parquet(*paths).drop("attempt")

    def discard_own(self, below: int) -> None:
        """Delete the versions older than `below` that were written by this instance."""
        for version in [version for version in self._written if version < below]:
            attempt = self._written.pop(version)
            (self._commits / f"{version}-{attempt}").remove()
            (self.folder / f"attempt={attempt}").remove()

    def _attempts(self) -> dict[int, str]:
        commits = (name.split("-") for name in self._commits.child_names())
        return {int(version): attempt for version, attempt in commits}

    def _data(self, version: int, attempt: str) -> Folder:
        return self.folder / f"attempt={attempt}/version={version}"


class KeyedTable:
    """A merge-on-read table with one row per key, upserted in numbered batches.

    By default the latest row for a key replaces the stored one; `combine` can supply custom
    aggregates to merge them instead. Each batch writes only its changed keys, and the changes are
    compacted into a full snapshot every `rewrite_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Sequence[Column] = (),
        rewrite_every: int = COMPACTION_INTERVAL,
    ):
        self.keys = keys
        self.combine = combine
        self.rewrite_every = rewrite_every
        self._snapshots = VersionedTable(spark, f"{path}/snapshots")
        self._changes = VersionedTable(spark, f"{path}/changes")

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch unless it was already applied, and return whether it was new."""
        if batch_id <= self.last_batch():
            return False
        snapshot_ids, change_ids = self._parts()
        self._changes.write(batch_id, self.folded(df))
        if len(change_ids) + 1 >= self.rewrite_every:
            self._snapshots.write(batch_id, self.read())
            # Retain the previous snapshot and its changes for in-flight readers.
            for previous_id in snapshot_ids:
                self._snapshots.discard_own(below=previous_id)
                self._changes.discard_own(below=previous_id)
        return True

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by a recent batch."""
        return self._changes.read(batch_id).drop("version")

    def folded(self, df: DataFrame) -> DataFrame:
        """Aggregate a single batch by key if `combine` is set; otherwise return it unchanged."""
        return self._merged([df.withColumn("version", lit(0))]) if self.combine else df

    def last_batch(self) -> int:
        """Return the ID of the last applied batch, or -1 if there is none."""
        return max(self._changes.numbers(), default=-1)

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return self.last_batch() >= 0

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        snapshot_ids, change_ids = self._parts()
        if change_ids:
            return self._merged(self._stored(snapshot_ids, change_ids))
        return self._snapshots.read(*snapshot_ids).drop("version")

    def _parts(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.numbers()[-1:]
        return snapshot_ids, [
            n for n in self._changes.numbers() if n > max(snapshot_ids, default=-1)
        ]

    def _stored(
        self, snapshot_ids: list[int], change_ids: list[int]
    ) -> list[DataFrame]:
        sources = ((self._snapshots, snapshot_ids), (self._changes, change_ids))
        return [table.read(*versions) for table, versions in sources if versions]

    def _merged(self, dfs: list[DataFrame]) -> DataFrame:
        df = reduce(DataFrame.unionByName, dfs)
        value_cols = df.drop(*self.keys, "version").columns
        return df.groupBy(*self.keys).agg(
            *(self.combine or latest_by("version", *value_cols))
        )
