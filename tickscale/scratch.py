"""Scratch space on storage that is shared by all executors and survives executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickscale.folders import Folder
from tickscale.session import is_local


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then uses a folder in its warehouse, which a
    restarted job finds again.
    """
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tickscale/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing rows to a scratch table, kept until the application exits.

    A written table survives executor loss and gives the planner an accurate size estimate, so a
    join broadcasts it only if it really is small.
    """
    return _stored(rows)[1]


class IterationCheckpointer:
    """Materializes each iteration of a loop, keeping only the latest checkpoint on disk."""

    def __init__(self):
        self._latest: Folder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration, invalidating the previously returned DataFrame."""
        previous, (self._latest, materialized) = self._latest, _stored(rows)
        if previous is not None:
            previous.remove()
        return materialized


def _stored(rows: DataFrame) -> tuple[Folder, DataFrame]:
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "stage"))
    rows.write.parquet(folder.path)
    folder.remove_at_exit()
    return folder, spark.read.schema(rows.schema).parquet(folder.path)
