"""Run pipeline stages over a corpus with checkpoints, so an interrupted run can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tickscale.folders import Folder
from tickscale.llm.documents import read_documents, read_labels
from tickscale.sources.stored import replace_output

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_resumably(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write each stage's output to `output_dir/<name>` and return the tables keyed by stage name.

    Each completed table gets a marker file with a fingerprint of its input files: the upstream
    table and the labels. A stage runs only if that marker is missing, so changed inputs or a failed
    write rerun it and all downstream stages. Code changes are not detected, so rename a stage
    whenever its function changes.
    """
    docs = read_documents(spark, data_dir)
    results = {}
    labels_fingerprint = _compute_fingerprint(read_labels(spark, data_dir))
    for name, stage in stages:
        table_dir = Folder(spark, output_dir) / name
        marker = (
            table_dir / f"_made_from_{_compute_fingerprint(docs)}_{labels_fingerprint}"
        )
        if not marker.exists():
            replace_output(stage(spark, docs, data_dir), output_dir, name)
            marker.write_bytes(b"")
        docs = results[name] = spark.read.parquet(table_dir.path)
    return results


def _compute_fingerprint(table: DataFrame) -> str:
    """Hash a table's file paths, sizes and modification times without reading any data columns."""
    metadata = table.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )
    file_hashes = table.select(file_hash.alias("file")).distinct()
    return file_hashes.selectExpr("hex(zeroifnull(bit_xor(file)))").first()[0]
