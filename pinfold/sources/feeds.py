"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from pinfold.scale.checkpoints import new_scratch_path
from pinfold.sources.files import HadoopFileSystem
from pinfold.sources.schemas import INPUT_SCHEMAS
from pinfold.sources.tables import read_table, table_path

REPLAY_BATCHES = 3
BYTES_PER_DELIVERED_FILE = 4 * 1024 * 1024

# The column that best approximates arrival order for each log.
ARRIVAL_COLUMNS = {
    "catalog_journal": "pushed_at",
    "head_fetches": "fetch_id",
    "inventory_lines": "received_at",
    "requests": "requested_at",
    "run_results": "started_at",
}


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files from a landing folder."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_archive(
    spark: SparkSession, folder: str, table_name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an archived log in micro-batches to backfill a store before it goes live.

    A log with enough files is read in place. A file stream cannot split a file across batches, so a
    compacted log is first range-partitioned by its arrival column into a staging folder.
    """
    archive = read_table(spark, folder, table_name)
    path = table_path(folder, table_name)
    n_files = len(archive.inputFiles())
    if n_files >= batches:
        return read_table_stream(spark, path, table_name, math.ceil(n_files / batches))
    files_per_batch = (
        HadoopFileSystem(spark).size_bytes(path) // (batches * BYTES_PER_DELIVERED_FILE)
        + 1
    )
    staging_path = new_scratch_path(spark, table_name)
    archive.repartitionByRange(
        batches * files_per_batch, ARRIVAL_COLUMNS[table_name]
    ).write.parquet(staging_path)
    return read_table_stream(spark, staging_path, table_name, files_per_batch)
