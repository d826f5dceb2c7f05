"""Writers for result tables. Every table is written to a new folder; existing data is never overwritten."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinfold.scale.checkpoints import new_scratch_path
from pinfold.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class OutputLayout:
    """A DataFrame with its on-disk partitioning and sort order.

    Attributes:
        rows: The DataFrame to write.
        order: Columns to range-partition and sort by, so that readers can skip files.
        folders_by: A low-cardinality partition column. Each value is written to ``for_<column>=<value>``.
    """

    rows: DataFrame
    order: tuple[str, ...] = ()
    folders_by: str | None = None

    def write(self, path: str) -> None:
        """Write the rows as Parquet; fails if the path exists."""
        df = self.rows
        sort_columns = list(self.order)
        partition_columns = []
        if sort_columns:
            df = df.repartitionByRange(*sort_columns)
        if self.folders_by:
            partition_columns = [f"for_{self.folders_by}"]
            df = df.withColumn(partition_columns[0], F.url_encode(self.folders_by))
        if sort_columns:
            df = df.sortWithinPartitions(*partition_columns, *sort_columns)
        df.write.partitionBy(*partition_columns).parquet(path)


def as_layout(table: DataFrame | OutputLayout) -> OutputLayout:
    """Coerce to an :class:`OutputLayout`. A plain DataFrame keeps its current partitioning."""
    return table if isinstance(table, OutputLayout) else OutputLayout(table)


def partition_by_host(df: DataFrame) -> OutputLayout:
    """Partition the output by fleet host, so that each host reads only its own folder."""
    return OutputLayout(df, folders_by="host")


def cluster_by_host(df: DataFrame) -> DataFrame:
    """Cluster rows by host, for outputs that may have too many hosts for one partition folder each."""
    return df.hint("rebalance", "host").sortWithinPartitions("host", "name")


def write_concurrently(
    spark: SparkSession, layouts: Mapping[str, OutputLayout]
) -> None:
    """Write independent tables, keyed by path, as concurrent jobs."""
    with ThreadPoolExecutor(max(len(layouts), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(layout.write), path)
            for path, layout in layouts.items()
        ]
        for future in futures:
            future.result()


def read_output(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read data written by :class:`OutputLayout`, without the derived partition column."""
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def export(
    spark: SparkSession, output: str | None, **tables: DataFrame | OutputLayout
) -> DataFrame:
    """Write each table to ``output/NAME`` and return the first one, read back from storage.

    If no output folder is given, a new one is created in the shared scratch space.
    """
    output = output or new_scratch_path(spark, "output")
    layouts = {f"{output}/{name}": as_layout(table) for name, table in tables.items()}
    fs = HadoopFileSystem(spark)
    if existing_paths := [path for path in layouts if fs.exists(path)]:
        raise FileExistsError(f"refusing to overwrite {', '.join(existing_paths)}")
    write_concurrently(spark, layouts)
    path, layout = next(iter(layouts.items()))
    return read_output(spark, layout.rows.schema, path)
