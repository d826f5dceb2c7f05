"""Readers that load raw host dumps into the input table schemas."""

import os
import posixpath
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinfold.functions.text import fields
from pinfold.scale.joins import repartition_for_parallelism
from pinfold.scale.ordering import with_row_number
from pinfold.sources.schemas import INPUT_SCHEMAS, LONG, STRING, table

HOST_PARTITION_PREFIX = "host="
DUMP_NAME_FORMAT = "yyyyMMdd'T'HHmmssX"
EXPLICIT_DUMP_SUFFIX = ".explicit.txt"
MANIFEST_SCHEMA = table(snapshot=STRING, git_url=STRING, rev=STRING)
FILES_PER_BATCH = 64


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of ``repository name version`` lines as ``repo_lines``, numbered in file name order.

    A line may end with ``requires:`` and a whitespace-separated dependency list. Otherwise ``requires`` is null (unknown).
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place_in_block"),
    )
    numbered = with_row_number(
        lines, ["file_path", "file_block_start", "place_in_block"], "line_no"
    )
    parts = F.split("line", r"[ \t]requires:", 2)
    return numbered.select(
        "line_no", parts[0].alias("line"), fields(F.get(parts, 1)).alias("requires")
    )


def _locate(root: str) -> str:
    return root if "://" in root else os.path.abspath(root)


def _list_folder_entries(folders: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """List each ``folder`` under ``uri``, returning one row per entry with its ``path`` and, for files, ``size``.

    Spark's built-in file source skips empty files and names that start with a dot or an underscore.
    """

    def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base_path = FileSystem.from_uri(uri)
        for row in (row for batch in batches for row in batch.to_dict("records")):
            folder = posixpath.join(base_path, row["folder"]).rstrip("/")
            file_infos = fs.get_file_info(FileSelector(folder, recursive=recursive))
            entries = [
                (entry.path[len(folder) + 1 :], entry.size if entry.is_file else None)
                for entry in file_infos
            ]
            yield pd.DataFrame(entries, columns=["path", "size"], dtype=object).assign(
                **row
            )

    schema = StructType([*folders.schema, *table(path=STRING, size=LONG)])
    return repartition_for_parallelism(folders, "folder").mapInPandas(
        list_folders, schema
    )


def _find_empty_dumps(spark: SparkSession, uri: str) -> DataFrame:
    entries = _list_folder_entries(
        spark.sql("SELECT '' AS folder"), uri, recursive=False
    )
    hosts = entries.where(
        F.isnull("size") & F.col("path").startswith(HOST_PARTITION_PREFIX)
    ).selectExpr("path AS folder")
    empty_files = _list_folder_entries(hosts, uri, recursive=False).where(
        (F.col("size") == 0) & F.col("path").endswith(".txt")
    )
    escaped_host = F.replace(
        F.substr("folder", F.lit(len(HOST_PARTITION_PREFIX) + 1)),
        F.lit("+"),
        F.lit("%2B"),
    )
    return empty_files.select(
        F.url_decode(escaped_host).alias("host"), F.col("path").alias("file_name")
    )


def read_inventories(spark: SparkSession, root: str) -> DataFrame:
    """Read ``host=HOST/20250601T120000Z.txt`` files of ``name version`` lines as ``inventory_lines``.

    An ``.explicit.txt`` file with the same timestamp lists the explicitly installed packages. An
    empty file yields one row with a null line, so that it still counts as a dump.
    """
    raw_lines = spark.read.schema(table(line=STRING, host=STRING)).text(
        root, lineSep="\n", pathGlobFilter="*.txt"
    )
    lines = raw_lines.select(
        "*", "_metadata.file_name", "_metadata.file_modification_time"
    )
    captured_at = F.to_timestamp(
        F.substring_index("file_name", ".", 1), DUMP_NAME_FORMAT
    )
    return lines.unionByName(
        _find_empty_dumps(spark, _locate(root)), allowMissingColumns=True
    ).select(
        "host",
        captured_at.alias("captured_at"),
        "line",
        F.col("file_name").endswith(EXPLICIT_DUMP_SUFFIX).alias("is_explicit"),
        F.coalesce("file_modification_time", captured_at).alias("received_at"),
    )


def read_snapshots(spark: SparkSession, root: str, manifest_path: str) -> DataFrame:
    """Read the revisions checked out under ``root/SNAPSHOT/...`` as ``tree_files``, excluding their ``.git`` folders.

    ``manifest_path`` points to a CSV file with the header ``snapshot,git_url,rev``; unlisted folders
    are ignored. Hidden and empty files are included, since changes to them also require approval.
    Files are read after repartitioning, which distributes a large repository across tasks.
    """
    uri = _locate(root)

    def read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base_path = FileSystem.from_uri(uri)

        def read_content(folder: str, path: str) -> bytes:
            with fs.open_input_file(posixpath.join(base_path, folder, path)) as file:
                return file.read()

        for batch in batches:
            for start in range(0, len(batch), FILES_PER_BATCH):
                files = batch[start : start + FILES_PER_BATCH]
                yield files.drop(columns="folder").assign(
                    content=list(map(read_content, files.folder, files.path))
                )

    manifest = spark.read.csv(
        manifest_path,
        MANIFEST_SCHEMA,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    entries = _list_folder_entries(
        manifest.withColumnRenamed("snapshot", "folder"), uri, recursive=True
    )
    tree_files = entries.where(
        F.isnotnull("size") & ~F.col("path").rlike(r"\A\.git(?:/|\z)")
    ).drop("size")
    return repartition_for_parallelism(tree_files, "folder", "path").mapInPandas(
        read_files, INPUT_SCHEMAS["tree_files"]
    )
