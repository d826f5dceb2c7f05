"""Read and write Parquet input tables, validating them against their declared schemas."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pinfold.sources.files import HadoopFileSystem
from pinfold.sources.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def check_schema(actual: StructType, expected: StructType, label: str) -> None:
    """Raise :class:`SchemaMismatch` listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{label}: " + "; ".join(mismatches))


@lru_cache(maxsize=256)
def _read_parquet_schema(
    spark: SparkSession, path: str, modified_at: int
) -> StructType:
    """Read the schema from one Parquet footer. ``modified_at`` invalidates the cached result when the path is modified."""
    return spark.read.parquet(path).schema


def table_path(folder: str, table_name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a folder of Parquet files."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table. The footer schema is validated because Spark would read a missing column as nulls."""
    path = table_path(folder, table_name)
    check_schema(
        _read_parquet_schema(spark, path, HadoopFileSystem(spark).modified_at(path)),
        INPUT_SCHEMAS[table_name],
        path,
    )
    return (
        spark.read.schema(INPUT_SCHEMAS[table_name])
        .parquet(path)
        .select(*INPUT_SCHEMAS[table_name].names)
    )


def write_table(df: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Write a new input table and read it back from storage."""
    path = table_path(folder, table_name)
    if HadoopFileSystem(df.sparkSession).exists(path):
        raise FileExistsError(f"refusing to overwrite {path}")
    df.write.parquet(path)
    return read_table(df.sparkSession, folder, table_name)


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from query plans."""
    return spark.createDataFrame([], schema).limit(0)
