"""Helpers for running vectorized code in Spark tasks with bounded memory and materializing the results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import cache, wraps
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from pinfold.llm.arrays import batch_slices
from pinfold.scale.checkpoints import stage
from pinfold.session import ARROW_BATCH_BYTES_SETTING, SQL_DEFAULTS

# Target text size per chunk. Vectorized code needs tens of bytes of memory for each byte of text.
CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size. It keeps row indices within a chunk small enough to fit in 16 bits.
ROW_BYTES = 64
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPANS_TYPE = "array<struct<start: long, end: long>>"

Columns = Mapping[str, Any]
Job = Callable[[SparkSession, str], DataFrame]


def _chunk_rows(texts: pa.Array) -> list[slice]:
    """Split rows into chunks of similar byte size. A small remainder would cost some operators as much as a full one."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    return batch_slices(
        sizes, sizes.sum() // max(round(sizes.sum() / CHUNK_BYTES), 1) + 1
    )


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))

    def build_column(field: pa.Field) -> pa.Array:
        values = (
            columns[field.name]
            if field.name in columns
            else pa.nulls(n_rows, field.type)
        )
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.record_batch([build_column(field) for field in schema], schema)


def map_partitions(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as chunks of about ``CHUNK_BYTES`` of ``text``. Texts are never split."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in _chunk_rows(batch["text"])
        )
        return (_as_batch(columns, arrow_schema) for columns in func(chunks))

    return frame.mapInArrow(process_partition, schema)


def map_chunks(
    frame: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like :func:`map_partitions`, but apply a stateless ``func`` to each chunk independently."""
    return map_partitions(frame, lambda chunks: map(func, chunks), schema)


def map_slices(
    frame: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    n_rows: int,
) -> DataFrame:
    """Like :func:`map_chunks`, but pass ``func`` up to ``n_rows`` rows at a time. No ``text`` column is required."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, n_rows)
            for batch in batches
            for offset in range(0, len(batch), n_rows)
        )
        return (_as_batch(func(rows), arrow_schema) for rows in slices)

    return frame.mapInArrow(process_partition, schema)


def make_text_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF that calls ``func`` on chunks of its columns. The text column must be first."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in _chunk_rows(columns[0])
        )
        return pa.concat_arrays(
            [_as_batch(result, arrow_schema).to_struct_array() for result in results]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(process_batch, struct_type).asNondeterministic()


def make_row_udf(
    func: Callable[..., Any], return_type: str, remember: bool = False
) -> Callable[..., Column]:
    """Create a row-wise Arrow UDF for small values. If ``remember`` is set, memoize ``func`` within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(
            list(map(cache(func) if remember else func, *values)), arrow_type
        )

    return F.arrow_udf(process_batch, return_type)


@contextmanager
def lent_setting(spark: SparkSession, key: str, value: str) -> Iterator[bool]:
    """Temporarily set a session config unless it is already set, and yield whether it was applied."""
    if spark.conf.get(key, None) is not None:
        yield False
        return
    spark.conf.set(key, value)
    try:
        yield True
    finally:
        spark.conf.unset(key)


def store(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, allowing Spark to clean up upstream shuffle files."""
    with lent_setting(frame.sparkSession, SHUFFLE_CLEANUP, "true"):
        return stage(frame)


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[bool]:
    """Temporarily limit the Arrow batch size in bytes, unless already set, to keep Python worker memory low."""
    return lent_setting(
        spark, ARROW_BATCH_BYTES_SETTING, SQL_DEFAULTS[ARROW_BATCH_BYTES_SETTING]
    )


def in_small_batches(job: Job) -> Job:
    """Wrap a job in :func:`limit_arrow_batch_bytes`, materializing its result before a temporary limit is unset."""

    @wraps(job)
    def wrapper(spark: SparkSession, folder: str) -> DataFrame:
        with limit_arrow_batch_bytes(spark) as is_temporary:
            return store(job(spark, folder)) if is_temporary else job(spark, folder)

    return wrapper


def ensure_parallelism(documents: DataFrame) -> DataFrame:
    """Repartition materialized documents if they would otherwise use at most half of the cores."""
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents
        if 2 * documents.rdd.getNumPartitions() > n_cores
        else documents.repartition(n_cores)
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
