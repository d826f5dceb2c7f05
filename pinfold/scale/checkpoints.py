"""Materialize intermediate results to reliable storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
BYTES_PER_FIELD = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not base_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(base_dir or tempfile.mkdtemp(prefix="pinfold-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to compute it once and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet so the optimizer gets accurate size statistics.

    A checkpoint retains its plan's size estimate. Iterative self-joins square that estimate on each
    iteration until computing the estimate alone stalls the job, so they must use this function.
    """
    path = new_scratch_path(frame.sparkSession, "stage")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is within the session's broadcast threshold."""
        return self.size_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast threshold.

        Adaptive query execution (AQE) would also broadcast it, but only after shuffling the other side.
        """
        return F.broadcast(self.frame) if self.is_small else self.frame


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or a negative value if disabled."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(BROADCAST_SETTING).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"{BYTES_PER_FIELD} + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return str(BYTES_PER_FIELD)
    return f"{BYTES_PER_FIELD} + coalesce(octet_length(string(`{field.name}`)), 0)"


def materialize_with_stats(
    frame: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: Column,
) -> MaterializedFrame:
    """Materialize a DataFrame using ``keep``, collecting its row count, size and ``aggregates`` in the same pass."""
    row_size_expr = " + ".join(_field_size_expr(field) for field in frame.schema)
    observation = Observation()
    observed_df = frame.observe(
        observation,
        F.expr("count(1) AS rows"),
        F.expr(f"coalesce(sum({row_size_expr}), 0) AS size_bytes"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    materialized_df = keep(observed_df)
    metrics = dict(observation.get)
    return MaterializedFrame(
        materialized_df, metrics.pop("rows"), metrics.pop("size_bytes"), metrics
    )
