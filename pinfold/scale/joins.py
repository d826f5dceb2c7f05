"""Join utilities that distribute skewed keys across tasks."""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import (
    BYTES_PER_FIELD,
    MaterializedFrame,
    get_broadcast_threshold,
    materialize_with_stats,
)

MAX_INLINE_HOSTS = 1_000
TILE_ROWS = 512
GRID_COLUMNS = ("_rows", "_columns")


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames on potentially skewed keys.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a
    shuffle and nothing downstream reuses the join's partitioning. That fails when ``table`` was just
    grouped by the join keys, or when the result is grouped by them next. Adding a hash of the keys to
    the join gives it a distinct partitioning that can always be split. The hash also sorts faster
    than keys with a common prefix, such as URLs. It is limited to 32 bits because it is shuffled with
    every row and does not compress. A small table is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*keys)
    joined_df = rows.withColumn("_route", key_hash).join(
        table.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined_df.drop("_route")


def prefiltered_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or anti :func:`skew_safe_join` of a typically small DataFrame against a potentially large table.

    Spark cannot broadcast the left side of these joins and would shuffle the whole table. If ``rows``
    is small enough to broadcast, the table is first filtered to matching keys during the scan.
    """
    materialized_rows = materialize_with_stats(rows)
    if materialized_rows.is_small:
        table = skew_safe_join(table, materialized_rows.join_side, keys, "left_semi")
    return skew_safe_join(materialized_rows.frame, table, keys, how)


def apply_bloom_filter(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``table`` with a Bloom filter built from ``keys``, without shuffling the table.

    The filter is sized to fit within the broadcast threshold. Its false positive rate grows with the number of keys,
    so an exact join must follow.
    """
    n_words = get_broadcast_threshold(table.sparkSession) // (2 * BYTES_PER_FIELD)
    if n_words < 1:
        return table
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = materialize_with_stats(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    return table.join(
        bloom_filter.join_side,
        (F.col("_word") == word_index) & (F.col("_bits").bitwiseAND(bitmask) != 0),
        "left_semi",
    )


def matching(table: DataFrame, keys: MaterializedFrame) -> DataFrame:
    """Semi-join ``table`` with ``keys``, dropping most non-matching rows before any shuffle."""
    candidates = table if keys.is_small else apply_bloom_filter(table, keys.frame)
    return skew_safe_join(candidates, keys.join_side, keys.frame.columns, "left_semi")


def filter_matching_groups(
    table: DataFrame, groups: MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`matching`, for a table with many rows per key and key columns that are cheap to rescan.

    If ``groups`` is too large to broadcast, a Bloom filter and its false positive keys are broadcast instead to avoid
    shuffling the rows. Falls back to a shuffle join only if the false positives are also too large to broadcast.
    """
    if groups.is_small:
        return skew_safe_join(table, groups.join_side, keys, "left_semi")
    group_keys = groups.frame.select(*keys)
    candidates = apply_bloom_filter(table.dropna(subset=keys), group_keys)
    false_positives = materialize_with_stats(
        candidates.select(*keys)
        .distinct()
        .join(group_keys.hint("merge"), list(keys), "left_anti")
    )
    if false_positives.is_small:
        return skew_safe_join(candidates, false_positives.join_side, keys, "left_anti")
    return skew_safe_join(candidates, group_keys, keys, "left_semi")


def prune_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``table`` by ``keys`` during the scan. False positives may remain if the keys cannot be broadcast."""
    distinct_keys = materialize_with_stats(keys.distinct())
    if not distinct_keys.is_small:
        return apply_bloom_filter(table, distinct_keys.frame)
    return table.join(distinct_keys.join_side, keys.columns, "left_semi").select(
        table.columns
    )


def _row_location_hash(rows: DataFrame) -> Column | None:
    """Return a hash of each row's Parquet file path and row index, or None if that metadata is unavailable."""
    try:
        metadata = rows.metadataColumn("_metadata")
        metadata_fields = rows.select(metadata).schema[0].dataType.names
    except AnalysisException:
        return None
    return (
        F.xxhash64(metadata["file_path"], metadata["row_index"])
        if "row_index" in metadata_fields
        else None
    )


def deduplicate_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, optimized for wide rows with few duplicates.

    If the duplicate keys can be broadcast, rows are deduplicated by file location in one scan without a shuffle. If
    the location is unavailable, or a join has repeated a source row, only the duplicates are shuffled.
    """
    keys, location_hash = list(keys), _row_location_hash(rows)
    rows_with_location = rows.withColumn(
        "_place", F.lit(0) if location_hash is None else location_hash
    )
    key_counts = rows_with_location.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.min("_place").alias("_first")
    )
    duplicate_keys = materialize_with_stats(key_counts.where("_n > 1"))
    if not duplicate_keys.is_small:
        return rows.dropDuplicates(keys)
    if location_hash is not None:
        flagged_rows = rows_with_location.join(duplicate_keys.join_side, keys, "left")
        if (
            flagged_rows.where("_place = _first")
            .groupBy(*keys)
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            return flagged_rows.where("_n IS NULL OR _place = _first").select(
                rows.columns
            )
    unique_rows, duplicate_rows = (
        rows.join(duplicate_keys.join_side, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(keys)).select(
        rows.columns
    )


def broadcast_smaller_side(
    left: MaterializedFrame, right: MaterializedFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of an inner join, with a broadcast hint on the smaller one if it is within the threshold."""
    return (
        (left.join_side, right.frame)
        if left.size_bytes < right.size_bytes
        else (left.frame, right.join_side)
    )


def repartition_for_parallelism(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise coalesce into a few tasks."""
    return frame.repartition(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _join_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on a ``_rows`` by ``_columns`` salt grid per key, replicating ``left`` across columns and ``right`` across rows."""
    tile_keys = [*keys, *GRID_COLUMNS]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = df.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
        )
        return repartition_for_parallelism(
            salted_df.withColumn(
                replica_col, F.expr(f"explode(sequence(0L, {replica_col} - 1))")
            ),
            *tile_keys,
        )

    return (
        salt_and_replicate(left, *GRID_COLUMNS)
        .join(salt_and_replicate(right, *reversed(GRID_COLUMNS)), tile_keys)
        .drop(*GRID_COLUMNS)
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join whose output is much larger than its input.

    AQE only sees input sizes, so each key is explicitly salted into a grid of tiles. Each tile gets about
    ``TILE_ROWS`` distinct rows from each side, regardless of the key's row count.
    """
    tagged_dfs = (
        df.select(*keys, F.lit(1).alias(name))
        for df, name in zip((left, right), GRID_COLUMNS)
    )
    grouped = DataFrame.unionByName(*tagged_dfs, allowMissingColumns=True).groupBy(
        *keys
    )
    grid_sizes = grouped.agg(
        *(F.ceil(F.sum(name) / TILE_ROWS).alias(name) for name in GRID_COLUMNS)
    ).dropna()
    return _join_tiles(
        skew_safe_join(left, grid_sizes, keys, "inner"),
        skew_safe_join(right, grid_sizes, keys, "inner"),
        keys,
    )


def cross_join_hosts(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``hosts``, for results that are inherently per host.

    A small host list is inlined in the plan as a literal, avoiding both a join and a shuffle.
    """
    host_names = [row.host for row in hosts.select("host").take(MAX_INLINE_HOSTS + 1)]
    if len(host_names) <= MAX_INLINE_HOSTS:
        return rows.select(
            F.explode(F.lit(host_names).cast("array<string>")).alias("host"), "*"
        )
    grid_size = {
        name: F.lit(max(math.ceil(df.count() / TILE_ROWS), 1))
        for df, name in zip((hosts, rows), GRID_COLUMNS)
    }
    return _join_tiles(
        hosts.select("host").withColumns(grid_size), rows.withColumns(grid_size), []
    )
