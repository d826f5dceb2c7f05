"""Bitmask encoding that packs up to 64 hosts into one 64-bit word.

Hosts share many names and edges. A packed row's ``mask`` records which hosts in its ``block`` it applies to, so it
is shuffled once for all of them.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import MaterializedFrame, materialize_with_stats
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import with_row_number

# Number of hosts or searches processed together, one per bit of a word.
NUM_LANES = 64


@dataclass(frozen=True)
class Lanes:
    """A mapping from each ``host`` to its ``block`` and ``bit``."""

    places: MaterializedFrame

    @classmethod
    def of(cls, hosts: DataFrame) -> "Lanes":
        """Assign a lane to each host. The hosts must be distinct."""
        indexed_hosts = with_row_number(
            hosts.select("host"), ["host"], "lane"
        ).withColumn("lane", F.col("lane") - 1)
        lane_exprs = (
            f"lane DIV {NUM_LANES} AS block",
            f"shiftleft(1L, int(lane % {NUM_LANES})) AS bit",
        )
        return cls(
            materialize_with_stats(indexed_hosts.selectExpr("host", *lane_exprs))
        )

    def pack(self, df: DataFrame, *keys: str) -> DataFrame:
        """Group rows by ``block`` and ``keys``, aggregating their hosts into a ``mask``."""
        joined_df = skew_safe_join(
            df.select("host", *keys), self.places.join_side, "host", "inner"
        )
        return joined_df.groupBy("block", *keys).agg(F.bit_or("bit").alias("mask"))

    def everywhere(self, df: DataFrame) -> DataFrame:
        """Pack rows that apply to every host."""
        blocks = F.expr(
            f"explode(sequence(0L, {math.ceil(self.places.rows / NUM_LANES) - 1}L)) AS block"
        )
        unused_bits = (
            f"int(greatest(0, {NUM_LANES} * (block + 1) - {self.places.rows}))"
        )
        return df.select(blocks, "*").withColumn(
            "mask", F.expr(f"shiftrightunsigned(-1L, {unused_bits})")
        )

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        """Expand each packed row into one row per ``host`` in its mask."""
        joined_df = skew_safe_join(packed_df, self.places.join_side, "block", "inner")
        return joined_df.where("(mask & bit) != 0").drop("block", "mask", "bit")
