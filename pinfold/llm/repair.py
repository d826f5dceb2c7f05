"""Repair conversation structure with minimum-cost edits.

Spark sorts the rows, detects their faults and groups them into pieces of bounded size. Only a piece's shape (one
letter per row) is sent to Python, where an auction algorithm finds the edits. Nearly every conversation fits in
one piece, and its text is shuffled once.

A longer conversation is never collected into a single row. Each piece is reduced to one layer holding the cost
between any two states. These layers are grouped and reduced recursively until one piece remains, and the states on
its shortest path are propagated back down. The edits do not depend on the piece boundaries.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinfold.llm.auction import Layer, shortest_path, merged
from pinfold.llm.edit_lattice import (
    ANSWERED,
    EMPTY,
    END,
    INITIALS,
    OTHER,
    WORTHLESS,
    EditCosts,
)
from pinfold.llm.tasks import Columns, map_partitions, make_row_udf, store
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import max_aggregate, with_running_aggregates, total

ORDER = ["turn", "role", "text"]
PIECE = ["conversation", "piece"]
WHITESPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
FAULTS = ["blank", "duplicate", "truncated"]
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
COUNTS = ["gaps", *FAULTS, "illegal", "cost"]
LAYER_TYPE = "array<array<array<long>>>"


@dataclass(frozen=True)
class Repairs:
    """Repaired conversations as ``pieces``, each with its ``edits`` and its ``first_turn`` number."""

    pieces: DataFrame

    def edits(self) -> DataFrame:
        """Return the audit trail: one row per edit, with its original ``turn``. ``piece`` and ``step`` give the order."""
        return self.pieces.selectExpr(
            "conv_id", "piece", "posexplode(edits) AS (step, it)"
        ).select("conv_id", "piece", "step", "it.*")

    def turns(self) -> DataFrame:
        """Return the repaired conversations: ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``."""
        retained_df = self.pieces.selectExpr(
            "*", "posexplode(filter(edits, it -> it.edit != 'D')) AS (step, it)"
        )
        return retained_df.selectExpr(
            "conv_id", "first_turn + step AS turn", "it.role", "it.text"
        )

    def report(self) -> DataFrame:
        """Return the repair cost and counts of missing turns, faults and invalid role transitions per ``conv_id``."""
        return self.pieces.groupBy("conv_id").agg(
            *(F.sum(name).alias(name) for name in COUNTS)
        )

    def digests(self) -> DataFrame:
        """Return the :meth:`report` with the edit codes as ``audit`` and a digest of the ``role:text`` lines.

        Partial SHA-256 digests cannot be merged, so the pieces of a long conversation stream through one task here.
        """
        lines_expr = "transform(filter(edits, it -> it.edit != 'D'), it -> concat(it.role, ':', it.text))"
        serialized_df = self.pieces.withColumns(
            {
                "audit": F.array_join("edits.edit", ""),
                "text": F.array_join(F.expr(lines_expr), "\n"),
            }
        )
        single_piece_df = serialized_df.where("is_whole").selectExpr(
            "conv_id", *COUNTS, "audit", "sha2(text, 256) AS repaired_sha256"
        )
        multi_piece_df = serialized_df.where("NOT is_whole").selectExpr(
            "conv_id", "piece", *COUNTS, "audit", "binary(text) AS text"
        )
        sorted_df = multi_piece_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "piece"
        )
        return single_piece_df.union(
            map_partitions(
                sorted_df, _digest_pieces, single_piece_df.schema.toNullable().toDDL()
            )
        )


def _digest_pieces(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for conv_id, pieces in groupby(
        (row for chunk in chunks for row in chunk.to_pylist()),
        lambda row: row["conv_id"],
    ):
        counts, audit, digest, separator = (
            dict.fromkeys(COUNTS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for piece in pieces:
            counts = {name: count + piece[name] for name, count in counts.items()}
            audit.append(piece["audit"])
            if piece["text"]:
                digest.update(separator + piece["text"])
                separator = b"\n"
        row = {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest(),
        }
        yield {name: [value] for name, value in row.items()}


def _add_positions_short(turns_df: DataFrame) -> DataFrame:
    """Add each row's position (``place``), the previous row (``before``) and the ``first_place`` of its role and text."""
    turn_window = Window.partitionBy("conversation").orderBy(*ORDER)
    previous_turn = F.lag(F.struct("turn", "role")).over(turn_window)
    indexed_df = turns_df.withColumns(
        {"place": F.row_number().over(turn_window) - 1, "before": previous_turn}
    )
    return indexed_df.withColumn(
        "first_place",
        F.min("place").over(Window.partitionBy("conversation", "role", "text")),
    )


def _add_positions_long(turns_df: DataFrame) -> DataFrame:
    """Like :func:`_add_positions_short`, but in balanced slices. A unique tiebreaker lets identical rows span slices."""
    numbered_df = store(turns_df.withColumn("copy", F.monotonically_increasing_id()))
    aggregates = {
        "place": total(F.lit(1)),
        "before": max_aggregate(F.struct("turn", "role")),
    }
    indexed_df = with_running_aggregates(
        numbered_df, ["conversation"], [*ORDER, "copy"], **aggregates
    )
    indexed_df = store(indexed_df.withColumn("said", F.sha2("text", 256)))
    dedup_keys = ["conversation", "role", "said"]
    return skew_safe_join(
        indexed_df,
        indexed_df.groupBy(*dedup_keys).agg(F.min("place").alias("first_place")),
        dedup_keys,
    )


def _split_into_pieces(indexed_df: DataFrame, piece_rows: int) -> DataFrame:
    """Collect the ``rows`` of each piece, with their shape letters and faults, and count the piece's violations."""
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("first_place") < F.col("place"), "duplicate")
        .when(~last_char.isin(*SENTENCE_ENDS), "truncated")
    )
    initial = F.substring("role", 1, 1)
    role_code = F.when(initial.isin(*INITIALS), initial).otherwise(OTHER)
    letter = (
        F.when(F.isnull("fault"), role_code)
        .when(F.col("fault") == "truncated", F.upper(role_code))
        .otherwise(WORTHLESS)
    )
    row = F.struct("place", "turn", "role", "text", "fault", letter.alias("letter"))
    return (
        indexed_df.withColumn("fault", fault)
        .groupBy("conversation", F.expr(f"place div {piece_rows}").alias("piece"))
        .agg(
            F.sort_array(F.collect_list(row)).alias("rows"),
            F.expr("sum(greatest(turn - before.turn - 1, 0)) AS gaps"),
            *(F.count_if(F.col("fault") == name).alias(name) for name in FAULTS),
            F.count_if(
                ~F.concat(F.substring("before.role", 1, 1), initial).isin(
                    VALID_ROLE_TRANSITIONS
                )
            ).alias("illegal"),
        )
    )


def _shape(is_last: Column) -> Column:
    return F.concat(F.array_join("rows.letter", ""), F.when(is_last, END).otherwise(""))


def _trace_states(
    layers: list[Layer], entry: int, leaving: int
) -> list[tuple[int, int]]:
    targets = [arc[0] for _, arc in shortest_path(layers, entry, leaving)]
    return list(zip([entry, *targets], targets))


def _find_boundary_states(layers: DataFrame, piece_rows: int) -> DataFrame:
    """Return the shortest path's entry and exit states per ``piece``, given its ``layer`` and the ``last`` piece index."""
    grouped_df = layers.groupBy(
        "conversation", F.expr(f"piece div {piece_rows}").alias("piece")
    ).agg(
        F.expr("sort_array(collect_list(struct(piece, layer))).layer AS layers"),
        F.expr(f"max(last) div {piece_rows} AS last"),
    )
    coarse_df = store(grouped_df)
    solvable_df = coarse_df.where("last = 0").withColumns(
        {"entry": F.lit(EMPTY), "leaving": F.lit(ANSWERED)}
    )
    multi_piece_df = coarse_df.where("last > 0")
    if not multi_piece_df.isEmpty():
        reduced_df = multi_piece_df.select(
            *PIECE, "last", make_row_udf(merged, LAYER_TYPE)("layers").alias("layer")
        )
        solvable_df = solvable_df.unionByName(
            multi_piece_df.join(_find_boundary_states(reduced_df, piece_rows), PIECE)
        )
    states = make_row_udf(_trace_states, "array<struct<entry: int, leaving: int>>")(
        "layers", "entry", "leaving"
    )
    steps_df = solvable_df.select(*PIECE, F.posexplode(states).alias("step", "it"))
    return store(
        steps_df.selectExpr(
            "conversation", f"piece * {piece_rows} + step AS piece", "it.*"
        )
    )


def _with_edits(pieces_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the ``edits`` that take each ``shape`` from its ``entry`` to its ``leaving`` state, and their ``cost``."""
    script_udf = make_row_udf(
        costs.script,
        "array<struct<edit: string, role: string, row: int>>",
        remember=True,
    )
    edits_expr = """transform(script, it -> struct(
        it.edit AS edit,
        get(rows, it.row).turn AS turn,
        get(rows, it.row).fault AS fault,
        coalesce(it.role, get(rows, it.row).role) AS role,
        coalesce(get(rows, it.row).text, '') AS text
    ))"""
    cost_expr = f"""aggregate(edits, 0L, (cost, it) -> cost
        + decode(it.edit, 'D', {costs.delete}, 'I', {costs.insert}, 'R', {costs.rerole}, 0)
        + if(it.edit != 'D' AND it.fault = 'truncated', {costs.truncated}, 0))"""
    scripts_df = pieces_df.withColumn("script", script_udf("shape", "entry", "leaving"))
    return (
        scripts_df.withColumn("edits", F.expr(edits_expr))
        .withColumn("cost", F.expr(cost_expr))
        .select(*PIECE, *COUNTS, "edits")
    )


def _repair_short(turns_df: DataFrame, costs: EditCosts, piece_rows: int) -> DataFrame:
    solver_inputs = {
        "shape": _shape(F.lit(True)),
        "entry": F.lit(EMPTY),
        "leaving": F.lit(ANSWERED),
    }
    edited_df = _with_edits(
        _split_into_pieces(_add_positions_short(turns_df), piece_rows).withColumns(
            solver_inputs
        ),
        costs,
    )
    return edited_df.selectExpr("*", "0L AS first_turn", "true AS is_whole")


def _repair_long(
    turns_df: DataFrame, last_pieces_df: DataFrame, costs: EditCosts, piece_rows: int
) -> DataFrame:
    pieces_df = skew_safe_join(
        _split_into_pieces(_add_positions_long(turns_df), piece_rows),
        last_pieces_df,
        "conversation",
    )
    pieces_df = store(
        pieces_df.withColumn("shape", _shape(F.col("piece") == F.col("last")))
    )
    layer_udf = make_row_udf(
        lambda shape: merged(costs.lattice(shape)), LAYER_TYPE, remember=True
    )
    boundary_states_df = _find_boundary_states(
        pieces_df.select(*PIECE, "last", layer_udf("shape").alias("layer")), piece_rows
    )
    edited_df = store(_with_edits(pieces_df.join(boundary_states_df, PIECE), costs))
    sizes_df = edited_df.select(
        *PIECE, F.size(F.array_remove("edits.edit", "D")).alias("n_turns")
    )
    offsets_df = with_running_aggregates(
        sizes_df, ["conversation"], ["piece"], first_turn=total(F.col("n_turns"))
    ).drop("n_turns")
    return edited_df.join(offsets_df, PIECE).withColumn("is_whole", F.lit(False))


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts(), piece_rows: int = 64
) -> Repairs:
    """Edit each conversation so that it is empty, or an optional system turn followed by user-assistant pairs.

    Input rows have ``conv_id``, ``turn``, ``role`` and ``text``, and a role is identified by its first letter. A
    row's fault is the first that applies: ``blank`` (only whitespace), ``duplicate`` (an earlier row has the same
    role and text) or ``truncated`` (no sentence-ending punctuation). Blank and duplicate rows must be deleted. Others
    may be kept, deleted or reassigned to the user or the assistant, and empty turns may be inserted. Cost ties are
    broken by the lexicographic order of the edits. ``piece_rows`` limits the rows collected per piece and does not
    affect the result.

    A null role or text is treated as empty, null turns sort first, and rows with a null ID form one conversation.
    Rows with the same turn are ordered by role and text, so a repeated row follows the original and is marked as a
    duplicate. Texts may have any length, other columns are ignored, and empty input returns no rows.
    """
    if piece_rows < 2:
        raise ValueError("a piece must hold at least two rows")
    # Wrap the ID in a struct to make the join key null-safe.
    turns_df = conversations.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    last_pieces_df = turns_df.groupBy("conversation").agg(
        F.expr(f"(count(1) - 1) div {piece_rows} AS last")
    )
    long_conversations = materialize_with_stats(last_pieces_df.where("last > 0"))
    pieces_df = _repair_short(
        skew_safe_join(
            turns_df, long_conversations.join_side, "conversation", "left_anti"
        ),
        costs,
        piece_rows,
    )
    if long_conversations.rows:
        long_turns_df = skew_safe_join(
            turns_df, long_conversations.join_side, "conversation", "left_semi"
        )
        pieces_df = pieces_df.unionByName(
            _repair_long(long_turns_df, long_conversations.join_side, costs, piece_rows)
        )
    return Repairs(pieces_df.select("conversation.conv_id", *pieces_df.columns[1:]))
