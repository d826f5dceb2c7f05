"""Format conversations as prefix trees so that shared turns are trained on only once.

Conversations with a common prefix form a tree of turns, which is flattened depth-first into one token sequence.
Position ids count along each path from the root, and each turn lists the intervals of its ancestors. A model that
attends to those intervals, and causally within the turn, sees every conversation exactly as it would in isolation.

A large tree is never collected whole, since a third of all conversations may share one system prompt. Conversations
are first deduplicated. Spark then sorts them depth-first and splits a large tree into *parts* by a running total of
the size of each conversation's new turns. Each part is a separate sequence. It has to repeat its ancestor turns,
but only as context: a turn contributes to the loss only in the first part that contains it. Parts are assigned
using turn digests; texts are shuffled only afterwards, for one representative of each set of duplicates.
"""

from functools import partial
from itertools import chain, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.llm.arrays import sizes_to_offsets, to_list_array, concat_ranges
from pinfold.llm.chat_template import ChatTokenizer, parse_turns
from pinfold.llm.tasks import Columns, map_slices, store
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import repartition_for_parallelism, skew_safe_join
from pinfold.scale.ordering import max_aggregate, with_running_aggregates, total

INTERVALS_TYPE = "array<struct<start: int, end: int>>"
SEQUENCE_SCHEMA = f"""tree string, part long, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    inherited_mask array<boolean>, nodes array<struct<start: int, end: int, ancestors: {INTERVALS_TYPE}>>,
    endings array<struct<dialogue: string, node: int>>"""
DIALOGUE_SCHEMA = "dialogue string, turns array<struct<role: string, text: string>>, loss_text string, formatted string"
PER_TOKEN_COLUMNS = ["token_ids", "loss_mask", "position_ids"]
TOKEN_MASK_COLUMNS = ["token_ids", "loss_mask", "inherited_mask"]
ROWS_PER_BATCH = 64
DIGEST_BYTES = 16
# Characters added per turn to account for its markers when sizing a part.
MARKER_CHARS = 8


class ChatTrees(NamedTuple):
    """Conversations formatted as prefix trees.

    ``sequences`` has a row for each ``tree`` and ``part``, with ``token_ids``, ``position_ids``, ``loss_mask``,
    its turns as ``nodes``, and ``endings``: the node at which each ``dialogue`` ends. A sequence may start with tokens
    repeated from earlier parts, and ``inherited_mask`` is their original loss mask. ``members`` maps each ``conv_id``
    to its ``dialogue``, a digest of its turns. Tokenization reruns on every read of ``sequences``, so write them out
    before using them more than once.
    """

    sequences: DataFrame
    members: DataFrame


def _path_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node's ancestors and the node itself, merging adjacent intervals."""
    *earlier, last = node["ancestors"] or [
        {"start": node["start"], "end": node["start"]}
    ]
    if last["end"] == node["start"]:
        return [*earlier, {"start": last["start"], "end": node["end"]}]
    return [*earlier, last, {"start": node["start"], "end": node["end"]}]


def _flatten_tree(
    dialogues: list[dict], tokenizer: ChatTokenizer, train_on_end: bool
) -> tuple[list, list, list]:
    """Encode sorted dialogues, skipping the prefix that each shares with the previous one.

    Returns the nodes, the endings, and the ``PER_TOKEN_COLUMNS`` arrays of each node.
    """
    nodes, endings, node_arrays, previous_turns, path = [], [], [], [], []
    for dialogue in dialogues:
        n_shared = sum(
            1
            for _ in takewhile(
                lambda pair: pair[0] == pair[1], zip(previous_turns, dialogue["turns"])
            )
        )
        del path[n_shared:]
        for turn in dialogue["turns"][n_shared:]:
            tokens, loss_mask = tokenizer.encode_turn(
                turn["role"], turn["text"], train_on_end
            )
            ancestors = _path_intervals(nodes[path[-1]]) if path else []
            start = nodes[-1]["end"] if nodes else 0
            position = sum(span["end"] - span["start"] for span in ancestors)
            path.append(len(nodes))
            nodes.append(
                {"start": start, "end": start + len(tokens), "ancestors": ancestors}
            )
            node_arrays.append(
                (
                    tokens,
                    loss_mask,
                    np.arange(position, position + len(tokens), dtype=np.int32),
                )
            )
        endings.append({"dialogue": dialogue["dialogue"], "node": path[-1]})
        previous_turns = dialogue["turns"]
    return nodes, endings, node_arrays


def _encode_sequences(
    parts: pa.RecordBatch, tokenizer: ChatTokenizer, train_on_end: bool
) -> Columns:
    nodes, endings, node_arrays = zip(
        *(
            _flatten_tree(part, tokenizer, train_on_end)
            for part in parts["dialogues"].to_pylist()
        )
    )
    sizes = [part_nodes[-1]["end"] for part_nodes in nodes]
    columns = zip(*chain.from_iterable(node_arrays))
    per_token = dict(zip(PER_TOKEN_COLUMNS, map(np.concatenate, columns)))
    n_inherited = np.array(
        [
            part_nodes[n_shared]["start"]
            for part_nodes, n_shared in zip(nodes, parts["n_shared"].to_pylist())
        ]
    )
    inherited_idx = concat_ranges(sizes_to_offsets(sizes)[:-1], n_inherited)
    inherited_mask, per_token["loss_mask"][inherited_idx] = (
        to_list_array(per_token["loss_mask"][inherited_idx], n_inherited),
        False,
    )
    return {
        **{name: to_list_array(values, sizes) for name, values in per_token.items()},
        **{name: parts[name] for name in ("tree", "part")},
        "inherited_mask": inherited_mask,
        "nodes": nodes,
        "endings": endings,
    }


def _decode_sequences(sequences: pa.RecordBatch, tokenizer: ChatTokenizer) -> Columns:
    decoded_rows = []
    for row, (nodes, endings) in enumerate(
        zip(sequences["nodes"].to_pylist(), sequences["endings"].to_pylist())
    ):
        tokens, part_mask, inherited_mask = (
            np.asarray(sequences[name][row].values) for name in TOKEN_MASK_COLUMNS
        )
        loss_mask = np.append(inherited_mask, part_mask[len(inherited_mask) :])
        for ending in endings:
            intervals = _path_intervals(nodes[ending["node"]])
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in intervals]
            )
            formatted = tokenizer.decode(tokens[indices])
            loss_text = tokenizer.decode_masked(tokens[indices], loss_mask[indices])
            decoded_rows.append(
                (ending["dialogue"], list(parse_turns(formatted)), loss_text, formatted)
            )
    return dict(
        zip(["dialogue", "turns", "loss_text", "formatted"], zip(*decoded_rows))
    )


def _extract_turns(conversations: DataFrame) -> DataFrame:
    """Select each turn's ``conversation``, position (``place``) and message (``said``).

    The join keys are wrapped in structs to make joins null-safe.
    """
    message_cols = [
        F.expr(f"make_valid_utf8(coalesce(string({name}), '')) AS {name}")
        for name in ("role", "text")
    ]
    return conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.expr("struct(turn IS NULL AS is_last, bigint(turn) AS turn) AS place"),
        F.struct(*message_cols).alias("said"),
    )


def _conversation_paths(turns: DataFrame) -> DataFrame:
    """Return each ``conversation`` with its turn ``sizes`` and its ``path``: the turn digests concatenated in order.

    Sorting by path gives a depth-first order. Text is retained only where it is needed as a tiebreaker.
    """
    ties = materialize_with_stats(
        turns.groupBy("conversation", "place").count().where("count > 1")
    )
    digest_expr = f"substring(unhex(sha2(concat(length(said.role), ':', said.role, said.text), 256)), 1, {DIGEST_BYTES})"
    size_expr = f"length(said.role) + length(said.text) + {MARKER_CHARS}"
    turn_expr = f"struct(place, if(count > 1, said, NULL) AS tiebreak, {digest_expr} AS digest, {size_expr} AS size) AS it"
    hashed_turns = skew_safe_join(
        turns, ties.join_side, ["conversation", "place"]
    ).selectExpr("conversation", turn_expr)
    sorted_turns = hashed_turns.groupBy("conversation").agg(
        F.sort_array(F.collect_list("it")).alias("steps")
    )
    path_expr = "unhex(array_join(transform(steps, it -> hex(it.digest)), '')) AS path"
    return sorted_turns.selectExpr("conversation", path_expr, "steps.size AS sizes")


def _assign_parts(paths: DataFrame, part_chars: int) -> DataFrame:
    """Assign each ``dialogue`` a ``tree``, a ``part`` and a representative ``conversation`` to read texts from.

    ``n_shared`` counts the leading turns it shares with the previous dialogue; the rest are its new turns.
    ``offset`` is the total size of the new turns of all earlier dialogues in the tree.
    """
    distinct_paths = paths.groupBy("path", "sizes").agg(
        F.min("conversation").alias("conversation")
    )
    with_root = distinct_paths.withColumn("root", F.substring("path", 1, DIGEST_BYTES))
    digest_range = f"1 + {DIGEST_BYTES} * depth, {DIGEST_BYTES}"
    matches_expr = f"transform(sizes, (size, depth) -> substring(path, {digest_range}) <=> substring(previous, {digest_range}))"
    with_n_shared = with_running_aggregates(
        with_root, ["root"], ["path"], previous=max_aggregate(F.col("path"))
    ).selectExpr(
        "* EXCEPT (previous)",
        f"int(array_position({matches_expr}, false)) - 1 AS n_shared",
    )
    new_chars = F.expr(
        "aggregate(slice(sizes, n_shared + 1, size(sizes)), 0L, (total, size) -> total + size)"
    )
    return with_running_aggregates(
        with_n_shared, ["root"], ["path"], offset=total(new_chars)
    ).selectExpr(
        "conversation",
        "md5(path) AS dialogue",
        "lower(hex(root)) AS tree",
        f"offset div {part_chars} AS part",
        "offset",
        "n_shared",
    )


def format_chat_trees(
    conversations: DataFrame,
    tokenizer: ChatTokenizer,
    part_chars: int = 1 << 17,
    train_on_end: bool = False,
) -> ChatTrees:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as tokenized prefix trees.

    Conversations are added to a part until their new turns total ``part_chars`` characters, so a tree within that size
    is one sequence however many conversations share it. A conversation is never split. The loss covers each assistant
    text in a tree exactly once, regardless of ``part_chars``, and includes its closing marker if ``train_on_end``.

    A null role or text is treated as empty. Rows are ordered by turn, nulls last, with ties broken by role and text;
    duplicate rows are kept. Rows with a null id form one conversation. Invalid UTF-8 is replaced with U+FFFD. Other
    columns are ignored, and empty input produces no rows.
    """
    turns = _extract_turns(conversations)
    paths = store(_conversation_paths(turns))
    assignments = materialize_with_stats(_assign_parts(paths, part_chars))
    parts = (
        repartition_for_parallelism(
            skew_safe_join(turns, assignments.join_side, "conversation", "inner"),
            "tree",
            "part",
        )
        .groupBy("tree", "part", "offset", "n_shared", "dialogue")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "said"))).said.alias("turns")
        )
        .groupBy("tree", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "turns", "dialogue"))).alias(
                "dialogues"
            ),
            F.min_by("n_shared", "offset").alias("n_shared"),
        )
    )
    encode = partial(_encode_sequences, tokenizer=tokenizer, train_on_end=train_on_end)
    members = paths.selectExpr("conversation.conv_id", "md5(path) AS dialogue")
    return ChatTrees(
        map_slices(parts, encode, SEQUENCE_SCHEMA, ROWS_PER_BATCH), members
    )


def read_dialogues(sequences: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """Decode each ``dialogue`` as a model would see it, using the tokens in its attention intervals.

    Returns its ``turns``, the unescaped ``loss_text`` selected by any part's loss mask, and the ``formatted`` text.
    """
    projected = sequences.select(*TOKEN_MASK_COLUMNS, "nodes", "endings")
    return map_slices(
        projected,
        partial(_decode_sequences, tokenizer=tokenizer),
        DIALOGUE_SCHEMA,
        ROWS_PER_BATCH,
    )


def read_chat_trees(trees: ChatTrees, tokenizer: ChatTokenizer) -> DataFrame:
    """Return the decoded columns of :func:`read_dialogues` for each ``conv_id``."""
    return skew_safe_join(
        trees.members, read_dialogues(trees.sequences, tokenizer), "dialogue"
    ).drop("dialogue")
