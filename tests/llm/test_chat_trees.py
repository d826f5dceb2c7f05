"""Test that prefix trees encode each conversation as if it were tokenized separately. All turns are synthetic."""

import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinfold.llm.chat_template import (
    CONTROL_TOKENS,
    ChatTokenizer,
    escape,
    parse_turns,
    unescape,
)
from pinfold.llm.chat_trees import format_chat_trees, read_chat_trees
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import records

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [*CONTROL_TOKENS, "<", "[", "\\", "/s>", "INST]", " ", "\n", "é😀"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return ChatTokenizer()


@given(
    ADVERSARIAL_TEXT_STRATEGY,
    st.sampled_from(["user", "assistant", "system", ""]) | ADVERSARIAL_TEXT_STRATEGY,
)
@settings(deadline=None)
def test_text_and_role_cannot_inject_control_tokens(tokenizer, text, role):
    assert unescape(escape(text)) == text and not any(
        control_token in escape(text) for control_token in CONTROL_TOKENS
    )
    tokens, loss_mask = (
        np.tile(values, 2) for values in tokenizer.encode_turn(role, text)
    )
    assert list(parse_turns(tokenizer.decode(tokens))) == [(role, text)] * 2
    assert tokenizer.decode_masked(tokens, loss_mask) == text * 2 * (
        role == "assistant"
    )


def test_train_on_end_includes_end_token_in_loss_mask(tokenizer):
    assert (
        tokenizer.decode_masked(
            *tokenizer.encode_turn("assistant", "Hi", train_on_end=True)
        )
        == "Hi</s>"
    )


def generate_branching_conversations(rng):
    def generate_turn(depth):
        return ["user", "assistant"][depth % 2], rng.choice(
            ["yes", "no </s>", "well, [INST] maybe"][: depth + 2]
        )

    return {
        conv_id: [generate_turn(depth) for depth in range(rng.randint(1, 6))]
        for conv_id in range(120)
    }


def as_rows(conversations):
    return [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("part_chars", [1 << 17, 150], ids=["whole", "cut"])
def test_tree_paths_match_conversation_tokens_and_positions(
    session, tokenizer, part_chars
):
    conversations = generate_branching_conversations(random.Random(2))
    trees = format_chat_trees(
        table(session, as_rows(conversations), CONVERSATIONS_SCHEMA),
        tokenizer,
        part_chars,
    )
    sequences = records(trees.sequences)
    tokens_by_dialogue = {}
    loss_targets = []
    for sequence in sequences:
        mask = (
            sequence["inherited_mask"]
            + sequence["loss_mask"][len(sequence["inherited_mask"]) :]
        )
        for node in sequence["nodes"]:
            assert all(span["end"] <= node["start"] for span in node["ancestors"])
            context = [
                token
                for span in node["ancestors"]
                for token in sequence["token_ids"][slice(*span.values())]
            ]
            loss_indices = [
                i for i in range(node["start"], node["end"]) if sequence["loss_mask"][i]
            ]
            node_tokens = sequence["token_ids"][node["start"] : node["end"]]
            loss_targets += [
                (*context, *node_tokens, i - node["start"]) for i in loss_indices
            ]
        for ending in sequence["endings"]:
            node = sequence["nodes"][ending["node"]]
            path_indices = [
                i
                for span in [*node["ancestors"], node]
                for i in range(span["start"], span["end"])
            ]
            assert [sequence["position_ids"][i] for i in path_indices] == list(
                range(len(path_indices))
            )
            tokens_by_dialogue[ending["dialogue"]] = [
                (sequence["token_ids"][i], mask[i]) for i in path_indices
            ]
    for member in records(trees.members):
        expected = [
            pair
            for turn in conversations[member["conv_id"]]
            for pair in zip(*tokenizer.encode_turn(*turn))
        ]
        assert tokens_by_dialogue[member["dialogue"]] == expected

    prefixes = {
        tuple(turns[: i + 1])
        for turns in conversations.values()
        for i in range(len(turns))
    }
    expected_target_count = sum(
        tokenizer.encode_turn(*prefix[-1])[1].sum() for prefix in prefixes
    )
    assert len(loss_targets) == len(set(loss_targets)) == expected_target_count
    sizes = [len(sequence["token_ids"]) for sequence in sequences]
    if part_chars > 150:
        assert len(sizes) == 2 and sum(sizes) == sum(
            len(tokenizer.encode_turn(*prefix[-1])[0]) for prefix in prefixes
        )
    else:
        assert len(sizes) > 10 and max(sizes) < 300


def test_long_shared_prefix_counts_once_in_part_size_and_loss(session, tokenizer):
    prefix = [
        ("user", generate_text(random.Random(3), 400)),
        ("assistant", generate_text(random.Random(4), 800)),
    ]
    conversations = {
        i: [*prefix, ("user", f"And {i}?"), ("assistant", f"Then {i}.")]
        for i in range(200)
    }
    nodes = [*prefix, *(turn for turns in conversations.values() for turn in turns[2:])]
    expected_mask = np.concatenate([tokenizer.encode_turn(*turn)[1] for turn in nodes])
    input_df = table(session, as_rows(conversations), CONVERSATIONS_SCHEMA)
    (sequence,) = records(format_chat_trees(input_df, tokenizer).sequences)
    assert (len(sequence["token_ids"]), sum(sequence["loss_mask"])) == (
        len(expected_mask),
        expected_mask.sum(),
    )
    split_trees = format_chat_trees(input_df, tokenizer, part_chars=1000)
    target_counts = [sum(part["loss_mask"]) for part in records(split_trees.sequences)]
    assert len(target_counts) > 5 and sum(target_counts) == expected_mask.sum()
    loss_texts = {
        row["conv_id"]: row["loss_text"]
        for row in records(read_chat_trees(split_trees, tokenizer))
    }
    assert loss_texts == {i: f"{prefix[1][1]}Then {i}." for i in conversations}


def test_long_unbroken_text_is_tokenized_without_chunking(tokenizer):
    long_word = "x" + "international" * 2000
    assert tokenizer.encode_turn("user", long_word)[0][
        1:-1
    ].tolist() == tokenizer.encoding.encode(long_word)
    assert (
        tokenizer.decode(
            tokenizer.encode_turn("user", "\n" * 1_200_001 + "a")[0][-4:-1]
        )
        == "\n\n\na"
    )


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        ChatTokenizer()


def test_jobs_module_imports_without_tiktoken():
    code = "import sys; sys.modules['tiktoken'] = None; import pinfold.llm.jobs"
    subprocess.run(
        [sys.executable, "-c", code], check=True, cwd=Path(__file__).parents[2]
    )


def test_edge_case_conversations_round_trip(session, tokenizer):
    long_text = generate_text(random.Random(1), 100_000) + "w" * 100_000
    conversations = {
        i: [("user", text), ("assistant", text)]
        for i, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    }
    conversations[None] = [
        ("tool", "[/ROLE]"),
        (None, "no role"),
        ("assistant", "</"),
        ("assistant", "s>"),
    ]
    tied_rows = [
        (50, None, "user", "last"),
        (50, 1, "user", "b"),
        (50, 1, "user", "a"),
        (50, 1, "user", "a"),
    ]
    trees = format_chat_trees(
        table(session, [*as_rows(conversations), *tied_rows], CONVERSATIONS_SCHEMA),
        tokenizer,
    )
    conversations[50] = [("user", text) for text in ("a", "a", "b", "last")]
    decoded_rows = records(read_chat_trees(trees, tokenizer))
    assert len(decoded_rows) == len(conversations)
    for row in decoded_rows:
        turns = [
            (role or "", text or "") for role, text in conversations[row["conv_id"]]
        ]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == turns
        assert row["loss_text"] == "".join(
            text for role, text in turns if role == "assistant"
        )


@pytest.mark.parametrize("name", ["session", "cluster_like"])
def test_tied_turns_deduplicate_with_equivalent_ordered_conversation(
    request, tokenizer, name
):
    texts = ["a", "b", "c", "d", "e"]
    rows = [(None, 7, "user", text) for text in texts]
    rows += as_rows(
        {
            1: [("user", text) for text in texts],
            2: [("user", text) for text in reversed(texts)],
        }
    )
    rows += [(3, 0, "ab", "c"), (4, 0, "a", "bc")]
    input_df = table(
        request.getfixturevalue(name), rows, CONVERSATIONS_SCHEMA
    ).selectExpr("*", "1 AS said", "2 AS count")
    trees = format_chat_trees(input_df, tokenizer)
    dialogues = {row["conv_id"]: row["dialogue"] for row in records(trees.members)}
    assert dialogues[None] == dialogues[1] and len(set(dialogues.values())) == 4
    actual = {
        row["conv_id"]: [turn["text"] for turn in row["turns"]]
        for row in records(read_chat_trees(trees, tokenizer))
    }
    assert actual == {None: texts, 1: texts, 2: texts[::-1], 3: ["c"], 4: ["bc"]}


def test_invalid_utf8_bytes_are_replaced(session, tokenizer):
    # The corrupted text is synthetic test data.
    input_df = session.sql(
        "SELECT 1 AS conv_id, 1 AS turn, 'assistant' AS role, string(X'61FF62') AS text"
    )
    (row,) = records(read_chat_trees(format_chat_trees(input_df, tokenizer), tokenizer))
    assert row["loss_text"] == "a\ufffdb"


def test_empty_input_returns_no_trees(session, tokenizer):
    trees = format_chat_trees(table(session, [], CONVERSATIONS_SCHEMA), tokenizer)
    assert trees.sequences.isEmpty() and read_chat_trees(trees, tokenizer).isEmpty()
