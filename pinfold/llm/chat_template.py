r"""A chat template and tokenizer that prevent message text from injecting control tokens.

Markers are single control tokens that ordinary text never produces. A literal marker in a text is escaped with a
backslash after its first character, so ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``. The rest of the
text is unchanged, and removing one backslash from each escaped marker restores the original.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np

# The opening and closing marker of each role. Any other role name is written as text between NAMED and SAYS.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
NAMED, SAYS, DONE = "[ROLE]", "[/ROLE]", "[/TURN]"
CONTROL_TOKENS = [
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    NAMED,
    SAYS,
    DONE,
]
TRAINED_ROLE = "assistant"

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for this kind of byte-level BPE vocabulary. Matching long whitespace runs in blocks gives
# the same splits and keeps the regex engine's stack small.
PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{512}(?=\s\s))*\s+(?!\S)|\s+"""


def _compile_control_pattern(backslashes: str) -> re.Pattern:
    return re.compile(
        "|".join(
            re.escape(token[0]) + backslashes + re.escape(token[1:])
            for token in CONTROL_TOKENS
        )
    )


TO_ESCAPE = _compile_control_pattern(r"\\*")
ESCAPED = _compile_control_pattern(r"\\+")
CONTROL_TOKEN_PATTERN = re.compile(f"({_compile_control_pattern('').pattern})")


def escape(text: str) -> str:
    """Escape any literal control tokens in ``text``."""
    return TO_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return ESCAPED.sub(lambda match: match[0][0] + match[0][2:], text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted conversation."""
    role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    _, *pieces = CONTROL_TOKEN_PATTERN.split(formatted)
    role = ""
    for marker, text in zip(pieces[::2], map(unescape, pieces[1::2])):
        if marker == NAMED:
            role = text
        elif marker == SAYS or marker in role_by_marker:
            yield role_by_marker.get(marker, role), text


class ChatTokenizer:
    """A byte-level BPE tokenizer that appends the control tokens to a vocabulary in tiktoken's format.

    The vocabulary file is read once, on construction, and serialized with the tasks. By default it is loaded from
    the directory set in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None):
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a vocabulary file, or set TOKENIZER_DIR to a folder that has {DEFAULT_VOCABULARY}"
            )
        self.vocabulary = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary}

    @cached_property
    def encoding(self):
        """The ``tiktoken`` encoding. The import is lazy because the package is optional and no other operator needs it."""
        import tiktoken

        fields = self.vocabulary.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        control_ids = {
            token: token_id
            for token_id, token in enumerate(CONTROL_TOKENS, max(ranks.values()) + 1)
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=control_ids,
        )

    def _text_tokens(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(escape(text), disallowed_special=())

    def encode_turn(
        self, role: str, text: str, train_on_end: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a turn's tokens and a loss mask covering assistant text, plus its closing marker if ``train_on_end``."""
        markers = (*ROLE_MARKERS.get(role, (NAMED, DONE)), SAYS)
        opening, closing, role_end = (
            [self.encoding.encode_single_token(marker)] for marker in markers
        )
        header = (
            [opening]
            if role in ROLE_MARKERS
            else [opening, self._text_tokens(role), role_end]
        )
        tokens = np.concatenate(
            [*header, self._text_tokens(text), closing], dtype=np.int32
        )
        loss_mask = np.full(len(tokens), role == TRAINED_ROLE)
        loss_mask[0] = False
        loss_mask[-1] &= train_on_end
        return tokens, loss_mask

    def decode(self, tokens: np.ndarray) -> str:
        """Decode tokens to formatted text, keeping markers and escapes."""
        return self.encoding.decode(tokens.tolist())

    def decode_masked(self, tokens: np.ndarray, mask: np.ndarray) -> str:
        """Decode the tokens selected by ``mask``, unescaping each contiguous run."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        return "".join(
            unescape(self.decode(tokens[start:end]))
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
