"""Vectorized pre-tokenization for byte-level BPE tokenizers, one chunk of texts at a time.

A pre-token is an added token, a contraction, or a run of letters, digits, other symbols or whitespace.
The last character of a whitespace run is split off and, if it is a plain space, prefixed to the next pre-token.
BPE merges never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens.
"""

from __future__ import annotations

import json
import re
import sys

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from featurelab.llm.batches import binary_array, unpack_binary_array

UNKNOWN, LETTER, DIGIT, MARK, BLANK = range(5)
CHAR_CLASS_EXAMPLES = {LETTER: "a", DIGIT: "1", MARK: "!"}

# Contraction suffixes that, together with the preceding apostrophe, form their own pre-token.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def require_byte_level(tokenizer_json: str) -> None:
    """Raise ValueError unless the tokenizer config uses the pre-tokenization this module implements."""
    config = json.loads(tokenizer_json)
    splitter = config["pre_tokenizer"] or {}
    is_standard = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    has_match_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        not is_standard
        or has_match_flags
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        raise ValueError(
            "Only byte-level tokenizers with the standard split and no normalizer can be counted"
        )


class PreTokenizer:
    """Splits texts using vectorized operations and encodes individual pre-tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._kinds = np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)
        self._learn(np.arange(128))

    def length(self, pre_token: bytes) -> int:
        """Return the number of tokens in a pre-token."""
        return len(self._tokenizer.encode(pre_token.decode(), add_special_tokens=False))

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split valid UTF-8 texts into a flat pre-token array and per-text offsets, ending with the total count."""
        data, offsets = unpack_binary_array(texts)
        raw, bounds = data.tobytes(), offsets.tolist()
        added_spans = [
            match.span()
            for span in zip(bounds, bounds[1:])
            for match in self._added.finditer(raw, *span)
        ]
        # The edges of texts and added tokens are hard boundaries: no split rule applies across them.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(added_spans, int).ravel()] = True

        char_classes = self._kinds_of(data)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        last_whitespace = np.flatnonzero(
            (char_classes == BLANK) & is_start[1:] & ~is_boundary[1:]
        )
        is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[data[matches + step] == letter]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        pre_token_offsets = np.flatnonzero(is_start)
        return binary_array(data, pre_token_offsets), np.searchsorted(
            pre_token_offsets, offsets
        )

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = self._kinds.take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(np.unique(code_points[self._kinds[code_points] == UNKNOWN]))
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _learn(self, code_points: np.ndarray) -> None:
        """Cache character classes by probing the tokenizer, since Unicode tables differ between versions."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in code_points.tolist():
            matches = (
                kind
                for kind, example in CHAR_CLASS_EXAMPLES.items()
                if len(split(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, BLANK)
