"""A SentencePiece BPE vocabulary and a dynamic programming encoder that tracks each prefix's last token.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning
that encoding their concatenation yields the same two tokens (Berglund and van der Merwe, 2023). Each
prefix therefore has one possible last token: the piece ending there that is compatible with the preceding
token. An Aho-Corasick automaton finds the pieces ending at each position, and backtracking recovers the ids.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import ahocorasick

from featurelab.llm.batches import BoundedCache

SPACE = "▁"

# Piece types and field numbers from the model file's protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
PIECES, TRAINER, NORMALIZER = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
MERGE_TYPE = 2


class PieceModel(NamedTuple):
    """Vocabulary pieces with their scores and types, indexed by token id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool
    unknown_surface: bytes

    @staticmethod
    def load(path: str | Path) -> PieceModel:
        """Load a `.model` file, raising ValueError if this encoder cannot reproduce its tokenization exactly."""
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        kinds = [entry.get(3, NORMAL) for entry in entries]
        requirements = {
            "be of the merge (BPE) type": trainer.get(MODEL_TYPE) == MERGE_TYPE,
            "fall back to bytes": trainer.get(BYTE_FALLBACK),
            "have no user-defined or unused pieces": set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "leave characters as they are": not normalizer.get(CHARACTER_MAP),
            "keep every space, before its word": not normalizer.get(SQUEEZE_SPACES, 1)
            and normalizer.get(ESCAPE_SPACES, 1)
            and not trainer.get(SPACE_AS_SUFFIX),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The model {path} must {' and '.join(unmet)}")
        return PieceModel(
            [entry[1].decode() for entry in entries],
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
            kinds,
            bool(normalizer.get(DUMMY_PREFIX, 1)),
            trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == kind
        }

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        decoders = {
            NORMAL: lambda piece: piece.replace(SPACE, " ").encode(),
            BYTE: lambda piece: bytes([int(piece[1:-1], 16)]),
            UNKNOWN: lambda _: self.unknown_surface,
            CONTROL: lambda _: b"",
        }
        return [decoders[kind](piece) for piece, kind in zip(self.pieces, self.kinds)]

    def histories(self) -> dict[str, tuple[tuple[float, str, str], ...]]:
        """Return each piece's merge history, omitting pieces that BPE merges cannot produce.

        Each step holds the score of the next merge and the first and last symbols before that merge.
        """
        scores = {piece: self.scores[i] for piece, i in self.ids_of(NORMAL).items()}
        histories = {}
        for piece in scores:
            symbols, steps = list(piece), []
            while len(symbols) > 1:
                merge_scores = [
                    scores.get(left + right, -math.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                if (best_score := max(merge_scores)) == -math.inf:
                    break
                steps.append((best_score, symbols[0], symbols[-1]))
                pos = merge_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            else:
                histories[piece] = (*steps, (-math.inf, piece, piece))
        return histories


class PrefixEncoder:
    """Encodes segments of normalized text, caching the results of token pair compatibility checks."""

    def __init__(self, model: PieceModel, histories: dict) -> None:
        piece_ids = model.ids_of(NORMAL)
        byte_ids = model.ids_of(BYTE)
        self._scores = {piece: model.scores[i] for piece, i in piece_ids.items()}
        self._histories = histories
        self._packed = {piece: struct.pack("<i", i) for piece, i in piece_ids.items()}
        self._packed_bytes = [
            struct.pack("<i", byte_ids[f"<0x{byte:02X}>"]) for byte in range(256)
        ]
        self._compatible = BoundedCache(self._stay_apart)

        multichar_pieces = {piece for piece in histories if len(piece) > 1}
        self._automaton = ahocorasick.Automaton()
        for piece in multichar_pieces:
            suffix_pieces = tuple(
                (piece[i:], len(piece) - i)
                for i in range(len(piece))
                if piece[i:] in multichar_pieces
            )
            self._automaton.add_word(piece, suffix_pieces)
        self._automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        """Encode text as token ids packed into little-endian 32-bit integers."""
        # A prefix's last token is its last character unless a longer piece is compatible; at most one can be.
        last_tokens = list(text)
        compatible = self._compatible
        prev_end = -1
        for end, matches in self._automaton.iter(text):
            if end != prev_end:
                prev_end = end
                for piece, length in matches:
                    if length > end or compatible[last_tokens[end - length], piece]:
                        last_tokens[end] = piece
                        break
        packed_ids, end = [], len(text) - 1
        while end >= 0:
            piece = last_tokens[end]
            packed_ids.append(
                self._packed.get(piece)
                or b"".join(self._packed_bytes[byte] for byte in piece.encode())
            )
            end -= len(piece)
        return b"".join(reversed(packed_ids))

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return True if no merge crosses the pair's boundary when merges are replayed by score, leftmost first."""
        left, right = (
            self._histories.get(piece) or ((-math.inf, piece, piece),) for piece in pair
        )
        i = j = 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left[i],
                right[j],
            )
            boundary_score = self._scores.get(left_symbol + right_symbol)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                return False
            if left_score < right_score:
                j += 1
            elif left_score > -math.inf:
                i += 1
            else:
                return True


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: varints as ints, all other values as bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
