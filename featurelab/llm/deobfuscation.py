"""Text deobfuscation with a noisy-channel model.

A word's lattice holds its candidate decodings: leetspeak mapped to letters, repeated letters collapsed
to one or two, and separators removed. Each candidate has a channel cost and is scored by a character
language model trained on the corpus. Viterbi decoding finds the lowest-cost path.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.batches import (
    BoundedCache,
    rechunk_batches,
    column,
    decoded,
    apply_text_kernel,
    encode_utf8,
)

# The model's symbols are the word boundary, the 26 letters without accents, and any other letter.
BOUNDARY, OTHER, SYMBOLS = 0, 27, 28
NGRAM_ORDER = 4
NUM_CONTEXTS = SYMBOLS ** (NGRAM_ORDER - 1)

# Candidate letters for leetspeak characters and Cyrillic homoglyphs.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "<": "c",
    "€": "e",
    "£": "l",
    "¢": "c",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
}
WILDCARDS = "*#"

# Characters that may separate the letters of a word: space, punctuation, soft hyphen and zero-width characters.
SEPARATORS = " .-_*~/\u00ad\u200b\u200c\u200d"

# Channel costs in nats, for each type of obfuscation and for keeping a non-letter as a literal.
SUBSTITUTED = 2.5
MASKED = 5.0
REPEATED = 9.0
STRETCHED = 2.0
SEPARATED = 2.0
SPACED = 0.5
MARK_INSIDE = 7.0
MARK_AT_EDGE = 5.0
PUNCTUATION_AT_EDGE = 0.0
PUNCTUATION = "!(|<+"

# The lattice branches only at runs of one character; a sequence of unrepeated plain letters has one candidate.
LETTER_PATTERN = r"[^\W\d_Ѐ-ӿ]"
SEGMENT_RE = re.compile(rf"(?P<plain>(?:({LETTER_PATTERN})(?!\2))+)|(.)\3*", re.DOTALL)
TRAILING_PUNCTUATION_PATTERN = r"[.,;:?\"')#%&*]"
PLAIN_WORD_RE = re.compile(rf"{LETTER_PATTERN}+{TRAILING_PUNCTUATION_PATTERN}*")
WORD_CORE_RE = re.compile(r"[^\W_](?:.*[^\W_])?", re.DOTALL)
DOUBLED_LETTER_RE = re.compile(r"([^\W\d_])\1")
SPACED_LETTERS_RE = re.compile(r" [^ ](?: [^ ]){2,}(?=[.,;:!?]* )")

# A number with a unit, or a short code, such as 10am, 3rd or mp3. Two letters are too few to indicate obfuscation.
NUMERIC_TOKEN_RE = re.compile(r"\W*(?:\d[\d.,:]*[a-z]{1,2}|[a-z]{1,2}\d+)\W*")

Arc = tuple[str, bytes, float]


def build_symbol_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to a model symbol; the last entry covers all higher ones."""
    bases = (
        unicodedata.normalize("NFD", c)[0].lower() if c.isalpha() else None
        for c in map(chr, range(2**16))
    )
    symbol_ids = {None: BOUNDARY} | {
        letter: i + 1 for i, letter in enumerate(ascii_lowercase)
    }
    return np.array([symbol_ids.get(base, OTHER) for base in bases], np.uint8)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_char_class_table(*patterns: str) -> np.ndarray:
    """Map each code point to the 1-based index of its matching character class, or 0 if none matches."""
    class_ids = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.arange(len(class_ids), dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    for class_id, pattern in enumerate(patterns, 1):
        for match in re.finditer(f"{pattern}+", all_chars):
            class_ids[slice(*match.span())] = class_id
    return class_ids


def fit_character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Fit a character 4-gram model on the corpus words; return each symbol's cost in nats given the previous three.

    Each task counts into a fixed-size table and Spark sums the partial counts, so the driver collects
    at most 28^4 of them. Witten-Bell smoothing keeps all probabilities nonzero, even for an empty corpus.
    """
    symbols = build_symbol_table()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**NGRAM_ORDER, np.int64)
        for batch in rechunk_batches(batches, "text"):
            text = " ".join([" " * NGRAM_ORDER, *decoded(batch["text"]), ""])
            symbol_ids = symbols.take(to_code_points(text), mode="clip")
            ngrams = symbol_ids[NGRAM_ORDER:].astype(np.int32)
            in_word = True
            for lag in range(1, NGRAM_ORDER):
                lagged_ids = symbol_ids[NGRAM_ORDER - lag : -lag]
                in_word = in_word & (lagged_ids != BOUNDARY)
                ngrams += (lagged_ids * in_word).astype(np.int32) * SYMBOLS**lag
            counts += np.bincount(ngrams, minlength=len(counts))
        # Skip n-gram 0, which represents consecutive word boundaries.
        observed_ngrams = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch({"gram": observed_ngrams, "n": counts[observed_ngrams]})

    partial_counts = docs.select(
        encode_utf8(column(text_col)).alias("text")
    ).mapInArrow(count_ngrams, "gram bigint, n bigint")
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["gram"].to_numpy(), totals["n"].to_numpy(), SYMBOLS**NGRAM_ORDER
    ).reshape((SYMBOLS,) * NGRAM_ORDER)
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for num_dropped_axes in reversed(range(NGRAM_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(num_dropped_axes)))
        num_successors = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + num_successors * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[0] = 0
    return costs


def deobfuscate_text(
    docs: DataFrame,
    costs: np.ndarray,
    text_col: str = "text",
    restored_col: str = "restored",
) -> DataFrame:
    """Add a column with the lowercased, whitespace-normalized and deobfuscated text; null becomes ''."""
    symbols = build_symbol_table()

    def make_kernel():
        deobfuscator = Deobfuscator(costs, symbols)
        return lambda texts: pa.array(deobfuscator(decoded(texts)), pa.string())

    return docs.withColumn(
        restored_col, apply_text_kernel(column(text_col), make_kernel, "string")
    )


class Deobfuscator:
    """Word-by-word decoder. The model's context resets at each word boundary, so results are cached per word."""

    def __init__(self, costs: np.ndarray, symbols: np.ndarray) -> None:
        self._costs = memoryview(costs)
        self._symbols = symbols.tobytes().ljust(sys.maxunicode + 1, b"\0")
        self._words, self._arcs = BoundedCache(self._restore_word), BoundedCache(
            self._readings
        )
        self._kinds = build_char_class_table(
            LETTER_PATTERN, TRAILING_PUNCTUATION_PATTERN, r"[ \n]"
        )

    def __call__(self, texts: list[str]) -> list[str]:
        lines = "".join(f" {' '.join(text.lower().split())} \n" for text in texts)
        parts = [
            lines[start:end]
            for start, end in pairwise([0, *self._doubtful_words(lines), None])
        ]
        parts[1::2] = map(self._words.__getitem__, parts[1::2])
        restored = "".join(parts).split("\n")[:-1]
        return [
            SPACED_LETTERS_RE.sub(lambda match: " " + self.decode(match[0][1:]), line)[
                1:-1
            ]
            for line in restored
        ]

    def decode(self, observed: str) -> str:
        """Return the lowest-cost Viterbi decoding of a word or a run of space-separated characters."""
        if not any(map(str.isalpha, observed)):
            return observed
        costs, (core_start, core_end) = (
            self._costs,
            WORD_CORE_RE.search(observed).span(),
        )
        # Each state encodes the last three symbols and stores its lowest-cost path as a linked list.
        paths = {0: (0.0, None)}
        for segment in SEGMENT_RE.finditer(observed):
            if plain := segment["plain"]:
                arcs = [(plain, self._as_symbols(plain), 0.0)]
            else:
                arcs = self._arcs[
                    segment[0],
                    core_start < segment.start() and segment.end() < core_end,
                ]
            next_paths = {}
            for text, symbols, channel_cost in arcs:
                for state, (cost, path) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        ngram = state * SYMBOLS + symbol
                        cost, state = cost + costs[ngram], (
                            ngram % NUM_CONTEXTS if symbol else 0
                        )
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = (cost, (text, path))
            paths = next_paths
        _, path = paths[
            min(paths, key=lambda state: paths[state][0] + costs[state * SYMBOLS])
        ]
        texts = []
        while path:
            text, path = path
            texts.append(text)
        return "".join(reversed(texts))

    def _doubtful_words(self, lines: str) -> list[int]:
        """Return the start and end offsets of words whose lattice may branch; all others decode to themselves."""
        code_points = to_code_points(lines)
        is_ambiguous, is_letter, is_punctuation, is_space = (
            self._kinds.take(code_points) == np.arange(4, dtype=np.uint8)[:, None]
        )
        is_ambiguous[:-1] |= is_letter[1:] & (
            is_punctuation[:-1] | (code_points[:-1] == code_points[1:])
        )
        space_offsets = np.flatnonzero(is_space)
        next_space_idx = np.searchsorted(space_offsets, np.flatnonzero(is_ambiguous))
        next_space_idx = next_space_idx[np.diff(next_space_idx, prepend=0) > 0]
        return (
            np.column_stack(
                [space_offsets[next_space_idx - 1] + 1, space_offsets[next_space_idx]]
            )
            .ravel()
            .tolist()
        )

    def _restore_word(self, word: str) -> str:
        if (
            PLAIN_WORD_RE.fullmatch(word) and not DOUBLED_LETTER_RE.search(word)
        ) or NUMERIC_TOKEN_RE.fullmatch(word):
            return word
        return self.decode(unicodedata.normalize("NFKC", word).lower())

    def _readings(self, segment_key: tuple[str, bool]) -> list[Arc]:
        """Build the lattice arcs for a run of one character, either inside a word or at its edge."""
        run, is_interior = segment_key
        character, n = run[0], len(run)
        if character.isalpha():
            candidates = self._shortened(character, n, 0.0)
        elif character == " ":
            candidates = [(run, 0.0)]
        else:
            edge_cost = (
                MARK_AT_EDGE
                if character in LOOKALIKES and character not in PUNCTUATION
                else PUNCTUATION_AT_EDGE
            )
            candidates = [(run, MARK_INSIDE if is_interior else edge_cost)]
        for letter in LOOKALIKES.get(character, ""):
            candidates += self._shortened(letter, n, SUBSTITUTED * min(n, 2))
        if is_interior and character in SEPARATORS:
            candidates.append(("", SPACED if character == " " else SEPARATED))
        if is_interior and character in WILDCARDS and n == 1:
            candidates += [(letter, MASKED) for letter in ascii_lowercase]
        return [(text, self._as_symbols(text), cost) for text, cost in candidates]

    def _as_symbols(self, text: str) -> bytes:
        return text.translate(self._symbols).encode()

    @staticmethod
    def _shortened(letter: str, n: int, cost: float) -> list[tuple[str, float]]:
        """Return a run and its collapsed one- or two-letter forms. Doubles are usually intended, so cost more to collapse."""
        collapse_cost = cost + (REPEATED if n == 2 else STRETCHED)
        return [
            (letter * n, cost),
            *((letter * m, collapse_cost) for m in (1, 2) if m < n),
        ]
