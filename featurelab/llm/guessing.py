"""Password strength estimation by minimum-cost segmentation into patterns (based on Wheeler, 2016).

Costs are in bits (log2 of the number of guesses), so they are additive across segments.
Pattern length and period are unbounded.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator, Mapping
from itertools import accumulate
from math import inf, log2
from operator import itemgetter, ne
from typing import NamedTuple

from ahocorasick import Automaton

# Well-known passwords and placeholders, most common first. They rank ahead of corpus words.
COMMON_PASSWORDS = """
    password secret changeme example admin test token key your here none null true false default required
    redacted hidden dummy sample placeholder todo welcome letmein login master root user pass api value
    string hello dragon monkey football baseball iloveyou sunshine princess shadow superman trustno1
""".split()

KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
UNSHIFT_TABLE = str.maketrans('!@#$%^&*()_+{}:"<>?', "1234567890-=[];',./")
UNLEET_TABLE = str.maketrans("@4310$57!", "aaeiossti")
KEY_POSITIONS = {
    key: (row, col)
    for row, keys in enumerate(KEYBOARD_ROWS)
    for col, key in enumerate(keys)
}
ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}

YEAR = r"(?:19|20)\d\d"
MONTH = r"(?:0[1-9]|1[0-2])"
DAY = r"(?:0[1-9]|[12]\d|3[01])"
DAY_MONTH_PATTERN = rf"(?:{DAY}[-/._]?{MONTH}|{MONTH}[-/._]?{DAY})"

# Maps each date regex to the number of dates it can represent.
DATE_PATTERN_GUESSES = {
    YEAR: 200,
    rf"{DAY_MONTH_PATTERN}[-/._]?\d\d": 100 * 366 * 2,
    rf"{DAY_MONTH_PATTERN}[-/._]?{YEAR}": 200 * 366 * 3,
    rf"{YEAR}[-/._]?{MONTH}[-/._]?{DAY}": 200 * 366 * 3,
}

MIN_WORD, MIN_WALK = 3, 3
SEGMENT_BITS = 1.0


class Match(NamedTuple):
    """A pattern match from `start` to `end`, with its cost in `bits`.

    Walks and repeats can end at any position, so each is emitted once, at its earliest end. It can extend
    to any later `end` in its `series`, adding that match's `closing_bits` and log2(end - `origin`).
    """

    end: int
    start: int
    bits: float
    kind: str
    series: tuple | None = None
    origin: int = 0
    closing_bits: float = 0.0


def build_word_automaton(ranks: Mapping[str, int]) -> Automaton:
    """Build an Aho-Corasick automaton of the common passwords followed by the given words (ranked from 1)."""
    automaton = Automaton()
    for word, rank in ranks.items():
        automaton.add_word(word, (len(word), len(COMMON_PASSWORDS) + rank))
    for rank, word in enumerate(COMMON_PASSWORDS, 1):
        automaton.add_word(word, (len(word), rank))
    automaton.make_automaton()
    return automaton


def normalized_variants(value: str) -> tuple[str, str]:
    """Return two length-preserving forms for dictionary lookup: lowercase, and lowercase with leetspeak decoded."""
    lower = "".join(char.lower()[0] for char in value)
    return lower, lower.translate(UNLEET_TABLE)


def estimate_guess_cost(
    value: str, automaton: Automaton
) -> tuple[float, list[tuple[str, str]]]:
    """Return the minimum guessing cost in bits and the (pattern, text) segments that achieve it.

    Uses dynamic programming: `min_costs[j]` is the minimum cost of the first j characters, formed by
    an optimal prefix plus a match or brute-force span ending at j. Each segment costs one extra bit
    for its boundary. A repeat is merged with its base unit in the output if that unit is a single segment.
    """
    streams = [
        *_words(value, automaton),
        _match_dates(value),
        *_match_walks(value),
        *(_match_repeats(*run) for run in _find_maximal_repetitions(value)),
    ]
    matches = heapq.merge(*streams, key=itemgetter(0))
    min_costs = array("d", [0])
    starts = array("q", [0])
    origins = array("q", [0])
    kinds = [""]
    match = next(matches, None)
    brute_force = (inf, 0)
    active_spans = {}
    for end, char in enumerate(value, 1):
        bits, start = min(brute_force, (min_costs[-1], end - 1))
        brute_force = (bits + _character_bits(char), start)
        candidates = [(*brute_force, start, "brute")]
        while match and match.end == end:
            candidate = (min_costs[match.start] + match.bits, match.start, match.origin)
            if match.series:
                active_spans[match.series] = _prune_dominated_spans(
                    [*active_spans.get(match.series, ()), candidate], end
                )
                bits, start, origin = active_spans[match.series][-1]
                candidate = (
                    bits + match.closing_bits + log2(end - origin),
                    start,
                    origin,
                )
            candidates.append((*candidate, match.kind))
            match = next(matches, None)
        bits, *backpointer = min(candidates)
        for table, entry in zip(
            (min_costs, starts, origins, kinds), (bits + SEGMENT_BITS, *backpointer)
        ):
            table.append(entry)

    segments, end = [], len(value)
    while end:
        include_unit = kinds[end] == "repeat" and starts[starts[end]] == origins[end]
        start = origins[end] if include_unit else starts[end]
        segments.append((kinds[end], value[start:end]))
        end = start
    return min_costs[-1], segments[::-1]


def _prune_dominated_spans(
    spans: list[tuple[float, int, int]], end: int
) -> list[tuple[float, int, int]]:
    """Return the (bits, start, origin) spans that can still be optimal, with the current best last.

    A span's guess count grows linearly with `end`, so one with a higher cost and slope can never be optimal.
    """
    frontier, min_cost = [], inf
    for bits, start, origin in sorted(spans):
        if (cost := bits + log2(end - origin)) < min_cost:
            frontier.append((bits, start, origin))
            min_cost = cost
    return frontier


def _character_bits(char: str) -> float:
    return log2(
        10 if char.isdigit() else 26 if char.islower() else 52 if char.isupper() else 33
    )


def _words(value: str, automaton: Automaton) -> list[Iterator[Match]]:
    """Match dictionary words at log2(rank), plus a bit per capital (one if all caps) and per leet substitution."""
    lower, unleeted = normalized_variants(value)
    upper_counts, lower_counts = (
        array("q", accumulate(map(predicate, value), initial=0))
        for predicate in (str.isupper, str.islower)
    )

    def match_variant(variant: str) -> Iterator[Match]:
        leet_counts = array("q", accumulate(map(ne, lower, variant), initial=0))
        for last_pos, (length, rank) in automaton.iter(variant):
            start, end = last_pos + 1 - length, last_pos + 1
            case_bits = upper_counts[end] - upper_counts[start]
            case_bits = (
                case_bits
                if lower_counts[end] > lower_counts[start]
                else min(case_bits, 1)
            )
            yield Match(
                end,
                start,
                log2(rank) + case_bits + leet_counts[end] - leet_counts[start],
                "word",
            )

    return [match_variant(variant) for variant in {lower, unleeted}]


def _match_dates(value: str) -> list[Match]:
    return sorted(
        Match(
            date.end(1),
            date.start(1),
            log2(guesses) + 2 * (not date[1].isdigit()),
            "date",
        )
        for pattern, guesses in DATE_PATTERN_GUESSES.items()
        for date in re.finditer(f"(?=({pattern}))", value, re.ASCII)
    )


def _match_walks(value: str) -> list[Iterator[Match]]:
    """Match keyboard and alphabet walks, scored by start key, length, turns and Shift toggles (one bit per toggle)."""
    keys = normalized_variants(value)[0].translate(UNSHIFT_TABLE)
    turn_bits = log2(len(ADJACENT_KEY_OFFSETS))
    is_shifted = bytes(map(ne, value, keys))
    shift_toggles = array(
        "q", accumulate(map(ne, is_shifted, is_shifted[1:]), initial=0)
    )

    def match_layout(
        layout: str, coords: Iterator[tuple[int, int] | None]
    ) -> Iterator[Match]:
        prev_coord = None
        direction = None
        walk_start = 0
        turns = 0
        for pos, coord in enumerate(coords):
            step = (
                (coord[0] - prev_coord[0], coord[1] - prev_coord[1])
                if coord and prev_coord
                else None
            )
            walk_start = walk_start if step in ADJACENT_KEY_OFFSETS else pos
            if (start := pos + 1 - MIN_WALK) >= walk_start:
                opening_bits = (
                    log2(len(KEY_POSITIONS))
                    + (1 - turns) * turn_bits
                    + is_shifted[start]
                    - shift_toggles[start]
                )
                turns += step != direction
                yield Match(
                    pos + 1,
                    start,
                    opening_bits,
                    "walk",
                    (layout, walk_start),
                    start,
                    turns * turn_bits + shift_toggles[pos],
                )
            prev_coord, direction = coord, step

    alphabet_coords = ((0, ord(key)) if key.isalpha() else None for key in keys)
    return [
        match_layout("keyboard", map(KEY_POSITIONS.get, keys)),
        match_layout("alphabet", alphabet_coords),
    ]


def _match_repeats(run_start: int, run_end: int, period: int) -> Iterator[Match]:
    """Match full repeats of the preceding `period` characters at each offset in a run, scored by period and count."""
    for end in range(run_start + 2 * period, run_end + 1):
        yield Match(
            end,
            end - period,
            0.0,
            "repeat",
            (run_start, period, end % period),
            end - 2 * period,
        )


def _find_maximal_repetitions(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield every maximal run at least twice as long as its smallest period (Main and Lorentz, 1984).

    Each run covers an index that is a multiple of its period, so only those are checked: about n ln n in total.
    """
    n = len(value)
    reversed_value = value[::-1]
    seen = set()
    covering_runs = [(0, 1)] * n
    for period in range(1, n // 2 + 1):
        pos = 0
        while pos + period < n:
            run_end = 0
            if value[pos] == value[pos + period]:
                run_end, covering_period = covering_runs[pos]
                if period % covering_period or run_end <= pos + period:
                    run_start = pos - _common_prefix_length(
                        reversed_value, n - pos - period, n - pos
                    )
                    run_end = (
                        pos + period + _common_prefix_length(value, pos, pos + period)
                    )
                    if (
                        run_end - run_start >= 2 * period
                        and (run_start, run_end) not in seen
                    ):
                        seen.add((run_start, run_end))
                        covering_runs[run_start:run_end] = [(run_end, period)] * (
                            run_end - run_start
                        )
                        yield run_start, run_end, period
            pos = max(pos + period, run_end - run_end % period)


def _common_prefix_length(text: str, left: int, right: int) -> int:
    """Return the length of the longest common prefix of `text[left:]` and `text[right:]`."""
    matched, size = 0, 1
    while size:
        chunk = text[right + matched : right + matched + size]
        if len(chunk) == size and text.startswith(chunk, left + matched):
            matched, size = matched + size, size * 2
        else:
            size //= 2
    return matched
