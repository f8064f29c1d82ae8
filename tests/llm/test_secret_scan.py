"""Tests for secret scanning and guess cost estimation. All credentials are fake test data."""

import random
import re
from functools import cache
from math import inf, log2

import pytest

from featurelab.llm import guessing
from featurelab.llm.guessing import estimate_guess_cost, build_word_automaton
from featurelab.llm.secret_scan import fit_dictionary, redact_secrets, scan_secrets
from featurelab.operators import lookups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    add_conflicting_columns,
)

WORD_RANKS = {"garden": 1, "purple": 2}


@pytest.fixture
def dictionary(spark):
    return spark.createDataFrame(WORD_RANKS.items(), "word string, rank bigint")


def fixed_pattern_findings(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *m.span(2))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_fixed_patterns_match_regex_reference(spark, dictionary):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
    ]
    parts += ["AKIA", "Q7" * 4, "0a" * 6, "x.y", "12345"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=14)) for _ in range(3_000)),
        "token=" + "a1" * 20_000,
    ]
    actual = collect_by_id(
        scan_secrets(add_conflicting_columns(make_docs_df(spark, texts)), dictionary)
    )
    for i, text in enumerate(texts):
        assert [
            tuple(f[:3]) for f in actual[i].secrets if f.kind != "password"
        ] == fixed_pattern_findings(text or "")
    assert {f.kind for row in actual.values() for f in row.secrets} == {
        "assign",
        "access",
        "hex",
        "password",
    }


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("P@ssw0rd1987", ["word", "date"]),
        ("qwertyGarden", ["walk", "word"]),
        ("xkxkxkxkxk31.12.1999", ["repeat", "date"]),
        ("purple%K8#v", ["word", "brute"]),
        ("", []),
    ],
)
def test_selects_minimum_cost_segmentation(value, kinds):
    bits, segments = estimate_guess_cost(value, build_word_automaton(WORD_RANKS))
    assert [kind for kind, _ in segments] == kinds and "".join(
        text for _, text in segments
    ) == value
    assert bits <= 7 * len(value)


def test_flags_only_hard_to_guess_passwords_in_credential_context(spark, dictionary):
    secret_texts = [
        "pwd: 'r7#Vq!2xLm'",
        "My password is Zk$9w@Tq4b.",
        "db://app:h4!Xv8&pQz@host",
        "password=ab&9!Lq7#Zx2",
    ]
    benign_texts = [
        "pwd: changeme",
        "the password is required",
        "pwd=${DB_PASSWORD}",
        "pwd: ********",
        "r7#Vq!2xLm alone",
    ]
    actual = collect_by_id(
        scan_secrets(make_docs_df(spark, secret_texts + benign_texts), dictionary)
    )
    values = [
        [text[f.start : f.end] for f in actual[i].secrets]
        for i, text in enumerate(secret_texts + benign_texts)
    ]
    assert values == [
        ["r7#Vq!2xLm"],
        ["Zk$9w@Tq4b"],
        ["h4!Xv8&pQz"],
        ["ab&9!Lq7#Zx2"],
        *[[]] * len(benign_texts),
    ]


def test_redaction_removes_all_secrets_and_preserves_other_content(spark, dictionary):
    texts = [f'é token = "{"3f" * 20}" then AKIA{"Z9" * 8}.', *EDGE_CASE_TEXTS]
    docs_df = add_conflicting_columns(make_docs_df(spark, texts))
    redacted_df = redact_secrets(docs_df, dictionary)
    assert redacted_df.columns == docs_df.columns
    actual = collect_by_id(scan_secrets(redacted_df, dictionary))
    assert [actual[i].text for i in range(len(texts))] == [
        'é token = "[REDACTED]" then [REDACTED].',
        *EDGE_CASE_TEXTS,
    ]
    assert not any(row.secrets for row in actual.values())


def min_segment_bits(value, start, end):
    """Return the minimum guess cost of a single segment, in bits, by trying every pattern."""
    segment = value[start:end]
    lowered = value[start:end].lower()
    costs = [
        sum(
            log2(
                10 if c.isdigit() else 26 if c.islower() else 52 if c.isupper() else 33
            )
            for c in segment
        )
    ]
    for variant in (lowered, lowered.translate(guessing.UNLEET_TABLE)):
        if variant in (words := [*guessing.COMMON_PASSWORDS, *WORD_RANKS]):
            uppercase_bits = 1 if segment.isupper() else sum(map(str.isupper, segment))
            costs.append(
                log2(words.index(variant) + 1)
                + uppercase_bits
                + sum(a != b for a, b in zip(lowered, variant))
            )
    costs += [
        log2(n) + 2 * (not segment.isdigit())
        for pattern, n in guessing.DATE_PATTERN_GUESSES.items()
        if re.fullmatch(pattern, segment)
    ]
    keys = lowered.translate(guessing.UNSHIFT_TABLE)
    shifted = [False, *(a != b for a, b in zip(segment, keys))]
    for positions in (
        [guessing.KEY_POSITIONS.get(key) for key in keys],
        [key.isalpha() and (0, ord(key)) for key in keys],
    ):
        steps = (
            [(b[0] - a[0], b[1] - a[1]) for a, b in zip(positions, positions[1:])]
            if all(positions)
            else []
        )
        if len(steps) >= 2 and set(steps) <= guessing.ADJACENT_KEY_OFFSETS:
            turns, shifts = (
                sum(a != b for a, b in zip(states, states[1:]))
                for states in ([None, *steps], shifted)
            )
            costs.append(
                log2(len(guessing.KEY_POSITIONS) * len(segment))
                + turns * log2(6)
                + shifts
            )
    for repeat_unit in (value[i:start] for i in range(start)):
        if segment == repeat_unit * (len(segment) // len(repeat_unit)):
            costs.append(log2(len(repeat_unit) + len(segment)))
    return min(costs)


def test_guess_cost_matches_minimum_over_all_segmentations():
    @cache
    def compute_min_cost(value):
        costs = (
            compute_min_cost(value[:start])
            + min_segment_bits(value, start, len(value))
            + 1
            for start in range(len(value))
        )
        return min(costs, default=inf) if value else 0

    rng = random.Random(0)
    automaton = build_word_automaton(WORD_RANKS)
    parts = (
        "password P@ss GARDEN Qd ab a s qwE rty !@# 12 1987 0203 -04 xyz é aab".split()
    )
    values = [
        "".join(part * rng.choice([1, 1, 2, 5]) for part in rng.choices(parts, k=3))
        for _ in range(200)
    ]
    for value in [
        "passwordQdQdQdQdQd",
        "abaababaabaababaababa",
        *values,
        *(value[:9] * 3 for value in values[:40]),
    ]:
        assert estimate_guess_cost(value, automaton)[0] == pytest.approx(
            compute_min_cost(value)
        ), value


def test_patterns_have_no_length_limit():
    long_word, repeat_unit = (
        "".join(random.Random(1).choices("bdfhkmqtwz", k=60)),
        "k3#Vq!9xLm7@Tz$4hBu8%",
    )
    automaton = build_word_automaton({long_word: 1})
    assert (
        estimate_guess_cost(repeat_unit * 4, automaton)[0]
        < estimate_guess_cost(repeat_unit, automaton)[0] + 8
    )
    assert estimate_guess_cost(long_word, automaton)[1] == [("word", long_word)]
    assert estimate_guess_cost("abcdefghijklmnopqrstuvwxyz", automaton)[1] == [
        ("walk", "abcdefghijklmnopqrstuvwxyz")
    ]


def test_dictionary_ranks_words_in_at_least_two_distinct_texts(spark):
    texts = [
        "Größe größe. größe tulip",
        "tulip, größe rose once 12345",
        "12345 rose",
        *["copied"] * 5,
        *EDGE_CASE_TEXTS,
    ]
    assert dict(fit_dictionary(make_docs_df(spark, texts)).collect()) == {
        "größe": 1,
        "tulip": 3,
        "rose": 3,
    }


def test_detects_frequently_leaked_passwords_without_truncating_dictionary(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
    leak_counts = {
        "xkqzvbwmtrplhgdf": 1,
        "wmzkqxhvbtlgrdpf": 2,
        "gzwxkmqbhvrtfpdl": 1_000,
    }
    secret_texts = [
        f"{generate_text(i, 9)} my password is {word} yes {word}"
        for word, n in leak_counts.items()
        for i in range(n)
    ]
    common_words = " ".join(
        "".join(chr(ord("a") + int(digit)) for digit in f"{n:05}")
        for n in range(60_000)
    )
    benign_texts = [
        f"{common_words} {common_words} {suffix} zqxwvkymtrup" for suffix in "ab"
    ] + ["the password is zqxwvkymtrup"]
    docs_df = make_docs_df(spark, secret_texts + benign_texts).selectExpr(
        "*", "'extra' AS secrets"
    )
    actual = collect_by_id(scan_secrets(docs_df, fit_dictionary(docs_df)))
    assert [len(actual[i].secrets) for i in range(len(actual))] == [1] * len(
        secret_texts
    ) + [0] * len(benign_texts)


def test_empty_input(spark):
    docs_df = make_docs_df(spark, [])
    assert scan_secrets(docs_df, fit_dictionary(docs_df)).collect() == []
