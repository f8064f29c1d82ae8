"""Secret detection and redaction, covering fixed patterns and hard-to-guess values in a credential context.

The dictionary can be arbitrarily large. Only candidate texts are joined with it: substrings of their
credential values are hashed into join keys, and the matched words are joined back to those texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.batches import (
    GOLDEN_RATIO_64,
    BoundedCache,
    WordIndex,
    unpack_binary_array,
    rechunk_batches,
    column,
    decoded,
    apply_text_kernel,
    concat_ranges,
    encode_utf8,
)
from featurelab.llm.guessing import (
    MIN_WORD,
    estimate_guess_cost,
    normalized_variants,
    build_word_automaton,
)
from featurelab.operators.lookups import Lookup, lookup_join, materialize_lookup_to_disk
from featurelab.operators.ordering import running_totals
from featurelab.sources.storage import ddl_to_arrow_schema, materialize

MIN_GUESS_BITS = 27.0
MIN_VALUE_LENGTH = 6
PLACEHOLDER = "[REDACTED]"
WORD_COUNT_CHUNK_BYTES = 2**23

# Maps each kind to a regex whose capture group is the secret, and that group's minimum length.
FIXED_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}

# Credential contexts: after a key name, command-line flag or auth scheme, or inside a URL.
CREDENTIAL_NAME_PATTERN = r"pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_-]?key"
CREDENTIAL_VALUE_PATTERN = r"""([^\s"'`,;<>]+)"""
CONTEXT_PATTERNS = [
    rf"""(?i:{CREDENTIAL_NAME_PATTERN})["']?[ \t]*(?:=>|:=|[:=])[ \t]*["'`]?{CREDENTIAL_VALUE_PATTERN}""",
    rf"""(?i:(?:password|passphrase|passcode) (?:is|was):?|--(?:password|token)|bearer) +["'`]?{CREDENTIAL_VALUE_PATTERN}""",
    r"://[^\s/:@]*:([^\s/@]+)@",
]

# Matches values that only reference a secret, such as variables or template placeholders.
VARIABLE_REFERENCE_PATTERN = r"[$%]?[({\[]|\$[A-Z_]+$"

# Linear-time prefilter with no false negatives; most texts need no further scanning.
PREFILTER_PATTERN = "|".join(
    [*CONTEXT_PATTERNS, FIXED_PATTERNS["assign"][0], "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}"]
)

DICTIONARY_WORD_RE = re.compile(rf"[^\W\d_]{{{MIN_WORD},}}")
PUNCTUATION = ".,;:!?"

FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, guess_bits: double, match_start: int>>"

Finding = tuple[str, int, int, float | None, int]
Batches = Iterator[pa.RecordBatch]


def fit_dictionary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return each `word` in the corpus with its `rank`: the number of words that are at least as frequent.

    Words are counted across all documents, excluding each document's own credential values. A word must
    have at least three letters and occur in at least two distinct texts. This keeps a password out of
    the dictionary no matter how often it is leaked.
    """

    def count_partition_words(batches: Batches) -> Batches:
        buffered = []
        for batch in rechunk_batches(batches, "text", WORD_COUNT_CHUNK_BYTES):
            buffered.append(_count_words(batch["text"], batch["source"].to_numpy()))
            if sum(table.nbytes for table in buffered) > 4 * WORD_COUNT_CHUNK_BYTES:
                yield from _merge_word_counts(buffered)
                buffered = []
        yield from _merge_word_counts(buffered)

    texts = docs.select(
        encode_utf8(column(text_col)).alias("text"),
        F.hash(column(text_col)).alias("source"),
    )
    partial_counts = texts.mapInArrow(
        count_partition_words, "word string, n bigint, low int, high int"
    ).groupBy("word")
    totals = partial_counts.agg(
        F.sum("n").alias("n"), F.expr("min(low) < max(high) AS shared")
    )
    words = materialize(totals.filter("shared").select("word", F.expr("-n AS rarity")))
    histogram = materialize(words.groupBy("rarity").count())
    ranks = running_totals(
        histogram, [], ["rarity"], {"words": (F.sum, F.col("count"))}
    )
    ranks = materialize_lookup_to_disk(
        ranks.selectExpr("rarity", "coalesce(words_before, 0) + count AS rank")
    )
    return lookup_join(words, ranks, ["rarity"]).select("word", "rank")


def scan_secrets(
    docs: DataFrame,
    dictionary: DataFrame,
    min_bits: float = MIN_GUESS_BITS,
    text_col: str = "text",
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each finding, sorted by start, then kind.

    The kinds `assign`, `access` and `hex` are the leftmost non-overlapping matches of `FIXED_PATTERNS`.
    Offsets are in code points, and `start` points to the secret itself. An `assign` match begins earlier,
    at the key name; that offset is `match_start`, which equals `start` for all other kinds.

    A `password` is a value in a credential context that no fixed pattern covers and whose guess cost is
    at least `min_bits`, which excludes placeholders and prose. `assign` and `password` findings also
    include `guess_bits`, regardless of length.

    Findings may overlap. Null or empty text has no findings, and duplicate rows get identical findings.
    An existing `secrets` column is overwritten. `docs` is read twice.
    """
    rows = _scan_documents(
        docs,
        dictionary,
        min_bits,
        text_col,
        lambda _, findings: findings,
        FINDINGS_SCHEMA,
    )
    findings = F.coalesce("result", F.array().cast(FINDINGS_SCHEMA))
    return rows.select(F.col("row").withField("secrets", findings).alias("row")).select(
        "row.*"
    )


def redact_secrets(
    docs: DataFrame,
    dictionary: DataFrame,
    min_bits: float = MIN_GUESS_BITS,
    text_col: str = "text",
) -> DataFrame:
    """Replace each `scan_secrets` finding with `PLACEHOLDER`, merging overlapping findings. Nulls are preserved."""
    rows = _scan_documents(
        docs, dictionary, min_bits, text_col, _redact_findings, "string"
    )
    row = F.col("row")
    values = {name: row[name] for name in docs.columns} | {
        text_col: F.coalesce("result", row[text_col])
    }
    return rows.select(*(value.alias(name) for name, value in values.items()))


def _scan_documents(
    docs: DataFrame,
    dictionary: DataFrame,
    min_bits: float,
    text_col: str,
    result_fn: Callable,
    result_type: str,
) -> DataFrame:
    """Return each input `row` with `result` set to `result_fn(text, findings)`, or null if it has no findings."""
    text = F.col("row")[text_col]
    arrow_type = ddl_to_arrow_schema(f"result {result_type}")[0].type
    rows = docs.select(F.struct(*map(column, docs.columns)).alias("row"))
    is_candidate = apply_text_kernel(
        text,
        lambda: lambda texts: pc.match_substring_regex(texts, PREFILTER_PATTERN),
        "boolean",
    )
    candidates = materialize(
        rows.filter(is_candidate).withColumn("digest", F.unhex(F.md5(text)))
    )
    word_lookup = materialize_lookup_to_disk(
        _lookup_dictionary_words(
            candidates.select("digest", encode_utf8(text).alias("text")), dictionary
        )
    )

    def scan(texts: pa.Array, words: pa.Array) -> pa.Array:
        results = []
        for raw_text, ranks_json in zip(texts, words.fill_null("{}")):
            decoded_text = raw_text.as_py().decode(errors="replace")
            findings = _find_secrets(
                decoded_text, json.loads(ranks_json.as_py()), min_bits
            )
            results.append(result_fn(decoded_text, findings) if findings else None)
        return pa.array(results, arrow_type)

    result = F.arrow_udf(scan, result_type)(encode_utf8(text), "words").alias("result")
    scanned = lookup_join(candidates, word_lookup, ["digest"], "left").select(
        "row", result
    )
    return scanned.unionByName(rows.filter(~is_candidate), allowMissingColumns=True)


def _lookup_dictionary_words(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """For each text `digest`, return the dictionary `words` in its credential values as a JSON word-to-rank map.

    Hash collisions are harmless: they only add an extra word that fails to match later.
    """
    # Safe to collect: k distinct lengths require about k^2 / 2 letters, so the list stays small.
    lengths = sorted(
        row[0] for row in dictionary.select(F.octet_length("word")).distinct().collect()
    )

    def hash_substrings(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches, "text"):
            variants = (
                " ".join(
                    normalized_variants(" ".join(_extract_credential_values(text)))
                )
                for text in decoded(batch["text"])
            )
            runs = pa.array(
                [
                    list(set(DICTIONARY_WORD_RE.findall(variant)))
                    for variant in variants
                ],
                pa.list_(pa.string()),
            )
            (data, offsets), row_indices = (
                unpack_binary_array(runs.flatten()),
                runs.value_parent_indices().to_numpy(),
            )
            hasher = _make_substring_hasher(data)
            for length in lengths:
                counts = np.maximum(np.diff(offsets) - length + 1, 0)
                starts = concat_ranges(offsets[:-1], counts)
                digests = batch["digest"].take(np.repeat(row_indices, counts))
                yield pa.record_batch(
                    {"digest": digests, "key": hasher(starts, starts + length)}
                )

    def hash_words(words: pa.Array) -> pa.Array:
        data, offsets = unpack_binary_array(words)
        return pa.array(_make_substring_hasher(data)(offsets[:-1], offsets[1:]))

    keyed_words = dictionary.select(
        apply_text_kernel(F.col("word"), lambda: hash_words, "bigint").alias("key"),
        "word",
        "rank",
    )
    substring_keys = texts.mapInArrow(hash_substrings, "digest binary, key bigint")
    matches = lookup_join(
        substring_keys, Lookup(keyed_words, small=False), ["key"]
    ).groupBy("digest")
    return matches.agg(
        F.to_json(F.map_from_entries(F.collect_set(F.struct("word", "rank")))).alias(
            "words"
        )
    )


def _make_substring_hasher(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes polynomial hashes of byte ranges, given their start and end offsets."""
    bases = (GOLDEN_RATIO_64, np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64)))
    powers, inverses = (
        np.multiply.accumulate(np.full(len(data) + 1, base)) for base in bases
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(data * powers[:-1]))
    return lambda starts, ends: (
        (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    ).view(np.int64)


def _extract_credential_values(text: str) -> set[str]:
    """Return the distinct values that appear in a credential context."""
    patterns = (*CONTEXT_PATTERNS, FIXED_PATTERNS["assign"][0])
    return {
        match[1]
        for pattern in patterns
        for match in re.finditer(pattern, text, re.ASCII)
    }


def _find_secrets(text: str, ranks: dict[str, int], min_bits: float) -> list[Finding]:
    findings = []
    covered = np.zeros(len(text), bool)
    automaton = build_word_automaton(ranks)
    guess_bits = BoundedCache(
        lambda value: round(estimate_guess_cost(value, automaton)[0], 3)
    )
    for kind, (pattern, min_length) in FIXED_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                findings.append(
                    (
                        kind,
                        *match.span(1),
                        guess_bits[match[1]] if kind == "assign" else None,
                        match.start(),
                    )
                )
                covered[slice(*match.span(1))] = True
    for context_pattern in CONTEXT_PATTERNS:
        for match in re.finditer(context_pattern, text, re.ASCII):
            value = match[1].rstrip(".)]}")
            start = match.start(1)
            end = match.start(1) + len(value)
            if (
                len(value) < MIN_VALUE_LENGTH
                or covered[start:end].all()
                or re.match(VARIABLE_REFERENCE_PATTERN, value)
            ):
                continue
            if (cost := guess_bits[value]) >= min_bits:
                findings.append(("password", start, end, cost, start))
                covered[start:end] = True
    return sorted(findings, key=lambda finding: finding[1])


def _redact_findings(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _count_words(texts: pa.Array, text_hashes: np.ndarray) -> pa.Table:
    """Count each `word`, excluding credential values, and track the min and max hash of the texts containing it."""
    lowered = [text.lower() for text in texts.to_pylist()]
    punctuation = PUNCTUATION.encode()
    for i in np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ):
        credentials = {
            value.encode().rstrip(punctuation)
            for value in _extract_credential_values(lowered[i].decode(errors="replace"))
        }
        lowered[i] = b" ".join(
            word
            for word in lowered[i].split()
            if word.rstrip(punctuation) not in credentials
        )
    words = WordIndex(pa.array(lowered, pa.binary()))
    encoded = words.array().dictionary_encode()
    source_hashes = np.repeat(text_hashes, words.counts)
    word_ids = encoded.indices.to_numpy()
    limits = np.iinfo(np.int32)
    min_hash, max_hash = (
        np.full(len(encoded.dictionary), initial, np.int32)
        for initial in (limits.max, limits.min)
    )
    np.minimum.at(min_hash, word_ids, source_hashes)
    np.maximum.at(max_hash, word_ids, source_hashes)
    vocabulary = pc.ascii_rtrim(encoded.dictionary.view(pa.string()), PUNCTUATION)
    counts = pa.table(
        {
            "word": vocabulary,
            "n": np.bincount(word_ids),
            "low": min_hash,
            "high": max_hash,
        }
    )
    return counts.filter(pc.match_substring_regex(vocabulary, rf"^\pL{{{MIN_WORD},}}$"))


def _merge_word_counts(counts: list[pa.Table]) -> Batches:
    if counts:
        by_word = pa.concat_tables(counts).group_by("word", use_threads=False)
        totals = by_word.aggregate([("n", "sum"), ("low", "min"), ("high", "max")])
        yield from totals.rename_columns(["word", "n", "low", "high"]).to_batches()
