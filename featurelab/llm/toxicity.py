"""Toxicity scoring: deobfuscate the text, then score it against a learned lexicon.

The lexicon is a noisy-OR model: each term occurrence has an independent probability of making a text
toxic, so a word that only co-occurs with insults gains no weight from them. A text's score is that of
its most toxic sliding window of words. This keeps incidental borderline words from accumulating in
long texts, and keeps surrounding clean text from diluting an insult.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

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
    counts_to_offsets,
    find_true_runs,
    encode_utf8,
)
from featurelab.llm.deobfuscation import (
    Deobfuscator,
    build_char_class_table,
    to_code_points,
    fit_character_model,
    deobfuscate_text,
    build_symbol_table,
)
from featurelab.llm.labels import sample_labelled_examples
from featurelab.sources.storage import ScratchTable

MAX_EXAMPLES = 20_000
WINDOW_WORDS = 200
THRESHOLD = 0.5

# Terms include word prefixes (marked with a trailing hyphen) as well as whole words, to match unseen suffixes.
STEM_LENGTHS = (4, 5, 6, 7)
MIN_TOXIC_EXAMPLES = 2
MIN_LIFT = 0.25
PRIOR_COUNT = 1.0
MIN_WEIGHT = 0.005
EM_ITERATIONS = 10

LETTER_PATTERN = r"[^\W\d_]"
LETTERS_RE = re.compile(f"{LETTER_PATTERN}+")
COUNTED_TERMS = 300_000

# Prefilter: look up a word only if its prefix hashes to a term's slot. Collisions cost time but never affect scores.
SLOT_BITS = 20
SLOT_MULTIPLIER = np.uint32(0x9E3779B1)

# Term occurrences in a text, as (word position, term) pairs.
TermOccurrences = list[tuple[int, str]]


class ToxicityModel(NamedTuple):
    """Character model costs, per-term weights, and the base weight for a text with no matching terms.

    A window is toxic with probability 1 - exp(-base weight - sum of the weights of its term occurrences).
    """

    character_costs: np.ndarray
    lexicon: dict[str, float]
    base_weight: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the character model on all documents, and the lexicon on at most `max_examples` labelled ones.

    Candidate terms associated with label 1 are selected in Spark, and only their counts are collected to
    the driver. Rows that share an id count as one example, which is toxic if any of its labels is.
    With no toxic examples, the lexicon is empty and nothing is classified as toxic.
    """
    costs = fit_character_model(docs, text_col)
    sample = sample_labelled_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    examples = ScratchTable(
        deobfuscate_text(sample, costs).select(
            encode_utf8(F.col("restored")).alias("text"), "label"
        )
    )
    terms = _select_candidate_terms(examples.table)

    def make_kernel():
        term_to_id = {term: i for i, term in enumerate(terms)}
        match_terms = _make_term_matcher(term_to_id)
        result_type = pa.list_(pa.struct({"term": pa.int32(), "uses": pa.int64()}))

        def kernel(texts: pa.Array) -> pa.Array:
            counters = (
                Counter(term_to_id[term] for _, term in occurrences)
                for occurrences in match_terms(decoded(texts))
            )
            return pa.array(
                [list(counter.items()) for counter in counters], result_type
            )

        return kernel

    term_counts = apply_text_kernel(
        F.col("text"), make_kernel, "array<struct<term: int, uses: bigint>>"
    )
    matches = examples.table.select("label", term_counts.alias("terms")).toArrow()
    examples.remove()
    weights, base_weight = _fit_noisy_or(
        matches["terms"].combine_chunks(), matches["label"].to_numpy(), len(terms)
    )
    lexicon = {
        term: round(float(weight), 6)
        for term, weight in zip(terms, weights)
        if weight >= MIN_WEIGHT
    }
    return ToxicityModel(costs, lexicon, round(float(base_weight), 6))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Add the `score` (0 to 1) and matched `terms` of the most toxic `window` words in the full deobfuscated text.

    Ties go to the first window. The score depends only on the text, so duplicate rows score the same.
    Null and empty texts are scored from the base weight alone. Existing columns with these names are replaced.
    """
    symbols = build_symbol_table()

    def make_kernel():
        deobfuscate = Deobfuscator(model.character_costs, symbols)
        match_terms = _make_term_matcher(model.lexicon)

        def kernel(texts: pa.Array) -> pa.Array:
            weight_sums, terms = zip(
                *(
                    _find_most_toxic_window(occurrences, model.lexicon, window)
                    for occurrences in match_terms(deobfuscate(decoded(texts)))
                )
            )
            columns = [
                -np.expm1(-np.array(weight_sums) - model.base_weight),
                pa.array(terms, pa.list_(pa.string())),
            ]
            return pa.StructArray.from_arrays(columns, ["score", "terms"])

        return kernel

    scored = apply_text_kernel(
        column(text_col), make_kernel, "struct<score: double, terms: array<string>>"
    )
    return docs.withColumns({"score": scored["score"], "terms": scored["terms"]})


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    rows = docs.select(
        column(text_col).alias("text"),
        F.struct(*map(column, docs.columns)).alias("row"),
    )
    return (
        score_toxicity(rows, model).filter(F.col("score") < threshold).select("row.*")
    )


def _extract_terms(words: Iterable[str]) -> set[str]:
    unique_words = set(words)
    return unique_words | {
        word[:n] + "-" for n in STEM_LENGTHS for word in unique_words if len(word) >= n
    }


def _make_term_matcher(
    vocabulary: dict,
) -> Callable[[list[str]], list[TermOccurrences]]:
    """Build a function that finds vocabulary terms in deobfuscated texts. Word positions continue across texts."""
    char_classes = build_char_class_table(LETTER_PATTERN, r"\s")
    occupied_slots = np.zeros(2**SLOT_BITS, bool)
    stripped_terms = [term.removesuffix("-") for term in vocabulary]
    term_offsets = counts_to_offsets(np.fromiter(map(len, stripped_terms), np.int64))
    hashed_lengths = np.array(
        [
            len(term) - 1 if term.endswith("-") else max(STEM_LENGTHS)
            for term in vocabulary
        ]
    )
    for stem_length, slots in _hash_stems(
        to_code_points("".join(stripped_terms)), term_offsets[:-1], term_offsets[1:]
    ):
        occupied_slots[slots[hashed_lengths == stem_length]] = True
    terms_by_word = BoundedCache(
        lambda word: sorted(
            term for term in _extract_terms([word]) if term in vocabulary
        )
    )

    def match_terms(texts: list[str]) -> list[TermOccurrences]:
        joined = "".join(f"{text} " for text in texts)
        offsets = counts_to_offsets([len(text) + 1 for text in texts])
        code_points = to_code_points(joined)
        is_letter, is_space = (
            char_classes.take(code_points) == np.arange(1, 3, dtype=np.uint8)[:, None]
        )
        starts, ends, _ = find_true_runs(is_letter, offsets)
        is_candidate = np.any(
            [
                occupied_slots.take(slots)
                for _, slots in _hash_stems(code_points, starts, ends)
            ],
            axis=0,
        )
        starts, ends, occurrences = (
            starts[is_candidate],
            ends[is_candidate],
            [[] for _ in texts],
        )
        positions = np.searchsorted(
            np.flatnonzero(is_space[1:] & ~is_space[:-1]), starts
        )
        text_indexes = np.searchsorted(offsets[1:], starts, "right")
        for text_index, position, start, end in zip(
            text_indexes.tolist(), positions.tolist(), starts.tolist(), ends.tolist()
        ):
            occurrences[text_index] += [
                (position, term) for term in terms_by_word[joined[start:end]]
            ]
        return occurrences

    return match_terms


def _hash_stems(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each stem length with the hash slot of every word's prefix of that length. Short words are zero-padded."""
    hashes = np.zeros(len(starts), np.uint32)
    lengths = ends - starts
    for position in range(max(STEM_LENGTHS)):
        hashes = (
            hashes
            + code_points.take(starts + position, mode="clip") * (position < lengths)
        ) * SLOT_MULTIPLIER
        if position + 1 in STEM_LENGTHS:
            yield position + 1, hashes >> (32 - SLOT_BITS)


def _find_most_toxic_window(
    occurrences: TermOccurrences, lexicon: dict[str, float], window: int
) -> tuple[float, list[str]]:
    """Return the maximum total weight over any `window` consecutive words, and the terms in that window."""
    if not occurrences:
        return 0.0, []
    positions, terms = zip(*occurrences)
    prefix_sums = np.cumsum([0.0, *map(lexicon.get, terms)])
    ends = np.searchsorted(positions, np.add(positions, window))
    window_weights = (prefix_sums[ends] - prefix_sums[:-1]).round(6)
    max_index = window_weights.argmax()
    return window_weights[max_index], sorted(set(terms[max_index : ends[max_index]]))


def _select_candidate_terms(examples: DataFrame) -> list[str]:
    """Return the terms whose examples have a toxic rate well above the base rate."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = (Counter(), Counter())

        def flush() -> Iterator[pa.RecordBatch]:
            for label, counter in enumerate(counts_by_label):
                n = np.fromiter(counter.values(), np.int64)
                yield pa.record_batch(
                    {
                        "term": pa.array(list(counter), pa.string()),
                        "n": n,
                        "toxic": n * label,
                    }
                )
                counter.clear()

        for batch in rechunk_batches(batches, "text"):
            for text, label in zip(decoded(batch["text"]), batch["label"].to_pylist()):
                counts_by_label[label].update(_extract_terms(LETTERS_RE.findall(text)))
            if sum(map(len, counts_by_label)) > COUNTED_TERMS:
                yield from flush()
        yield from flush()

    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    term_counts = examples.mapInArrow(
        count_terms, "term string, n bigint, toxic bigint"
    ).groupBy("term")
    term_counts = term_counts.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    meets_min_lift = F.col("toxic") / F.col("n") >= base_rate + MIN_LIFT * (
        1 - base_rate
    )
    candidates = term_counts.filter(
        (F.col("toxic") >= MIN_TOXIC_EXAMPLES) & meets_min_lift
    )
    return sorted(candidates.select("term").toArrow()["term"].to_pylist())


def _fit_noisy_or(
    matches: pa.ListArray, labels: np.ndarray, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit by expectation maximization, splitting responsibility for each toxic example among its terms and the base weight.

    Early stopping keeps the weight spread across terms that explain the same examples.
    """
    example_indexes, (
        term_ids,
        counts,
    ) = matches.value_parent_indices().to_numpy(), map(
        np.array, matches.flatten().flatten()
    )
    smoothed_counts = np.bincount(term_ids, counts, n_terms) + PRIOR_COUNT
    weights, base_weight = np.full(n_terms, 0.1), 0.1
    for _ in range(EM_ITERATIONS):
        responsibility_scale = labels / -np.expm1(
            -base_weight
            - np.bincount(example_indexes, weights[term_ids] * counts, len(labels))
        )
        weights = (
            weights
            * np.bincount(
                term_ids, responsibility_scale[example_indexes] * counts, n_terms
            )
            / smoothed_counts
        )
        base_weight = (base_weight * responsibility_scale.sum() + 0.1) / (
            len(labels) + 1
        )
    return weights, base_weight
