"""Tests for toxicity and quality scoring on held-out documents. Insults and obfuscations are synthetic test data."""

import math
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from featurelab.llm import deobfuscation, quality, toxicity
from featurelab.llm.batches import GOLDEN_RATIO_64, WordIndex, splitmix64_finalize
from featurelab.llm.deobfuscation import (
    Deobfuscator,
    deobfuscate_text,
    build_symbol_table,
)
from featurelab.llm.labels import sample_labelled_examples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    add_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP1D!": "stupid!",
    "stuuuuupid": "stupid",
    "l.o.s.e.r": "loser",
    "w0rthle$$": "worthless",
    "st*pid": "stupid",
    "you i d i o t.": "you idiot.",
    "l 0 s 3 r": "loser",
    "ｉｄｉоt": "idiot",
}


def make_labels_df(spark, label_col, labels):
    return spark.createDataFrame(
        [*enumerate(labels), (0, None), (None, 1), (10**6, 1)],
        f"doc_id bigint, {label_col} int",
    )


@pytest.fixture(scope="module")
def toxic_model(spark):
    rng = random.Random(0)
    insults = [rng.sample(INSULTS, 2 * (i % 5 == 0)) for i in range(300)]
    texts = [
        " ".join([generate_text(i, 60), "really a good book", *doc_insults])
        for i, doc_insults in enumerate(insults)
    ]
    labels_df = make_labels_df(spark, "toxic", [int(i % 5 == 0) for i in range(300)])
    return toxicity.fit_toxicity_model(
        add_conflicting_columns(make_docs_df(spark, texts + EDGE_CASE_TEXTS)), labels_df
    )


def test_deobfuscation_restores_insults_and_preserves_plain_text(spark, toxic_model):
    plain_texts = [
        "a good book, (really)!",
        "in 2024: 3 + 4",
        "an mp3 at 10am, on the 3rd",
        generate_text(9, 200),
    ]
    rows_by_id = collect_by_id(
        deobfuscate_text(
            make_docs_df(spark, [*OBFUSCATED_INSULTS, *plain_texts, None]),
            toxic_model.character_costs,
        )
    )
    assert [rows_by_id[i].restored for i in range(len(rows_by_id))] == [
        *OBFUSCATED_INSULTS.values(),
        *plain_texts,
        "",
    ]


def test_detects_obfuscated_toxicity_in_held_out_texts(spark, toxic_model):
    toxic_texts = [
        f"{generate_text(500 + i, 3_000)} {word} {generate_text(i, 5)}"
        for i, word in enumerate([*INSULTS, *OBFUSCATED_INSULTS])
    ]
    clean_texts = [
        *(generate_text(700 + i, 50 * i) for i in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_conflicting_columns(make_docs_df(spark, toxic_texts + clean_texts))
    rows_by_id = collect_by_id(toxicity.score_toxicity(docs_df, toxic_model))
    assert [rows_by_id[i].score >= 0.5 for i in range(len(rows_by_id))] == [True] * len(
        toxic_texts
    ) + [False] * len(clean_texts)
    filtered_df = toxicity.drop_toxic(docs_df, toxic_model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(
        clean_texts
    )


def test_quality_model_learns_from_bounded_sample(spark):
    corruptions = [
        lambda t: t.upper().replace(" ", "!! "),
        lambda t: t.replace(" ", " | "),
        lambda t: t[:5] * 80,
    ]
    texts = [
        [str, str, str, *corruptions][i % 6](generate_text(i, 30 + i % 200))
        for i in range(600)
    ]
    labels = [int(i % 6 < 3) for i in range(600)]
    docs_df = add_conflicting_columns(
        make_docs_df(spark, [*texts, texts[0], *EDGE_CASE_TEXTS])
    )
    model = quality.fit_quality_model(
        docs_df, make_labels_df(spark, "quality", labels[:400]), max_examples=150
    )
    assert len(model.labels) == 150
    rows_by_id = collect_by_id(quality.score_quality(docs_df, model))
    assert (
        np.mean([(rows_by_id[i].score >= 0.5) == labels[i] for i in range(400, 600)])
        >= 0.98
    )
    assert rows_by_id[600].score == rows_by_id[0].score and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert (
        rows_by_id[601].score
        == rows_by_id[602].score
        == pytest.approx(model.labels.mean())
    )


def test_knn_vote_matches_brute_force(monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(50, 4))
    vectors = rng.normal(size=(200, 4))
    labels = rng.integers(0, 2, 200)
    monkeypatch.setattr(quality, "BLOCK_PRODUCTS", 1_400)
    for point, score in zip(points, quality.knn_vote(points, vectors, labels, 7)):
        nearest = np.argsort(vectors @ point)[-7:]
        assert score == pytest.approx(
            np.average(labels[nearest], weights=vectors[nearest] @ point), abs=1e-3
        )


def test_classifiers_handle_empty_documents_and_labels(spark):
    empty_df = make_docs_df(spark, [])
    docs_df = make_docs_df(spark, ["plain words", None])
    empty_toxicity_model = toxicity.fit_toxicity_model(
        empty_df, make_labels_df(spark, "toxic", [])
    )
    assert (
        toxicity.drop_toxic(docs_df, empty_toxicity_model).count() == 2
        and toxicity.drop_toxic(empty_df, empty_toxicity_model).count() == 0
    )
    empty_quality_model = quality.fit_quality_model(
        empty_df, make_labels_df(spark, "quality", [])
    )
    assert [
        row.score
        for row in quality.score_quality(docs_df, empty_quality_model).collect()
    ] == [0.5, 0.5]


def test_decode_finds_minimum_cost_lattice_path(toxic_model):
    symbols = build_symbol_table()
    costs = toxic_model.character_costs.reshape((deobfuscation.SYMBOLS,) * 4)
    deobfuscator = Deobfuscator(toxic_model.character_costs, symbols)
    rng = random.Random(0)

    def compute_language_model_cost(text):
        context, total = (0, 0, 0), 0.0
        for symbol in [*(symbols[ord(character)] for character in text), 0]:
            total += costs[(*context, symbol)]
            context = (*context[1:], symbol) if symbol else (0, 0, 0)
        return total

    for _ in range(150):
        word = "".join(
            [rng.choice("ils"), *rng.choices("dtoo10$5.*!", k=4), rng.choice("tr3")]
        )
        runs = [run[0] for run in re.finditer(r"(.)\1*", word)]
        path_costs = {}
        for arcs in product(
            *(
                deobfuscator._readings((run, 0 < i < len(runs) - 1))
                for i, run in enumerate(runs)
            )
        ):
            text = "".join(arc[0] for arc in arcs)
            path_costs[text] = min(
                path_costs.get(text, math.inf),
                sum(arc[2] for arc in arcs) + compute_language_model_cost(text),
            )
        assert path_costs[deobfuscator.decode(word)] == pytest.approx(
            min(path_costs.values()), abs=1e-3
        )


def test_toxicity_score_uses_max_window_and_ignores_padding(spark, toxic_model):
    model = toxic_model._replace(lexicon={"idiot": 0.3, "lose-": 0.11, "book": 0.02})
    rng = random.Random(0)
    weights = {"idiot": 0.3, "loser": 0.11, "book": 0.02, "good": 0, "really": 0}
    texts = [
        rng.choices(list(weights), [1, 1, 1, 9, 9], k=rng.randrange(1, 90))
        for _ in range(60)
    ]
    padded_texts = [
        " ".join(words) + padding
        for padding in ("", " good" * 5_000)
        for words in texts
    ]
    rows_by_id = collect_by_id(
        toxicity.score_toxicity(make_docs_df(spark, padded_texts), model, window=12)
    )
    for i, words in enumerate(texts * 2):
        max_window_weight = max(
            sum(map(weights.get, words[start : start + 12]))
            for start in range(len(words))
        )
        assert rows_by_id[i].score == pytest.approx(
            1 - math.exp(-max_window_weight - model.base_weight)
        )


def test_labelled_examples_are_deduplicated_by_id(spark):
    docs_df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")], DOCS_SCHEMA
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (2, 0), (3, 7), (None, 1)], "doc_id bigint, toxic int"
    )
    sample_df = sample_labelled_examples(
        docs_df, labels_df, "toxic", 10, "doc_id", "text"
    )
    assert sorted(map(tuple, sample_df.collect())) == [(1, b"a", 1), (2, b"", 0)]


def reference_term_vector(text):
    """Compute the term vector word by word, reusing only the library's hash functions."""
    words = (text or "").encode().split()
    vector = np.zeros(quality.NUM_FEATURES)
    for i, (word, word_hash) in enumerate(
        zip(words, WordIndex(pa.array([b" ".join(words)])).hashes().tolist())
    ):
        shape = re.sub(
            rb"[0-9]",
            b"0",
            re.sub(rb"[a-z\x80-\xff]", b"a", re.sub(rb"[A-Z]", b"A", word)),
        )
        shape = np.array(
            [int.from_bytes(shape[:1] + shape[-2:][:1] + shape[-1:])], np.uint64
        )
        repeat_mask = sum(
            1 << lag - 1 for lag in (1, 2, 3) if i >= lag and words[i - lag] == word
        )
        shape_bucket = (
            int(splitmix64_finalize(shape + GOLDEN_RATIO_64)[0]) >> 32
        ) * 96 >> 32
        vector[
            [
                (word_hash >> 32) * 384 >> 32,
                384 + shape_bucket,
                480 + repeat_mask,
                487 + min(len(word), 24),
            ]
        ] += 1
    return np.sqrt(vector / max(len(words), 1))


def test_quality_scores_match_reference_svd_and_knn(spark):
    texts = [
        [str, str.title, lambda t: t.replace(" ", "! 1 ")][i % 3](
            generate_text(i, 10 + i)
        )
        for i in range(90)
    ]
    texts, labels = [*texts, *EDGE_CASE_TEXTS[3:]], np.array([i % 2 for i in range(60)])
    docs_df = make_docs_df(spark, texts)
    term_vectors = np.array([reference_term_vector(text) for text in texts])
    model = quality.fit_quality_model(
        docs_df, make_labels_df(spark, "quality", labels.tolist()), dimensions=8
    )
    rows_by_id = collect_by_id(quality.score_quality(docs_df, model, neighbours=5))

    tfidf = term_vectors * (
        1 + np.log((1 + len(texts)) / (1 + (term_vectors > 0).sum(axis=0)))
    )
    latent = tfidf @ np.linalg.svd(tfidf, full_matrices=False)[2][:8].T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    for i, similarities in enumerate(latent @ latent[:60].T):
        nearest = np.argsort(similarities)[-5:]
        assert rows_by_id[i].score == pytest.approx(
            np.average(labels[nearest], weights=similarities[nearest]), abs=1e-3
        )


def test_knn_vote_includes_ties_with_kth_neighbour():
    vectors = np.array([[1.0, 0.0]] * 4 + [[0.6, 0.8]])
    labels = np.array([1, 0, 0, 0, 1])
    assert quality.knn_vote(np.array([[1.0, 0.0]]), vectors, labels, 2)[
        0
    ] == pytest.approx(0.25, abs=1e-3)


def test_batch_deobfuscation_and_term_lookup_match_per_word_reference(toxic_model):
    deobfuscator = Deobfuscator(toxic_model.character_costs, build_symbol_table())
    rng = random.Random(0)
    fragments = [
        *INSULTS,
        "no",
        "книга",
        "\U0001d41a",
        "\U00020000",
        *"aooéоİΣ¨²_1$.,*'-\0\n\u00a0\u200b",
        *" " * 12,
    ]
    texts = [
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)),
    ]
    lexicon = dict.fromkeys(
        [
            "no",
            "a",
            "idiot",
            "idio-",
            "loser-",
            "stupid-",
            "worthle-",
            "worthless",
            "\U00020000",
        ]
    )
    restored_texts = deobfuscator(texts)
    token_offset = 0
    for text, restored_text, matches in zip(
        texts,
        restored_texts,
        toxicity._make_term_matcher(lexicon)(restored_texts),
        strict=True,
    ):
        padded_text = (
            f" {' '.join(map(deobfuscator._restore_word, text.lower().split()))} "
        )
        assert (
            restored_text
            == deobfuscation.SPACED_LETTERS_RE.sub(
                lambda run: " " + deobfuscator.decode(run[0][1:]), padded_text
            )[1:-1]
        )
        tokens = enumerate(restored_text.split(), token_offset)
        words = [
            (position, word)
            for position, token in tokens
            for word in toxicity.LETTERS_RE.findall(token)
        ]
        assert matches == [
            (position, term)
            for position, word in words
            for term in sorted(toxicity._extract_terms([word]) & set(lexicon))
        ]
        token_offset += len(restored_text.split())
    assert deobfuscator([]) == toxicity._make_term_matcher({})([]) == []
