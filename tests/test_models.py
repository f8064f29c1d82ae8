"""Tests for scoring, gradients and evaluation, using models small enough to verify by hand."""

import math

import numpy as np
import pytest

from featurelab.functions.network import (
    Layer,
    Network,
    backward,
    cross_entropy,
    forward,
    sigmoid,
    unpack_parameters,
    weight_count,
)
from featurelab.functions.optimizers import Sgd, TrainingState
from featurelab.operators import scoring
from featurelab.operators.evaluation import (
    compute_binary_metrics,
    mean_loss,
    roc_auc,
    threshold_sweep,
)
from featurelab.operators.full_batch import (
    Trial,
    run_gradient_descent,
    cache_training_blocks,
)
from featurelab.operators.tokens import score_tokens
from featurelab.sources.models import (
    TextModel,
    load_network,
    load_text_model,
    save_network,
    vocabulary_size,
)
from featurelab.sources.storage import create_local_df
from tests.helpers import assert_rows_equal, collect_sorted_rows

DEEP_LAYERS = (
    Layer(0, "dense", 3, 5, "tanh"),
    Layer(1, "dense", 5, 4, "relu"),
    Layer(2, "dense", 4, 4, "sigmoid"),
    Layer(3, "dense", 4, 3, "linear"),
    Layer(4, "dense", 3, 2, "sigmoid"),
)


def make_single_unit_network(*weights):
    return Network(
        "unit",
        (Layer(0, "dense", len(weights) - 1, 1, "sigmoid"),),
        np.array(weights, dtype=float),
    )


@pytest.fixture
def deep():
    return Network(
        "deep",
        DEEP_LAYERS,
        np.random.default_rng(0).normal(size=weight_count(DEEP_LAYERS)),
    )


def test_gradient_matches_finite_differences(deep):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3, 20))
    y = rng.integers(0, 2, (2, 20))

    def compute_loss(weights):
        return cross_entropy(
            forward(DEEP_LAYERS, unpack_parameters(DEEP_LAYERS, weights), x)[1], y
        ).sum()

    parameters = unpack_parameters(DEEP_LAYERS, deep.weights)
    gradient = np.empty_like(deep.weights)
    inputs, logits = forward(DEEP_LAYERS, parameters, x)
    backward(
        DEEP_LAYERS,
        parameters,
        inputs,
        sigmoid(logits) - y,
        unpack_parameters(DEEP_LAYERS, gradient),
    )
    deltas = 1e-6 * np.eye(len(gradient))
    numerical_gradient = [
        (compute_loss(deep.weights + delta) - compute_loss(deep.weights - delta)) / 2e-6
        for delta in deltas
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_one_gradient_step(spark):
    examples_df = create_local_df(
        spark,
        [(1, 0.0, 1), (1, 1.0, 1), (0, 1.0, 0), (0, 0.0, 0)],
        "a int, b double, y int",
    )
    state = TrainingState.start(make_single_unit_network(0, 0, 0), Sgd(1.0))
    with cache_training_blocks(examples_df, ["a", "b"], ["y"]) as blocks:
        (before,), (after,) = run_gradient_descent(blocks, [Trial(state)], 1)
    assert (before.train[:5], before.train.loss) == (
        (4, 0, 0, 2, 2),
        pytest.approx(math.log(2)),
    )
    assert (after.train[:5], after.train.loss) == (
        (4, 2, 0, 2, 0),
        pytest.approx(0.634543, abs=1e-6),
    )
    assert after.state.network.weights.tolist() == [0.25, 0.0, 0.0]


def test_training_rejects_nulls_and_feature_count_mismatch(spark):
    examples_df = create_local_df(spark, [(1, None, 1)], "a int, b double, y int")
    trials = [Trial(TrainingState.start(make_single_unit_network(0, 0, 0), Sgd(1.0)))]
    with cache_training_blocks(examples_df, ["a", "b"], ["y"]) as blocks, pytest.raises(
        Exception, match="Column b has nulls"
    ):
        next(run_gradient_descent(blocks, trials, 1))
    with cache_training_blocks(examples_df, ["a"], ["y"]) as blocks, pytest.raises(
        ValueError, match="needs 2 features and 1 labels"
    ):
        next(run_gradient_descent(blocks, trials, 1))


@pytest.mark.parametrize(
    "layers",
    [DEEP_LAYERS, (Layer(0, "dense", 3, 2, "sigmoid"),)],
    ids=["on_arrow", "inline"],
)
def test_scoring_skips_invalid_vectors(spark, layers):
    rng = np.random.default_rng(2)
    network = Network("any", layers, rng.normal(size=weight_count(layers)))
    valid_vectors = rng.normal(size=(30, 3))
    vectors = [
        None,
        [1.0],
        [1.0, None, 2.0],
        [0.0] * 4,
        *valid_vectors.tolist(),
        [],
        [None] * 3,
    ]
    df = create_local_df(
        spark, enumerate(vectors, -4), "id int, features array<double>"
    )
    scores = sigmoid(
        forward(layers, unpack_parameters(layers, network.weights), valid_vectors.T)[1]
    )
    expected = [
        (row, output, float(score)) for (output, row), score in np.ndenumerate(scores)
    ]
    assert_rows_equal(
        scoring.score_outputs(df, network).select("id", "output", "score"),
        expected,
        1e-12,
    )


def test_identical_vectors_get_identical_scores(spark, small_data):
    duplicates_df = spark.range(0, 1237, numPartitions=3).selectExpr(
        "transform(sequence(1, 64), i -> sin(i)) AS features"
    )
    scored_df = scoring.score_outputs(
        duplicates_df, load_network(spark, small_data, "wide_mlp")
    )
    assert scored_df.select("output", "score").distinct().count() == 3


def test_token_scores(spark):
    vectors = [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [1.0, 1.0]]
    model = TextModel(
        create_local_df(
            spark, enumerate(vectors), "token bigint, vector array<double>"
        ),
        4,
        make_single_unit_network(2, -2, 0),
    )
    sequences = [[0, 0, 1, 1], [0, 2, 2, 3], [3, 1, 1, 1], [0, 0, 0, 3], [4], []]
    scored_df = score_tokens(
        create_local_df(spark, enumerate(sequences), "id int, tokens array<int>"),
        model,
        ["id"],
    )
    expected = [
        (0, 0.731059, 1),
        (1, 0.268941, 0),
        (2, 0.817574, 1),
        (3, 0.5, 0),
        (4, None, None),
        (5, None, None),
    ]
    assert_rows_equal(scored_df.select("id", "score", "predicted"), expected, 1e-6)


def test_loss_is_finite_for_confident_misclassification(spark):
    df = create_local_df(spark, [(1000.0, 0), (None, 1)], "x double, label int")
    metrics_df = compute_binary_metrics(
        scoring.score_dense(df, make_single_unit_network(1, 0), ["x"]),
        extra=[mean_loss()],
    )
    assert collect_sorted_rows(metrics_df) == [
        (1, 0, 1, 0, 0, 0.0, 0.0, None, 0.0, 1000.0)
    ]


def test_auc_and_threshold_sweep_match_brute_force(spark):
    rng = np.random.default_rng(3)
    scores = rng.random(400).round(2)
    labels = rng.integers(0, 2, 400)
    predictions_df = create_local_df(
        spark, zip(scores.tolist(), labels.tolist()), "score double, label int"
    )
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    auc = float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
    assert_rows_equal(
        roc_auc(predictions_df, []), [(len(positives), len(negatives), auc)]
    )
    expected = [
        (k, int((positives > k / 7).sum()), int((negatives > k / 7).sum()))
        for k in range(8)
    ]
    assert_rows_equal(
        threshold_sweep(predictions_df, [], steps=7).select("step", "tp", "fp"),
        expected,
    )


def test_network_save_and_load_round_trip_is_exact(spark, deep, tmp_path):
    save_network(spark, deep, tmp_path)
    loaded = load_network(spark, tmp_path, "deep")
    assert (
        loaded.layers == DEEP_LAYERS
        and loaded.weights.tolist() == deep.weights.tolist()
    )


def test_save_overwrites_only_the_same_model(spark, deep, tmp_path):
    for weights in (deep.weights, -deep.weights):
        save_network(spark, deep.with_weights(weights), tmp_path)
    with pytest.raises(FileExistsError, match="would replace deep"):
        save_network(spark, make_single_unit_network(1, 0), tmp_path)
    assert (
        load_network(spark, tmp_path, "deep").weights.tolist()
        == (-deep.weights).tolist()
    )


def test_network_from_arrays_scores_correctly_and_validates_layers(spark):
    hidden = (np.array([[1.0, -1.0], [2.0, 0.5]]), [0.0, 1.0], "relu")
    output = ([[1.0], [3.0]], [-4.0], "sigmoid")
    df = create_local_df(spark, [(3.0, 1.0)], "a double, b double")
    assert (
        scoring.score_dense(
            df, Network.from_arrays("own", [hidden, output]), ["a", "b"]
        )
        .first()
        .logit
        == 1.0
    )
    with pytest.raises(ValueError, match="Layer 1 of own"):
        Network.from_arrays("own", [output, hidden])


def test_rejects_missing_or_invalid_models(spark, small_data, deep, tmp_path):
    with pytest.raises(ValueError, match="No model named"):
        load_network(spark, small_data, "absent")
    with pytest.raises(ValueError, match="not a supported dense layer"):
        load_network(spark, small_data, "text_bigram")
    with pytest.raises(ValueError, match="not an embedding"):
        load_text_model(spark, small_data, "churn_mlp")
    with pytest.raises(ValueError, match="numbered 0 to 2, not 0 to 1"):
        vocabulary_size(create_local_df(spark, [(0,), (2,)], "token bigint"))
    save_network(
        spark, deep, tmp_path, layers=[*DEEP_LAYERS, Layer(5, "dense", 2, 1, "sigmoid")]
    )
    with pytest.raises(ValueError, match="is missing or has the wrong width"):
        load_network(spark, tmp_path, "deep")
