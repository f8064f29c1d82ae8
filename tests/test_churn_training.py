"""Tests for dense classifier training, against a single-process reference implementation."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.customers import CUSTOMER_RECIPE, FEATURES, LABEL
from featurelab.functions.optimizers import Adam, Sgd, TrainingState
from featurelab.operators import mini_batch, passes
from featurelab.operators.examples import TrainingSet
from featurelab.operators.full_batch import (
    Trial,
    run_gradient_descent,
    cache_training_blocks,
)
from featurelab.operators.linear_models import ConvergenceError, fit_logistic
from featurelab.operators.scaling import load_scaling
from featurelab.plans import model_selection, retraining
from featurelab.queries import churn_training as queries
from featurelab.queries.inputs import (
    clean_records,
    load_incremental_records,
    read_export_lines,
    load_training_set,
)
from featurelab.sources.models import (
    load_network,
    load_training_state,
    network_to_weight_cells,
)
from featurelab.sources.snapshots import COMPLETION_MARKER, SnapshotStore
from tests import awkward
from tests import brute_force as plain
from tests.helpers import assert_rows_equal, collect_sorted_rows


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def mlp(spark, small_data):
    return load_network(spark, small_data, "churn_mlp")


def load_scaled_records(data_dir):
    rows = plain.load_valid_records(data_dir)
    return plain.standardize(rows["x"]), rows["y"], rows


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_after_save(monkeypatch, module, function_name, call):
    """Patch a save function to raise SimulatedCrash right after invocation number `call` writes its files."""
    original_save = getattr(module, function_name)
    calls = []

    def failing_save(*args):
        original_save(*args)
        calls.append(None)
        if len(calls) == call:
            raise SimulatedCrash

    monkeypatch.setattr(module, function_name, failing_save)


def test_full_batch_curve_and_saved_weights(spark, data_dir, tmp_path):
    x, y, _ = load_scaled_records(data_dir)
    history = plain.train_full_batch(
        plain.load_weights(data_dir, "churn_mlp"), x, y, plain.sgd(0.5)
    )
    expected = [
        (epoch, *plain.metrics(plain.logits(weights, x), y))
        for epoch, weights in enumerate(history)
    ]
    assert_rows_equal(queries.train_dense_curve(spark, data_dir, tmp_path), expected)
    assert_rows_equal(
        network_to_weight_cells(spark, load_network(spark, tmp_path, "churn_mlp")),
        plain.weights_to_cells(history[-1]),
    )


def test_repartitioning_and_shuffle_aggregation_preserve_results(
    spark, small_data, mlp, tmp_path, monkeypatch
):
    data = load_training_set(spark, small_data)
    state = TrainingState.start(mlp, Adam(0.01))
    expected = retraining.train_with_learning_curve(
        data, state, tmp_path / "one", epochs=3
    )
    monkeypatch.setattr(passes, "MAX_TASK_VALUES", 100)
    monkeypatch.setattr(passes, "MAX_COLLECTED_VALUES", 0)
    repartitioned = data._replace(table=data.table.repartition(11))
    assert_rows_equal(
        retraining.train_with_learning_curve(
            repartitioned, state, tmp_path / "many", epochs=3
        ),
        expected,
    )


def test_training_tolerates_cache_eviction(spark, small_data, mlp):
    x, y, rows = load_scaled_records(small_data)
    initial_weights = plain.load_weights(small_data, "churn_mlp")
    data = load_training_set(spark, small_data)
    state = TrainingState.start(mlp, Sgd(0.01))

    with cache_training_blocks(data.table, FEATURES, [LABEL]) as blocks:
        for (fit,) in run_gradient_descent(blocks, [Trial(state, data.scaling)], 3):
            spark.catalog.clearCache()
    expected = plain.train_full_batch(initial_weights, x, y, plain.sgd(0.01), epochs=3)[
        -1
    ]
    assert_rows_equal(
        network_to_weight_cells(spark, fit.state.network),
        plain.weights_to_cells(expected),
    )

    with mini_batch.mini_batches(data, F.col("extract_id"), "record_id", 10) as batches:
        for epoch in range(2):
            state = batches.train_epoch(state, epoch).state
            spark.catalog.clearCache()
    expected, _ = plain.train_averaged_mini_batches(
        initial_weights, x, y, rows["extract_id"], epochs=2
    )
    assert_rows_equal(
        network_to_weight_cells(spark, state.network), plain.weights_to_cells(expected)
    )


def test_restarted_run_matches_uninterrupted_run(spark, data_dir, tmp_path):
    x, y, _ = load_scaled_records(data_dir)
    expected = plain.train_full_batch(
        plain.load_weights(data_dir, "churn_mlp"), x, y, plain.adam(0.01)
    )[-1]
    assert_rows_equal(
        queries.churn_retrain_restart(spark, data_dir, tmp_path),
        plain.weights_to_cells(expected),
        1e-7,
    )
    assert load_training_state(spark, tmp_path, "churn_mlp").step == 25


def test_incomplete_checkpoint_is_ignored(
    spark, small_data, mlp, tmp_path, monkeypatch
):
    args = (load_training_set(spark, small_data), mlp, Adam(0.01))
    uninterrupted = retraining.train_with_checkpoints(
        *args, tmp_path / "unbroken", epochs=5
    )
    crash_after_save(monkeypatch, retraining, "save_network", call=3)
    with pytest.raises(SimulatedCrash):
        retraining.train_with_checkpoints(*args, tmp_path / "broken", epochs=5)
    assert not (tmp_path / "broken" / "model_weights.parquet").exists()

    resumed = retraining.train_with_checkpoints(*args, tmp_path / "broken", epochs=5)
    np.testing.assert_allclose(
        resumed.network.weights, uninterrupted.network.weights, rtol=1e-12
    )
    attempts = sorted(
        path.name[:9] for path in (tmp_path / "broken").glob("runs/*/checkpoints/v*")
    )
    assert attempts == [f"v{epoch:08d}" for epoch in (1, 2, 3, 3, 4, 5)]


def test_changed_input_starts_new_run(spark, small_data, mlp, tmp_path):
    df = clean_records(spark, small_data)
    first, second = (
        retraining.train_with_checkpoints(
            TrainingSet.fit(train_df, FEATURES, LABEL),
            mlp,
            Adam(0.01),
            tmp_path,
            epochs=2,
        )
        for train_df in (df, df.filter("age > 40"))
    )
    assert len(list(tmp_path.glob("runs/*"))) == 2
    assert not np.allclose(first.network.weights, second.network.weights)


def test_mini_batches_within_extracts(spark, data_dir):
    x, y, rows = load_scaled_records(data_dir)
    expected, _ = plain.train_averaged_mini_batches(
        plain.load_weights(data_dir, "churn_mlp"), x, y, rows["extract_id"]
    )
    assert_rows_equal(
        queries.train_dense_minibatch(spark, data_dir), plain.weights_to_cells(expected)
    )


def test_loss_history(spark, medium_data, tmp_path):
    x, y, rows = load_scaled_records(medium_data)
    _, log = plain.train_averaged_mini_batches(
        plain.load_weights(medium_data, "churn_linear"), x, y, rows["extract_id"]
    )
    assert max(iteration for _, iteration, *_ in log) > 1000
    assert_rows_equal(queries.loss_history(spark, medium_data, tmp_path), log)
    assert spark.read.parquet(str(tmp_path / "loss_history")).count() == len(log)


def test_large_groups_are_trained_in_chunks(
    spark, awkward_data, mlp, tmp_path, monkeypatch
):
    monkeypatch.setattr(mini_batch, "LEG_VALUES", 14 * 40)
    x, y, rows = load_scaled_records(awkward_data)
    assert np.bincount(rows["extract_id"]).max() > 80
    initial_weights = plain.load_weights(awkward_data, "churn_mlp")
    expected, log = plain.train_averaged_mini_batches(
        initial_weights, x, y, rows["extract_id"], epochs=2, every=3
    )

    data = load_training_set(spark, awkward_data)
    state = TrainingState.start(mlp, Sgd(0.01))
    network, history = retraining.train_dense(
        data, state, F.col("extract_id"), "record_id", tmp_path, 2, log_every=3
    )
    assert_rows_equal(
        network_to_weight_cells(spark, network), plain.weights_to_cells(expected)
    )
    assert_rows_equal(history, log)


def test_single_group_with_adam_matches_sequential_training(
    spark, awkward_data, mlp, tmp_path
):
    x, y, _ = load_scaled_records(awkward_data)
    weights = plain.load_weights(awkward_data, "churn_mlp")
    update = plain.adam(0.002)
    for start in 2 * list(range(0, len(y), 10)):
        weights = update(
            weights,
            plain.gradients(weights, x[start : start + 10], y[start : start + 10]),
        )

    data = load_training_set(spark, awkward_data)
    network, _ = retraining.train_dense(
        data, TrainingState.start(mlp, Adam(0.002)), F.lit(0), "record_id", tmp_path, 2
    )
    assert_rows_equal(
        network_to_weight_cells(spark, network), plain.weights_to_cells(weights), 1e-7
    )


def test_trains_one_model_per_country(spark, data_dir, tmp_path):
    x, y, rows = load_scaled_records(data_dir)
    expected = []
    for country in set(rows["geography"].tolist()):
        country_x, country_y = (
            x[rows["geography"] == country],
            y[rows["geography"] == country],
        )
        initial, *_, final = plain.train_full_batch(
            plain.load_weights(data_dir, "churn_linear"),
            country_x,
            country_y,
            plain.sgd(0.5),
        )
        losses = [
            plain.loss(plain.logits(weights, country_x), country_y)
            for weights in (initial, final)
        ]
        terms = zip(queries.TERMS, plain.weights_to_cells(final))
        expected += [
            (country, term, cell[-1], len(country_y), *losses) for term, cell in terms
        ]
    assert_rows_equal(queries.train_per_geography(spark, data_dir, tmp_path), expected)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "France",
        "Germany",
        "Spain",
    ]


def test_logistic_fit_converges_to_optimum(spark, data_dir):
    x, y, _ = load_scaled_records(data_dir)
    weights, min_loss = plain.minimize_logistic_loss(x, y, penalty=0.005)
    expected = [
        (term, float(weight), min_loss, len(y))
        for term, weight in zip(queries.TERMS, weights)
    ]
    assert_rows_equal(
        queries.train_linear_to_convergence(spark, data_dir), expected, 2e-6
    )


def test_logistic_fit_with_poor_initialization_converges_or_raises(spark, small_data):
    data = load_training_set(spark, small_data)
    pretrained = load_network(spark, small_data, "churn_linear")
    poor_init = pretrained.with_weights(np.full(13, 30.0))
    with cache_training_blocks(data.table, FEATURES, [LABEL]) as blocks:
        expected, actual = (
            fit_logistic(blocks, initial, data.scaling, 0.005).network
            for initial in (pretrained, poor_init)
        )
        np.testing.assert_allclose(actual.weights, expected.weights, atol=2e-6)
        with pytest.raises(ConvergenceError):
            fit_logistic(blocks, poor_init, data.scaling, 0.005, max_passes=2)


def test_walk_forward(spark, awkward_data):
    rows = plain.load_valid_records(awkward_data)
    expected = []
    weights = plain.load_weights(awkward_data, "churn_mlp")
    for month in sorted(set(rows["month"].tolist()) - {""}):
        x = plain.standardize(rows["x"][rows["month"] == month])
        y = rows["y"][rows["month"] == month]
        before, *_, weights = plain.train_full_batch(weights, x, y, plain.sgd(0.5))
        for phase, phase_weights in (("before", before), ("after", weights)):
            expected.append(
                (
                    date.fromisoformat(month),
                    phase,
                    *plain.metrics(plain.logits(phase_weights, x), y),
                )
            )
    assert len(expected) == 6
    assert_rows_equal(queries.walk_forward_retrain(spark, awkward_data), expected)


def test_walk_forward_resumes_from_last_completed_month(
    spark, awkward_data, mlp, tmp_path, monkeypatch
):
    args = (
        load_incremental_records(spark, awkward_data),
        FEATURES,
        LABEL,
        "updated_at",
        mlp,
        Adam(0.01),
    )
    uninterrupted = model_selection.walk_forward(*args, tmp_path / "unbroken", epochs=2)
    crash_after_save(monkeypatch, model_selection, "save_model", call=2)
    with pytest.raises(SimulatedCrash):
        model_selection.walk_forward(*args, tmp_path / "broken", epochs=2)
    assert SnapshotStore(spark, tmp_path / "broken").latest().number == 202401
    assert_rows_equal(
        model_selection.walk_forward(*args, tmp_path / "broken", epochs=2),
        uninterrupted,
    )
    assert len(list((tmp_path / "broken").glob(f"*/{COMPLETION_MARKER}"))) == 3


def test_walk_forward_retrains_from_first_changed_month(spark, mlp, tmp_path):
    rows = awkward.customer_records()
    late_february_rows = [row for row in rows if row[2] and row[2].month == 2][::2]

    def run_walk_forward(name, epochs=2):
        args = (
            load_incremental_records(spark, tmp_path),
            FEATURES,
            LABEL,
            "updated_at",
        )
        result = model_selection.walk_forward(
            *args, mlp, Adam(0.01), tmp_path / name, epochs
        )
        return result, [
            version.number
            for version in SnapshotStore(spark, tmp_path / name).newest_first()
        ]

    awkward.write_rows(
        tmp_path,
        "customer_records",
        [row for row in rows if row not in late_february_rows],
        part=0,
    )
    _, initial_versions = run_walk_forward("steps")
    awkward.write_rows(tmp_path, "customer_records", late_february_rows, part=1)
    result, all_versions = run_walk_forward("steps")
    assert_rows_equal(result, run_walk_forward("at_once")[0])
    assert sorted(all_versions) == sorted(
        [*initial_versions, *(month for month in initial_versions if month >= 202402)]
    )
    assert_rows_equal(
        run_walk_forward("steps", epochs=1)[0], run_walk_forward("shorter", epochs=1)[0]
    )


def test_learning_rate_sweep(spark, data_dir, tmp_path):
    rows = plain.load_valid_records(data_dir)
    holdout, y = rows["record_id"] % 5 == 0, rows["y"]
    x = plain.standardize(rows["x"], rows["x"][~holdout])
    initial_weights = plain.load_weights(data_dir, "churn_mlp")
    trials = []
    final_weights = []
    for trial, rate in enumerate((0.01, 0.03, 0.1, 0.3, 1.0)):
        final_weights.append(
            plain.train_full_batch(
                initial_weights, x[~holdout], y[~holdout], plain.sgd(rate)
            )[-1]
        )
        train, test = (
            plain.metrics(plain.logits(final_weights[-1], x[mask]), y[mask])
            for mask in (~holdout, holdout)
        )
        trials.append((trial, rate, train[-1], test[-1], test[5]))
    best = min(trials, key=lambda row: row[3])[0]
    assert_rows_equal(
        queries.learning_rate_sweep(spark, data_dir, tmp_path),
        [(*row, row[0] == best) for row in trials],
    )
    assert_rows_equal(
        network_to_weight_cells(spark, load_network(spark, tmp_path, "churn_mlp")),
        plain.weights_to_cells(final_weights[best]),
    )


def test_cross_validation(spark, data_dir):
    rows = plain.load_valid_records(data_dir)
    initial_weights = plain.load_weights(data_dir, "churn_mlp")
    expected = []
    for fold in range(5):
        holdout = rows["record_id"] % 5 == fold
        y = rows["y"]
        x = plain.standardize(rows["x"], rows["x"][~holdout])
        before, *_, after = plain.train_full_batch(
            initial_weights, x[~holdout], y[~holdout], plain.sgd(0.5)
        )
        for phase, weights in (("before", before), ("after", after)):
            expected.append(
                (
                    fold,
                    phase,
                    *plain.metrics(plain.logits(weights, x[holdout]), y[holdout]),
                )
            )
    assert_rows_equal(queries.cross_validate_retraining(spark, data_dir), expected)


def test_fold_with_empty_training_set_leaves_metrics_unchanged(
    spark, awkward_data, mlp
):
    df = clean_records(spark, awkward_data).filter("pmod(record_id, 5) = 2")
    metrics = model_selection.cross_validate(
        df, FEATURES, LABEL, "record_id", mlp, Sgd(0.5), epochs=2
    )
    after, before = collect_sorted_rows(metrics)
    assert before[:2] == (2, "before") and before[2:] == after[2:]


def test_least_squares_with_collinear_features(spark, data_dir):
    rows = plain.load_valid_records(data_dir)
    inputs = plain.standardize(
        np.column_stack([np.delete(rows["x"], [7, 8], axis=1), rows["y"]])
    )
    design = np.column_stack([inputs, np.ones(len(inputs))])
    fitted = design @ np.linalg.lstsq(design, rows["x"][:, 7:9], rcond=1e-10)[0]
    expected = [
        (record_id, *values)
        for record_id, values in zip(rows["record_id"].tolist(), fitted.tolist())
    ]
    assert_rows_equal(queries.regress_target_range(spark, data_dir), expected, 1e-7)


def test_retrain_job_reduces_loss_and_writes_all_artifacts(
    spark, medium_data, tmp_path
):
    lines = plain.load_valid_lines(medium_data)
    x, y = plain.standardize(lines["x"]), lines["y"]
    result = plain.columns(
        queries.churn_retrain_job(spark, medium_data, tmp_path)
        .toArrow()
        .sort_by("line_id")
    )
    model_dir = tmp_path / "model"

    assert result["line_id"].tolist() == lines["line_id"].tolist() and len(y) >= 5000
    np.testing.assert_allclose(
        result["score_before"],
        plain.scores(plain.load_weights(medium_data, "churn_mlp"), x),
    )
    np.testing.assert_allclose(
        result["score_after"],
        plain.scores(plain.load_weights(model_dir, "churn_mlp"), x),
    )
    logits = {
        phase: plain.score_to_logit(result[f"score_{phase}"])
        for phase in ("before", "after")
    }
    assert plain.loss(logits["after"], y) < plain.loss(logits["before"], y)
    assert (
        plain.loss(logits["after"], y) <= plain.minimize_logistic_loss(x, y)[1] + 0.02
    )

    saved_metrics = spark.read.parquet(str(model_dir / "metrics"))
    assert_rows_equal(
        saved_metrics,
        [(phase, *plain.metrics(logit, y)) for phase, logit in logits.items()],
    )
    assert {
        row.iteration
        for row in spark.read.parquet(str(model_dir / "loss_history")).collect()
    } == {0, 1000, 2000}
    assert load_training_state(spark, model_dir, "churn_mlp").step > 2000
    assert list(load_scaling(spark, str(model_dir / "scaling.parquet"))) == FEATURES
    output_names = {path.name for path in (tmp_path / "data").iterdir()}
    assert {"features", "histograms", "profile", "quarantine"} <= output_names


def test_before_and_after_metrics_match_saved_models(spark, data_dir, tmp_path):
    x, y, _ = load_scaled_records(data_dir)
    actual = queries.retrain_before_after(spark, data_dir, tmp_path)
    before, after = (
        plain.metrics(plain.logits(plain.load_weights(model_dir, "churn_mlp"), x), y)
        for model_dir in (data_dir, tmp_path)
    )
    assert_rows_equal(actual, [("before", *before), ("after", *after)])
    assert after[-1] < before[-1]


def test_retrain_job_resumes_after_crash(
    spark, awkward_data, mlp, tmp_path, monkeypatch
):
    def run_retrain(name):
        lines = read_export_lines(spark, awkward_data)
        output_dir = tmp_path / name
        scores = retraining.retrain_on_export(
            lines, CUSTOMER_RECIPE, mlp, output_dir / "data", output_dir, epochs=4
        )
        return (
            scores.toArrow(),
            spark.read.parquet(str(output_dir / "loss_history")).toArrow(),
        )

    uninterrupted = run_retrain("unbroken")
    crash_after_save(monkeypatch, retraining, "save_network", call=3)
    with pytest.raises(SimulatedCrash):
        run_retrain("broken")
    for actual, expected in zip(run_retrain("broken"), uninterrupted):
        assert_rows_equal(actual, expected)
    assert len(list((tmp_path / "broken").glob("runs/*/checkpoints/v*"))) == 5


def test_finetuning_reduces_loss_on_newer_exports(spark, medium_data, tmp_path):
    lines = plain.load_valid_lines(medium_data)
    records = plain.load_valid_records(medium_data)
    result = plain.columns(
        queries.churn_finetune_predict(spark, medium_data, tmp_path)
        .toArrow()
        .sort_by("line_id")
    )
    labelled = np.isin(result["line_id"], lines["line_id"])
    before = result["score_before"][labelled]
    after = result["score"][labelled]

    assert labelled.sum() == len(lines["y"]) < len(labelled)
    assert plain.loss(plain.score_to_logit(after), lines["y"]) <= 0.9 * plain.loss(
        plain.score_to_logit(before), lines["y"]
    )
    x = plain.standardize(lines["x"], records["x"])
    np.testing.assert_allclose(
        after, plain.scores(plain.load_weights(tmp_path, "churn_mlp"), x)
    )
    assert result["predicted"].tolist() == (result["score"] > 0.5).astype(int).tolist()


def test_second_job_resumes_from_saved_optimizer_state(spark, awkward_data, tmp_path):
    weights = plain.load_weights(awkward_data, "churn_mlp")
    update = plain.adam(0.005)
    for rows in (
        plain.load_valid_records(awkward_data),
        plain.load_valid_lines(awkward_data),
    ):
        weights = plain.train_full_batch(
            weights, plain.standardize(rows["x"]), rows["y"], update
        )[-1]
    result = queries.churn_continue_saved_model(spark, awkward_data, tmp_path)
    assert_rows_equal(
        result.drop("first_moment", "second_moment", "n_updates"),
        plain.weights_to_cells(weights),
        1e-7,
    )
    assert {row.n_updates for row in result.collect()} == {50}
    assert load_training_state(spark, tmp_path / "first", "churn_mlp").step == 25


def test_two_chained_jobs_match_one_longer_job(spark, awkward_data, mlp, tmp_path):
    data = load_training_set(spark, awkward_data)
    initial_state = TrainingState.start(mlp, Adam(0.02, beta1=0.5))
    retraining.train_with_learning_curve(
        data, initial_state, tmp_path / "long", epochs=4
    )
    retraining.train_with_learning_curve(
        data, initial_state, tmp_path / "first", epochs=2
    )
    retraining.continue_saved_model(
        data, tmp_path / "first", "churn_mlp", tmp_path / "second", epochs=2
    )
    uninterrupted, chained = (
        load_training_state(spark, tmp_path / name, "churn_mlp")
        for name in ("long", "second")
    )
    assert (chained.optimizer, chained.step) == (initial_state.optimizer, 4)
    np.testing.assert_allclose(chained.stacked(), uninterrupted.stacked(), atol=1e-12)


def test_partially_overwritten_model_fails_to_load_until_resaved(
    spark, awkward_data, mlp, tmp_path, monkeypatch
):
    scaling = load_training_set(spark, awkward_data).scaling
    retraining.save_model(spark, mlp, scaling, tmp_path)
    crash_after_save(monkeypatch, retraining, "save_scaling", call=1)
    with pytest.raises(SimulatedCrash):
        retraining.save_model(spark, mlp, scaling, tmp_path)
    with pytest.raises(ValueError, match="half-written"):
        load_network(spark, tmp_path, "churn_mlp")
    retraining.save_model(spark, mlp, scaling, tmp_path)
    assert (
        load_network(spark, tmp_path, "churn_mlp").weights.tolist()
        == mlp.weights.tolist()
    )


def test_train_from_feature_file(spark, medium_data, tmp_path):
    result = queries.train_from_feature_file(spark, medium_data, tmp_path)
    lines = plain.load_valid_lines(medium_data)
    x, y = plain.standardize(lines["x"]), lines["y"]
    initial, trained = (
        plain.load_weights(model_dir, "churn_mlp")
        for model_dir in (medium_data, tmp_path / "model")
    )
    before, after = (
        plain.loss(plain.logits(weights, x), y) for weights in (initial, trained)
    )
    assert_rows_equal(
        result,
        [(*cell, len(y), before, after) for cell in plain.weights_to_cells(trained)],
    )
    assert after <= plain.minimize_logistic_loss(x, y)[1] + 0.02


def test_feature_file_label_can_be_at_any_index_but_must_be_binary(
    spark, mlp, tmp_path
):
    x = np.random.default_rng(0).normal(size=(30, 12))
    y = np.arange(30) % 2
    np.savetxt(tmp_path / "rows.csv", np.insert(x, 3, y, axis=1), delimiter=",")
    scores = retraining.retrain_on_feature_file(
        spark, tmp_path / "rows.csv", 3, mlp, tmp_path / "model", epochs=1
    )
    expected = plain.scores(plain.load_weights(tmp_path / "model", "churn_mlp"), x)
    assert_rows_equal(
        scores.select("column_3", "score_after"),
        list(zip(y.tolist(), expected.tolist())),
    )
    with pytest.raises(Exception, match="cannot be trained on"):
        retraining.retrain_on_feature_file(
            spark, tmp_path / "rows.csv", 4, mlp, tmp_path / "model", epochs=1
        )
