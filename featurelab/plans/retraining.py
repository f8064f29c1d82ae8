"""Jobs that continue training a saved dense classifier and save the result."""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.network import Network
from featurelab.functions.optimizers import Adam, Optimizer, TrainingState
from featurelab.functions.sqltext import finite_or_null
from featurelab.operators.averaging_rounds import (
    OuterState,
    averaging_rounds,
    default_num_rounds,
)
from featurelab.operators.evaluation import (
    compute_binary_metrics,
    mean_loss,
    metrics_table,
)
from featurelab.operators.examples import TrainingSet
from featurelab.operators.full_batch import (
    Trial,
    run_gradient_descent,
    cache_training_blocks,
)
from featurelab.operators.mini_batch import (
    GROUP_ROWS,
    LOSS_SCHEMA,
    assign_hash_groups,
    mini_batches,
)
from featurelab.operators.scaling import ColumnStats, Scaling, save_scaling
from featurelab.plans.exports import featurize_if_changed
from featurelab.plans.scoring import score_rows
from featurelab.recipe import Recipe
from featurelab.sources.delimited import read_numeric_csv
from featurelab.sources.models import (
    load_training_state,
    save_network,
    save_recipe,
    saving,
    scaling_path,
)
from featurelab.sources.runs import fingerprint, get_run_folder
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import (
    join,
    materialize,
    union_all,
    write_small_table,
    write_table,
)

EPOCHS = 25
BATCH_SIZE = 10
LOG_EVERY = 1_000
MINI_BATCH_OPTIMIZER = Adam(0.001)
OUTER_MOMENTUM = 0.5
PHASES = ("before", "after")


def save_model(
    spark: SparkSession,
    model: Network | TrainingState,
    scaling: Scaling,
    folder: str,
    recipe: Recipe | None = None,
) -> None:
    """Save the weights and optimizer state with their scaling and optional recipe."""
    with saving(spark, model, folder):
        save_scaling(spark, scaling, scaling_path(folder))
        if recipe:
            save_recipe(spark, recipe, folder)


def load_latest_checkpoint(
    checkpoints: SnapshotStore, start: TrainingState
) -> tuple[TrainingState, int]:
    """Return the state and number of the latest complete checkpoint, or `(start, 0)` if there is none."""
    latest = checkpoints.latest()
    if latest is None:
        return start, 0
    return (
        load_training_state(checkpoints.spark, latest.path, start.network.name),
        latest.number,
    )


def train_with_learning_curve(
    data: TrainingSet, state: TrainingState, model_dir: str, epochs: int = EPOCHS
) -> DataFrame:
    """Run full-batch gradient descent, save the model and return training metrics per `epochs_done`."""
    spark = data.table.sparkSession
    with cache_training_blocks(
        data.table, data.features, [data.label], data.fitted_rows
    ) as blocks:
        fits = [
            fit
            for (fit,) in run_gradient_descent(
                blocks, [Trial(state, data.scaling)], epochs
            )
        ]
    save_model(spark, fits[-1].state, data.scaling, model_dir)
    return metrics_table(
        spark,
        [((epoch,), fit.train) for epoch, fit in enumerate(fits)],
        "epochs_done int",
    )


def continue_saved_model(
    data: TrainingSet, source_dir: str, name: str, model_dir: str, epochs: int = EPOCHS
) -> DataFrame:
    """Run `train_with_learning_curve` from a saved model's final weights and optimizer state."""
    return train_with_learning_curve(
        data,
        load_training_state(data.table.sparkSession, source_dir, name),
        model_dir,
        epochs,
    )


def train_dense(
    data: TrainingSet,
    state: TrainingState,
    group: Column,
    order_by: str,
    model_dir: str,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    log_every: int | None = None,
) -> tuple[Network, DataFrame | None]:
    """Train in mini-batches within groups, averaging the models after each epoch, and save the result.

    If `log_every` is set, also write the `loss_history` table to `model_dir` and return it.
    """
    spark = data.table.sparkSession
    history_df = None
    loss_dfs = []
    with mini_batches(data, group, order_by, batch_size) as batches:
        for epoch in range(epochs):
            state, losses = batches.train_epoch(state, epoch, log_every)
            loss_dfs += losses
        if log_every:
            combined_df = union_all(spark, loss_dfs, LOSS_SCHEMA).hint("rebalance")
            history_df = write_table(combined_df, join(model_dir, "loss_history"))
    save_model(spark, state, data.scaling, model_dir)
    return state.network, history_df


def train_in_rounds(
    data: TrainingSet,
    key: str,
    start: TrainingState,
    model_dir: str,
    epochs: int,
    rounds: int | None = None,
    momentum: float = OUTER_MOMENTUM,
    batch_size: int = BATCH_SIZE,
    group_rows: int = GROUP_ROWS,
    stop_after: int | None = None,
) -> DataFrame:
    """Train in mini-batches with `rounds` model averaging rounds per epoch (the default grows with row count).

    Each epoch is checkpointed with its velocity, and a run resumes from the latest checkpoint; `stop_after`
    ends this run early. The finished model is saved to `model_dir`. Returns training metrics per
    `epochs_done`, with the cumulative counts of rounds (`n_rounds`) and sequential updates (`n_steps`).
    """
    spark, rounds = data.table.sparkSession, rounds or default_num_rounds(
        data.fitted_rows, group_rows
    )
    with averaging_rounds(data, key, batch_size, rounds, group_rows) as trainer:
        settings = (
            trainer.batches.fingerprint,
            epochs,
            batch_size,
            group_rows,
            rounds,
            momentum,
        )
        checkpoints = _open_checkpoints(spark, start, model_dir, *settings)
        checkpoint_paths = [
            checkpoint.path for checkpoint in checkpoints.newest_first()
        ][::-1]
        history = [
            start,
            *(
                load_training_state(spark, path, start.network.name)
                for path in checkpoint_paths
            ),
        ]
        state = OuterState.start(history[-1])
        if checkpoint_paths:
            velocity_table = spark.read.parquet(
                join(checkpoint_paths[-1], "velocity.parquet")
            ).toArrow()
            state = state._replace(
                velocity=velocity_table["velocity"][0].values.to_numpy()
            )
        for epoch in range(
            len(checkpoint_paths),
            epochs if stop_after is None else min(stop_after, epochs),
        ):
            state = trainer.train_epoch(state, momentum)
            history.append(state.shared)
            with checkpoints.publish(epoch + 1) as folder:
                save_network(spark, state.shared, folder)
                write_small_table(
                    spark,
                    pa.table({"velocity": [state.velocity]}),
                    join(folder, "velocity.parquet"),
                )
    if len(history) > epochs:
        save_model(spark, state.shared, data.scaling, model_dir)
    with cache_training_blocks(
        data.table, data.features, [data.label], data.fitted_rows
    ) as blocks:
        fits = next(
            run_gradient_descent(
                blocks, [Trial(epoch_state, data.scaling) for epoch_state in history], 0
            )
        )
    rows = [
        ((epochs_done, epochs_done * rounds, fit.state.step - start.step), fit.train)
        for epochs_done, fit in enumerate(fits)
    ]
    return metrics_table(
        spark, rows, "epochs_done int, n_rounds bigint, n_steps bigint"
    )


def train_with_checkpoints(
    data: TrainingSet,
    network: Network,
    optimizer: Optimizer,
    model_dir: str,
    epochs: int = EPOCHS,
    stop_after: int | None = None,
) -> TrainingState:
    """Run full-batch gradient descent, checkpointing each epoch and resuming from the latest checkpoint.

    `stop_after` ends this run early, as a time budget would; a later call finishes the training. The
    model is saved to `model_dir` once all epochs are complete.
    """
    spark = data.table.sparkSession
    start = TrainingState.start(network, optimizer)
    data_fingerprint = fingerprint(data.table.select(*data.features, data.label))
    checkpoints = _open_checkpoints(spark, start, model_dir, data_fingerprint, epochs)
    state, epochs_done = load_latest_checkpoint(checkpoints, start)
    last_epoch = epochs if stop_after is None else min(stop_after, epochs)
    if epochs_done < last_epoch:
        with cache_training_blocks(
            data.table, data.features, [data.label], data.fitted_rows
        ) as blocks:
            epoch_fits = islice(
                run_gradient_descent(
                    blocks, [Trial(state, data.scaling)], last_epoch - epochs_done
                ),
                1,
                None,
            )
            for (fit,) in epoch_fits:
                state, epochs_done = fit.state, epochs_done + 1
                with checkpoints.publish(epochs_done) as folder:
                    save_network(spark, state, folder)
    if epochs_done == epochs:
        save_model(spark, state, data.scaling, model_dir)
    return state


def retrain_and_evaluate(
    data: TrainingSet,
    key: str,
    start: Network | TrainingState,
    model_dir: str,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    recipe: Recipe | None = None,
) -> DataFrame:
    """Retrain a saved classifier in mini-batches, evaluate it before and after training, and save it.

    A `TrainingState` continues with its own optimizer; a `Network` uses `MINI_BATCH_OPTIMIZER`.
    Writes the model with its optimizer state, scaling and optional `recipe` to `model_dir`, along with
    `metrics` for the `before` and `after` phases and `loss_history`. Both evaluations use the training
    set, so they measure fit, not generalization. An interrupted run resumes from the last completed epoch.
    Returns each row's unique numeric `key`, its label and both scores.
    """
    spark = data.table.sparkSession
    if isinstance(start, Network):
        start = TrainingState.start(start, MINI_BATCH_OPTIMIZER)
    with mini_batches(
        data, assign_hash_groups(key, data.fitted_rows), key, batch_size
    ) as batches:
        checkpoints = _open_checkpoints(
            spark, start, model_dir, batches.fingerprint, epochs, batch_size
        )
        state, epochs_done = load_latest_checkpoint(checkpoints, start)
        for epoch in range(epochs_done, epochs):
            state, losses = batches.train_epoch(state, epoch, LOG_EVERY)
            with checkpoints.publish(epoch + 1, logged=bool(losses)) as folder:
                save_network(spark, state, folder)
                if losses:
                    union_all(spark, losses, LOSS_SCHEMA).write.parquet(
                        join(folder, "losses")
                    )

    loss_paths = [
        join(checkpoint.path, "losses")
        for checkpoint in checkpoints.newest_first()
        if checkpoint.notes["logged"]
    ]
    history_df = union_all(
        spark,
        [spark.read.schema(LOSS_SCHEMA).parquet(path) for path in loss_paths],
        LOSS_SCHEMA,
    )
    write_table(history_df, join(model_dir, "loss_history"))
    save_model(spark, state, data.scaling, model_dir, recipe)

    scored_df = data.table
    for phase, network in zip(PHASES, (start.network, state.network)):
        scored_df = score_rows(scored_df, network, data.scaling, f"_{phase}")
    output_cols = [f"{name}_{phase}" for name in ("logit", "score") for phase in PHASES]
    result_df = materialize(scored_df.select(key, data.label, *output_cols))
    write_table(_evaluate_phases(result_df, data.label), join(model_dir, "metrics"))
    return result_df.select(key, data.label, "score_before", "score_after")


def retrain_on_export(
    lines: DataFrame,
    recipe: Recipe,
    start: Network | TrainingState,
    features_dir: str,
    model_dir: str,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run the tabular pipeline: `featurize_if_changed` into `features_dir`, then `retrain_and_evaluate`.

    The recipe is saved with the new model, so scoring needs only the model directory.
    """
    data = featurize_if_changed(lines, recipe, features_dir)
    return retrain_and_evaluate(
        data, "line_id", start, model_dir, epochs, batch_size, recipe
    )


def retrain_on_feature_file(
    spark: SparkSession,
    path: str,
    label_index: int,
    start: Network | TrainingState,
    model_dir: str,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run `retrain_and_evaluate` on a headerless numeric CSV with the label at zero-based `label_index`.

    The remaining columns are the features, in order, and are not rescaled. The job fails on a row with
    the wrong column count, a value that is not a finite number, or a label other than 0 or 1.
    """
    num_columns = (start if isinstance(start, Network) else start.network).n_in + 1
    if not 0 <= label_index < num_columns:
        raise ValueError(
            f"The model takes rows of {num_columns} columns, which have no index {label_index}"
        )
    columns = [f"column_{index}" for index in range(num_columns)]
    label = columns[label_index]
    features = [*columns[:label_index], *columns[label_index + 1 :]]
    raw_df = read_numeric_csv(spark, path, columns)
    is_invalid = F.expr(
        " OR ".join(
            [
                f"{label} NOT IN (0, 1)",
                *(f"{finite_or_null(name)} IS NULL" for name in columns),
            ]
        )
    )
    validated_label = F.when(
        is_invalid, F.raise_error(f"{path} has a row that cannot be trained on")
    ).otherwise(F.col(label))
    train_df = materialize(
        raw_df.withColumns(
            {
                label: validated_label.cast("int"),
                "row_id": F.monotonically_increasing_id(),
            }
        )
    )
    identity_scaling = dict.fromkeys(
        features, ColumnStats(train_df.count(), mean=0.0, stddev=1.0)
    )
    return retrain_and_evaluate(
        TrainingSet(train_df, label, identity_scaling),
        "row_id",
        start,
        model_dir,
        epochs,
        batch_size,
    )


def _evaluate_phases(scored_df: DataFrame, label: str) -> DataFrame:
    """Compute the metrics and loss for each `phase` in a single scan."""
    phase_structs = [
        f"struct('{phase}' AS phase, logit_{phase} AS logit, score_{phase} AS score)"
        for phase in PHASES
    ]
    unpivoted_df = scored_df.select(
        label, F.expr(f"inline(array({', '.join(phase_structs)}))")
    )
    return compute_binary_metrics(
        unpivoted_df, ["phase"], label, extra=[mean_loss(label)]
    )


def _open_checkpoints(
    spark: SparkSession, start: TrainingState, model_dir: str, *settings: object
) -> SnapshotStore:
    folder = get_run_folder(
        model_dir, start.network, start.optimizer, start.step, *settings
    )
    return SnapshotStore(spark, join(folder, "checkpoints"))
