"""Queries for retraining the saved churn classifiers and evaluating the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.customers import (
    CLEAN_COLUMNS,
    CLEAN_TITLES,
    COUNTRIES,
    CUSTOMER_RECIPE,
    FEATURES,
    LABEL,
)
from featurelab.functions.optimizers import Adam, Optimizer, Sgd, TrainingState
from featurelab.operators.examples import TrainingSet
from featurelab.operators.full_batch import cache_training_blocks
from featurelab.operators.linear_models import fit_least_squares, fit_logistic
from featurelab.operators.mini_batch import assign_hash_groups
from featurelab.operators.scoring import compute_logits
from featurelab.plans import model_selection, retraining
from featurelab.plans.exports import featurize_table
from featurelab.plans.scoring import score_rows
from featurelab.queries.exports import FIRST_TARGET, LAST_TARGET
from featurelab.queries.inputs import (
    CHURN_MODEL,
    LINEAR_CHURN_MODEL,
    load_clean_export,
    clean_records,
    read_export_lines,
    load_incremental_records,
    resolve_output_dir,
    read_customer_records,
    load_training_set,
)
from featurelab.sources.models import (
    load_network,
    load_training_state,
    save_network,
    training_state_to_cells,
    network_to_weight_cells,
)
from featurelab.sources.storage import join, create_local_df, materialize

FULL_BATCH_OPTIMIZER = Sgd(0.5)
MINI_BATCH_SGD_OPTIMIZER = Sgd(0.01)
RESTART_OPTIMIZER = Adam(0.01)
INTERRUPT_AFTER_EPOCH = 10
CONTINUED_TRAINING_OPTIMIZER = Adam(0.005)
FINETUNE_OPTIMIZER = Adam(0.003)
FINETUNE_EPOCHS = 10
SWEEP_LEARNING_RATES = (0.01, 0.03, 0.1, 0.3, 1.0)
FOLDS = 5
ROUND_EPOCHS = 5
L2_PENALTY = 0.005

# Coefficient names for a single-unit model, in storage order.
TERMS = [*(CLEAN_TITLES[name] for name in FEATURES), "bias"]


def churn_retrain_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Featurize the exports, retrain and save the classifier, and return each line's scores before and after."""
    lines_df = read_export_lines(spark, data_dir)
    network = load_network(spark, data_dir, CHURN_MODEL)
    run_dir = resolve_output_dir(spark, output_dir, "retrain")
    return retraining.retrain_on_export(
        lines_df,
        CUSTOMER_RECIPE,
        network,
        join(run_dir, "data"),
        join(run_dir, "model"),
    )


def retrain_before_after(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the classifier's metrics on the valid records before and after 25 epochs with batch size 10."""
    network = load_network(spark, data_dir, CHURN_MODEL)
    run_dir = resolve_output_dir(spark, output_dir, "before-after")
    retraining.retrain_and_evaluate(
        load_training_set(spark, data_dir), "record_id", network, run_dir
    )
    return spark.read.parquet(join(run_dir, "metrics"))


def churn_retrain_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt an Adam run after epoch 10, resume from its checkpoint and return the final weights."""
    run_dir = resolve_output_dir(spark, output_dir, "restart")

    def run_training(stop_after: int | None) -> TrainingState:
        training_set = load_training_set(spark, data_dir)
        network = load_network(spark, data_dir, CHURN_MODEL)
        return retraining.train_with_checkpoints(
            training_set, network, RESTART_OPTIMIZER, run_dir, stop_after=stop_after
        )

    run_training(stop_after=INTERRUPT_AFTER_EPOCH)
    return network_to_weight_cells(spark, run_training(stop_after=None).network)


def churn_continue_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the stored records, then on the exports in a second job; return the weights and Adam moments.

    The second job restores its training state solely from the first job's model directory.
    """
    run_dir = resolve_output_dir(spark, output_dir, "continued")
    first_model_dir = join(run_dir, "first")
    second_model_dir = join(run_dir, "second")
    retraining.train_with_learning_curve(
        load_training_set(spark, data_dir),
        _load_initial_state(spark, data_dir, CHURN_MODEL, CONTINUED_TRAINING_OPTIMIZER),
        first_model_dir,
    )
    export_training_set = TrainingSet.fit(
        materialize(load_clean_export(spark, data_dir).select(*CLEAN_COLUMNS)),
        FEATURES,
        LABEL,
    )
    retraining.continue_saved_model(
        export_training_set, first_model_dir, CHURN_MODEL, second_model_dir
    )
    return training_state_to_cells(
        spark, load_training_state(spark, second_model_dir, CHURN_MODEL)
    )


def train_from_feature_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Featurize the exports and train from the feature file alone; return the weights and loss before and after."""
    run_dir = resolve_output_dir(spark, output_dir, "from-file")
    featurize_table(
        read_export_lines(spark, data_dir), CUSTOMER_RECIPE, join(run_dir, "data")
    )
    features_path = join(run_dir, "data", "features")
    model_dir = join(run_dir, "model")
    network = load_network(spark, data_dir, CHURN_MODEL)
    retraining.retrain_on_feature_file(
        spark, features_path, CLEAN_COLUMNS.index(LABEL), network, model_dir
    )
    metrics = {
        row.phase: row
        for row in spark.read.parquet(join(model_dir, "metrics")).collect()
    }
    row_count = F.lit(metrics["after"].n if metrics else 0).cast("bigint")
    loss_columns = {
        f"loss_{phase}": F.lit(metrics[phase].loss if metrics else None).cast("double")
        for phase in retraining.PHASES
    }
    return network_to_weight_cells(
        spark, load_network(spark, model_dir, CHURN_MODEL)
    ).withColumns({"n": row_count, **loss_columns})


def train_dense_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the learning curve on the valid records: before training and after each of 25 full-batch epochs."""
    training_set = load_training_set(spark, data_dir)
    state = _load_initial_state(spark, data_dir, CHURN_MODEL, FULL_BATCH_OPTIMIZER)
    return retraining.train_with_learning_curve(
        training_set, state, resolve_output_dir(spark, output_dir, "curve")
    )


def train_dense_minibatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on each extract with batch size 10, averaging the models after every epoch; return the weights."""
    training_set = load_training_set(spark, data_dir)
    state = _load_initial_state(spark, data_dir, CHURN_MODEL, MINI_BATCH_SGD_OPTIMIZER)
    run_dir = resolve_output_dir(spark, output_dir, "minibatch")
    network, _ = retraining.train_dense(
        training_set, state, F.col("extract_id"), "record_id", run_dir
    )
    return network_to_weight_cells(spark, network)


def train_dense_in_rounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return metrics for each of five epochs with batch size 10; models are averaged more often on larger datasets."""
    training_set = load_training_set(spark, data_dir)
    run_dir = resolve_output_dir(spark, output_dir, "rounds")
    state = _load_initial_state(
        spark, data_dir, CHURN_MODEL, retraining.MINI_BATCH_OPTIMIZER
    )
    return retraining.train_in_rounds(
        training_set, "record_id", state, run_dir, ROUND_EPOCHS
    )


def loss_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the linear classifier in mini-batches and return each extract's batch loss every 1,000 iterations."""
    training_set = load_training_set(spark, data_dir)
    state = _load_initial_state(
        spark, data_dir, LINEAR_CHURN_MODEL, MINI_BATCH_SGD_OPTIMIZER
    )
    run_dir = resolve_output_dir(spark, output_dir, "losses")
    _, history_df = retraining.train_dense(
        training_set,
        state,
        F.col("extract_id"),
        "record_id",
        run_dir,
        log_every=retraining.LOG_EVERY,
    )
    return history_df.withColumnRenamed("group", "extract_id")


def train_per_geography(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a copy of the linear classifier per country; return its weights and loss before and after."""
    records_df = CUSTOMER_RECIPE.clean_records(
        read_customer_records(spark, data_dir).withColumn("country", F.col("geography"))
    )
    training_set = TrainingSet.fit(records_df, FEATURES, LABEL)
    state = _load_initial_state(
        spark, data_dir, LINEAR_CHURN_MODEL, FULL_BATCH_OPTIMIZER
    )
    run_dir = resolve_output_dir(spark, output_dir, "countries")
    results_by_country = model_selection.train_per_segment(
        training_set, "country", COUNTRIES, state, run_dir
    )
    rows = [
        (country, term, weight, final.train.n, initial.train.loss, final.train.loss)
        for country, (initial, final) in results_by_country.items()
        for term, weight in zip(TERMS, final.state.network.weights)
    ]
    schema = "geography string, term string, weight double, n bigint, loss_before double, loss_after double"
    return create_local_df(spark, rows, schema)


def train_linear_to_convergence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the linear classifier to convergence with a small L2 penalty and return its weights."""
    training_set = load_training_set(spark, data_dir)
    network = load_network(spark, data_dir, LINEAR_CHURN_MODEL)
    with cache_training_blocks(
        training_set.table, FEATURES, [LABEL], training_set.fitted_rows
    ) as blocks:
        result = fit_logistic(blocks, network, training_set.scaling, L2_PENALTY)
    retraining.save_model(
        spark,
        result.network,
        training_set.scaling,
        resolve_output_dir(spark, output_dir, "logistic"),
    )
    rows = [
        (term, weight, result.objective, result.n)
        for term, weight in zip(TERMS, result.network.weights)
        if result.n
    ]
    return create_local_df(
        spark, rows, "term string, weight double, objective double, n bigint"
    )


def walk_forward_retrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the classifier's metrics on each month's records before and after training on that month."""
    table = load_incremental_records(spark, data_dir)
    network = load_network(spark, data_dir, CHURN_MODEL)
    versions_dir = join(resolve_output_dir(spark, output_dir, "months"), "versions")
    return model_selection.walk_forward(
        table,
        FEATURES,
        LABEL,
        "updated_at",
        network,
        FULL_BATCH_OPTIMIZER,
        versions_dir,
    )


def learning_rate_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare five learning rates on a 20% holdout set and save the best model."""
    records_df = clean_records(spark, data_dir).withColumn(
        "held_out", F.col("record_id") % FOLDS == 0
    )
    network = load_network(spark, data_dir, CHURN_MODEL)
    run_dir = resolve_output_dir(spark, output_dir, "sweep")
    return model_selection.sweep_learning_rates(
        records_df, FEATURES, LABEL, "held_out", network, SWEEP_LEARNING_RATES, run_dir
    )


def cross_validate_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return each fold's metrics before and after retraining."""
    records_df = clean_records(spark, data_dir)
    network = load_network(spark, data_dir, CHURN_MODEL)
    return model_selection.cross_validate(
        records_df, FEATURES, LABEL, "record_id", network, FULL_BATCH_OPTIMIZER, FOLDS
    )


def churn_finetune_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine-tune the classifier on the stored records, then score the exports with the original and tuned models."""
    training_set = load_training_set(spark, data_dir)
    state = _load_initial_state(spark, data_dir, CHURN_MODEL, FINETUNE_OPTIMIZER)
    groups = assign_hash_groups("record_id", training_set.fitted_rows)
    run_dir = resolve_output_dir(spark, output_dir, "finetune")
    tuned_network, _ = retraining.train_dense(
        training_set, state, groups, "record_id", run_dir, FINETUNE_EPOCHS
    )
    lines_df = CUSTOMER_RECIPE.clean_lines(
        read_export_lines(spark, data_dir), need_label=False
    )
    scored_df = score_rows(
        score_rows(lines_df, state.network, training_set.scaling, "_before"),
        tuned_network,
        training_set.scaling,
    )
    return scored_df.select("line_id", "score_before", "score", "predicted")


def regress_target_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict balance and product count from the other cleaned columns using least-squares regression."""
    records_df = clean_records(spark, data_dir)
    targets = CLEAN_COLUMNS[
        CLEAN_COLUMNS.index(FIRST_TARGET) : CLEAN_COLUMNS.index(LAST_TARGET) + 1
    ]
    features = [name for name in CLEAN_COLUMNS if name not in targets]
    network = fit_least_squares(records_df, features, targets, "target_regression")
    save_network(spark, network, resolve_output_dir(spark, output_dir, "regression"))
    prediction_columns = [
        F.col("fitted")[index].alias(f"fitted_{name}")
        for index, name in enumerate(targets)
    ]
    return records_df.withColumn("fitted", compute_logits(network, features)).select(
        "record_id", *prediction_columns
    )


def _load_initial_state(
    spark: SparkSession, data_dir: str, model: str, optimizer: Optimizer
) -> TrainingState:
    return TrainingState.start(load_network(spark, data_dir, model), optimizer)
