"""Jobs that train multiple dense classifiers for model selection, per-segment or walk-forward training.

All jobs expect numeric rows without missing values, with unscaled `features` and a 0/1 `label`. The
rows are cached as training blocks once, and concurrent trials share each pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import takewhile
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from featurelab.functions.dates import to_year_month, month_start, since_month
from featurelab.functions.network import Network
from featurelab.functions.optimizers import Optimizer, Sgd, TrainingState
from featurelab.functions.totals import MetricTotals
from featurelab.operators.evaluation import metrics_table
from featurelab.operators.examples import TrainingSet
from featurelab.operators.full_batch import (
    FitResult,
    Trial,
    get_initial_and_final_fits,
    cache_training_blocks,
)
from featurelab.operators.scaling import fit_scalings, fitted_rows, merge_scalings
from featurelab.plans.retraining import EPOCHS, PHASES, save_model
from featurelab.sources.growing import IncrementalTable, update_summary
from featurelab.sources.models import load_training_state
from featurelab.sources.runs import checksum, run_digest
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import join, create_local_df, scratch_table

SWEEP_SCHEMA = """
    trial int, rate double, train_loss double, holdout_loss double, holdout_accuracy double,
    is_best boolean"""


def sweep_learning_rates(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    holdout_col: str,
    network: Network,
    rates: Sequence[float],
    model_dir: str,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train one model per learning rate and save the one with the lowest holdout loss.

    `holdout_col` flags the holdout rows. Scaling is fitted on the training rows only, and ties go to
    the lower rate. Returns an empty DataFrame if the training or holdout set is empty.
    """
    spark = table.sparkSession
    scalings = fit_scalings(table, features, holdout_col)
    if not (False in scalings and True in scalings):
        return create_local_df(spark, [], SWEEP_SCHEMA)
    trials = [
        Trial(TrainingState.start(network, Sgd(rate)), scalings[False], [0], [1])
        for rate in rates
    ]
    with cache_training_blocks(
        table,
        features,
        [label],
        sum(map(fitted_rows, scalings.values())),
        F.col(holdout_col),
    ) as blocks:
        fits = [
            final_fit
            for _, final_fit in get_initial_and_final_fits(blocks, trials, epochs)
        ]

    best_fit = min(
        fits,
        key=lambda fit: (
            math.isnan(fit.held_out.loss),
            fit.held_out.loss,
            fit.state.optimizer.rate,
        ),
    )
    save_model(spark, best_fit.state, scalings[False], model_dir)
    rows = [
        (
            trial,
            rate,
            fit.train.loss,
            fit.held_out.loss,
            fit.held_out.accuracy,
            fit is best_fit,
        )
        for trial, (rate, fit) in enumerate(zip(rates, fits))
    ]
    return create_local_df(spark, rows, SWEEP_SCHEMA)


def cross_validate(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    network: Network,
    optimizer: Optimizer,
    num_folds: int = 5,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Run k-fold cross-validation and return each non-empty fold's metrics before and after training.

    A row's fold is `key` modulo `num_folds`. The held-out fold is not used to fit the scaling or the weights.
    """
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}")
    fold_col = F.pmod(key, F.lit(num_folds)).cast("int")
    fold_scalings = fit_scalings(
        table.select(fold_col.alias("_fold"), *features), features, "_fold"
    )
    initial_state = TrainingState.start(network, optimizer)
    trials = []
    for fold in range(num_folds):
        train_folds = [i for i in range(num_folds) if i != fold and i in fold_scalings]
        trials.append(
            Trial(
                initial_state,
                merge_scalings([fold_scalings[i] for i in train_folds], features),
                train_folds,
                [fold],
            )
        )
    with cache_training_blocks(
        table,
        features,
        [label],
        sum(map(fitted_rows, fold_scalings.values())),
        fold_col,
    ) as blocks:
        fits = get_initial_and_final_fits(blocks, trials, epochs)
    evaluations = [
        ((fold, phase), fit.held_out)
        for fold, fold_fits in enumerate(fits)
        for phase, fit in zip(PHASES, fold_fits)
        if fit.held_out.n
    ]
    return metrics_table(table.sparkSession, evaluations, "fold int, phase string")


def train_per_segment(
    data: TrainingSet,
    segment_col: str,
    names: Sequence[str],
    state: TrainingState,
    models_dir: str,
    epochs: int = EPOCHS,
) -> dict[str, tuple[FitResult, FitResult]]:
    """Train and save one model per non-empty segment in `names`; return the initial and final fits.

    All segments share one scaling. Each segment's rows are distributed across all tasks, regardless of its size.
    """
    group = F.coalesce(
        F.array_position(F.lit(list(names)), F.col(segment_col)), F.lit(0)
    )
    trials = [
        Trial(state, data.scaling, [group_id]) for group_id, _ in enumerate(names, 1)
    ]
    with cache_training_blocks(
        data.table, data.features, [data.label], data.fitted_rows, group
    ) as blocks:
        fit_pairs = get_initial_and_final_fits(blocks, trials, epochs)
    fits = {
        name: (initial_fit, final_fit)
        for name, (initial_fit, final_fit) in zip(names, fit_pairs)
        if initial_fit.train.n
    }
    for name, (_, final_fit) in fits.items():
        save_model(
            data.table.sparkSession,
            final_fit.state,
            data.scaling,
            join(models_dir, quote(name, safe="")),
        )
    return fits


def walk_forward(
    table: IncrementalTable,
    features: Sequence[str],
    label: str,
    time_col: str,
    network: Network,
    optimizer: Optimizer,
    versions_dir: str,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train incrementally by UTC month and return metrics `before` and `after` training on each `month`.

    Each month fits its own scaling and warm-starts from the previous month's model. The result is
    published as a version under `versions_dir`, with its metrics and a digest of the initial model,
    the settings and all rows up to that month. A rerun reads only new files to update the digests,
    then resumes from the first month with no matching version: the next month of an interrupted
    run, a new month, or an earlier month with late-arriving rows.
    """
    spark = table.spark
    versions = SnapshotStore(table.spark, versions_dir)
    digests = {}
    digest = run_digest(network, optimizer, epochs, list(features), label)
    for month in _monthly_checksums(
        table, [*features, label], time_col, join(versions_dir, "inputs")
    ):
        digest = digests[month.month] = run_digest(network, digest, *map(int, month))
    versions_by_digest = {
        version.notes["digest"]: version for version in versions.newest_first()
    }
    completed = list(takewhile(bool, map(versions_by_digest.get, digests.values())))
    results = {
        version.number: [MetricTotals.of(version.notes[phase]) for phase in PHASES]
        for version in completed
    }

    if len(completed) < len(digests):
        state = (
            load_training_state(spark, completed[-1].path, network.name)
            if completed
            else TrainingState.start(network, optimizer)
        )
        pending_df = (
            table.rows()
            .filter(since_month(time_col, list(digests)[len(completed)]))
            .withColumn("_month", to_year_month(time_col))
        )
        # Partition by month so that each month's passes cache only its rows and launch only the tasks they need.
        with scratch_table(
            pending_df.select("_month", *features, label), ["_month"]
        ) as partitioned_df:
            scalings = fit_scalings(partitioned_df, features, "_month")
            for month in list(digests)[len(completed) :]:
                month_df = partitioned_df.filter(F.col("_month") == month)
                with cache_training_blocks(
                    month_df, features, [label], fitted_rows(scalings[month])
                ) as blocks:
                    ((before, after),) = get_initial_and_final_fits(
                        blocks, [Trial(state, scalings[month])], epochs
                    )
                state, results[month] = after.state, [before.train, after.train]
                with versions.publish(
                    month, digest=digests[month], before=before.train, after=after.train
                ) as folder:
                    save_model(spark, state, scalings[month], folder)
    evaluations = [
        ((month, phase), totals)
        for month, phase_totals in results.items()
        for phase, totals in zip(PHASES, phase_totals)
    ]
    return metrics_table(spark, evaluations, "month int, phase string").withColumn(
        "month", month_start("month")
    )


def _monthly_checksums(
    table: IncrementalTable, columns: Sequence[str], time_col: str, path: str
) -> list[Row]:
    """Return the row count and checksum of each `month`, oldest first."""

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        grouped = df.filter(F.col(time_col).isNotNull()).groupBy(
            to_year_month(time_col).alias("month")
        )
        return grouped.agg(F.count("*").alias("n"), checksum(columns))

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("month").agg(
            F.sum("n").alias("n"), F.sum("checksum").alias("checksum")
        )

    return sorted(
        update_summary(
            table, path, (time_col, list(columns)), aggregate_by_month, merge_partials
        ).collect()
    )
