"""Streaming jobs on export lines and typed records: featurization, scoring, reject counts, profiling and training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.dates import to_utc_date
from featurelab.functions.network import Network
from featurelab.functions.optimizers import Adam, Optimizer, TrainingState
from featurelab.operators.evaluation import compute_binary_metrics, mean_loss
from featurelab.operators.examples import TrainingSet
from featurelab.operators.mini_batch import assign_hash_groups, mini_batches
from featurelab.operators.passes import cached
from featurelab.operators.scaling import (
    Scaling,
    load_scaling,
    save_scaling,
    with_features,
)
from featurelab.operators.validation import (
    accepted,
    filter_rejected_lines,
    status_counts,
)
from featurelab.plans.exports import QUARANTINE_COLUMNS
from featurelab.plans.reports import RunningProfile
from featurelab.plans.retraining import BATCH_SIZE, load_latest_checkpoint, save_model
from featurelab.plans.scoring import score_rows
from featurelab.recipe import Recipe
from featurelab.sources.models import (
    load_network,
    save_network,
    scaling_path,
    network_to_weight_cells,
)
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import join, write_small_table
from featurelab.sources.tables import table_path
from featurelab.streaming.running import (
    StreamJob,
    Trigger,
    append_to_table,
    for_each_batch,
    upsert_into_table,
)

PASSES_PER_BATCH = 5
ONLINE_OPTIMIZER = Adam(0.003)
PROFILES_TO_RETAIN = 10
VERSIONS_TO_RETAIN = 100


def load_or_fit_scaling(
    spark: SparkSession, output_dir: str, fit_fn: Callable[[], Scaling]
) -> Scaling:
    """Load a stream's scaling, fitting and saving it only on the first run."""
    snapshot_dir = _get_or_create_snapshot(
        spark,
        join(output_dir, "scaling"),
        lambda path: save_scaling(spark, fit_fn(), scaling_path(path)),
    )
    return load_scaling(spark, scaling_path(snapshot_dir))


def load_pinned_network(
    spark: SparkSession, output_dir: str, model_dir: str, model_name: str
) -> Network:
    """Load a stream's model from a copy made on the first run, so scores are consistent across restarts."""

    def copy_model(snapshot_dir: str) -> None:
        save_network(spark, load_network(spark, model_dir, model_name), snapshot_dir)

    return load_network(
        spark,
        _get_or_create_snapshot(spark, join(output_dir, "model"), copy_model),
        model_name,
    )


def featurize_lines(
    lines_df: DataFrame,
    recipe: Recipe,
    scaling: Scaling,
    output_dir: str,
    trigger: Trigger = None,
) -> StreamJob:
    """Append valid lines, scaled with fixed statistics, to `features` and rejected lines to `quarantine`."""
    scaled_df = with_features(recipe.clean_lines(lines_df), scaling)
    features_df = scaled_df.select("line_id", "file_name", "features", recipe.label)
    features_job = append_to_table(features_df, output_dir, "features", trigger)
    quarantine_job = append_to_table(
        filter_rejected_lines(recipe.check(lines_df)).select(*QUARANTINE_COLUMNS),
        output_dir,
        "quarantine",
        trigger,
    )
    return StreamJob(
        [*features_job.queries, *quarantine_job.queries], features_job.result
    )


def track_latest_scores(
    lines_df: DataFrame,
    recipe: Recipe,
    key: str,
    network: Network,
    scaling: Scaling,
    output_dir: str,
    trigger: Trigger = None,
) -> StreamJob:
    """Maintain the `scores` table with the latest scorable line's score and `n_lines` for each `key`.

    A late-arriving older line is counted but does not replace the score. Lines are partially
    aggregated before the shuffle, so a hot key such as a placeholder ID does not cause skew.
    """
    scorable_df = accepted(recipe.check(lines_df, need_label=False)).filter(
        F.col(key).isNotNull()
    )
    per_key_df = (
        score_rows(recipe.encode(scorable_df), network, scaling)
        .groupBy(key)
        .agg(
            F.expr("max(struct(exported_at, line_id, score)) AS newest"),
            F.expr("count(*) AS n_lines"),
        )
    )
    scores_df = per_key_df.select(key, "newest.line_id", "newest.score", "n_lines")
    return upsert_into_table(
        scores_df, [key], output_dir, "scores", trigger, large_state=True
    )


def track_daily_rejects(
    lines_df: DataFrame, recipe: Recipe, output_dir: str, trigger: Trigger = None
) -> StreamJob:
    """Maintain `daily_counts` with each UTC day's line counts by status and reject rate for non-header lines."""
    counts_df = (
        recipe.check(lines_df)
        .groupBy(to_utc_date("exported_at").alias("day"))
        .agg(*status_counts())
    )
    daily_df = counts_df.withColumn(
        "reject_rate",
        F.expr("try_divide(n_malformed + n_invalid, n_lines - n_headers)"),
    )
    return upsert_into_table(daily_df, ["day"], output_dir, "daily_counts", trigger)


def track_profile(
    records_df: DataFrame, recipe: Recipe, output_dir: str, trigger: Trigger = None
) -> StreamJob:
    """Maintain a cumulative `profile` of the cleaned columns of all valid records."""
    running_profile = RunningProfile(
        records_df.sparkSession, join(output_dir, "profile"), keep=PROFILES_TO_RETAIN
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        running_profile.add(batch_id, batch_df, recipe.titles)

    query = for_each_batch(
        recipe.clean_records(records_df).select(*recipe.titles),
        merge_batch,
        output_dir,
        trigger,
    )
    return StreamJob([query], lambda: running_profile.current().filter("n > 0"))


def train_on_lines(
    lines_df: DataFrame,
    recipe: Recipe,
    network: Network,
    scaling: Scaling,
    output_dir: str,
    optimizer: Optimizer = ONLINE_OPTIMIZER,
    epochs: int = PASSES_PER_BATCH,
    trigger: Trigger = None,
) -> StreamJob:
    """Evaluate and then train on each micro-batch's valid lines, publishing a new model version.

    Batch n is published as version n + 1 under `versions`. Each version holds the model, the optimizer
    state and the previous version's `metrics` on the unseen lines. A run retains its last
    `VERSIONS_TO_RETAIN` models and stores every batch's metrics in `metrics`. The job's result is the
    latest version's weights, with the total number of lines trained on in `n_trained`.
    """
    spark = lines_df.sparkSession
    model_store = SnapshotStore(
        spark, join(output_dir, "versions"), keep=VERSIONS_TO_RETAIN
    )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = model_store.latest()
        if latest and latest.number > batch_id:
            return
        state, _ = load_latest_checkpoint(
            model_store, TrainingState.start(network, optimizer)
        )
        with cached(batch_df):
            scored_df = score_rows(batch_df, state.network, scaling)
            metrics = compute_binary_metrics(
                scored_df, label=recipe.label, extra=[mean_loss(recipe.label)]
            ).toArrow()
            n_rows = metrics["n"][0].as_py()
            training_set = TrainingSet(batch_df, recipe.label, scaling)
            with mini_batches(
                training_set,
                assign_hash_groups("line_id", n_rows),
                "line_id",
                BATCH_SIZE,
            ) as batches:
                for epoch in range(epochs):
                    state = batches.train_epoch(state, epoch).state
        write_small_table(
            spark,
            metrics,
            join(output_dir, "metrics", f"batch={batch_id}", "part-0.parquet"),
        )
        with model_store.publish(
            batch_id + 1,
            n_trained=n_rows + (latest.notes["n_trained"] if latest else 0),
        ) as snapshot_dir:
            save_model(spark, state, scaling, snapshot_dir)
            write_small_table(spark, metrics, table_path(snapshot_dir, "metrics"))

    query = for_each_batch(
        recipe.clean_lines(lines_df).select("line_id", *recipe.titles),
        train_on_batch,
        output_dir,
        trigger,
    )
    return StreamJob([query], lambda: _read_latest_weights(spark, model_store, network))


def _get_or_create_snapshot(
    spark: SparkSession, root: str, write_fn: Callable[[str], None]
) -> str:
    """Return the path of the single snapshot under `root`, creating it with `write_fn` if missing."""
    store = SnapshotStore(spark, root)
    if store.latest() is None:
        with store.publish(0) as snapshot_dir:
            write_fn(snapshot_dir)
    return store.latest().path


def _read_latest_weights(
    spark: SparkSession, model_store: SnapshotStore, initial_network: Network
) -> DataFrame:
    latest = model_store.latest()
    network = (
        load_network(spark, latest.path, initial_network.name)
        if latest
        else initial_network
    )
    n_trained = latest.notes["n_trained"] if latest else 0
    return network_to_weight_cells(spark, network).withColumn(
        "n_trained", F.lit(n_trained).cast("bigint")
    )
