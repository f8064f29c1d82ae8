"""Jobs that store tokenized examples and shard files, and continue training the text classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.optimizers import Adam, Optimizer
from featurelab.functions.totals import MetricTotals
from featurelab.operators.evaluation import metrics_table
from featurelab.operators.shards import LINE_KEYS, assign_shards, join_labels
from featurelab.operators.text_training import TOKEN_PLACES, TextEpoch, text_trainer
from featurelab.operators.tokens import filter_valid_examples
from featurelab.sources.models import TextModel, load_text_model, load_optimizer
from featurelab.sources.runs import Fingerprint, checksum, fingerprint, get_run_folder
from featurelab.sources.shard_files import write_shard_files
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import (
    create_arrow_table,
    join,
    create_local_df,
    materialize,
    write_small_table,
    write_table,
)
from featurelab.sources.tables import table_path

EPOCHS = 15
LOG_EVERY = 100
SHARD_ROWS = 256
OPTIMIZER = Adam(0.01)

# Each update runs one Spark job over its part of the training split. The update count is independent of the row count.
UPDATES_PER_EPOCH = 1

CURVE_SCHEMA = """
    epochs_done int, n bigint, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double,
    test_loss double, train_loss double"""
LOSS_SCHEMA = "epoch int, iteration bigint, n bigint, loss double"
EARLY_STOPPING_SCHEMA = "epochs_done int, train_loss double, test_loss double, test_accuracy double, is_best boolean"


class ShardTables(NamedTuple):
    """The stored tables of valid examples and quarantined rows parsed from shard files."""

    examples: DataFrame
    quarantined: DataFrame


@dataclass
class TrainingHistory:
    """Metrics recorded during a run, saved with every checkpoint so that they survive a restart."""

    test_totals: list[Sequence[float]] = field(default_factory=list)
    train_losses: list[float | None] = field(default_factory=list)
    update_losses: list[Sequence[float]] = field(default_factory=list)

    def record(self, epoch: TextEpoch) -> None:
        self.test_totals.append(epoch.test)
        self.train_losses.append(epoch.train.loss)
        logged_updates = [
            update for update in epoch.updates if update.iteration % LOG_EVERY == 0
        ]
        self.update_losses += [
            (epoch.epochs_done - 1, *update) for update in logged_updates
        ]

    def epochs(self) -> list[tuple[int, MetricTotals, float | None]]:
        """Return `(epochs_done, test_totals, train_loss)` for each recorded epoch."""
        return list(
            zip(
                range(len(self.test_totals)),
                map(MetricTotals.of, self.test_totals),
                self.train_losses,
            )
        )

    def write(self, spark: SparkSession, output_dir: str) -> None:
        """Write the current history to the `metrics` and `loss_history` tables."""
        curve = [
            (epochs_done, *test.counts, test.accuracy, test.loss, train_loss)
            for epochs_done, test, train_loss in self.epochs()
        ]
        write_small_table(
            spark,
            create_arrow_table(curve, CURVE_SCHEMA),
            table_path(output_dir, "metrics"),
        )
        write_small_table(
            spark,
            create_arrow_table(self.update_losses, LOSS_SCHEMA),
            table_path(output_dir, "loss_history"),
        )

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the learning curve: holdout metrics, `test_loss` and `train_loss` per `epochs_done`."""
        rows = [
            ((epochs_done, train_loss), test)
            for epochs_done, test, train_loss in self.epochs()
        ]
        return metrics_table(
            spark, rows, "epochs_done int, train_loss double"
        ).withColumnRenamed("loss", "test_loss")


def store_examples(lines: DataFrame, vocab_size: int, output_dir: str) -> ShardTables:
    """Join shard data and labels, writing valid examples to `pairs/valid=true`, partitioned by split.

    Invalid pairs and all rows of malformed shards go to the `quarantine` table with a rejection reason.
    The files are joined and parsed once, in a single write; rejected rows are then copied from that output.
    """
    is_valid = F.col("reason").isNull()
    raw_line_cols = {
        name: F.when(~is_valid, F.col(name)) for name in ("data_line", "label_line")
    }
    pairs_df = join_labels(lines, vocab_size).withColumns(
        {"valid": is_valid, **raw_line_cols}
    )
    stored_df = write_table(
        pairs_df, join(output_dir, "pairs"), partition_by=["valid", "split"]
    )
    quarantined_df = write_table(
        stored_df.filter("NOT valid").select(*LINE_KEYS, "reason", *raw_line_cols),
        join(output_dir, "quarantine"),
    )
    return ShardTables(
        stored_df.filter("valid").select(*LINE_KEYS, "tokens", "label"), quarantined_df
    )


def export_shards(
    examples: DataFrame,
    key: str,
    vocab_size: int,
    root: str,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Write valid examples to data and label shard files in ascending `key` order; return the shard assignments."""
    sharded_df = materialize(
        assign_shards(filter_valid_examples(examples, vocab_size), key, shard_rows)
    )
    write_shard_files(sharded_df, root)
    return sharded_df


def train_tokens(
    examples: DataFrame,
    keys: Sequence[str],
    model: TextModel,
    optimizer: Optimizer,
    model_dir: str,
    epochs: int = EPOCHS,
    updates_per_epoch: int = UPDATES_PER_EPOCH,
) -> TextModel:
    """Train the embeddings and head on valid examples in the `train` split; save and return the model."""
    train_df = filter_valid_examples(examples, model.vocabulary, ["train"])
    with text_trainer(train_df, model, optimizer, keys, updates_per_epoch) as trainer:
        final_epoch = next(islice(trainer.epochs(trainer.start()), epochs, None))
        return trainer.save(final_epoch.state, model_dir)


def continue_saved_model(
    examples: DataFrame,
    keys: Sequence[str],
    source_dir: str,
    name: str,
    model_dir: str,
    epochs: int = EPOCHS,
    updates_per_epoch: int = UPDATES_PER_EPOCH,
) -> TextModel:
    """Train as in `train_tokens`, starting from a saved model's final weights and optimizer state."""
    spark = examples.sparkSession
    model = load_text_model(spark, source_dir, name)
    optimizer = load_optimizer(spark, source_dir)
    if optimizer is None:
        raise ValueError(f"The model in {source_dir} was saved without an optimizer")
    train_df = filter_valid_examples(examples, model.vocabulary, ["train"])
    with text_trainer(train_df, model, optimizer, keys, updates_per_epoch) as trainer:
        final_epoch = next(
            islice(trainer.epochs(trainer.load(source_dir)), epochs, None)
        )
        return trainer.save(final_epoch.state, model_dir)


def train_with_early_stopping(
    examples: DataFrame,
    keys: Sequence[str],
    model: TextModel,
    optimizer: Optimizer,
    model_dir: str,
    max_epochs: int = EPOCHS,
    patience: int = 3,
) -> DataFrame:
    """Train until the test loss has not improved for `patience` consecutive epochs, and save the best model.

    The initial model counts as epoch 0 and may itself be the best. If either split has no valid
    examples, training is skipped and the returned curve is empty.
    """
    curve, best_epoch = [], None
    with text_trainer(
        filter_valid_examples(examples, model.vocabulary), model, optimizer, keys
    ) as trainer:
        for epoch in islice(trainer.epochs(trainer.start()), max_epochs + 1):
            if not (epoch.train.n and epoch.test.n):
                break
            curve.append(
                (
                    epoch.epochs_done,
                    epoch.train.loss,
                    epoch.test.loss,
                    epoch.test.accuracy,
                )
            )
            if best_epoch is None or epoch.test.loss < best_epoch.test.loss:
                best_epoch = epoch
                trainer.save(best_epoch.state, model_dir)
            if epoch.epochs_done - best_epoch.epochs_done >= patience:
                break
    rows = [(*row, row[0] == best_epoch.epochs_done) for row in curve]
    return create_local_df(examples.sparkSession, rows, EARLY_STOPPING_SCHEMA)


def train_with_holdout_eval(
    examples: DataFrame,
    keys: Sequence[str],
    model: TextModel,
    output_dir: str,
    optimizer: Optimizer = OPTIMIZER,
    epochs: int = EPOCHS,
    updates_per_epoch: int = UPDATES_PER_EPOCH,
    stop_after: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Train on valid examples in the `train` split, evaluating on `test` before and after each epoch.

    After every epoch, the model and optimizer state are checkpointed and the `metrics` and
    `loss_history` tables are updated. A run resumes from the latest checkpoint, if any; `stop_after`
    ends this run early. The finished model is saved to `output_dir/model`. If `state_dir` (the directory
    `model` was loaded from) is given and contains optimizer state, training continues with that optimizer.
    """
    spark = examples.sparkSession
    checksum_expr = checksum(list(dict.fromkeys([*keys, "split", "tokens", "label"])))
    row_count, data_checksum, token_positions = examples.agg(
        F.count("*"), checksum_expr, F.expr(TOKEN_PLACES)
    ).first()
    data_fingerprint = Fingerprint.of(row_count, data_checksum)
    saved_optimizer = load_optimizer(spark, state_dir) if state_dir else None
    optimizer = saved_optimizer or optimizer
    settings = (
        optimizer,
        bool(saved_optimizer),
        epochs,
        updates_per_epoch,
        data_fingerprint,
        fingerprint(model.embeddings),
    )
    checkpoints = SnapshotStore(
        spark,
        join(get_run_folder(output_dir, model.head, *settings), "checkpoints"),
        keep=2,
    )
    latest = checkpoints.latest()
    last_epoch = epochs if stop_after is None else min(stop_after, epochs)

    with text_trainer(
        examples, model, optimizer, keys, updates_per_epoch, token_positions
    ) as trainer:
        if latest:
            epoch_iter, history = trainer.epochs(
                trainer.load(latest.path), latest.number
            ), TrainingHistory(**latest.notes)
            epoch = next(epoch_iter)
        else:
            epoch_iter, history = (
                trainer.epochs(
                    trainer.load(state_dir) if saved_optimizer else trainer.start()
                ),
                TrainingHistory(),
            )
            epoch = next(epoch_iter)
            history.record(epoch)
        history.write(spark, output_dir)
        while epoch.epochs_done < last_epoch:
            epoch = next(epoch_iter)
            history.record(epoch)
            with checkpoints.publish(epoch.epochs_done, **asdict(history)) as folder:
                trainer.save(epoch.state, folder)
            history.write(spark, output_dir)
        if epoch.epochs_done == epochs:
            trainer.save(epoch.state, join(output_dir, "model"))
    return history.curve(spark)


def retrain_on_shards(
    lines: DataFrame,
    model: TextModel,
    output_dir: str,
    optimizer: Optimizer = OPTIMIZER,
    epochs: int = EPOCHS,
    updates_per_epoch: int = UPDATES_PER_EPOCH,
    stop_after: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Run the text pipeline on shard file lines: `store_examples`, then `train_with_holdout_eval`."""
    examples = store_examples(lines, model.vocabulary, output_dir).examples
    return train_with_holdout_eval(
        examples,
        LINE_KEYS,
        model,
        output_dir,
        optimizer,
        epochs,
        updates_per_epoch,
        stop_after,
        state_dir,
    )
