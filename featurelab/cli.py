"""Command-line interface: `python -m featurelab <job> ...`, or `spark-submit featurelab/__main__.py`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from featurelab import queries
from featurelab.customers import CUSTOMER_RECIPE
from featurelab.operators.tokens import SPLITS
from featurelab.plans import (
    exports,
    reports,
    retraining,
    scoring,
    shard_scores,
    shardwise,
    text,
)
from featurelab.queries.inputs import CHURN_MODEL, TEXT_MODEL
from featurelab.recipe import Recipe
from featurelab.sources.delimited import read_lines
from featurelab.sources.models import (
    load_network,
    load_recipe,
    load_text_model,
    load_training_state,
    recipe_path,
    scaling_path,
)
from featurelab.sources.shard_files import read_shard_lines
from featurelab.sources.storage import join, materialize, write_table

MAX_DISPLAY_ROWS = 30

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]


def featurize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn raw exports into the standardized feature file."""
    exports.featurize_table(
        read_lines(spark, options.input), _recipe(spark, options), options.output
    )
    return _summarize_profile(spark.read.parquet(join(options.output, "profile")))


def profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the profile and histograms of raw exports."""
    recipe = _recipe(spark, options)
    clean_df = materialize(
        recipe.clean_lines(read_lines(spark, options.input)).select(*recipe.titles)
    )
    return _summarize_profile(
        reports.write_profile_report(clean_df, options.output, recipe.titles)
    )


def score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score raw exports with a saved classifier and stored scaling."""
    lines = read_lines(spark, options.input)
    recipe = _recipe(spark, options, options.model)
    network = load_network(spark, options.model, options.model_name)
    scaling = options.scaling
    return scoring.score_export(
        lines,
        recipe,
        network,
        scaling or scaling_path(options.model),
        options.output,
        keep=recipe.drop,
    )


def retrain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Featurize raw exports and continue training a saved tabular classifier on them."""
    lines = read_lines(spark, options.input)
    recipe = _recipe(spark, options, options.model)
    state = load_training_state(
        spark, options.model, options.model_name, retraining.MINI_BATCH_OPTIMIZER
    )
    schedule = (options.epochs, options.batch_size)
    retraining.retrain_on_export(
        lines, recipe, state, options.features, options.output, *schedule
    )
    return spark.read.parquet(join(options.output, "metrics"))


def train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Continue training a saved tabular classifier on an existing headerless feature file."""
    state = load_training_state(
        spark, options.model, options.model_name, retraining.MINI_BATCH_OPTIMIZER
    )
    schedule = (options.epochs, options.batch_size)
    retraining.retrain_on_feature_file(
        spark, options.input, options.label_index, state, options.output, *schedule
    )
    return spark.read.parquet(join(options.output, "metrics"))


def retrain_text(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Continue training a saved text classifier on numbered data and label files."""
    model = load_text_model(spark, options.model, options.model_name)
    lines = _read_shard_lines(spark, options)
    schedule = {
        "epochs": options.epochs,
        "updates_per_epoch": options.updates_per_epoch,
    }
    return text.retrain_on_shards(
        lines, model, options.output, **schedule, state_dir=options.model
    )


def retrain_text_by_shard(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Continue training a saved text classifier of any size with one update per pair of files."""
    model = load_text_model(spark, options.model, options.model_name)
    lines = _read_shard_lines(spark, options)
    examples = text.store_examples(lines, model.vocabulary, options.output).examples
    train_args = (examples, model, options.output)
    schedule = shardwise.Schedule(options.epochs, options.group_shards)
    if options.bigrams:
        return shardwise.train_on_bigrams(*train_args, schedule=schedule).curve
    return shardwise.train_shard_by_shard(
        *train_args, schedule=schedule, state_dir=options.model
    ).curve


def score_text(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score one split's numbered data files, in a range of shards, with a saved text classifier."""
    model = load_text_model(spark, options.model, options.model_name)
    shard_range = (options.first, options.last)
    bigram_model = options.bigrams and load_text_model(
        spark, options.bigrams, options.model_name, keyed=True
    )
    shard_scores.score_shard_files(
        spark,
        options.input,
        options.split,
        model,
        options.output,
        *shard_range,
        bigram_model,
    )
    return shard_scores.read_scores(spark, options.output)


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of the standard tables.

    Its result goes to <output>/<name>, and whatever else it stores, or resumes from, to <output>/<name>-stored.
    """
    query_fn = queries.get_queries_by_name()[options.name]
    path = join(options.output, options.name)
    has_output_dir = "output_dir" in inspect.signature(query_fn).parameters
    return write_table(
        query_fn(
            spark,
            options.input,
            **({"output_dir": f"{path}-stored"} if has_output_dir else {}),
        ),
        path,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="featurelab",
        description="Prepare features and retrain classifiers on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        job: Job, has_recipe: bool = False, model_name: str | None = None
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("--input", required=True, help="file or folder to read")
        command.add_argument(
            "--output",
            required=True,
            help="folder for the result tables, which replace earlier ones",
        )
        if has_recipe:
            command.add_argument(
                "--recipe",
                help="JSON recipe (default: the model's, else the customer export)",
            )
        if model_name:
            command.add_argument(
                "--model", required=True, help="folder of the saved model's tables"
            )
            command.add_argument(
                "--model-name",
                default=model_name,
                help="which model (default: %(default)s)",
            )
        return command

    add_job(featurize, has_recipe=True)
    add_job(profile, has_recipe=True)

    command = add_job(score, has_recipe=True, model_name=CHURN_MODEL)
    command.add_argument(
        "--scaling", help="stored scaling (default: the one in the model folder)"
    )

    retrain_command = add_job(retrain, has_recipe=True, model_name=CHURN_MODEL)
    retrain_command.add_argument(
        "--features", required=True, help="folder for the feature file and its reports"
    )
    train_command = add_job(train, model_name=CHURN_MODEL)
    train_command.add_argument(
        "--label-index", type=int, required=True, help="the label's column, from 0"
    )
    for command in (retrain_command, train_command):
        command.add_argument("--epochs", type=int, default=retraining.EPOCHS)
        command.add_argument("--batch-size", type=int, default=retraining.BATCH_SIZE)

    command = add_job(retrain_text, model_name=TEXT_MODEL)
    command.add_argument("--epochs", type=int, default=text.EPOCHS)
    command.add_argument(
        "--updates-per-epoch", type=int, default=text.UPDATES_PER_EPOCH
    )

    command = add_job(retrain_text_by_shard, model_name=TEXT_MODEL)
    command.add_argument("--epochs", type=int, default=text.EPOCHS)
    command.add_argument(
        "--group-shards",
        type=int,
        default=shardwise.GROUP_SHARDS,
        help="shards trained in sequence",
    )
    command.add_argument(
        "--bigrams",
        action="store_true",
        help="first give every token pair its own embedding",
    )

    command = add_job(score_text, model_name=TEXT_MODEL)
    command.add_argument("--split", required=True, choices=SPLITS)
    command.add_argument(
        "--bigrams",
        help="folder of a model of token pairs that was trained from --model",
    )
    command.add_argument(
        "--first", type=int, default=0, help="first shard (default: 0)"
    )
    command.add_argument(
        "--last",
        type=int,
        default=shard_scores.HIGHEST_SHARD,
        help="last shard (default: no limit)",
    )

    add_job(query).add_argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="name",
        help="one of %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session configured by spark-submit and show the first rows of its result."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("featurelab").getOrCreate()
    options.job(spark, options).show(MAX_DISPLAY_ROWS)


def _recipe(
    spark: SparkSession, options: argparse.Namespace, model_dir: str | None = None
) -> Recipe:
    if options.recipe:
        recipe = load_recipe(spark, options.recipe)
        if recipe is None:
            raise FileNotFoundError(f"There is no recipe at {options.recipe}")
        return recipe
    model_recipe = load_recipe(spark, recipe_path(model_dir)) if model_dir else None
    return model_recipe or CUSTOMER_RECIPE


def _read_shard_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read and materialize shard lines: pairing scans them twice, and one table is cheaper than many small files."""
    return materialize(read_shard_lines(spark, options.input))


def _summarize_profile(profile_df: DataFrame) -> DataFrame:
    return profile_df.orderBy("position").select(
        "column_name", "n", "min", "max", "mean", "stddev"
    )
