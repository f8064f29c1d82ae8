"""Jobs that apply saved dense classifiers: score exports, rank risks, and compare models or scalings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.metrics import COUNT_COLUMNS
from featurelab.functions.network import Network
from featurelab.operators.evaluation import compute_binary_metrics, mean_loss
from featurelab.operators.examples import TrainingSet
from featurelab.operators.latest import get_latest_per_key, get_top_k_per_group
from featurelab.operators.lookups import lookup_join, materialize_lookup
from featurelab.operators.scaling import Scaling, load_scaling, with_features
from featurelab.operators.scoring import score_dense
from featurelab.plans.exports import split_export
from featurelab.recipe import Recipe
from featurelab.sources.storage import join, create_local_df, write_table


def score_rows(
    df: DataFrame, network: Network, scaling: Scaling, suffix: str = ""
) -> DataFrame:
    """Score cleaned, unscaled rows, adding `logit`, `score` and `predicted` columns with the given `suffix`."""
    return score_dense(
        with_features(df, scaling, "_features"), network, "_features", suffix
    ).drop("_features")


def score_export(
    lines: DataFrame,
    recipe: Recipe,
    network: Network,
    stats_path: str,
    output_dir: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score all valid lines, labelled or not, and write the `scores` table, passing through the `keep` columns.

    The scaling is read from `stats_path` and never refitted. Invalid lines are written to `quarantine`.
    """
    scaling = load_scaling(lines.sparkSession, stats_path)
    valid_df = split_export(lines, recipe, output_dir, need_label=False).accepted
    scored_df = score_rows(recipe.encode(valid_df), network, scaling)
    return write_table(
        scored_df.select("line_id", "file_name", *keep, "score", "predicted"),
        join(output_dir, "scores"),
    )


def top_risks(
    df: DataFrame,
    key: str,
    label: str,
    segment_col: str,
    network: Network,
    scaling: Scaling,
    k: int,
) -> DataFrame:
    """Return the top `k` scores per segment, excluding keys whose latest record has label 1.

    `df` must have cleaned, unscaled feature columns, `updated_at` and `record_id`, which also breaks
    ties in `risk_rank`. Only the latest record for each key is scored.
    """
    df = df.filter(F.length(key) > 0).select(
        key, "updated_at", "record_id", segment_col, label, *scaling
    )
    latest_df = get_latest_per_key(df, [key], ["updated_at", "record_id"]).filter(
        ~F.col(label).eqNullSafe(1)
    )
    scored_df = score_rows(latest_df, network, scaling)
    ranked_df = get_top_k_per_group(
        scored_df, [segment_col], [F.desc("score"), F.asc("record_id")], k, "risk_rank"
    )
    return ranked_df.select(segment_col, "risk_rank", key, "record_id", "score")


def compare_models(data: TrainingSet, networks: Mapping[str, Network]) -> DataFrame:
    """Cross-tabulate the predictions of two named models against the label.

    Returns the count `n` and mean absolute score difference for each label and pair of `predicted_<name>` values.
    """
    (first, second), scored_df = networks, with_features(
        data.table, data.scaling, "_features"
    )
    for name, network in networks.items():
        scored_df = score_dense(scored_df, network, "_features", f"_{name}")
    group_cols = [data.label, f"predicted_{first}", f"predicted_{second}"]
    score_diff = F.abs(F.col(f"score_{first}") - F.col(f"score_{second}"))
    counts_df = scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.avg(score_diff).alias("mean_abs_gap")
    )
    combinations_df = create_local_df(
        scored_df.sparkSession,
        product((0, 1), repeat=3),
        ", ".join(f"{col} int" for col in group_cols),
    )
    # Materialize the counts first; otherwise the join adds a null filter on their keys that rescores every row.
    return lookup_join(
        combinations_df, materialize_lookup(counts_df), group_cols, "left"
    ).fillna(0, ["n"])


def compare_scalings(
    df: DataFrame, label: str, network: Network, scalings: Mapping[str, Scaling]
) -> DataFrame:
    """Compute a model's metrics and loss under two named scalings in a single scan.

    `n_only_here` counts the rows that are predicted 1 under this `scaling` and 0 under the other.
    """
    first, second = scalings
    for name, scaling in scalings.items():
        df = score_rows(df, network, scaling, f"_{name}")
    scaling_structs = [
        F.struct(
            F.lit(name).alias("scaling"),
            F.col(f"logit_{name}").alias("logit"),
            F.col(f"score_{name}").alias("score"),
            (F.col(f"predicted_{name}") > F.col(f"predicted_{other}")).alias(
                "only_here"
            ),
        )
        for name, other in ((first, second), (second, first))
    ]
    extra_aggs = [mean_loss(label), F.count_if("only_here").alias("n_only_here")]
    metrics_df = compute_binary_metrics(
        df.select(label, F.inline(F.array(*scaling_structs))),
        ["scaling"],
        label,
        extra=extra_aggs,
    )
    scaling_names_df = create_local_df(
        df.sparkSession, [(first,), (second,)], "scaling string"
    )
    # The left join returns a row for each scaling even when the input is empty.
    return lookup_join(
        scaling_names_df, materialize_lookup(metrics_df), ["scaling"], "left"
    ).fillna(0, [*COUNT_COLUMNS, "n_only_here"])
