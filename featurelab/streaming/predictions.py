"""Monitor served models from a prediction log with duplicate and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurelab.functions.dates import to_utc_date
from featurelab.operators.evaluation import (
    compute_binary_metrics,
    explode_score_label_pairs,
)
from featurelab.operators.sketches import sketch_agg, sketch_quantiles
from featurelab.streaming.running import (
    StreamJob,
    Trigger,
    deduplicate_stream,
    upsert_into_table,
)

SCORE_RANK_ERROR = 0.02


def track_daily_metrics(
    predictions_df: DataFrame, output_dir: str, trigger: Trigger = None
) -> StreamJob:
    """Maintain `daily_metrics` per UTC day, release and output. Late rows update the day they were scored on."""
    dated_df = predictions_df.filter("scored_at IS NOT NULL").select(
        "prediction_id",
        to_utc_date("scored_at").alias("day"),
        "release_name",
        "scores",
        "labels",
    )
    pairs_df = explode_score_label_pairs(
        deduplicate_stream(dated_df, ["prediction_id"]), ["day", "release_name"]
    )
    keys = ["day", "release_name", "output"]
    return upsert_into_table(
        compute_binary_metrics(pairs_df, keys),
        keys,
        output_dir,
        "daily_metrics",
        trigger,
        large_state=True,
    )


def track_score_quantiles(
    predictions_df: DataFrame,
    output_dir: str,
    rank_error: float = SCORE_RANK_ERROR,
    trigger: Trigger = None,
) -> StreamJob:
    """Maintain `score_quantiles` using one small quantile sketch per release and output. Labels are not required."""
    deduplicated_df = deduplicate_stream(
        predictions_df.select("prediction_id", "release_name", "scores"),
        ["prediction_id"],
    )
    scores_df = deduplicated_df.selectExpr(
        "release_name", "posexplode(scores) AS (output, value)"
    ).filter("value BETWEEN 0 AND 1")
    keys = ["release_name", "output"]
    quantiles_df = sketch_quantiles(
        scores_df.groupBy(*keys).agg(sketch_agg(rank_error))
    )
    return upsert_into_table(
        quantiles_df, keys, output_dir, "score_quantiles", trigger, large_state=True
    )
