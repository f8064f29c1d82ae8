"""Pair and score lines from data and label files that arrive separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators.shards import LINE_KEYS, matrix_lines, with_label, with_tokens
from featurelab.operators.tokens import (
    has_known_tokens,
    has_label,
    is_broadcastable,
    score_tokens,
)
from featurelab.sources.models import TextModel
from featurelab.sources.storage import join, list_names, create_local_df, write_table
from featurelab.streaming.running import (
    StreamJob,
    Trigger,
    deduplicate_stream,
    for_each_batch,
)

PAIR_SCHEMA = "split string, shard bigint, line_no bigint, label int, score double"


def pair_and_score(
    lines_df: DataFrame, model: TextModel, output_dir: str, trigger: Trigger = None
) -> StreamJob:
    """Append each valid pair's label and score to `pairs` once its data and label lines have both arrived.

    A stream cannot tell when a file is complete, so shard-level validation is skipped. Lines are
    deduplicated and then paired by aggregating on the line key. Each group is updated once by its
    data line and once by its label line, so a complete pair is emitted exactly once. Data rows are
    scored on arrival so that the state stores a score instead of tokens, unless the model is too
    large to broadcast and scoring requires a join.
    """
    spark = lines_df.sparkSession
    path = join(output_dir, "pairs")
    line_exprs = [
        f"IF(kind = '{kind}', text, NULL) AS {kind}_line" for kind in ("data", "label")
    ]
    parsed_df = matrix_lines(lines_df).selectExpr(*LINE_KEYS, "kind", *line_exprs)
    parsed_df = with_label(with_tokens(parsed_df, "data_line"), "label_line")
    parsed_df = parsed_df.filter(has_known_tokens(model.vocabulary) | has_label())
    state_col = "score" if is_broadcastable(model) else "tokens"
    if state_col == "score":
        parsed_df = score_tokens(parsed_df, model, LINE_KEYS)

    deduplicated_df = deduplicate_stream(
        parsed_df.select(*LINE_KEYS, "kind", "label", state_col), [*LINE_KEYS, "kind"]
    )
    paired_df = deduplicated_df.groupBy(*LINE_KEYS).agg(
        F.max("label").alias("label"), F.max(state_col).alias(state_col)
    )
    complete_pairs_df = paired_df.filter(
        f"label IS NOT NULL AND {state_col} IS NOT NULL"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = (
            batch_df
            if state_col == "score"
            else score_tokens(batch_df, model, LINE_KEYS)
        )
        write_table(
            scored_df.select(*LINE_KEYS, "label", "score"),
            join(path, f"batch={batch_id}"),
        )

    def read_pairs() -> DataFrame:
        if not list_names(spark, path):
            return create_local_df(spark, [], PAIR_SCHEMA)
        return spark.read.schema(PAIR_SCHEMA).parquet(path).drop("batch")

    query = for_each_batch(
        complete_pairs_df.select(*LINE_KEYS, "label", state_col),
        write_batch,
        output_dir,
        trigger,
        large_state=True,
    )
    return StreamJob([query], read_pairs)
