"""Jobs that score shard files with a saved text classifier, one split and shard range at a time."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.bigrams import score_bigrams
from featurelab.operators.shards import LINE_KEYS, matrix_lines, with_tokens
from featurelab.operators.tokens import score_tokens
from featurelab.sources.models import TextModel
from featurelab.sources.shard_files import read_shard_lines
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import join, union_all

SCORE_SCHEMA = "split string, shard bigint, line_no bigint, score double, predicted int"
HIGHEST_SHARD = 2**63 - 1


def score_shard_files(
    spark: SparkSession,
    root: str,
    split: str,
    model: TextModel,
    scores_dir: str,
    first_shard: int = 0,
    last_shard: int = HIGHEST_SHARD,
    bigram_model: TextModel | None = None,
) -> None:
    """Score a split's data files in an inclusive shard range and publish the scores.

    Label files are not read. Rows containing an unknown token get a null score. Each run atomically
    replaces earlier scores for its entire range and leaves other ranges unchanged.
    If given, `bigram_model` is used for scoring; it must have been trained from `model`.
    """
    lines = matrix_lines(
        read_shard_lines(spark, root, split, "data", first_shard, last_shard)
    )
    tokens_df = with_tokens(lines, "text").select(*LINE_KEYS, "tokens")
    scored_df = (
        score_bigrams(tokens_df, model, bigram_model, LINE_KEYS)
        if bigram_model
        else score_tokens(tokens_df, model, LINE_KEYS)
    )
    with SnapshotStore(spark, scores_dir).publish_next(
        split=split, first=first_shard, last=last_shard
    ) as folder:
        scored_df.select(*LINE_KEYS, "score", "predicted").write.parquet(
            join(folder, "scores")
        )


def read_scores(spark: SparkSession, scores_dir: str) -> DataFrame:
    """Read each shard's scores from the latest run whose range includes that shard."""
    score_dfs, newer_ranges = [], []
    for run in SnapshotStore(spark, scores_dir).newest_first():
        split, first, last = (run.notes[name] for name in ("split", "first", "last"))
        overlaps = [
            (start, end)
            for other_split, start, end in newer_ranges
            if other_split == split and start <= last and first <= end
        ]
        if not any(start <= first and last <= end for start, end in overlaps):
            run_df = spark.read.schema(SCORE_SCHEMA).parquet(join(run.path, "scores"))
            score_dfs.append(run_df.filter(~_in_shard_ranges(overlaps)))
            newer_ranges.append((split, first, last))
    return union_all(spark, score_dfs, SCORE_SCHEMA)


def _in_shard_ranges(ranges: list[tuple[int, int]]) -> Column:
    return reduce(
        or_,
        (F.col("shard").between(first, last) for first, last in ranges),
        F.lit(False),
    )
