"""Mix sources according to target weights using only DataFrame operations.

Each document gets a pseudorandom hash key, and each source's key space is split into ranges. A
cumulative sum of word counts finds the range where the source's budget is exhausted, and a window
over that range finds the cutoff document. The mix is then described by one row per source, so texts
are never sorted or shuffled, and no task processes more than one range of a source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.batches import WORD_PATTERN, column
from featurelab.operators.lookups import Lookup, lookup_join, materialize_lookup_to_disk
from featurelab.session import get_shuffle_partitions
from featurelab.sources.storage import materialize

RANGES_PER_PARTITION = 4

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, source, word count (`size`), `source_size`, source `target` and sampled words (`taken`).

    The budget, `budget_share` times the total word count, is allocated to sources by weight. Each
    target is capped at `max_epochs` times the source size, and the excess is redistributed to the other
    sources. `weights` is either a mapping from source to weight (unlisted sources get zero) or a
    sequence cycled over the sources in code-point order, nulls last.

    Each source contributes as many full epochs as its target allows, then documents in key order up
    to the rounded target, so one document may be truncated. Null is treated as a regular source, and
    texts without words are not sampled. Rows with the same id and text share a key; at the cutoff,
    they split the remaining words equally, rounded down. The mix is deterministic for a given `seed`.
    """
    doc_sizes = materialize(
        _compute_document_sizes(docs, seed, id_col, text_col, source_col)
    )
    with_cutoffs = lookup_join(
        doc_sizes,
        _compute_source_cutoffs(doc_sizes, weights, budget_share, max_epochs),
        ["source"],
    )
    sampled_words = F.col("epochs") * F.col("size") + _partial_epoch_words(
        F.col("size")
    )
    renamed_cols = [F.col("id").alias(id_col), F.col("source").alias(source_col)]
    return with_cutoffs.select(
        *renamed_cols, "size", "source_size", "target", sampled_words.alias("taken")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    epoch_col: str | None = None,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row with all its columns once per sampled epoch.

    For each source, the copy at the budget cutoff is truncated after its last sampled word. If
    `epoch_col` is set, that column holds the zero-based epoch of each copy.
    """
    doc_sizes = materialize(
        _compute_document_sizes(docs, seed, id_col, text_col, source_col)
    )
    input_cols = [name for name in docs.columns if name != epoch_col]
    keyed_docs = docs.filter(column(text_col).rlike(WORD_PATTERN)).select(
        column(source_col).alias("source"),
        _key(seed, id_col, text_col).alias("key"),
        F.struct(*map(column, input_cols)).alias("row"),
    )
    with_cutoffs = lookup_join(
        keyed_docs,
        _compute_source_cutoffs(doc_sizes, weights, budget_share, max_epochs),
        ["source"],
    )
    n_copies = F.col("epochs") + (_partial_epoch_words(F.lit(1)) > 0).cast("bigint")
    replicated = with_cutoffs.filter(n_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_copies - 1))
    )

    full_text = F.col("row")[text_col]
    should_truncate = (F.col("key") == F.col("cut_key")) & (
        F.col("epoch") == F.col("epochs")
    )
    text = F.when(
        should_truncate, _truncate_to_words(full_text, F.col("cut_words").cast("int"))
    ).otherwise(full_text)
    output_cols = [
        (text if name == text_col else F.col("row")[name]).alias(name)
        for name in input_cols
    ]
    return replicated.select(
        *output_cols, *([F.col("epoch").alias(epoch_col)] if epoch_col else [])
    )


def _key(seed: int, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(seed), column(id_col), column(text_col))


def _compute_document_sizes(
    docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    return docs.select(
        column(id_col).alias("id"),
        column(source_col).alias("source"),
        _key(seed, id_col, text_col).alias("key"),
        word_count(column(text_col)).alias("size"),
    )


def _partial_epoch_words(size: Column) -> Column:
    """Return the number of words a document of this size contributes to its source's final, partial epoch."""
    words_at_cutoff = F.when(
        F.col("key") == F.col("cut_key"), F.least(size, F.col("cut_words"))
    ).otherwise(0)
    return F.when(F.col("key") < F.col("cut_key"), size).otherwise(words_at_cutoff)


def _truncate_to_words(text: Column, n: Column) -> Column:
    """Truncate the text after its first `n` words, preserving whitespace."""
    return F.array_join(
        F.slice(
            F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0),
            1,
            n,
        ),
        "",
    )


def _compute_source_cutoffs(
    doc_sizes: DataFrame, weights: Weights, budget_share: float, max_epochs: float
) -> Lookup:
    """Build a lookup of each source's size, target, full `epochs` and the `cut_words` sampled at `cut_key`."""
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be positive"
        )
    range_width = (
        2**63
        // (RANGES_PER_PARTITION * get_shuffle_partitions(doc_sizes.sparkSession) // 2)
        + 1
    )
    with_ranges = doc_sizes.withColumn("range", F.expr(f"key div {range_width}L"))
    range_totals = materialize(
        with_ranges.groupBy("source", "range").agg(F.sum("size").alias("words"))
    )
    sources = _with_weights(
        range_totals.groupBy("source").agg(F.sum("words").alias("source_size")), weights
    )
    budgets = _with_targets(sources, budget_share, max_epochs).selectExpr(
        "source",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )

    cutoff_ranges = _find_budget_cutoff(
        _null_safe_join(range_totals, budgets, "source"), "range"
    ).select("source", "range", "rest")
    key_totals = _null_safe_join(with_ranges, cutoff_ranges, "source", "range").groupBy(
        "source", "key", "rest"
    )
    key_totals = key_totals.agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    cutoffs = _find_budget_cutoff(key_totals, "key").selectExpr(
        "source", "key AS cut_key", "rest div copies AS cut_words"
    )
    return materialize_lookup_to_disk(
        _null_safe_join(budgets.drop("rest"), cutoffs, "source", how="left")
    )


def _find_budget_cutoff(word_totals: DataFrame, order_col: str) -> DataFrame:
    """Return each source's row where cumulative `words` reaches `rest`, with `rest` set to the budget left for it."""
    running_total = F.sum("words").over(Window.partitionBy("source").orderBy(order_col))
    return word_totals.withColumn(
        "rest", F.col("rest") - running_total + F.col("words")
    ).filter("rest > 0 AND rest <= words")


def _null_safe_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality."""
    right_aliases = {key: f"right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's `weight` and materialize the result."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        weight_map = F.create_map(
            *chain(
                *(
                    (F.lit(k), F.lit(float(v)))
                    for k, v in weights.items()
                    if k is not None
                )
            )
        )
        weight = F.when(F.col("source").isNull(), weights.get(None, 0.0)).otherwise(
            F.try_element_at(weight_map, "source")
        )
        return materialize(sources.withColumn("weight", F.coalesce(weight, F.lit(0.0))))
    weight_array = F.array(*(F.lit(float(value)) for value in values))
    return materialize(
        _with_rank(sources).withColumn(
            "weight", weight_array[F.col("rank") % len(values)]
        )
    )


def _with_rank(sources: DataFrame) -> DataFrame:
    """Add a zero-based global `rank` without requiring all sources to fit in one task."""
    sort_order = F.col("source").asc_nulls_last()
    partitioned = materialize(
        sources.repartitionByRange(sort_order).withColumn(
            "part", F.spark_partition_id()
        )
    )
    # Collects only one row per partition, regardless of the number of sources.
    partition_sizes = dict(partitioned.groupBy("part").count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    local_rank = F.row_number().over(Window.partitionBy("part").orderBy(sort_order)) - 1
    return partitioned.withColumn(
        "rank", F.lit(offsets)[F.col("part")] + local_rank
    ).drop("part")


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until capped sources' excess is redistributed."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level
