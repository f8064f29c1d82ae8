"""Substring deduplication with prefix-partitioned suffix trees (after Mansour et al., 2011).

1. Sample suffixes from each text so that no duplicate is missed (`sample_suffixes`). A suffix whose anchor
   (its first `anchor_length` words) is unique is a leaf near the root and is filtered out by hash alone.
2. Extract the remaining suffixes with their context and group them by prefix. The prefix of an oversized
   group is extended until the group fits in memory, so rare words get short prefixes and common words long ones.
3. Build the subtrees of several groups at once and read the duplicates from their deep internal nodes.
   If even a full anchor is too frequent, the prefix is extended to the whole window. Such a group is a
   single deep node, whose subtree is built partially on the map side and merged after the shuffle.

Duplicates within a chunk of texts are detected on the map side and shuffled as a single suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.batches import (
    WORD_PATTERN,
    WordIndex,
    rechunk_batches,
    column,
    list_array,
    counts_to_offsets,
    find_true_runs,
    encode_utf8,
)
from featurelab.llm.suffix_trees import (
    Subtree,
    anchor_length,
    find_repeated_windows,
    sample_suffixes,
)
from featurelab.operators.lookups import (
    MIN_HOT_KEY_FRACTION,
    Lookup,
    lookup_join,
    materialize_lookup_to_disk,
)
from featurelab.session import get_shuffle_partitions
from featurelab.sources.buckets import materialize_bucketed_table
from featurelab.sources.storage import ScratchTable, materialize

WINDOW_WORDS = 35
GROUP_SUFFIXES = 30_000
MIN_GROUP_SUFFIXES = 500
PREFIX_GROWTH = 3

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` consecutive words that occurs more than once.

    Returns one row per input row: its id, `n_words`, `n_removed`, `kept_text` joined by single spaces,
    and the maximal `removed` spans as word offsets (0-based, end exclusive). All occurrences are removed,
    including those within one document, and windows are matched against the original input. Nothing is
    removed from null or short texts. Ids may be null or duplicated; duplicate rows match each other.
    `group_suffixes` limits the suffixes per subtree and does not affect the result. The texts are
    scanned twice, and the row order of `docs` must be deterministic across retries, as in a stored table.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = docs.select(
        column(id_col).alias("id"), encode_utf8(column(text_col)).alias("text")
    )
    # A struct makes the join key null-safe, and a text digest distinguishes rows with duplicate or missing ids.
    # If neither is needed, use the plain id for narrower rows and faster sorts.
    has_duplicate_ids, has_null_ids = (
        texts.groupBy("id")
        .count()
        .selectExpr("bool_or(count > 1)", "bool_or(id IS NULL)")
        .first()
    )
    digest = [F.unhex(F.sha2("text", 256)).alias("digest")] if has_duplicate_ids else []
    doc_key, id_path = (
        (F.struct("id", *digest), "doc.id")
        if has_duplicate_ids or has_null_ids
        else (F.col("id"), "doc")
    )
    texts = texts.select(doc_key.alias("doc"), "text")
    doc_type = texts.schema["doc"].dataType.simpleString()

    anchors = _find_shared_anchors(texts, doc_type, window)
    # Bucket the texts so that the joins with the anchors and the duplicate spans shuffle them only once.
    texts = materialize_bucketed_table(texts, ["doc"])
    suffixes = ScratchTable(
        _extract_suffixes(
            texts.join(anchors.table.hint("merge"), "doc"), doc_type, window
        )
    )
    anchors.remove()
    duplicate_spans = materialize(
        _merge_spans(
            _find_duplicate_spans(suffixes.table, doc_type, window, group_suffixes)
        )
    )
    suffixes.remove()

    schema = f"doc {doc_type}, n_words bigint, n_removed bigint, kept_text binary, removed {SPANS_SCHEMA}"
    cleaned = texts.join(duplicate_spans.hint("merge"), "doc", "left").mapInArrow(
        _remove_spans, schema
    )
    kept_text = F.col("kept_text").cast("string")
    return cleaned.select(
        F.col(id_path).alias(id_col), "n_words", "n_removed", kept_text, "removed"
    )


def _find_shared_anchors(texts: DataFrame, doc_type: str, window: int) -> ScratchTable:
    """Return, per document, the `spans` of 0-based indices of sampled suffixes whose anchor is not unique.

    One shuffle co-locates equal anchors. Hot keys (boilerplate) bypass it through a lookup join to avoid skew.
    """

    def extract_anchors(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches, "text"):
            suffixes = sample_suffixes(WordIndex(batch["text"]), window)
            anchor_hashes = suffixes.prefix_hashes(anchor_length(window))
            is_first, is_duplicate = _first_and_duplicate_masks(anchor_hashes)
            run_lengths = _run_lengths(is_duplicate, suffixes.bounds)
            columns = {
                "doc": batch["doc"].take(suffixes.text),
                "start": (
                    np.arange(len(anchor_hashes)) - suffixes.bounds[suffixes.text]
                ).astype(np.int32),
                # Emit each key once per chunk; its other occurrences do not need to be counted.
                "key": pa.array(anchor_hashes, mask=~is_first),
                "run": run_lengths,
            }
            yield pa.record_batch(columns).filter(is_first | (run_lengths > 0))

    anchors = ScratchTable(
        texts.mapInArrow(
            extract_anchors, f"doc {doc_type}, start int, key bigint, run int"
        )
    )
    flagged = lookup_join(anchors.table, _find_hot_keys(anchors.table), ["key"], "left")
    known_duplicates = flagged.filter("run > 0 OR boilerplate").selectExpr(
        "doc", "start", "start + greatest(run, 1) AS end"
    )
    candidates = flagged.filter("key IS NOT NULL AND boilerplate IS NULL")
    with_counts = candidates.withColumn(
        "count", F.count("*").over(Window.partitionBy("key"))
    )
    cross_chunk_duplicates = with_counts.filter("count > 1").selectExpr(
        "doc", "start", "start + 1 AS end"
    )
    spans_by_doc = ScratchTable(
        _merge_spans(known_duplicates.unionByName(cross_chunk_duplicates))
    )
    anchors.remove()
    return spans_by_doc


def _find_hot_keys(anchors: DataFrame) -> Lookup:
    """Find duplicate keys, including all that would fill half a shuffle partition; at most two per partition."""
    keys = anchors.select("key").dropna()
    min_support = max(
        0.5 / get_shuffle_partitions(anchors.sparkSession), MIN_HOT_KEY_FRACTION
    )
    # The freqItems sketch has no false negatives but may return false positives.
    counts = (
        keys.filter(F.col("key").isin(keys.freqItems(["key"], min_support).first()[0]))
        .groupBy("key")
        .count()
    )
    return materialize_lookup_to_disk(
        counts.filter("count > 1").select("key", F.lit(True).alias("boilerplate"))
    )


def _extract_suffixes(
    texts_with_anchors: DataFrame, doc_type: str, window: int
) -> DataFrame:
    """Extract the selected suffixes with the word range (`start`, `end`) of their windows and their prefix hashes.

    A suffix whose entire context recurs within its chunk is a known duplicate. Only the first occurrence
    retains its `context`, for comparison with suffixes from other chunks. Consecutive duplicate
    suffixes in a text are merged into one span, from the first suffix's `start` to its `copied_to`.
    """
    prefix_lengths = _prefix_lengths(window)

    def extract_partition_suffixes(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches, "text"):
            words = WordIndex(batch["text"])
            suffixes = sample_suffixes(words, window)
            rows = np.flatnonzero(_span_coverage_mask(batch["spans"], suffixes.bounds))
            text_indices = suffixes.text[rows]
            start = suffixes.first[rows]
            end = suffixes.last[rows] + window
            data = words.data.tobytes()
            byte_ranges = zip(
                words.starts[start].tolist(), words.ends[end - 1].tolist()
            )
            contexts = pa.array(
                [data[a:b] for a, b in byte_ranges], pa.binary()
            ).dictionary_encode()
            is_duplicate = np.zeros(len(suffixes.text), bool)
            is_first, is_duplicate[rows] = _first_and_duplicate_masks(
                contexts.indices.to_numpy()
            )
            run_lengths = _run_lengths(is_duplicate, suffixes.bounds)[rows]
            run_end = suffixes.last[rows + run_lengths - 1] + window
            columns = {
                "doc": batch["doc"].take(text_indices),
                "start": (start - words.bounds[text_indices]).astype(np.int32),
                "end": (end - words.bounds[text_indices]).astype(np.int32),
                "lead": (suffixes.anchor[rows] - start).astype(np.int32),
                "copied_to": pa.array(
                    (run_end - words.bounds[text_indices]).astype(np.int32),
                    mask=run_lengths == 0,
                ),
                "context": contexts.dictionary.take(
                    pa.array(contexts.indices.to_numpy(), mask=~is_first)
                ),
            }
            prefix_columns = {
                f"prefix_{n}": pa.array(suffixes.prefix_hashes(n)[rows], mask=~is_first)
                for n in prefix_lengths
            }
            yield pa.record_batch(columns | prefix_columns).filter(
                is_first | (run_lengths > 0)
            )

    prefix_fields = ", ".join(f"prefix_{n} bigint" for n in prefix_lengths)
    schema = f"doc {doc_type}, start int, end int, lead int, copied_to int, context binary, {prefix_fields}"
    return texts_with_anchors.mapInArrow(extract_partition_suffixes, schema)


def _find_duplicate_spans(
    suffixes: DataFrame, doc_type: str, window: int, group_suffixes: int
) -> DataFrame:
    """Return spans (`doc`, `start`, `end`) whose union covers exactly the duplicate windows."""
    prefix_cols = [f"prefix_{n}" for n in _prefix_lengths(window)]
    leaves = suffixes.filter(F.col(prefix_cols[0]).isNotNull())
    rows_per_partition = leaves.count() // get_shuffle_partitions(suffixes.sparkSession)
    limit = min(group_suffixes, max(MIN_GROUP_SUFFIXES, rows_per_partition))
    grouped, skewed_leaves = _assign_prefix_groups(leaves, prefix_cols, limit)

    def find_group_duplicates(batches: Batches) -> Batches:
        for batch in _rebatch_by_group(batches, limit):
            first, last = find_repeated_windows(
                batch["context"], batch["lead"].to_numpy(), window
            )
            start, end = (
                (batch["start"].to_numpy() + offset).astype(np.int32)
                for offset in (first, last + window)
            )
            yield pa.record_batch(
                {"doc": batch["doc"], "start": start, "end": end}
            ).filter(first >= 0)

    sorted_leaves = grouped.repartition("group").sortWithinPartitions("group")
    tree_spans = sorted_leaves.mapInArrow(
        find_group_duplicates, f"doc {doc_type}, start int, end int"
    )
    within_chunk_spans = suffixes.filter("copied_to IS NOT NULL").selectExpr(
        "doc", "start", "copied_to AS end"
    )
    full_window_spans = _find_full_window_duplicates(
        skewed_leaves, doc_type, window, limit
    )
    return tree_spans.unionByName(within_chunk_spans).unionByName(full_window_spans)


def _assign_prefix_groups(
    leaves: DataFrame, prefix_cols: list[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return leaves with their `group` (the shortest prefix with at most `limit` leaves), and unassigned leaves.

    A prefix is counted only if its parent prefix exceeds the limit. Most long prefixes are rare, so counting
    them all would shuffle about one row per leaf and prefix length.
    """
    flagged = leaves
    skewed_leaves = leaves
    group_candidates = []
    for prefix_col in prefix_cols:
        group_sizes = skewed_leaves.groupBy(prefix_col).count()
        flag_col = f"crowded_{prefix_col}"
        hot_prefixes = materialize_lookup_to_disk(
            group_sizes.filter(F.col("count") > limit).select(
                prefix_col, F.lit(True).alias(flag_col)
            )
        )
        flagged = lookup_join(flagged, hot_prefixes, [prefix_col], "left")
        skewed_leaves = lookup_join(
            skewed_leaves, hot_prefixes, [prefix_col], "left_semi"
        )
        group_candidates.append(F.when(F.col(flag_col).isNull(), F.col(prefix_col)))
        if hot_prefixes.table.isEmpty():
            break
    grouped = flagged.select(
        F.coalesce(*group_candidates).alias("group"), "doc", "start", "lead", "context"
    )
    return grouped.filter("group IS NOT NULL"), skewed_leaves


def _find_full_window_duplicates(
    suffixes: DataFrame, doc_type: str, window: int, limit: int
) -> DataFrame:
    """Find duplicates among suffixes whose group is oversized at every shorter prefix length.

    Each window becomes its own suffix, keyed by all of its words. Every task builds a partial subtree
    from its local leaves and shuffles one leaf per deep node to the group's final subtree. However
    frequent a window is, a task therefore receives at most one leaf for it from each upstream batch.
    """
    words = F.regexp_extract_all(
        F.col("context").cast("string"), F.lit(WORD_PATTERN), 0
    )
    offset = F.explode(F.sequence(F.lit(0), F.col("end") - F.col("start") - window))
    window_text = F.array_join(F.slice("words", F.col("offset") + 1, window), " ").cast(
        "binary"
    )
    windows = (
        suffixes.withColumn("words", words)
        .withColumn("offset", offset)
        .withColumn("context", window_text)
    )
    leaves = windows.selectExpr(
        "doc", "start + offset AS start", "xxhash64(context) AS group", "context"
    )
    schema = (
        f"doc {doc_type}, start int, group bigint, context binary, internal boolean"
    )

    def flag_duplicate_windows(batches: Batches) -> Batches:
        for batch in batches:
            word_ids = (
                WordIndex(batch["context"])
                .array()
                .dictionary_encode()
                .indices.to_numpy()
            )
            is_first, is_duplicate = _first_and_duplicate_masks(
                Subtree(word_ids.reshape(-1, window)).nodes_at(window)
            )
            node_columns = {
                "context": pc.if_else(is_first, batch["context"], None),
                "internal": is_duplicate,
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc", "start", "group")} | node_columns
            )

    partial_nodes = materialize(
        leaves.sortWithinPartitions("group").mapInArrow(flag_duplicate_windows, schema)
    )
    representatives = (
        partial_nodes.filter("context IS NOT NULL")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    merged_nodes = representatives.mapInArrow(
        lambda batches: flag_duplicate_windows(_rebatch_by_group(batches, limit)),
        schema,
    )
    return (
        partial_nodes.unionByName(merged_nodes)
        .filter("internal")
        .selectExpr("doc", "start", f"start + {window} AS end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (`doc`, `start`, `end`) rows into one `spans` array per document.

    There is no map-side aggregation, because the more tasks there are, the fewer of a document's spans
    each one holds. The partition count is fixed to match the texts: coalescing partitions by size would
    put too many of these narrow rows in each.
    """
    doc_window = Window.partitionBy("doc").orderBy("start")
    preceding_frame = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = spans.repartition(get_shuffle_partitions(spans.sparkSession), "doc")
    with_max_ends = partitioned.withColumns(
        {
            "reached": F.max("end").over(preceding_frame),
            "last_end": F.max("end").over(full_frame),
        }
    )
    span_starts = with_max_ends.filter("reached IS NULL OR start > reached")
    merged = span_starts.withColumn(
        "end", F.coalesce(F.lead("reached").over(doc_window), "last_end")
    )
    return merged.groupBy("doc").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _span_coverage_mask(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of items covered by their text's spans; text `t` has items `bounds[t]` to `bounds[t + 1]`."""
    text_offsets = np.repeat(bounds[:-1], spans.value_lengths().fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    start_counts = np.bincount(
        text_offsets + flat_spans.field("start").to_numpy(), minlength=bounds[-1] + 1
    )
    end_counts = np.bincount(
        text_offsets + flat_spans.field("end").to_numpy(), minlength=bounds[-1] + 1
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _run_lengths(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the length of each run of true flags within a text at the run's first index, and 0 elsewhere."""
    starts, ends, _ = find_true_runs(flags, bounds)
    lengths = np.zeros(len(flags), np.int32)
    lengths[starts] = ends - starts
    return lengths


def _prefix_lengths(window: int) -> list[int]:
    max_length = anchor_length(window)
    return sorted(
        {min(PREFIX_GROWTH**i, max_length) for i in range(max_length.bit_length() + 1)}
    )


def _first_and_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each value and for values that occur more than once."""
    _, first_indices, inverse, counts = np.unique(
        values, return_index=True, return_inverse=True, return_counts=True
    )
    return first_indices[inverse] == np.arange(len(values)), counts[inverse] > 1


def _rebatch_by_group(batches: Batches, target_rows: int) -> Batches:
    """Rebatch rows sorted by `group` into batches of about `target_rows` or more, without splitting a group."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > target_rows:
            batch = pa.concat_batches(buffer)
            groups = batch["group"].to_numpy()
            last_group_start = int(np.searchsorted(groups, groups[-1]))
            buffer = [batch[last_group_start:]]
            if last_group_start:
                yield batch[:last_group_start]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _remove_spans(batches: Batches) -> Batches:
    for batch in rechunk_batches(batches, "text"):
        words = WordIndex(batch["text"])
        is_removed = _span_coverage_mask(batch["spans"], words.bounds)
        kept_offsets = counts_to_offsets(~is_removed)[words.bounds]

        starts, ends, bounds = find_true_runs(is_removed, words.bounds)
        text_offsets = np.repeat(words.bounds[:-1], np.diff(bounds))
        removed_spans = pa.StructArray.from_arrays(
            [(x - text_offsets).astype(np.int32) for x in (starts, ends)],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_offsets),
                "kept_text": pc.binary_join(
                    list_array(words.array().filter(~is_removed), kept_offsets),
                    pa.scalar(b" "),
                ),
                "removed": list_array(removed_spans, bounds),
            }
        )
