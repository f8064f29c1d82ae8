"""Test every query expressible in SQL against its reference SQL, on both typical and edge-case data."""

import pytest

from featurelab.queries import (
    exports,
    exports_sql,
    predictions,
    predictions_sql,
    profiles,
    profiles_sql,
    scores,
    scores_sql,
    shards,
    shards_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_rows_equal, run_sql

REFERENCE_SQL_BY_QUERY = {
    exports.csv_scan_fields: exports_sql.CSV_SCAN_FIELDS,
    exports.bind_schema: exports_sql.BIND_SCHEMA,
    exports.domain_violation_counts: exports_sql.DOMAIN_VIOLATION_COUNTS,
    exports.record_domain_check: exports_sql.RECORD_DOMAIN_CHECK,
    exports.quarantine_bad_lines: exports_sql.QUARANTINE_BAD_LINES,
    exports.export_file_audit: exports_sql.EXPORT_FILE_AUDIT,
    exports.clean_table: exports_sql.CLEAN_TABLE,
    exports.encode_categories: exports_sql.ENCODE_CATEGORIES,
    exports.encode_long_state_lists: exports_sql.ENCODED_BY_STATE_LISTS,
    exports.grow_long_state_lists: exports_sql.GROWN_STATE_LISTS,
    exports.standardize_columns: exports_sql.STANDARDIZE_COLUMNS,
    exports.reapply_stored_stats: exports_sql.REAPPLY_STORED_STATS,
    exports.csv_sink_round_trip: exports_sql.CSV_SINK_ROUND_TRIP,
    exports.customer_feature_upsert: exports_sql.CUSTOMER_FEATURE_UPSERT,
    exports.label_split: exports_sql.LABEL_SPLIT,
    exports.target_range_split: exports_sql.TARGET_RANGE_SPLIT,
    exports.minibatch_assignment: exports_sql.MINIBATCH_ASSIGNMENT,
    exports.churn_featurize_job: exports_sql.FEATURIZED_LINES,
    profiles.column_moments: profiles_sql.COLUMN_MOMENTS,
    profiles.sign_and_extreme_counts: profiles_sql.SIGN_AND_EXTREME_COUNTS,
    profiles.exact_quantiles: profiles_sql.EXACT_QUANTILES,
    profiles.column_histograms: profiles_sql.COLUMN_HISTOGRAMS,
    profiles.profile_by_label: profiles_sql.PROFILE_BY_LABEL,
    profiles.wide_matrix_profile: profiles_sql.WIDE_MATRIX_PROFILE,
    profiles.profile_incremental_merge: profiles_sql.PROFILE_AFTER_EACH_MONTH,
    profiles.new_data_shift: profiles_sql.NEW_DATA_SHIFT,
    profiles.histogram_on_stored_edges: profiles_sql.HISTOGRAM_ON_STORED_EDGES,
    shards.matrix_shard_scan: shards_sql.MATRIX_SHARD_SCAN,
    shards.split_select: shards_sql.SPLIT_SELECT,
    shards.shard_audit: shards_sql.SHARD_AUDIT,
    shards.pair_shard_labels: shards_sql.PAIR_SHARD_LABELS,
    shards.pair_stored_halves: shards_sql.PAIR_SHARD_LABELS,
    shards.pair_updated_halves: shards_sql.PAIR_SHARD_LABELS,
    shards.write_paired_shards: shards_sql.WRITE_PAIRED_SHARDS,
    shards.token_example_check: shards_sql.TOKEN_EXAMPLE_CHECK,
    scores.score_dense: scores_sql.SCORE_DENSE,
    scores.score_wide_vectors: scores_sql.SCORE_WIDE_VECTORS,
    scores.score_tokens: scores_sql.SCORE_TOKENS,
    scores.score_new_exports_job: scores_sql.SCORED_EXPORT_LINES,
    scores.eval_by_segment: scores_sql.EVAL_BY_SEGMENT,
    scores.compare_saved_models: scores_sql.COMPARE_SAVED_MODELS,
    scores.refit_vs_stored_scaling: scores_sql.REFIT_VS_STORED_SCALING,
    scores.top_risk_customers: scores_sql.TOP_RISK_CUSTOMERS,
    scores.text_eval_by_shard: scores_sql.TEXT_EVAL_BY_SHARD,
    predictions.binary_eval: predictions_sql.BINARY_EVAL,
    predictions.threshold_sweep: predictions_sql.THRESHOLD_SWEEP,
    predictions.roc_auc: predictions_sql.ROC_AUC,
    predictions.score_calibration: predictions_sql.SCORE_CALIBRATION,
    streams.stream_featurize: streams_sql.FEATURE_TABLE,
    streams.stream_latest_score: streams_sql.LATEST_SCORES,
    streams.stream_daily_rejects: streams_sql.DAILY_REJECTS,
    streams.stream_running_profile: streams_sql.RUNNING_PROFILE,
    streams.stream_daily_eval: streams_sql.DAILY_METRICS,
    streams.stream_pair_and_score: streams_sql.SCORED_PAIRS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_query_matches_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        query(spark, data_dir), run_sql(data_dir, REFERENCE_SQL_BY_QUERY[query])
    )
