"""Tests that completed featurization output is reused for unchanged input and recomputed otherwise."""

from featurelab.customers import CUSTOMER_RECIPE
from featurelab.plans.exports import featurize_if_changed, featurize_table
from featurelab.queries.inputs import read_export_lines
from tests.helpers import assert_rows_equal, collect_sorted_rows


def test_output_is_reused_only_for_unchanged_input(spark, awkward_data, tmp_path):
    lines_df = read_export_lines(spark, awkward_data)
    subset_df = lines_df.filter("line_id % 2 = 0")

    def run_featurize(df):
        data = featurize_if_changed(df, CUSTOMER_RECIPE, tmp_path)
        return (
            collect_sorted_rows(data.table),
            list(data.scaling.items()),
            sorted((tmp_path / "features").iterdir()),
        )

    rows, scaling, files = run_featurize(lines_df)
    assert run_featurize(lines_df.repartition(3)) == (rows, scaling, files)

    subset_rows = collect_sorted_rows(
        featurize_table(subset_df, CUSTOMER_RECIPE, tmp_path).table
    )
    assert 0 < len(subset_rows) < len(rows)
    assert_rows_equal(run_featurize(lines_df)[0], rows)
    assert_rows_equal(run_featurize(subset_df)[0], subset_rows)


def test_empty_input(spark, empty_data, tmp_path):
    for _ in range(2):
        assert (
            featurize_if_changed(
                read_export_lines(spark, empty_data), CUSTOMER_RECIPE, tmp_path
            ).table.collect()
            == []
        )
