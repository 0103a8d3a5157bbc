"""Compare each query with its reference SQL statement on edge-case data."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from waferline.queries.catalog import all_queries
from waferline.queries.statements import load_statement, list_statement_names

# Statements that omit the run timestamp and images, mapped to (query, timestamp column).
PARTIAL = {
    "silver_map_entries": ("silver_wafer_maps", "generated_at"),
    "silver_image_facts": ("silver_update", "generated_at"),
    "prediction_verdicts": ("gold_predictions", "prediction_timestamp"),
}


@pytest.mark.parametrize("name", sorted(set(list_statement_names()) - set(PARTIAL)))
def test_query_matches_reference_sql(spark, odd_dir, name):
    result = all_queries()[name](spark, odd_dir).toArrow()
    assert_same_rows(result, run_sql(load_statement(name), odd_dir))


@pytest.mark.parametrize("name", PARTIAL)
def test_query_matches_reference_sql_excluding_run_timestamp(spark, odd_dir, name):
    query_name, timestamp_col = PARTIAL[name]
    result = all_queries()[query_name](spark, odd_dir).drop("raster_png").toArrow()
    assert result[timestamp_col].null_count == 0
    assert len(result[timestamp_col].unique()) == 1
    assert_same_rows(
        result.drop_columns(timestamp_col), run_sql(load_statement(name), odd_dir)
    )
