"""Tests for query plans, join strategies and skewed group handling."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from tests.builders import make_df, collect_sorted_rows
from waferline.operators.joins import broadcast_if_small, join_null_safe
from waferline.operators.ordering import add_row_numbers, add_lookback_columns
from waferline.queries.catalog import all_queries


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name, data_dir=odd_dir):
        all_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_lines(plan, text):
    return [line for line in plan.splitlines() if text in line]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("daily_yield_trend")
    (pushed_filters,), (read_schema,) = find_plan_lines(
        plan, "PushedFilters"
    ), find_plan_lines(plan, "ReadSchema")
    for predicate in (
        "(product,Alder)",
        "(process,Prober)",
        "(series_suffix,L3)",
        "GreaterThanOrEqual",
    ):
        assert predicate in pushed_filters
    assert "serial_number" not in read_schema
    assert "ingested_at" not in read_schema


@pytest.mark.parametrize(
    "name",
    [
        "center_by_median",
        "normalize_fixed_bounds",
        "radial_profile",
        "wafer_tilt",
        "neighbour_residuals",
        "sigma_clipped_stats",
        "zone_signatures",
    ],
)
def test_per_map_queries_shuffle_by_die_then_map_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    die_exchange, map_exchange = find_plan_lines(plan, "hashpartitioning")
    assert ", x#" in die_exchange
    assert ", x#" not in map_exchange
    assert "Arrow" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["attach_chip_limits", "chip_grid_gaps", "quantize_cells"]
)
def test_multi_file_archive_is_not_shuffled(spark, odd_dir, tmp_path, plan_of, name):
    for table in ("stored_maps.parquet", "chip_limits.parquet"):
        spark.read.parquet(f"{odd_dir}/{table}").repartition(9).write.save(
            str(tmp_path / table)
        )
    plan = plan_of(name, str(tmp_path))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("name", "sorts"),
    [("resize_rasters", 1), ("quantize_cells", 2), ("outlier_dies", 3)],
)
def test_optimized_plan_has_no_redundant_array_sorts(spark, odd_dir, name, sorts):
    execution = all_queries()[name](spark, odd_dir)._jdf.queryExecution()
    assert execution.optimizedPlan().toString().count("sort_array") == sorts


def test_resize_shuffles_by_map_not_by_pixel(plan_of):
    (exchange,) = find_plan_lines(plan_of("resize_rasters"), "hashpartitioning")
    assert "pixel" not in exchange


def test_interpolation_shuffles_by_map_not_by_cell(plan_of):
    (exchange,) = find_plan_lines(plan_of("interpolate_grid"), "hashpartitioning")
    assert "(map_id#" in exchange
    assert ", y#" not in exchange


def test_worst_maps_per_week_applies_partial_limit_before_shuffle(plan_of):
    ranking_lines = find_plan_lines(plan_of("worst_maps_per_week"), "row_number")
    assert any("Partial" in line for line in ranking_lines)


def test_broadcasts_only_tables_within_row_limit(spark):
    df = spark.range(11)
    assert broadcast_if_small(df, max_rows=10) is df
    assert collect_sorted_rows(
        broadcast_if_small(df, max_rows=11)
    ) == collect_sorted_rows(df)


def test_null_keys_match_in_a_full_join(spark):
    left_df = spark.createDataFrame([(None, 1), ("", 2)], "name string, a int")
    right_df = spark.createDataFrame([(None, 3), ("x", 4)], "name string, b int")
    joined_df = join_null_safe(left_df, right_df, ["name"], "full")
    assert collect_sorted_rows(joined_df) == [
        ("", 2, None),
        ("x", None, 4),
        (None, 1, 3),
    ]


def test_splitting_skewed_group_matches_single_window(spark):
    ranks = enumerate(random.Random(0).sample(range(10_000), 600))
    rows = [
        {"wafer": "hot" if n % 5 else f"w{n % 40}", "rank": rank} for n, rank in ranks
    ]
    df = make_df(spark, rows, {"wafer": "string", "rank": "int"})

    def build_trailing_sum(window):
        return {"trailing": F.sum("rank").over(window.rowsBetween(-7, -1))}

    numbered_df = add_row_numbers(df, ["wafer"], [col("rank")])
    wafer_window = Window.partitionBy("wafer")
    expected_df = df.withColumns(
        {
            "group_size": count("*").over(wafer_window),
            "ordinal": row_number().over(wafer_window.orderBy("rank")),
            **build_trailing_sum(wafer_window.orderBy("rank")),
        }
    )
    for block_rows in (3, 16):
        result_df = add_lookback_columns(
            numbered_df, ["wafer"], 7, build_trailing_sum, block_rows
        )
        assert collect_sorted_rows(
            result_df, *expected_df.columns
        ) == collect_sorted_rows(expected_df)
