"""Test that readings are shuffled in bundles and yield the same dies as row-level aggregation."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tests import builders
from tests.builders import day_offset, make_reading, collect_sorted_rows
from tests.plans import get_grouping_columns, count_shuffled_rows
from waferline.operators import maps
from waferline.operators.correlation import measurement_correlation
from waferline.operators.scoring import build_normalized_wafermaps
from waferline.queries import pictures
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL

# (x, y, value) for each die of a synthetic wafer.
DIES = [(x, y, 40.0 + x + y) for x in range(40) for y in range(25)]


@pytest.fixture
def awkward(spark):
    """Yield unordered synthetic readings with nulls, NaN and inf whose groups span Arrow batches."""
    choice = random.Random(0).choice
    values = [None, math.nan, math.inf, -math.inf, *range(-20, 20)]
    rows = [
        make_reading(
            choice([None, "", "W", "w", "Ü"]),
            choice([None, *range(-3, 4)]),
            choice([None, 0, 1]),
            choice(values),
            choice([None, day_offset(1), day_offset(2)]),
            ingested_at=day_offset(choice(range(9))),
        )
        for _ in range(400)
    ]
    rows += [
        make_reading("plain", n % 11, 0, choice([None, *range(9)])) for n in range(30)
    ]
    rows += [make_reading(str(value), 0, 0, value) for value in values[:4]]
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_batch_size = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 7)
    yield builders.points(spark, rows)
    spark.conf.set(conf_key, original_batch_size)


def stringify_rows(df):
    """Collect rows as sorted strings so that NaN values compare equal."""
    return sorted(map(repr, df.collect()))


def test_wafer_stats_avoid_row_level_shuffle_and_grouping_by_die(spark):
    stats_df = maps.wafer_stats(
        builders.points(spark, [make_reading("W", *die) for die in DIES * 2])
    )
    assert max(count_shuffled_rows(stats_df)) < len(DIES) / 20
    assert "x" not in get_grouping_columns(stats_df)
    assert collect_sorted_rows(stats_df.drop(*MAP_KEY, START_TIME_COL)) == [
        (1000, 71.5, 40.0, 103.0)
    ]


@pytest.mark.parametrize("policy", ["max", "latest"])
def test_bundled_wafer_stats_match_row_level_aggregation(awkward, policy):
    dies_df = awkward.groupBy(*MAP_KEY, "x", "y").agg(
        maps.resolve_duplicate_value(policy).alias(VALUE_COL),
        F.min(START_TIME_COL).alias(START_TIME_COL),
    )
    agg_exprs = (
        count("*"),
        avg(VALUE_COL),
        F.min(VALUE_COL),
        F.max(VALUE_COL),
        F.min(START_TIME_COL),
    )
    stats_df = maps.wafer_stats(awkward, policy)
    assert stringify_rows(stats_df) == stringify_rows(
        dies_df.groupBy(*MAP_KEY).agg(*agg_exprs).toDF(*stats_df.columns)
    )


def test_features_shuffle_one_serial_number_per_bundle(spark):
    serials = [None, "é", "a", *(f"Z{n}" for n in range(len(DIES) - 3))]
    rows = [
        make_reading("W", *die, serial_number=s)
        for die, s in zip(DIES, serials, strict=True)
    ]
    rows.append(make_reading("W", 0, 0, 1.0, serial_number="Y"))
    features_df = build_normalized_wafermaps(builders.points(spark, rows))
    assert max(count_shuffled_rows(features_df)) < len(DIES) / 20
    (row,) = features_df.collect()
    assert (row.serial_number, list(map(tuple, row.wafer_map))) == ("Y", DIES)


def test_correlation_avoids_row_level_shuffle(spark):
    rows = [
        make_reading(wafer, x, y, sign * value, measurement_name=name)
        for wafer, name, sign in (("W", "A", 1), ("W", "B", -1), ("alone", "A", 1))
        for x, y, value in DIES
    ]
    correlation_df = measurement_correlation(builders.points(spark, rows))
    assert max(count_shuffled_rows(correlation_df)) < len(DIES) / 20
    assert collect_sorted_rows(correlation_df) == [
        ("Alder", "A", "B", 1000, pytest.approx(-1))
    ]


def test_coverage_avoids_row_level_shuffle_and_grouping_by_die(spark, tmp_path):
    tables = {
        "measurements": [make_reading("W", *die) for die in DIES * 2],
        "product_rules": builders.RULES,
        "chip_limits": [
            {"chip": "Alder", "xmin": 0, "xmax": 49, "ymin": 0, "ymax": 19}
        ],
    }
    builders.write_inputs(tmp_path, tables)
    coverage_df = pictures.map_coverage(spark, str(tmp_path))
    assert count_shuffled_rows(coverage_df)[0] < len(DIES) / 20
    assert "x" not in get_grouping_columns(coverage_df)
    assert collect_sorted_rows(coverage_df.drop(*MAP_KEY)) == [(800, 0, 200, 39.0 * 24)]


@pytest.mark.parametrize("key", [MAP_KEY, (START_TIME_COL,)])
def test_deduplicate_dies_matches_group_by(awkward, key):
    start_time_aggs = [] if START_TIME_COL in key else [F.min(START_TIME_COL)]
    expected_df = awkward.groupBy(*key, "x", "y").agg(
        F.max(VALUE_COL), *start_time_aggs, F.max("ingested_at")
    )
    dies_df = maps.deduplicate_dies(awkward, key=key)
    assert stringify_rows(dies_df) == stringify_rows(expected_df.toDF(*dies_df.columns))
