"""Tests for wafer map assembly, normalization and scoring against hand-computed results."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, struct

from tests.builders import (
    BIRCH,
    NAN,
    day_offset,
    make_feature,
    make_df,
    points,
    make_reading,
    collect_sorted_rows,
    make_triangle_readings,
)
from waferline.functions.wafer_map import position_lookup
from waferline.operators.maps import assemble_wafermaps, explode_wafermaps
from waferline.operators.normalize import center_by_median, normalize_fixed_bounds
from waferline.operators.retests import build_drift_chart
from waferline.operators.scoring import (
    build_daily_summary,
    sort_newest_first,
    build_normalized_wafermaps,
    score_wafers,
)
from waferline.schema import START_TIME_COL, VALUE_COL, WAFER_FEATURES_SCHEMA
from waferline.settings import Bounds, Scoring

DUPLICATE_READINGS = [
    make_reading("A", 0, 0, value, ingested_at=day_offset(n))
    for n, value in enumerate((1, 9, 2))
]


@pytest.mark.parametrize(("policy", "kept"), [("max", 9), ("mean", 4), ("latest", 2)])
def test_deduplicates_dies_by_policy(spark, policy, kept):
    maps = assemble_wafermaps(points(spark, DUPLICATE_READINGS), policy)
    assert collect_sorted_rows(explode_wafermaps(maps, "measurement_count")) == [
        (1, 0, 0, kept)
    ]


def test_error_policy_reports_duplicate_die(spark):
    assert (
        assemble_wafermaps(points(spark, make_triangle_readings("A")), "error")
        .first()
        .measurement_count
        == 3
    )
    with pytest.raises(
        PySparkException, match=r'more than once.*"wafer_nr":"A".*"x":0'
    ):
        assemble_wafermaps(points(spark, DUPLICATE_READINGS), "error").collect()


def test_unknown_policy_is_rejected(spark):
    with pytest.raises(ValueError, match="policy"):
        assemble_wafermaps(points(spark, DUPLICATE_READINGS), "first")


def test_assemble_explode_round_trip(spark):
    dies = points(
        spark,
        [
            *make_triangle_readings("A"),
            *make_triangle_readings(None),
            make_reading("A", None, 3, 1),
        ],
    )
    exploded = explode_wafermaps(assemble_wafermaps(dies.repartition(5)), "wafer_nr")
    assert collect_sorted_rows(exploded) == collect_sorted_rows(
        dies, "wafer_nr", "x", "y", VALUE_COL
    )


def test_position_lookup_returns_die_value(spark):
    maps = assemble_wafermaps(
        points(spark, [*make_triangle_readings("A"), make_reading("A", None, None, 1)])
    )
    position = struct(lit(14).alias("x"), lit(0).alias("y"))
    assert collect_sorted_rows(maps, position_lookup(col("wafer_map"))[position]) == [
        (44,)
    ]


def test_median_of_even_count_averages_middle_values(spark):
    maps = assemble_wafermaps(
        points(spark, [make_reading("A", v, 0, v) for v in (9, 1, 4, 2)])
    )
    assert collect_sorted_rows(center_by_median(maps), "centered_value") == [
        (-2,),
        (-1,),
        (1,),
        (6,),
    ]


def test_bounds_apply_to_centered_values_without_clipping(spark):
    maps = assemble_wafermaps(
        points(spark, [*make_triangle_readings("A"), make_reading("B", 0, 0, 7)])
    )
    bounds_by_column = {
        "own": Bounds(),
        "both": Bounds(-2, 2),
        "low": Bounds(-12),
        "equal": Bounds(1, 1),
    }
    assert collect_sorted_rows(
        normalize_fixed_bounds(maps, bounds_by_column), "wafer_nr", *bounds_by_column
    ) == [
        ("A", 0.0, -0.5, 0.5, 0),
        ("A", 0.5, 0.5, 0.75, 0),
        ("A", 1.0, 1.5, 1.0, 0),
        ("B", 0.0, 0.5, 1.0, 0),
    ]


def test_builds_daily_summary_from_readings(spark):
    readings = points(
        spark,
        [
            *make_triangle_readings("A"),
            *make_triangle_readings("B", (20, 25, 30), **BIRCH),
        ],
    )
    predictions = score_wafers(
        build_normalized_wafermaps(readings), Scoring(as_of=START_TIME_COL)
    )
    assert collect_sorted_rows(
        predictions, "substrate_id", "wafer_status", "quality_score"
    ) == [
        ("A", "PASS", 83.33),
        ("B", "FAIL", 66.67),
    ]
    assert collect_sorted_rows(build_daily_summary(predictions)) == [
        (date(2026, 1, 1), 2, 1, 1, 75.0, 34.5, 3.0)
    ]


def test_scoring_handles_min_max_edge_cases(spark):
    cases = [
        (-2, 4, "PASS", -50.0),
        (-5, 0, "PASS", 0.0),
        (None, 5, "FAIL", None),
        (None, None, "FAIL", 0.0),
        (NAN, -1, "FAIL", 0.0),
        (1.005, 100, "FAIL", 1.01),
    ]
    rows = [make_feature(n, low, high) for n, (low, high, *_) in enumerate(cases)]
    scored = score_wafers(make_df(spark, rows, WAFER_FEATURES_SCHEMA))
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert (
        collect_sorted_rows(scored, "record_id", "wafer_status", "quality_score")
        == expected
    )


def test_summary_counts_non_null_wafer_ids_and_sorts_null_dates_last(spark):
    wafer_starts = zip(
        ("A", "A", None, "B", "C"),
        (day_offset(1), day_offset(1), day_offset(1), None, day_offset(2)),
        strict=True,
    )
    rows = [
        make_feature(0, substrate_id=wafer, **{START_TIME_COL: start})
        for wafer, start in wafer_starts
    ]
    predictions = score_wafers(
        make_df(spark, rows, WAFER_FEATURES_SCHEMA), Scoring(as_of=START_TIME_COL)
    )
    assert [
        row[:3] for row in sort_newest_first(build_daily_summary(predictions)).collect()
    ] == [
        (date(2026, 1, 3), 1, 1),
        (date(2026, 1, 2), 2, 3),
        (None, 1, 1),
    ]


def test_constant_readings_do_not_trigger_drift_alarm(spark):
    runs = [
        make_reading("A", 0, 0, 40.1, day_offset(n), measurement_series=f"R{n}")
        for n in range(25)
    ]
    assert (
        build_drift_chart(assemble_wafermaps(points(spark, runs)))
        .filter("out_of_control")
        .isEmpty()
    )
