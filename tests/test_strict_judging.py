"""Tests for duplicate die detection in the strict stream, using synthetic readings."""

from tests.builders import NAN, day_offset, points, make_reading, collect_sorted_rows
from waferline.streaming import strict


def test_detects_duplicate_dies_without_hash_aggregate(spark):
    rows = [
        make_reading("clean", 4096, 0, 41.0),
        make_reading("clean", 0, 0, 40.0),
        make_reading("clean", None, 0, 42.0),
        make_reading("twice", 1, 1, 40.0, ingested_at=day_offset(1)),
        make_reading("twice", 1, 1, 40.0, ingested_at=day_offset(5)),
        make_reading("twice", None, 2, NAN, ingested_at=day_offset(2)),
        make_reading("twice", None, 2, 41.0, ingested_at=day_offset(3)),
        make_reading("twice", None, 2, 42.0, ingested_at=day_offset(4)),
    ]
    validated_df = strict._validate_maps(points(spark, rows))
    assert (
        " HashAggregate"
        not in validated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(
        validated_df, "wafer_nr", *strict._OUTCOME_COLUMNS, "wafer_map.x"
    ) == [
        ("clean", "accepted", None, None, None, 3, 123.0, [None, 0, 4096]),
        ("twice", "quarantined", day_offset(3), None, 2, 5, 163.0, None),
    ]
