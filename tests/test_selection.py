"""Tests for measurement selection filters and source readers."""

import pytest

from tests.builders import (
    BIRCH,
    NAN,
    RULES,
    day_offset,
    make_df,
    make_reading,
    collect_sorted_rows,
)
from waferline.operators.selection import (
    MAX_INLINE_RULES,
    select_points,
    filter_usable_points,
)
from waferline.schema import MAP_SOURCE, MEASUREMENTS, PRODUCT_RULES_SCHEMA
from waferline.settings import Selection
from waferline.sources.readers import MissingColumnsError, scan_stream, scan_table

ROWS = [
    make_reading("kept", 1, 1, 40),
    make_reading("other product", 1, 1, 40, **BIRCH),
    make_reading("nan", 1, 1, NAN),
    make_reading("no x", None, 1, 40),
    make_reading("no value", 1, 1, None),
    make_reading("no rule", 1, 1, 40, product="Dogwood"),
    make_reading("no product", 1, 1, 40, product=None),
    make_reading("final test", 1, 1, 40, process="FinalTest"),
    make_reading("level", 1, 1, 40, series_suffix="L2"),
    make_reading("too early", 1, 1, 40, day_offset(0, microseconds=-1)),
    make_reading("undated", 1, 1, 40, None),
    make_reading("crossed", 1, 1, 40, measurement_name=BIRCH["measurement_name"]),
]
SELECTED = {"kept", "other product", "nan", "no x"}


def collect_wafer_numbers(points_df):
    return {wafer for (wafer,) in collect_sorted_rows(points_df, "wafer_nr")}


def test_filters_drop_non_matching_rows(spark, rules):
    points_df = select_points(make_df(spark, ROWS), rules)
    assert collect_wafer_numbers(points_df) == SELECTED
    assert collect_wafer_numbers(filter_usable_points(points_df)) == {
        "kept",
        "other product",
    }


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(process="FinalTest"), {"final test"}),
        (Selection(series_suffix=None), SELECTED | {"level"}),
        (Selection(earliest_start=day_offset(-1)), SELECTED | {"too early"}),
        (Selection(earliest_start=None), SELECTED | {"too early", "undated"}),
    ],
)
def test_selection_is_configurable(spark, rules, selection, expected):
    assert (
        collect_wafer_numbers(select_points(make_df(spark, ROWS), rules, selection))
        == expected
    )


def test_selection_handles_large_and_empty_rule_sets(spark):
    unused_rules = [
        {"product": f"P{n}", "measurement_name": "M"} for n in range(MAX_INLINE_RULES)
    ]
    large_rules_df = make_df(spark, unused_rules + RULES, PRODUCT_RULES_SCHEMA)
    empty_rules_df = make_df(spark, [], PRODUCT_RULES_SCHEMA)
    assert (
        collect_wafer_numbers(select_points(make_df(spark, ROWS), large_rules_df))
        == SELECTED
    )
    assert (
        collect_wafer_numbers(select_points(make_df(spark, ROWS), empty_rules_df))
        == set()
    )


@pytest.mark.parametrize("scan", [scan_table, scan_stream])
def test_missing_required_column_raises(spark, namespace, tmp_path, scan):
    table_name = f"{namespace.name}.source"
    make_df(spark, ROWS).drop("value_real").write.saveAsTable(
        table_name, path=str(tmp_path / "source")
    )
    for source in (table_name, str(tmp_path / "source")):
        with pytest.raises(MissingColumnsError, match="value_real"):
            scan(spark, source, MEASUREMENTS)


def test_readers_normalize_camel_case_names_and_cast_numeric_labels(inbox):
    schema = {
        name.title().replace("_", ""): dtype for name, dtype in MAP_SOURCE.items()
    }
    inbox.deliver(
        [{"SerialNumber": 7, "XInputSubstrate": 3}], schema | {"SerialNumber": "bigint"}
    )
    assert collect_sorted_rows(
        inbox.snapshot(MAP_SOURCE), "serial_number", "x_input_substrate"
    ) == [("7", 3)]
    assert inbox.stream(MAP_SOURCE).dtypes == list(MAP_SOURCE.items())


def test_empty_directory_stream_uses_declared_schema(inbox):
    assert inbox.stream().dtypes == list(MEASUREMENTS.items())
