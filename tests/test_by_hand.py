"""Query tests on small synthetic inputs with hand-computed results, mostly boundary cases."""

from datetime import date
from math import sqrt

import numpy as np
import pytest

from tests.builders import (
    INF,
    LIMITS,
    NAN,
    RULES,
    day_offset,
    make_reading,
    collect_sorted_rows,
    make_stored_map,
    make_triangle_readings,
    write_inputs,
)
from waferline.kernels.png import decode_png
from waferline.plans import archive, tables
from waferline.queries.catalog import all_queries
from waferline.queries.inputs import Inputs
from waferline.schema import MAP_KEY, STORED_MAPS_SCHEMA
from waferline.sources.readers import scan_table

CORNERS = [(10, 0, 40.0), (14, 0, 44.0), (10, 4, 48.0)]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, *runs, **extra_inputs):
        rows = [row for run in runs for row in run]
        base_inputs = {
            "measurements": rows,
            "product_rules": RULES,
            "chip_limits": LIMITS,
        }
        write_inputs(tmp_path, base_inputs | extra_inputs)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def make_line_readings(wafer, *values, y=0, **overrides):
    """Build the readings for one run, with dies at x = 0, 1, 2 and so on."""
    return [
        make_reading(wafer, x, y, value, **overrides) for x, value in enumerate(values)
    ]


def dies(wafer, *entries, **overrides):
    return [make_reading(wafer, *entry, **overrides) for entry in entries]


def assert_result_equals(result, *expected, keep=("wafer_nr",)):
    """Assert that the sorted rows match, ignoring map key columns not listed in `keep`."""
    rows = collect_sorted_rows(
        result.drop(*(name for name in MAP_KEY if name not in keep))
    )
    assert rows == [pytest.approx(row, nan_ok=True) for row in expected]


def test_lot_yield_orders_null_series_last_and_fails_spread_of_ten(ask):
    retested = make_line_readings(
        "L-1-a", 40, 49, measurement_series=None
    ) + make_line_readings("L-1-a", 40, 50)
    result = ask(
        "lot_yield",
        retested,
        make_line_readings("L-1-b", 40),
        make_line_readings("solo", 0, 10),
        make_line_readings(None, 40),
    )
    assert_result_equals(result, ("L-1", 2, 1, 1, 2, 1), ("solo", 1, 0, 0, 0, 0))


def test_yield_rollup_weights_by_die_count_and_distinguishes_null_session_from_subtotal(
    ask,
):
    january = make_line_readings(
        "A", 40, 50, start=day_offset(31, seconds=-1), measurement_session=None
    )
    jan_stats = (1, 0, 1, 2, 45)
    feb_stats = (1, 1, 0, 1, 30)
    total_stats = (2, 1, 1, 3, 40)
    assert_result_equals(
        ask(
            "yield_rollup", january, make_line_readings(None, 30, start=day_offset(31))
        ),
        ("all", None, None, *total_stats),
        ("chip", None, None, *total_stats),
        ("month", date(2026, 1, 1), None, *jan_stats),
        ("month", date(2026, 2, 1), None, *feb_stats),
        ("session", date(2026, 1, 1), None, *jan_stats),
        ("session", date(2026, 2, 1), "S1", *feb_stats),
        keep=["measurement_session"],
    )


def test_daily_yield_trend_looks_back_six_calendar_days(ask):
    later = make_line_readings("B", 40, start=day_offset(6)) + make_line_readings(
        "C", 40, start=day_offset(7)
    )
    assert_result_equals(
        ask(
            "daily_yield_trend",
            make_line_readings("A", 0, 10),
            make_line_readings(None, 0, 10),
            later,
        ),
        (date(2026, 1, 1), 2, 0, 0, 2, 0),
        (date(2026, 1, 7), 1, 1, 1, 3, 1 / 3),
        (date(2026, 1, 8), 1, 1, 1, 2, 1),
    )


def test_threshold_sweep_uses_exclusive_threshold_and_latest_completed_review(ask):
    reviews = [("A", "none", 1), ("A", "spot", 1), ("A", None, 2), ("B", "none", 1)]
    labels = [
        {
            "label_id": n,
            "wafer_nr": wafer,
            "defect_class": defect_class,
            "labeled_at": day_offset(day),
        }
        for n, (wafer, defect_class, day) in enumerate(reviews)
    ]
    runs = (
        make_line_readings("A", 40, 50),
        make_line_readings("B", 40, 43),
        make_line_readings("C", 40),
    )
    result = ask("threshold_sweep", *runs, defect_labels=labels).filter(
        "threshold IN (3, 4, 10, 11)"
    )
    assert_result_equals(
        result, (3, 3, 1, 0, 1), (4, 3, 2, 0, 0), (10, 3, 2, 0, 0), (11, 3, 3, 1, 0)
    )


def test_worst_maps_per_week_breaks_ties_by_spread_then_name(ask):
    tied = [
        make_line_readings(wafer, 10, 20, start=day_offset(4, seconds=-1))
        for wafer in ("b", None, "a")
    ]
    others = (
        make_line_readings("wide", 20, 40),
        make_line_readings("zero", -5, 0),
        make_line_readings("good", 40),
    )
    result = ask(
        "worst_maps_per_week",
        *tied,
        *others,
        make_line_readings("monday", 40, start=day_offset(4)),
    )
    ranks = [(1, "monday"), (1, "zero"), (2, "wide"), (3, "a"), (4, "b"), (5, None)]
    assert collect_sorted_rows(result, "review_rank", "wafer_nr") == ranks


def test_wafer_retest_history_excludes_single_runs_and_null_wafer_ids(ask):
    retest_overrides = {"start": day_offset(0, minutes=90), "measurement_series": "R0"}
    null_wafer_rows = make_line_readings(None, 1) + make_line_readings(
        None, 2, **retest_overrides
    )
    result = ask(
        "wafer_retest_history",
        make_line_readings("A", 40, 50),
        make_line_readings("A", 41, 43, **retest_overrides),
        null_wafer_rows,
    )
    assert_result_equals(
        result, ("A", 1, "FAIL", None, None, None), ("A", 2, "PASS", "FAIL", -3, 1.5)
    )


def test_retest_repeatability_compares_shared_positions_only(ask):
    second_run = make_line_readings("A", 43, 37, measurement_series="R2")
    third_run = make_line_readings("A", 1, y=5, measurement_series=None)
    assert_result_equals(
        ask(
            "retest_repeatability",
            make_line_readings("A", 40, 41, 42),
            second_run,
            third_run,
            make_line_readings("B", 1),
        ),
        ("A", "S1", "R1", 2, -0.5, sqrt(12.5), 4),
        ("A", "S1", "R2", 0, None, None, None),
    )


def test_measurement_correlation_is_null_for_constant_measurement(ask):
    decreasing = make_line_readings(None, 6, 4, 2, 9, measurement_name="B")
    constant = make_line_readings(None, 5, 5, measurement_name="C")
    result = ask(
        "measurement_correlation",
        make_line_readings(None, 1, 2, 3),
        make_line_readings(None, 0),
        decreasing,
        constant,
    )
    assert_result_equals(
        result.drop("product"),
        ("ALD_RH", "B", 3, -1),
        ("ALD_RH", "C", 2, None),
        ("B", "C", 2, None),
    )


def test_composite_map_centres_on_median_for_even_and_odd_die_counts(ask):
    result = ask(
        "composite_map",
        make_line_readings("A", 40, 44),
        make_line_readings("B", 1, 2, 6),
    )
    assert_result_equals(
        result, (0, 0, 2, -1.5, sqrt(0.5)), (1, 0, 2, 1, sqrt(2)), (2, 0, 1, 4, None)
    )


def test_repeating_defect_sites_count_a_retested_wafer_once(ask):
    runs = [
        make_line_readings(wafer, 42.5 if wafer < "D" else 40, 42, 40, 40, 40)
        for wafer in "ABCDEF"
    ]
    runs += [
        make_line_readings("F", 40, 40, 45, 40, 40, measurement_series=name)
        for name in "XYZ"
    ]
    assert_result_equals(ask("repeating_defect_sites", *runs), (0, 0, 6, 3, 0.5))


def test_radial_profile_floors_ring_index_and_caps_at_nine(ask):
    result = ask(
        "radial_profile", dies("A", (9, 5, 40), (12, 5, 42), (13, 5, 45), (40, 5, 50))
    )
    assert_result_equals(
        result, ("A", 0, 2, 41, -2.5), ("A", 1, 1, 45, 1.5), ("A", 9, 1, 50, 6.5)
    )


def test_wafer_tilt_requires_non_collinear_dies(ask):
    result = ask(
        "wafer_tilt",
        make_line_readings("A", 0, 2),
        make_line_readings("A", 3, 9, y=1),
        make_line_readings("B", 1, 2, 4),
    )
    assert_result_equals(result, ("A", 4, 4, 5, 1, 2), ("B", 3, None, None, None, None))


def test_outlier_dies_exceed_absolute_robust_z_score_of_six(ask):
    varied_run = make_line_readings("A", 39, 39, 40, 40, 40, 41, 41, 48.8, 31)
    assert_result_equals(
        ask("outlier_dies", varied_run, make_line_readings("B", 40, 40, 40, 99)),
        ("A", 8, 0, 31, -9 / 1.4826),
    )


def test_neighbour_residuals_require_three_neighbours_and_residual_above_one(ask):
    blocks = [
        make_line_readings(w, first, 40) + make_line_readings(w, 40, 40, y=1)
        for w, first in (("A", 41.5), ("B", 41))
    ]
    result = ask(
        "neighbour_residuals",
        *blocks,
        make_line_readings("C", 99, 40),
        make_line_readings("C", 40, y=1),
    )
    assert_result_equals(result, ("A", 0, 0, 3, 40, 1.5))


def test_sigma_clipped_stats_use_sample_stddev(ask):
    result = ask(
        "sigma_clipped_stats",
        make_line_readings("A", *[40] * 10, 80),
        make_line_readings("B", *[40] * 9, 80),
    )
    assert_result_equals(
        result, ("A", 1, 10, 1, 40, 0, "PASS"), ("B", 0, 10, 0, 44, 40, "FAIL")
    )


def test_zone_signatures_at_zone_boundaries(ask):
    run = dies(
        "A",
        (2, -1, 40),
        (3, -1, 41),
        (4, -1, 43),
        (5, 0, 38),
        (19, 13, 99),
        (20, 0, 42),
    )
    result = ask("zone_signatures", run, dies("outside", (20, 0, 1)))
    assert result.count() == 64
    zones = (0, 0, 1, -1.5), (0, 1, 2, 0.5), (1, 2, 1, -3.5), (7, 7, 1, 10)
    assert_result_equals(result.filter("dies > 0 OR zone_value <> 0"), *zones, keep=())


def test_similar_maps_break_ties_by_id_and_match_same_chip_only(ask):
    entries = [
        [(0, 0, 40.0), (5, 0, 40.0), (10, 0, 40.0 + offset)] for offset in (0, 7, 3, 3)
    ]
    maps = [
        *(make_stored_map(n, map_entries) for n, map_entries in enumerate(entries)),
        make_stored_map(9, entries[0], "Birch"),
    ]
    result = ask("similar_maps", stored_maps=maps).filter("map_id IN (0, 9)")
    assert_result_equals(result, (0, 1, 2, 3), (0, 2, 3, 3), (0, 3, 1, 7))


def test_map_coverage_counts_cells_on_the_hull_as_inside(ask):
    result = ask(
        "map_coverage",
        make_triangle_readings("A"),
        dies("B", (0, 0, 1), (2, 0, 1), (40, 0, 1)),
    )
    assert_result_equals(result, ("A", 3, 12, 305, 8), ("B", 2, 0, 318, 0))


def test_image_contrast_check_flags_range_below_32(ask):
    runs = [
        make_line_readings(wafer, *[0] * 18, high, 255)
        for wafer, high in (("A", 32.5), ("B", 31.5))
    ]
    result = ask("image_contrast_check", *runs, make_line_readings("C", 7, 7))
    assert_result_equals(
        result, ("A", 3, 0, 32, False), ("B", 3, 0, 31, True), ("C", 1, 0, 0, True)
    )


def test_chip_grid_gaps_ignore_unusable_entries(ask):
    entries = [*((x, 0, 1.0) for x in (0, 5, 6, 19, 25)), (9, 0, NAN)]
    result = ask(
        "chip_grid_gaps",
        stored_maps=[make_stored_map(1, entries), make_stored_map(2, None)],
    )
    assert result.count() == 33
    assert_result_equals(
        result.filter("y = 0"), (1, 0, 1, 4, 4), (1, 0, 7, 18, 12), (2, 0, 0, 19, 20)
    )


def test_selection_funnel_attributes_rows_to_first_failed_filter(ask):
    invalid_overrides = [
        {"process": None, "series_suffix": "L1"},
        {"series_suffix": "L3 ", "start": None},
    ]
    invalid_overrides += [
        {"measurement_name": "BIR_RH"},
        {"start": day_offset(0, seconds=-1)},
        {"product": None},
    ]
    runs = [make_line_readings("A", 1, **overrides) for overrides in invalid_overrides]
    assert_result_equals(
        ask(
            "selection_funnel",
            *runs,
            make_line_readings("A", None, process="x"),
            make_line_readings("A", NAN, 1, 1),
        ),
        ("Alder", "kept", 3, 3 / 8),
        *(
            ("Alder", reason, 1, 1 / 8)
            for reason in "measurement_name no_value process start_time suffix".split()
        ),
        (None, "product", 1, 1),
    )


def test_source_profile_counts_redelivered_nans_as_duplicates(ask):
    edge_cases = (
        make_line_readings("", None, start=None)
        + make_line_readings(None, 5, y=None)
        + make_line_readings("A", NAN, ingested_at=day_offset(9))
    )
    result = ask(
        "source_profile", make_line_readings("A", NAN, -INF, 2), edge_cases
    ).drop("product", "process")
    assert_result_equals(result, (6, 1, 3, 1, 1, 1, 1, 2, 5))


def test_arrival_lateness_bands_have_inclusive_upper_bounds(ask):
    hours = (-1, 0, 1, 1.5, 24, 168, 720, 720.5)
    result = ask(
        "arrival_lateness",
        *(
            make_line_readings("A", 1, ingested_at=day_offset(0, hours=h))
            for h in hours
        ),
    )
    bands = (
        ("day", 2, 1, 24),
        ("early", 1, 1, -1),
        ("hour", 2, 1, 1),
        ("late", 1, 1, 720.5),
    )
    assert_result_equals(result, *bands, ("month", 1, 1, 720), ("week", 1, 1, 168))


def test_observed_chip_extent_treats_limits_as_inclusive(ask):
    run = dies("A", (0, -2, None), (19, 13, 1), (20, 0, 1), (20, 0, 2), (99, None, 1))
    assert_result_equals(
        ask("observed_chip_extent", run, make_line_readings("C", 1, product="Cedar")),
        ("Alder", 0, 20, -2, 13, 3, 1, 2),
        ("Cedar", 0, 0, 0, 0, 1, None, None),
        keep=["chip"],
    )


def test_normalize_global_bounds_share_one_scale_per_chip(ask):
    runs = (
        make_line_readings("A", 40, 42),
        make_line_readings("B", 1, 3, 9),
        make_line_readings("C", 5, **RULES[1]),
    )
    result = ask("normalize_global_bounds", *runs).drop("x", "y")
    normalized = ("A", 1 / 8), ("A", 3 / 8), ("B", 0), ("B", 1 / 4), ("B", 1)
    assert_result_equals(
        result, *((wafer, -2, 6, value) for wafer, value in normalized), ("C", 0, 0, 0)
    )


def test_duplicate_policy_impact_flags_policy_dependent_status(ask):
    duplicates = make_line_readings(
        "A", 48, ingested_at=day_offset(1)
    ) + make_line_readings("B", 41)
    result = ask(
        "duplicate_policy_impact",
        make_line_readings("A", 50, 40),
        make_line_readings("B", 40),
        make_line_readings("C", 1),
        duplicates,
    )
    assert_result_equals(
        result,
        ("A", 1, "FAIL", "PASS", "PASS", True),
        ("B", 1, "PASS", "PASS", "PASS", False),
    )


def test_probe_plan_coverage_includes_unprobed_cells(ask):
    runs = (
        make_line_readings("A", 1, 1),
        make_line_readings("A", 1, measurement_series="R2"),
        make_line_readings(None, 1),
    )
    cells = ask("probe_plan_coverage", *runs).filter(
        "chip = 'Alder' AND y = 0 AND x < 3"
    )
    assert collect_sorted_rows(cells, "x", "maps", "wafers") == [
        (0, 3, 1),
        (1, 1, 1),
        (2, 0, 0),
    ]


def test_consolidate_wafer_runs_uses_latest_run_per_die(ask):
    retest = make_line_readings("A", 41, measurement_series=None)
    assert_result_equals(
        ask(
            "consolidate_wafer_runs",
            make_line_readings("A", 60, 40),
            retest,
            make_line_readings("B", 0, 10),
            make_line_readings(None, 1),
        ),
        ("A", 0, 0, 41, None, 2, "PASS"),
        ("A", 1, 0, 40, "R1", 1, "PASS"),
        ("B", 0, 0, 0, "R1", 1, "FAIL"),
        ("B", 1, 0, 10, "R1", 1, "FAIL"),
        keep=["wafer_nr", "measurement_series"],
    )


def test_final_test_maps_resolve_only_unambiguous_positions(ask):
    def make_final_readings(serial, *entries):
        return dies(
            "A", *entries, serial_number=serial, process="FinalTest", start=None
        )

    final_readings = make_final_readings(
        "a", (1, 1, 5), (None, 1, 6), (2, 2, NAN)
    ) + make_final_readings("b", (1, 1, 7), (2, 1, 8))
    probe_readings = dies(
        "P", (3, 4, None), (3, 4, 1), serial_number="b"
    ) + make_line_readings("P", 1, 1, serial_number="c")
    assert_result_equals(
        ask(
            "final_test_maps",
            final_readings,
            make_final_readings("c", (None, None, 9)),
            make_final_readings(None, (0, 0, 1)),
            probe_readings,
        ),
        ("a", "A", 1, 1, 6, "final_test"),
        ("b", "P", 3, 4, 8, "prober"),
        ("c", None, None, None, 9, "unplaced"),
    )


def test_reconcile_stored_maps_compares_the_current_version(ask):
    versions = [
        make_stored_map(0, [(0, 0, 1.0)], wafer_nr="W1"),
        make_stored_map(1, [(0, 0, 1.0), (1, 0, 4.5), (7, 7, 1.0), (2, 0, NAN)]),
        make_stored_map(2, None),
        make_stored_map(3, [(0, 0, 5.0), (0, 0, 4.0)], wafer_nr=None),
    ]
    runs = (
        make_line_readings("W1", 1, 2, 3),
        make_line_readings("new", 1),
        make_line_readings(None, 5),
    )
    assert_result_equals(
        ask("reconcile_stored_maps", *runs, stored_maps=versions),
        ("W1", "differs", 1, 1, 1, 1, 2.5),
        ("W2", "no_source", 0, 0, 0, 0, None),
        ("new", "not_stored", 1, 0, 0, 0, None),
        (None, "equal", 0, 0, 0, 1, 0),
    )


def test_migrate_keyed_maps_prefers_finite_values(ask):
    entries = [
        None,
        (0, 0, NAN),
        (0, 0, 1.0),
        (1, 0, INF),
        (1, 0, NAN),
        (None, 0, None),
    ]
    versions = [
        make_stored_map(1, entries),
        make_stored_map(2, [None]),
        make_stored_map(3, None),
    ]
    assert_result_equals(
        ask("migrate_keyed_maps", stored_maps=versions),
        (1, "filled", 3, 0, 0, 1),
        (1, "filled", 3, 1, 0, NAN),
        (1, "filled", 3, None, 0, None),
        (2, "empty", 0, None, None, None),
        (3, "absent", 0, None, None, None),
        keep=(),
    )


def test_keyed_maps_render_same_images_regardless_of_field_names(namespace, odd_dir):
    inputs = Inputs(namespace.spark, odd_dir)
    keyed = archive.store_keyed_maps(namespace, inputs.table("stored_maps"))
    renamed = keyed.withColumn(
        "wafer_map", keyed.wafer_map.cast("map<struct<y:int,x:int>,double>")
    )
    renamed.createOrReplaceTempView("renamed_maps")
    keyed_images, array_images = (
        collect_sorted_rows(
            archive.render_archive_images(namespace, versions, inputs.limits()),
            "map_id",
            "raster_png",
        )
        for versions in (
            scan_table(inputs.spark, "renamed_maps", STORED_MAPS_SCHEMA),
            inputs.table("stored_maps"),
        )
    )
    assert keyed_images == array_images


def test_describe_gold_tables_includes_empty_tables(ask):
    assert_result_equals(
        ask("describe_gold_tables").drop("table_name"),
        ("predictions", tables.PREDICTIONS.description, 0),
        ("summary", tables.DAILY_SUMMARY.description, 0),
    )


def test_lot_galleries_fill_sheets_in_wafer_order(ask):
    versions = [
        make_stored_map(n, [*CORNERS, (n % 9, 9, 41.0)], wafer_nr=f"L-1-{99 - n}")
        for n in range(27)
    ]
    versions += [
        make_stored_map(30, CORNERS[:2], wafer_nr="L-1-0"),
        make_stored_map(31, CORNERS, wafer_nr=None),
    ]
    first_sheet, second_sheet = collect_sorted_rows(
        ask("lot_galleries", stored_maps=versions)
    )
    assert (first_sheet[1:4], second_sheet[1:5]) == (
        ("L-1", 1, 25),
        ("L-1", 2, 2, "1,0"),
    )
    images = dict(
        collect_sorted_rows(
            ask("silver_map_images", stored_maps=versions), "map_id", "raster_png"
        )
    )
    np.testing.assert_array_equal(
        decode_png(first_sheet[-1])[256:512, 512:768], decode_png(images[19])
    )
    assert not decode_png(second_sheet[-1])[:, 512:].any()
