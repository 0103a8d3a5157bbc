"""Tests for table jobs: idempotency, failure recovery and incremental loads."""

from datetime import date

import pytest

from tests.builders import (
    BIRCH,
    CEDAR,
    INF,
    LIMITS,
    NAN,
    RULES,
    day_offset,
    make_feature,
    make_df,
    points,
    make_reading,
    collect_sorted_rows,
    make_stored_map,
    make_triangle_readings,
)
from tests.faults import stopped_at
from waferline.operators.maps import assemble_wafermaps, wafer_stats
from waferline.operators.scoring import with_verdict
from waferline.operators.selection import select_points
from waferline.operators.yields import compute_daily_counts
from waferline.plans import archive, gold, maintenance, silver, tables
from waferline.plans.refresh import LAYERS, refresh_layers
from waferline.schema import (
    CHIP_LIMITS_SCHEMA,
    PRODUCT_RULES_SCHEMA,
    START_TIME_COL,
    STORED_MAPS_SCHEMA,
    WAFER_FEATURES_SCHEMA,
)
from waferline.settings import Bounds, Scoring
from waferline.sources.readers import MissingColumnsError
from waferline.streaming.silver_update import update_silver


def get_rows_by_wafer(namespace, table):
    rows = namespace.read(table).toArrow().to_pylist()
    assert len({row["wafer_nr"] for row in rows}) == len(rows)
    return {row["wafer_nr"]: row for row in rows}


def test_update_rerenders_only_changed_maps(namespace, inbox, rules, limits):
    def run_update():
        update_silver(namespace, inbox.path, rules, limits)
        return get_rows_by_wafer(namespace, tables.WAFER_MAPS), get_rows_by_wafer(
            namespace, tables.MAP_IMAGES
        )

    update_silver(namespace, inbox.path, rules, limits)
    inbox.deliver(
        row
        for w in ("again", "grown", None)
        for row in make_triangle_readings(w, start=day_offset(20))
    )
    maps, images = run_update()
    assert run_update() == (maps, images)

    inbox.deliver(
        [
            *make_triangle_readings("again", (40, 44, 41), start=day_offset(20)),
            make_reading("grown", 2, 9, 45, day_offset(20)),
            make_reading(None, 1, 1, NAN, day_offset(2)),
            *make_triangle_readings("new"),
        ]
    )
    with stopped_at(silver, "update_images"):
        run_update()
    new_maps, new_images = run_update()
    assert (new_maps["again"], new_images["again"]) == (maps["again"], images["again"])
    assert new_images["grown"]["raster_png"] != images["grown"]["raster_png"]
    assert new_images["new"]["raster_png"] == images["again"]["raster_png"]
    updated_fields = {"measurement_count": 4, START_TIME_COL: day_offset(2)}
    assert new_images[None] == images[None] | updated_fields


def test_changed_limits_and_bounds_rerender_images(spark, namespace, limits):
    silver.merge_points(
        namespace,
        points(
            spark, [*make_triangle_readings("A"), *make_triangle_readings("C", **CEDAR)]
        ),
    )
    silver.update_images(namespace, limits)
    first_images = get_rows_by_wafer(namespace, tables.MAP_IMAGES)
    extended_limits = make_df(
        spark, [*LIMITS, LIMITS[0] | {"chip": "Cedar"}], CHIP_LIMITS_SCHEMA
    )
    silver.update_images(namespace, extended_limits)
    second_images = get_rows_by_wafer(namespace, tables.MAP_IMAGES)
    assert (first_images["C"]["has_image"], second_images["C"]["has_image"]) == (
        False,
        True,
    )
    assert second_images["A"] == first_images["A"]
    silver.update_images(namespace, extended_limits, Bounds(-9, 9))
    third_images = get_rows_by_wafer(namespace, tables.MAP_IMAGES)
    assert third_images["A"]["raster_png"] != first_images["A"]["raster_png"]
    silver.update_images(namespace, extended_limits, Bounds(-9.0, 9.0))
    assert get_rows_by_wafer(namespace, tables.MAP_IMAGES) == third_images


def test_map_with_non_finite_duplicate_remains_drawable(
    namespace, inbox, rules, limits
):
    rows = [
        *make_triangle_readings("A"),
        *make_triangle_readings("B"),
        *make_triangle_readings("C"),
        *make_triangle_readings("D", **CEDAR),
    ]
    inbox.deliver(
        [
            *rows,
            make_reading("A", 10, 0, NAN),
            make_reading("B", 10, 0, INF),
            make_reading("E", 0, 0, NAN),
        ]
    )
    refresh_layers(namespace, inbox.path, rules, limits)
    assert collect_sorted_rows(
        namespace.read(tables.DAILY_SUMMARY), "passed", "drawable_maps"
    ) == [(4, 3)]
    assert namespace.read(tables.WAFER_MAPS).count() == 5


def test_refresh_updates_only_selected_layer(namespace, inbox, rules, limits):
    def get_row_counts():
        return [namespace.read(table).count() for table in LAYERS]

    inbox.deliver(make_triangle_readings("A"))
    with stopped_at(gold, "publish_predictions"):
        refresh_layers(namespace, inbox.path, rules, limits)
    inbox.deliver(make_triangle_readings("B", start=day_offset(1)))
    refresh_layers(namespace, inbox.path, rules, limits)
    assert get_row_counts() == [2, 2, 2, 2, 2]
    inbox.deliver(make_triangle_readings("C", start=day_offset(2)))
    refresh_layers(namespace, inbox.path, rules, limits, only=[tables.FEATURES.name])
    assert get_row_counts() == [2, 2, 3, 2, 2]


def test_refresh_validates_inputs_before_writing(namespace, inbox, rules, limits):
    inbox.deliver(RULES, PRODUCT_RULES_SCHEMA)
    with pytest.raises(MissingColumnsError):
        refresh_layers(namespace, inbox.path, rules, limits)
    with pytest.raises(ValueError, match="bronze"):
        refresh_layers(namespace, inbox.path, rules, limits, only=["bronze"])
    assert namespace.folder.children() == []


def test_backfill_merges_readings_across_cutoff_and_is_idempotent(
    spark, namespace, rules
):
    historical_rows = [
        *make_triangle_readings("old", start=day_offset(-9)),
        make_reading("both", 0, 0, 1, day_offset(-9)),
    ]
    measurements = make_df(
        spark,
        [
            *make_triangle_readings("new"),
            *make_triangle_readings("both"),
            *historical_rows,
        ],
    )
    silver.merge_points(namespace, select_points(measurements, rules))
    before = get_rows_by_wafer(namespace, tables.WAFER_MAPS)
    report = maintenance.backfill_maps(namespace, measurements, rules)
    assert collect_sorted_rows(
        report,
        "wafer_nr",
        "outcome",
        "count_before",
        "measurement_count",
        START_TIME_COL,
    ) == [
        ("both", "rebuilt", 3, 4, day_offset(-9)),
        ("old", "added", 0, 3, day_offset(-9)),
    ]
    after = get_rows_by_wafer(namespace, tables.WAFER_MAPS)
    assert after["new"] == before["new"]
    maintenance.backfill_maps(namespace, measurements, rules)
    assert get_rows_by_wafer(namespace, tables.WAFER_MAPS) == after


def test_onboarding_does_not_modify_existing_products(spark, namespace, limits):
    rows = [
        *make_triangle_readings("A"),
        *make_triangle_readings("B", **BIRCH),
        *make_triangle_readings("C", **CEDAR),
    ]
    measurements = make_df(spark, [*rows, make_reading("few", 1, 1, 1, **BIRCH)])
    rules = make_df(spark, RULES[:1], PRODUCT_RULES_SCHEMA)
    silver.merge_points(namespace, select_points(measurements, rules))
    silver.update_images(namespace, limits, Bounds(-9, 9))
    before = [get_rows_by_wafer(namespace, table)["A"] for table in LAYERS[:2]]

    def onboard(proposed_rules):
        proposed_rules = make_df(spark, proposed_rules, PRODUCT_RULES_SCHEMA)
        return maintenance.onboard_products(
            namespace, measurements, rules, proposed_rules, limits
        )

    report = onboard([RULES[0] | {"measurement_name": "ALD_T"}, BIRCH, CEDAR])
    expected_states = [("B", "drawn"), ("C", "no_limits"), ("few", "too_few_dies")]
    assert collect_sorted_rows(report, "wafer_nr", "image_state") == expected_states
    assert collect_sorted_rows(namespace.read(tables.PRODUCT_RULES)) == [
        tuple(r.values()) for r in RULES
    ]
    assert [get_rows_by_wafer(namespace, table)["A"] for table in LAYERS[:2]] == before
    with pytest.raises(ValueError, match="Birch"):
        onboard([BIRCH, BIRCH | {"measurement_name": "BIR_T"}])


def test_strict_assembly_quarantines_entire_map_or_raises_on_duplicates(
    spark, namespace
):
    readings = points(
        spark,
        [
            *make_triangle_readings("A"),
            *make_triangle_readings(None),
            make_reading(None, 14, 0, 44),
        ],
    )
    with pytest.raises(maintenance.DuplicateDieError, match="'x': 14, 'y': 0"):
        maintenance.assemble_without_duplicates(namespace, readings, quarantine=False)
    assert not namespace.exists(tables.WAFER_MAPS)
    maintenance.assemble_without_duplicates(namespace, readings)
    assert collect_sorted_rows(namespace.read(tables.WAFER_MAPS), "wafer_nr") == [
        ("A",)
    ]
    assert (
        collect_sorted_rows(namespace.read(tables.DUPLICATE_READINGS), "wafer_nr")
        == [(None,)] * 4
    )


def test_compaction_is_idempotent(spark, namespace):
    versions = [
        (1, day_offset(2), [(0, 0, 1.0)]),
        (2, day_offset(2), None),
        (3, day_offset(1), []),
    ]
    rows = [
        make_stored_map(map_id, dies, wafer_nr=None, generated_at=ts)
        for map_id, ts, dies in versions
    ]
    compacted = archive.compact_versions(
        namespace, make_df(spark, rows, STORED_MAPS_SCHEMA)
    )
    assert set(compacted.columns) == {*STORED_MAPS_SCHEMA, "versions"}
    assert collect_sorted_rows(compacted, "map_id", "wafer_map", "versions") == [
        (2, None, 3)
    ]
    first_run_rows = collect_sorted_rows(compacted)
    assert (
        collect_sorted_rows(archive.compact_versions(namespace, compacted))
        == first_run_rows
    )


def test_upsert_fully_replaces_matching_stored_maps(spark, namespace):
    versions = [
        make_stored_map(1, [(0, 0, 99.0)]),
        make_stored_map(2, None, **{START_TIME_COL: None}),
    ]
    archive.initialize_merged_maps(
        namespace, make_df(spark, versions, STORED_MAPS_SCHEMA)
    )
    new_maps = assemble_wafermaps(
        points(spark, [make_reading(w, 1, 1, 5, day_offset(30)) for w in ("W1", "W3")])
    )
    for _ in range(2):
        merged = archive.upsert_maps(namespace, new_maps)
        assert collect_sorted_rows(
            merged, "wafer_nr", "outcome", "previous_map_id", "wafer_map.rh"
        ) == [
            ("W1", "replaced", 1, [5]),
            ("W2", "kept", 2, None),
            ("W3", "inserted", None, [5]),
        ]


def test_predictions_include_raw_and_normalized_maps_and_use_scoring_settings(
    spark, namespace
):
    features = gold.build_features(
        namespace, points(spark, make_triangle_readings("A"))
    )
    gold.publish_predictions(namespace, features)
    predictions = gold.publish_predictions(
        namespace, features, Scoring(8, "TIGHT", day_offset(9))
    )
    assert collect_sorted_rows(
        predictions, "wafer_status", "model_version", "prediction_timestamp"
    ) == [("FAIL", "TIGHT", day_offset(9))]
    assert collect_sorted_rows(predictions, "wafer_map.rh") == [([40, 48, 44],)]
    assert collect_sorted_rows(predictions, "wafer_map_normalized.rh") == [
        ([0, 1, 0.5],)
    ]


def test_validation_routes_each_record_to_exactly_one_table(spark, namespace):
    rows = [
        make_feature(1),
        make_feature(2),
        make_feature(2),
        *[make_feature(3, measurement_count=5)] * 2,
    ]
    gold.validate_features(namespace, make_df(spark, rows, WAFER_FEATURES_SCHEMA))
    assert collect_sorted_rows(
        namespace.read(tables.VALIDATED_FEATURES), "record_id"
    ) == [(1,), (2,)]
    quarantined = namespace.read(tables.QUARANTINED_FEATURES)
    assert collect_sorted_rows(quarantined, "record_id", "problems") == [
        (3, ["repeated", "count"])
    ]


def test_rescoring_is_idempotent_and_preserves_previous_version(spark, namespace):
    features = make_df(
        spark,
        [make_feature(1), make_feature(1), make_feature(2, 40, 49)],
        WAFER_FEATURES_SCHEMA,
    )
    gold.record_predictions(namespace, features, Scoring(10, "1"))
    v1_rows = collect_sorted_rows(namespace.read(tables.PREDICTION_HISTORY))
    for _ in range(2):
        gold.record_predictions(namespace, features, Scoring(8, "2"))
    history = namespace.read(tables.PREDICTION_HISTORY)
    assert history.count() == 4
    assert collect_sorted_rows(history.filter("model_version = '1'")) == v1_rows
    comparison = gold.compare_versions(namespace, "1", "2")
    assert collect_sorted_rows(comparison, "record_id", "changed") == [
        (1, False),
        (2, True),
    ]


def test_restated_counts_match_full_recomputation(spark, namespace):
    initial_rows = [
        row
        for n, wafer in enumerate("ABC")
        for row in make_triangle_readings(wafer, start=day_offset(n))
    ]
    late_rows = [
        make_reading("B", 0, 0, 99, day_offset(1)),
        make_reading("C", 0, 0, 40, day_offset(1)),
    ]
    before, after = (
        with_verdict(wafer_stats(points(spark, r)))
        for r in (initial_rows, initial_rows + late_rows)
    )
    gold.publish_counts(namespace, before)
    assert collect_sorted_rows(gold.restate_counts(namespace, after)) == [
        (date(2026, 1, 2), 1, 0, 1, 1),
        (date(2026, 1, 3), 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        namespace.read(tables.PUBLISHED_COUNTS)
    ) == collect_sorted_rows(compute_daily_counts(after))
    assert gold.restate_counts(namespace, after).isEmpty()
