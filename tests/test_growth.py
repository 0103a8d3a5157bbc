"""Tests that task count, not size, scales with input and that large columns are rarely shuffled."""

import re

import pytest

from tests import builders
from waferline import session
from waferline.operators import joins
from waferline.operators.maps import assemble_wafermaps
from waferline.operators.scoring import assemble_maps_with_usable_dies
from waferline.plans.tables import WAFER_MAPS
from waferline.queries.catalog import all_queries
from waferline.queries.inputs import Inputs
from waferline.sources import namespace as storage
from waferline.streaming import strict


@pytest.fixture(scope="module")
def lot_dir(tmp_path_factory):
    """Write synthetic wafers with two measurements, one duplicate die and one late wafer."""
    dies = [(x, y, 40 + (x * y) % 7 / 4) for x in range(12) for y in range(10)]
    readings = [
        builders.make_reading(
            f"W{n}", *die, measurement_session=f"S{n}", measurement_name=name
        )
        for n in range(6)
        for name in ("ALD_RH", "ALD_T")
        for die in dies
    ]
    readings += [
        builders.make_reading(
            "W0", 1, 1, 45, builders.day_offset(100), measurement_session="S0"
        )
    ]
    readings += builders.make_triangle_readings("W9", start=builders.day_offset(100))
    tables = {
        "measurements": readings,
        "stored_maps": [builders.make_stored_map(n, dies[n::17]) for n in range(3)],
        "product_rules": builders.RULES,
        "chip_limits": builders.LIMITS,
    }
    folder = tmp_path_factory.mktemp("lot")
    builders.write_inputs(folder, tables)
    return str(folder)


@pytest.fixture
def with_small_tasks(spark, lot_dir, monkeypatch):
    """Build a query with a low READINGS_PER_TASK and assert that its result is unchanged."""

    def build_query(name, readings_per_task=100):
        query = all_queries()[name]
        expected = builders.collect_sorted_rows(query(spark, lot_dir))
        monkeypatch.setattr(
            session, "READINGS_PER_TASK", readings_per_task, raising=False
        )
        assert expected
        for row, expected_row in zip(
            builders.collect_sorted_rows(query(spark, lot_dir)), expected, strict=True
        ):
            assert list(row) == [
                pytest.approx(v) if isinstance(v, float) else v for v in expected_row
            ]
        return query(spark, lot_dir)

    return build_query


@pytest.fixture
def writes(monkeypatch):
    """Record the shuffles upstream of each write, keyed by table name."""
    shuffles_by_table, original = {}, storage._writer

    def spy_writer(table, df):
        shuffles_by_table.setdefault(table.name, []).append(get_shuffles(df))
        return original(table, df)

    monkeypatch.setattr(storage, "_writer", spy_writer)
    return shuffles_by_table


def get_shuffles(df):
    """Return the input columns and partitioning of each shuffle, starting from the scan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)


def get_shuffle_partition_counts(df, column):
    """Return the partition count of each shuffle that includes the column."""
    partitionings = (
        partitioning
        for columns, partitioning in get_shuffles(df)
        if re.search(rf"\b{column}#", columns)
    )
    return [width(partitioning) for partitioning in partitionings]


def width(partitioning):
    return int(re.search(r"(\d+)\), [A-Z_]+, ", partitioning)[1])


def test_resize_partition_count_scales_with_archive_size(spark, with_small_tasks):
    pixels = with_small_tasks("resize_rasters", 1_000)
    assert get_shuffle_partition_counts(pixels, "wafer_map")[
        -1
    ] > session.get_parallelism(spark)


def test_strict_validation_partition_count_scales_with_batch_size(
    spark, lot_dir, monkeypatch
):
    partition_counts, original = [], strict.checkpoint

    def spy_checkpoint(maps):
        partition_counts.append(get_shuffle_partition_counts(maps, "wafer_nr"))
        return original(maps)

    monkeypatch.setattr(strict, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(session, "READINGS_PER_TASK", 200, raising=False)
    outcomes = all_queries()["stream_maps_strict"](spark, lot_dir).filter(
        "outcome = 'quarantined'"
    )
    assert builders.collect_sorted_rows(
        outcomes, "wafer_nr", "repeat_x", "readings"
    ) == [("W0", 1, 121)]
    ((die_partitions, map_partitions),) = partition_counts
    assert die_partitions == map_partitions > session.get_parallelism(spark)


@pytest.mark.parametrize("count", [3, 10**9])
def test_hash_join_hint_avoids_sort(spark, count):
    df = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "name string, n int")
    keys = spark.createDataFrame([(None,), ("a",), ("a",)], "name string")
    matched = joins.join_null_safe(
        df, joins.hint_hash_join(keys, count), ["name"], "left_semi"
    )
    assert "Sort" not in matched._jdf.queryExecution().executedPlan().toString()
    assert builders.collect_sorted_rows(matched, "n") == [(1,), (2,)]


def test_full_refresh_shuffles_maps_for_rendering_but_not_images(
    spark, lot_dir, writes
):
    summary = all_queries()["refresh_all_layers"](spark, lot_dir)
    assert builders.collect_sorted_rows(summary, "drawable_maps") == [(1,), (6,)]
    (((columns, _),),) = writes["silver_map_images"]
    assert "raster_png" not in columns


def test_full_refresh_packs_maps_before_bucket_shuffle(
    spark, lot_dir, namespace, monkeypatch
):
    shuffled_dtypes, original = {}, storage._gathered

    def spy_shuffle(table, df):
        shuffled_dtypes[table] = dict(df.dtypes)
        return original(table, df)

    monkeypatch.setattr(storage, "_gathered", spy_shuffle)
    all_queries()["refresh_all_layers"](spark, lot_dir, namespace)
    assert shuffled_dtypes[WAFER_MAPS]["wafer_map"].startswith("struct<x:array<int>")
    assembled = assemble_wafermaps(Inputs(spark, lot_dir).points())
    stored = builders.collect_sorted_rows(
        namespace.read(WAFER_MAPS), "wafer_nr", "wafer_map"
    )
    assert stored == builders.collect_sorted_rows(assembled, "wafer_nr", "wafer_map")


def test_dies_with_colliding_sort_keys_are_not_merged(spark):
    x_coords = [None, *range(-4096 * 10, 4096 * 10, 4096)]
    rows = [
        builders.make_reading("W", x, -1, value)
        for value in (41.0, 40.0)
        for x in x_coords
    ]
    maps = assemble_maps_with_usable_dies(builders.points(spark, rows))
    assert builders.collect_sorted_rows(maps, "wafer_map.x", "wafer_map.rh") == [
        (x_coords, [41.0] * 21)
    ]


def test_upsert_shuffles_only_changed_rows(spark, namespace, writes, monkeypatch):
    table = storage.Table("notes", ("id",), "part")
    df = spark.range(100).selectExpr("id", "string(id % 2) AS part", "'old' AS note")
    namespace.materialize(table, df)
    monkeypatch.setattr(storage, "_SMALL_FILE_BYTES", 1_000, raising=False)
    changes = spark.range(98, 102).selectExpr(
        "id", "string(id % 2) AS part", "'new' AS note"
    )
    stored = namespace.upsert(table, changes)
    assert builders.collect_sorted_rows(stored.groupBy("note").count()) == [
        ("new", 4),
        ("old", 98),
    ]
    assert [len(files) for files in namespace.files(table).values()] == [2, 2]
    assert len(writes["notes"][-1]) == 1

    monkeypatch.setattr(storage, "_SMALL_FILE_BYTES", 1_000_000)
    assert namespace.upsert(table, changes).count() == 102
    assert [len(files) for files in namespace.files(table).values()] == [1, 1]


def test_map_assembly_partition_count_scales_with_input(spark, with_small_tasks):
    die_partitions, map_partitions = get_shuffle_partition_counts(
        with_small_tasks("assemble_wafermaps"), "wafer_nr"
    )
    assert die_partitions == map_partitions > session.get_parallelism(spark)


def test_readings_are_repartitioned_before_grouping_by_die(spark, with_small_tasks):
    (die_partitions,) = get_shuffle_partition_counts(
        with_small_tasks("wafer_stats"), "rh_measurement"
    )
    assert die_partitions > session.get_parallelism(spark)


def test_feature_partition_count_scales_with_input(spark, with_small_tasks, writes):
    with_small_tasks("gold_input_features")
    (columns, die_partitioning), (_, map_partitioning) = writes["gold_wafer_features"][
        -1
    ]
    assert "_groupingexpression" not in columns
    assert (
        width(die_partitioning)
        == width(map_partitioning)
        > session.get_parallelism(spark)
    )


def test_correlation_partition_count_scales_with_input(spark, with_small_tasks):
    die_partitions, site_partitions = get_shuffle_partition_counts(
        with_small_tasks("measurement_correlation"), "x"
    )
    assert die_partitions == site_partitions > session.get_parallelism(spark)


def test_map_coverage_partition_count_scales_with_input(spark, with_small_tasks):
    die_partitions, map_partitions = get_shuffle_partition_counts(
        with_small_tasks("map_coverage"), "wafer_nr"
    )
    assert die_partitions == map_partitions > session.get_parallelism(spark)
