"""Tests that image updates avoid redundant table scans. All wafers are synthetic."""

from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    CEDAR,
    LIMITS,
    NAN,
    day_offset,
    make_df,
    points,
    make_reading,
    collect_sorted_rows,
    make_triangle_readings,
)
from tests.test_growth import get_shuffles
from waferline.plans import maintenance, silver, tables
from waferline.schema import CHIP_LIMITS_SCHEMA, START_TIME_COL
from waferline.sources.namespace import Namespace


@contextmanager
def watched(module, name):
    with patch.object(module, name, wraps=getattr(module, name)) as spy:
        yield spy


def count_table_scans(df, table):
    return df._jdf.queryExecution().optimizedPlan().toString().count(f".{table.name}[")


def test_stale_image_detection_scans_image_table_once(spark, namespace, limits):
    silver.merge_points(namespace, points(spark, make_triangle_readings("A")))
    silver.update_images(namespace, limits)
    with watched(maintenance, "checkpoint") as maintenance_spy, watched(
        silver, "checkpoint"
    ) as silver_spy:
        maintenance.ingest_points(
            namespace, points(spark, make_triangle_readings("B")), limits
        )
    checkpointed = [
        call.args[0]
        for call in (*maintenance_spy.call_args_list, *silver_spy.call_args_list)
    ]
    assert sum(count_table_scans(df, tables.MAP_IMAGES) for df in checkpointed) == 1


def test_limits_are_read_once_for_all_steps(spark, namespace, inbox):
    inbox.deliver(LIMITS, CHIP_LIMITS_SCHEMA)
    silver.merge_points(namespace, points(spark, make_triangle_readings("A")))
    with watched(silver, "attach_chip_limits") as lookup_spy, watched(
        silver, "_image_rows"
    ) as render_spy:
        silver.update_images(namespace, spark.read.parquet(inbox.path))
    assert (
        lookup_spy.call_args.args[1].inputFiles()
        == render_spy.call_args.args[1].inputFiles()
        == []
    )
    assert collect_sorted_rows(namespace.read(tables.MAP_IMAGES), "has_image") == [
        (True,)
    ]


def test_skewed_buckets_render_in_balanced_partitions_without_sampling(
    spark, limits, monkeypatch
):
    namespace = Namespace.scratch(spark, buckets=16)
    sessions = ["large"] * 600 + [None, "S1", "S2", "S3"] * 50
    rows = [
        make_reading(f"W{n}", 0, 0, 1, measurement_session=name)
        for n, name in enumerate(sessions)
    ]
    silver.merge_points(namespace, points(spark, rows))
    monkeypatch.setattr(silver, "_IMAGES_PER_TASK", 100)
    with watched(silver, "_image_rows") as render_spy:
        silver.update_images(namespace, limits)

    repartitioned = render_spy.call_args.args[0]
    assert not any(
        "rangepartitioning" in partitioning
        for _, partitioning in get_shuffles(repartitioned)
    )
    partition_sizes = Counter(
        collect_sorted_rows(repartitioned, spark_partition_id())
    ).values()
    assert len(partition_sizes) == 8 and max(partition_sizes) < 130
    assert namespace.read(tables.MAP_IMAGES).count() == 800


def test_ingest_reports_edge_case_maps_starting_from_empty_tables(
    spark, namespace, limits
):
    def ingest(rows, chip_limits=limits):
        report = maintenance.ingest_points(namespace, points(spark, rows), chip_limits)
        return collect_sorted_rows(
            report, "wafer_nr", "outcome", "dies_before", "dies_after", "redrawn"
        )

    def get_null_wafer_image_timestamps():
        images = namespace.read(tables.MAP_IMAGES).filter("wafer_nr IS NULL")
        return collect_sorted_rows(images, "generated_at", START_TIME_COL)[0]

    silver.merge_points(namespace, points(spark, []))
    silver.update_images(namespace, limits)
    first_batch = [
        *make_triangle_readings(None, start=None, measurement_session=None),
        *make_triangle_readings("C", **CEDAR),
    ]
    assert ingest(first_batch * 2) == [
        ("C", "new", 0, 3, False),
        (None, "new", 0, 3, True),
    ]
    generated_at, _ = get_null_wafer_image_timestamps()
    assert ingest([]) == [
        ("C", "unchanged", 3, 3, False),
        (None, "unchanged", 3, 3, False),
    ]

    extended_limits = make_df(
        spark, [*LIMITS, LIMITS[0] | {"chip": "Cedar"}], CHIP_LIMITS_SCHEMA
    )
    report = ingest(
        [make_reading(None, 1, 1, NAN, measurement_session=None)], extended_limits
    )
    assert report == [("C", "unchanged", 3, 3, True), (None, "unchanged", 3, 4, False)]
    assert get_null_wafer_image_timestamps() == (generated_at, day_offset(0))
