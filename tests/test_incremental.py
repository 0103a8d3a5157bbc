"""Tests that the cost of an incremental update is proportional to the changed data.

Files that a job should skip are deliberately corrupted, so that reading one fails the test.
"""

import re
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.builders import (
    day_offset,
    points,
    make_reading,
    collect_sorted_rows,
    make_triangle_readings,
)
from waferline.operators import ordering
from waferline.operators.maps import assemble_wafermaps
from waferline.operators.retests import retest_repeatability
from waferline.operators.scoring import build_normalized_wafermaps
from waferline.operators.selection import project_points
from waferline.plans import silver, tables
from waferline.plans.refresh import refresh_layers
from waferline.sources.namespace import Namespace
from waferline.streaming import monitoring, readings
from waferline.streaming.silver_update import update_silver


def list_data_files(namespace, table):
    return sorted(
        Path(str(namespace.folder / table.name).removeprefix("file:")).glob("*/part-*")
    )


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files to verify that the block neither reads nor rewrites them."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file in contents:
        file.write_bytes(b"corrupted")
    yield
    for file, content in contents.items():
        assert file.read_bytes() == b"corrupted"
        file.write_bytes(content)


def test_late_die_touches_only_one_bucket_of_maps_images_and_spreads(
    spark, inbox, rules, limits
):
    namespace = Namespace.scratch(spark, buckets=8)
    bucketed_tables = (tables.WAFER_MAPS, tables.MAP_IMAGES, tables.RUNNING_SPREADS)

    def run_update(ns):
        update_silver(ns, inbox.path, rules, limits)
        monitoring.raise_fail_alerts(ns, project_points(inbox.stream()))

    runs = (
        make_triangle_readings(
            f"W{n}", start=day_offset(4 * n), measurement_session=f"S{n}"
        )
        for n in range(24)
    )
    inbox.deliver(row for run in runs for row in run)
    run_update(namespace)
    (bucket,) = (
        namespace.read(tables.WAFER_MAPS)
        .filter("wafer_nr = 'W3'")
        .select("bucket")
        .first()
    )
    inbox.deliver(
        [
            make_reading(
                "W3",
                2,
                9,
                60,
                day_offset(1),
                measurement_session="S3",
                ingested_at=day_offset(99),
            )
        ]
    )
    files = (
        file for table in bucketed_tables for file in list_data_files(namespace, table)
    )
    with unreadable(file for file in files if file.parent.name != f"bucket={bucket}"):
        run_update(Namespace(spark, namespace.name, buckets=5))
    counts = collect_sorted_rows(
        namespace.read(tables.MAP_IMAGES), "measurement_count", "wafer_nr"
    )
    assert (len(counts), counts[-2][0], counts[-1]) == (24, 3, (4, "W3"))
    assert collect_sorted_rows(namespace.read(tables.FAIL_ALERTS), "wafer_nr") == [
        ("W3",)
    ]


@pytest.mark.parametrize("pairing", [False, True])
def test_late_row_scans_only_required_date_partitions(namespace, inbox, pairing):
    job = readings.pair_probe_and_final if pairing else readings.deduplicate_readings
    history_table = tables.PAIRING_READINGS if pairing else tables.DISTINCT_READINGS
    probe_readings = [make_reading("A", 0, 0, n, day_offset(n)) for n in (0, 40, 80)]
    final_readings = [
        make_reading("A", 0, 0, n, day_offset(n), process="FinalTest") for n in (30, 45)
    ]
    inbox.deliver([*probe_readings, *final_readings])
    job(namespace, project_points(inbox.stream()))
    inbox.deliver(
        [
            probe_readings[0],
            make_reading("A", 0, 0, 1, day_offset(0)),
            probe_readings[2],
        ]
    )
    with unreadable(
        file
        for file in list_data_files(namespace, history_table)
        if "2026-02" in file.parent.name
    ):
        job(namespace, project_points(inbox.stream()))
    assert namespace.read(history_table).count() == 6
    if pairing:
        pairs = namespace.read(tables.PROBE_FINAL_PAIRS)
        assert collect_sorted_rows(pairs, "batch_id", "value_shift") == [
            ("0", 5),
            ("0", 30),
            ("1", 29),
        ]


def test_feature_plan_has_one_scan_and_no_join(inbox):
    inbox.deliver(make_triangle_readings("A"))
    features = build_normalized_wafermaps(project_points(inbox.snapshot()))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert re.findall("FileScan|Join|Exchange", plan) == [
        "Exchange",
        "Exchange",
        "FileScan",
    ]


def test_refresh_finishes_reading_source_before_writing(
    namespace, inbox, rules, limits
):
    def corrupt_source_then_map_rows(maps, original=silver.map_rows):
        (inbox.folder / "0.parquet").write_bytes(b"corrupted")
        return original(maps)

    inbox.deliver(make_triangle_readings("A"))
    with patch.object(silver, "map_rows", corrupt_source_then_map_rows):
        refresh_layers(namespace, inbox.path, rules, limits)
    assert collect_sorted_rows(namespace.read(tables.DAILY_SUMMARY), "passed") == [(1,)]


def test_retest_numbering_checkpoint_excludes_die_arrays(spark):
    maps = assemble_wafermaps(
        points(
            spark,
            [
                *make_triangle_readings("A"),
                *make_triangle_readings("A", measurement_series="R2"),
            ],
        )
    )
    with patch.object(
        ordering, "checkpoint", wraps=ordering.checkpoint
    ) as checkpoint_spy:
        assert collect_sorted_rows(retest_repeatability(maps), "shared_dies") == [(3,)]
    assert "array" not in checkpoint_spy.call_args.args[0].schema.simpleString()
