"""Tests that streaming results are independent of batch boundaries, failures and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NAN,
    day_offset,
    make_feature,
    make_df,
    make_reading,
    collect_sorted_rows,
    make_triangle_readings,
)
from tests.comparison import assert_same_rows, run_sql
from tests.faults import delete_last_commit, stopped_at
from waferline.operators.maps import explode_wafermaps
from waferline.operators.selection import (
    project_points,
    select_points,
    filter_usable_points,
)
from waferline.plans import tables
from waferline.queries.statements import load_statement
from waferline.schema import MEASUREMENTS, START_TIME_COL, WAFER_FEATURES_SCHEMA
from waferline.settings import Selection
from waferline.sources.namespace import Namespace, Table
from waferline.sources.readers import scan_stream
from waferline.streaming import maps, monitoring, readings, scoring, strict
from waferline.streaming.sinks import append_stream


def usable(stream, rules):
    return filter_usable_points(select_points(stream, rules))


def matching(stream, rules):
    return select_points(stream, rules, Selection(process=None, earliest_start=None))


def everything(stream, _):
    return stream


# Reference SQL statement name -> (streaming job, input filter, output table).
JOBS = {
    "silver_map_entries": (maps.stream_wafermaps, select_points, tables.WAFER_MAPS),
    "stream_wafer_status": (maps.stream_wafer_status, usable, tables.WAFER_STATUS),
    "stream_deduplicate": (
        readings.deduplicate_readings,
        select_points,
        tables.DISTINCT_READINGS,
    ),
    "stream_probe_final_pairs": (
        readings.pair_probe_and_final,
        matching,
        tables.PROBE_FINAL_PAIRS,
    ),
    "stream_fail_alerts": (monitoring.raise_fail_alerts, usable, tables.FAIL_ALERTS),
    "stream_ingest_rate": (
        monitoring.monitor_ingest_rate,
        everything,
        tables.INGEST_RATE,
    ),
    "stream_arrival_bursts": (
        monitoring.track_arrival_bursts,
        everything,
        tables.ARRIVAL_BURSTS,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unchanged_by_restarts_and_replay(
    spark, namespace, inbox, odd_dir, name
):
    job, input_filter, table = JOBS[name]
    rules = spark.read.parquet(f"{odd_dir}/product_rules.parquet")
    rng, batches = random.Random(0), ([], [])
    for row in pq.read_table(f"{odd_dir}/measurements.parquet").to_pylist():
        requires_order = job is monitoring.raise_fail_alerts
        batches[
            row["ingested_at"] > day_offset(50) if requires_order else rng.randrange(2)
        ].append(row)
    for batch in batches:
        inbox.deliver(batch)
        job(namespace, input_filter(inbox.stream(), rules))
    delete_last_commit(namespace, table)
    job(namespace, input_filter(inbox.stream(), rules))

    expected = run_sql(load_statement(name), odd_dir)
    result_df = namespace.read(table)
    if table is tables.WAFER_MAPS:
        result_df = explode_wafermaps(result_df, *result_df.drop("wafer_map").columns)
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)


def test_streams_catalog_table_in_micro_batches(spark, namespace, rules):
    source = f"{namespace.name}.measurements"
    for row in make_triangle_readings("A"):
        make_df(spark, [row]).write.mode("append").saveAsTable(source)
    stream = scan_stream(spark, source, MEASUREMENTS, files_per_batch=2)
    maps.stream_wafermaps(namespace, select_points(stream, rules))
    assert collect_sorted_rows(
        namespace.read(tables.WAFER_MAPS), "wafer_nr", "measurement_count"
    ) == [("A", 3)]


def test_runs_at_watermark_drop_late_rows_and_keep_no_state(spark, namespace, inbox):
    after_watermark = day_offset(0, seconds=1)
    batches = [
        [
            make_reading("A", 0, 0, 1),
            make_reading("B", 0, 0, 1, after_watermark),
            make_reading("C", 0, 0, 1, day_offset(30)),
        ],
        [make_reading("A", 1, 0, 20), make_reading("B", 1, 0, 20, after_watermark)],
        [make_reading("D", 0, 0, 1, day_offset(31))],
    ]
    closed_snapshots = []
    for rows in batches:
        inbox.deliver(rows)
        with stopped_at(Namespace, "upsert", after=True):
            maps.stream_wafermaps_bounded(namespace, project_points(inbox.stream()))
        maps.stream_wafermaps_bounded(namespace, project_points(inbox.stream()))
        maps.stream_closed_maps(namespace, project_points(inbox.stream()))
        closed_snapshots.append(
            collect_sorted_rows(
                namespace.read(tables.CLOSED_MAPS), "wafer_nr", "wafer_status"
            )
        )

    counts = collect_sorted_rows(
        namespace.read(tables.BOUNDED_MAPS), "wafer_nr", "measurement_count"
    )
    assert counts == [("A", 1), ("B", 2), ("C", 1), ("D", 1)]
    assert closed_snapshots == [
        [("A", "PASS")],
        [("A", "PASS")],
        [("A", "PASS"), ("B", "FAIL")],
    ]
    checkpoint_dir = namespace.folder / "_progress" / tables.CLOSED_MAPS.name
    assert not (checkpoint_dir / "state").exists()


@pytest.mark.parametrize("one_run", [False, True])
def test_runs_close_with_microsecond_precision_regardless_of_restarts(
    spark, namespace, inbox, one_run
):
    def run_closed_maps_job():
        stream = scan_stream(spark, inbox.path, MEASUREMENTS, files_per_batch=1)
        maps.stream_closed_maps(namespace, project_points(stream))

    at_watermark, after_watermark, max_event_time = (
        day_offset(n, microseconds=us) for n, us in ((0, 500), (0, 501), (30, 500))
    )
    initial_rows = [
        make_reading(*row)
        for row in (("A", 0, 0, 1, at_watermark), ("B", 0, 0, 1, after_watermark))
    ]
    for rows in (
        [*initial_rows, make_reading("C", 0, 0, 1, max_event_time)],
        [make_reading("A", 1, 0, 20, at_watermark)],
    ):
        inbox.deliver(rows)
        if not one_run:
            run_closed_maps_job()
    run_closed_maps_job()
    delete_last_commit(namespace, tables.CLOSED_MAPS)
    run_closed_maps_job()
    closed_df = namespace.read(tables.CLOSED_MAPS)
    assert collect_sorted_rows(
        closed_df, "wafer_nr", "measurement_count", "wafer_status"
    ) == [("A", 1, "PASS")]


@pytest.mark.parametrize(
    ("fifth_day", "refused"), [(70, True), (41, True), (None, False)]
)
def test_out_of_order_rows_raise_only_when_alerts_are_affected(
    namespace, inbox, fifth_day, refused
):
    def process_batch(*values_by_day):
        inbox.deliver(
            make_reading("A", 0, 0, value, ingested_at=day_offset(n))
            for n, value in values_by_day
        )
        monitoring.raise_fail_alerts(
            namespace, filter_usable_points(project_points(inbox.stream()))
        )

    process_batch((1, 40), (5, fifth_day))
    if refused:
        with pytest.raises(StreamingQueryException, match="out of order"):
            process_batch((2, 55))
    else:
        process_batch((0, 41), (2, 55))
        assert collect_sorted_rows(
            namespace.read(tables.FAIL_ALERTS), "alert_at", "spread"
        ) == [(day_offset(2), 15)]


def test_late_duplicate_quarantines_map_but_replay_does_not(spark, namespace, inbox):
    def run_strict_job(target_namespace=namespace, **options):
        strict.stream_strict_maps(
            target_namespace, project_points(inbox.stream()), **options
        )

    inbox.deliver(
        [
            *make_triangle_readings("A"),
            make_reading("A", None, 0, NAN),
            *make_triangle_readings(None),
        ]
    )
    with stopped_at(Namespace, "upsert", after=True):
        run_strict_job()
    run_strict_job()
    assert collect_sorted_rows(
        namespace.read(tables.STRICT_MAPS), "measurement_count"
    ) == [(3,), (4,)]
    duplicates = ((10, 4, 9), (None, 0, 8), (14, 0, 8))
    inbox.deliver(
        make_reading("A", x, y, 1, ingested_at=day_offset(n)) for x, y, n in duplicates
    )
    run_strict_job()
    assert collect_sorted_rows(namespace.read(tables.STRICT_MAPS), "wafer_map.rh") == [
        ([40, 48, 44],)
    ]
    assert (
        collect_sorted_rows(namespace.read(tables.STRICT_QUARANTINE), "wafer_nr")
        == [("A",)] * 7
    )
    assert [
        row[5:-1] for row in collect_sorted_rows(namespace.read(tables.STRICT_OUTCOMES))
    ] == [
        ("quarantined", day_offset(8), 14, 0, 7, 135),
        ("accepted", None, None, None, 3, 132),
    ]
    with pytest.raises(StreamingQueryException, match="'repeat_x': 14"):
        run_strict_job(Namespace.scratch(spark), quarantine=False)


def test_validation_is_exactly_once_after_failure_between_writes(
    namespace, inbox, limits
):
    def run_validation_job():
        readings.validate_readings(namespace, project_points(inbox.stream()), limits)

    inbox.deliver([*make_triangle_readings("A"), make_reading("A", 99, 0, 1)])
    run_validation_job()
    inbox.deliver([*make_triangle_readings("B"), make_reading("B", 0, 0, None)])
    with stopped_at(Namespace, "append_batch", after=True):
        run_validation_job()
    run_validation_job()
    assert (
        collect_sorted_rows(namespace.read(tables.VALID_READINGS), "wafer_nr")
        == [("A",)] * 3 + [("B",)] * 3
    )
    rejected = collect_sorted_rows(
        namespace.read(tables.REJECTED_READINGS), "wafer_nr", "reason"
    )
    assert rejected == [("A", "off_grid"), ("B", "no_value")]


def test_alert_is_recovered_after_failure_and_never_updated(namespace, inbox):
    def run_alert_job():
        monitoring.raise_fail_alerts(namespace, project_points(inbox.stream()))

    def make_batch(*values_by_day):
        return [
            make_reading(None, 0, 0, value, ingested_at=day_offset(n))
            for n, value in values_by_day
        ]

    inbox.deliver(make_batch((1, 40), (1, 40)))
    run_alert_job()
    inbox.deliver(make_batch((2, 49), (3, 50), (3, 45), (4, 70)))
    with stopped_at(Namespace, "append_batch"):
        run_alert_job()
    inbox.deliver(make_batch((5, 0)))
    run_alert_job()
    alerts_df = namespace.read(tables.FAIL_ALERTS)
    assert collect_sorted_rows(alerts_df, "alert_at", "readings_so_far", "spread") == [
        (day_offset(3), 5, 10)
    ]


def test_late_file_merges_adjacent_bursts(namespace, inbox):
    def ingest_and_collect_bursts(*timestamps):
        inbox.deliver(
            make_reading("A", 0, 0, 1, ingested_at=timestamp)
            for timestamp in timestamps
        )
        monitoring.track_arrival_bursts(namespace, inbox.stream())
        return collect_sorted_rows(
            namespace.read(tables.ARRIVAL_BURSTS), "first_at", "last_at", "row_count"
        )

    burst_start = day_offset(3, hours=23)
    burst_end = day_offset(4, hours=3)
    after_gap = day_offset(4, hours=5, microseconds=1)
    assert len(ingest_and_collect_bursts(burst_start, burst_end, after_gap)) == 3
    assert ingest_and_collect_bursts(day_offset(4, hours=1)) == [
        (burst_start, burst_end, 3),
        (after_gap, after_gap, 1),
    ]


def test_summary_ignores_late_duplicates(namespace, inbox):
    undated = make_feature(2, 0, 50, **{START_TIME_COL: None})
    for rows in (
        [make_feature(1, 45, 50), undated],
        [make_feature(3, 40, 50), undated, make_feature(1, 45, 50)],
    ):
        inbox.deliver(rows, WAFER_FEATURES_SCHEMA)
        scoring.summarize_records(namespace, inbox.stream(WAFER_FEATURES_SCHEMA))
    delete_last_commit(namespace, tables.LIVE_SUMMARY)
    scoring.summarize_records(namespace, inbox.stream(WAFER_FEATURES_SCHEMA))
    summary = collect_sorted_rows(namespace.read(tables.LIVE_SUMMARY))
    assert summary == [(day_offset(0).date(), 2, 1, 1, 85), (None, 1, 0, 1, 0)]


def test_read_ignores_uncommitted_files(namespace, inbox):
    table = Table("copy")
    inbox.deliver(make_triangle_readings("A"))
    append_stream(namespace, table, inbox.stream())
    table_dir = str(namespace.folder / table.name).removeprefix("file:")
    pq.write_table(
        namespace.read(table).toArrow(), f"{table_dir}/part-unfinished.parquet"
    )
    assert namespace.read(table).count() == 3


def test_probe_reading_arriving_after_final_test_is_paired_once(namespace, inbox):
    final = make_reading("A", 0, 0, 41, day_offset(30), process="FinalTest")
    probe = make_reading("A", 0, 0, 40)
    for rows in ([final], [], [probe, probe], [final, probe]):
        inbox.deliver(rows)
        readings.pair_probe_and_final(namespace, project_points(inbox.stream()))
    assert collect_sorted_rows(
        namespace.read(tables.PROBE_FINAL_PAIRS), "value_shift"
    ) == [(1,)]
