"""Tests that pairing scans only stored readings that can form new pairs. All data is synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.builders import NAN, day_offset, make_reading, collect_sorted_rows
from tests.faults import delete_last_commit
from tests.test_incremental import list_data_files, unreadable
from waferline.operators.selection import project_points
from waferline.plans.tables import (
    DISTINCT_READINGS,
    PAIRING_READINGS,
    PROBE_FINAL_PAIRS,
)
from waferline.sources.namespace import Namespace
from waferline.streaming import readings
from waferline.streaming.history import filter_by_batch, get_start_dates


def probe(value, start, **changes):
    return make_reading("A", 0, 0, value, start, **changes)


def final(value, start, **changes):
    return probe(value, start, process="FinalTest", **changes)


@pytest.fixture
def pair(namespace, inbox):
    def run_pairing(*rows):
        inbox.deliver(rows)
        readings.pair_probe_and_final(namespace, project_points(inbox.stream()))
        return collect_sorted_rows(
            namespace.read(PROBE_FINAL_PAIRS), "batch_id", "value_shift"
        )

    return run_pairing


@pytest.fixture
def plans(monkeypatch):
    """Capture each pairing batch's physical plan and the total row count of its input files."""
    captured_plans = []

    def spy_append_batch(self, table, df, batch_id, original=Namespace.append_batch):
        if table is PROBE_FINAL_PAIRS:
            file_metadata = (
                pq.read_metadata(path.removeprefix("file://"))
                for path in df.inputFiles()
            )
            plan = df._jdf.queryExecution().executedPlan().toString()
            captured_plans.append(
                (plan, sum(metadata.num_rows for metadata in file_metadata))
            )
        original(self, table, df, batch_id)

    monkeypatch.setattr(Namespace, "append_batch", spy_append_batch)
    return captured_plans


def test_join_sides_are_scanned_separately_and_only_when_matches_are_possible(
    pair, plans
):
    pair(probe(1, day_offset(0)), probe(2, day_offset(0)), final(10, day_offset(0)))
    pair(probe(3, day_offset(0)))
    assert pair(probe(4, day_offset(1))) == [("0", 8), ("0", 9), ("1", 7)]
    assert [(plan.count("FileScan"), row_count) for plan, row_count in plans] == [
        (2, 3),
        (2, 2),
        (0, 0),
    ]


def test_get_start_dates_does_not_read_data_files(namespace, inbox):
    for start_times in (
        [day_offset(0)],
        [day_offset(2, microseconds=-1), day_offset(2), None],
    ):
        inbox.deliver(probe(1, start) for start in start_times)
        readings.deduplicate_readings(namespace, project_points(inbox.stream()))
    with unreadable(list_data_files(namespace, DISTINCT_READINGS)):
        dates = get_start_dates(filter_by_batch(namespace.read(DISTINCT_READINGS), 1))
    assert set(dates) == {day_offset(1).date(), day_offset(2).date(), None}


def test_join_side_is_broadcast_only_within_size_threshold(pair, plans, monkeypatch):
    pair(probe(1, day_offset(0)), final(10, day_offset(0)))
    monkeypatch.setattr(readings, "FILE_BYTES_PER_TASK", 100)
    assert pair(probe(2, day_offset(0))) == [("0", 9), ("1", 8)]
    assert ["Broadcast" in plan for plan, _ in plans] == [True, False]


def test_invalid_and_duplicate_readings_add_no_pairs(pair):
    invalid_rows = [
        row
        for make_row in (probe, final)
        for row in (
            make_row(NAN, day_offset(0)),
            make_row(None, day_offset(0)),
            make_row(5, None),
            make_row(5, day_offset(0), serial_number=None),
            make_row(5, day_offset(0), product=None),
        )
    ]
    assert pair(*invalid_rows, probe(5, day_offset(0), process=None)) == []
    rows = [
        probe(1, day_offset(0)),
        final(10, day_offset(30)),
        final(20, day_offset(30, microseconds=1)),
        *invalid_rows,
    ]
    assert pair(*rows, *rows) == pair(*rows) == [("1", 9)]


def test_pairing_resumes_from_legacy_history_with_both_sides_in_one_partition(
    namespace, pair, monkeypatch
):
    legacy_table = replace(
        PAIRING_READINGS, partition_value=DISTINCT_READINGS.partition_value
    )
    with monkeypatch.context() as patch:
        patch.setattr(readings, "PAIRING_READINGS", legacy_table)
        pair(probe(1, day_offset(0)), final(10, day_offset(0)))
    delete_last_commit(namespace, PROBE_FINAL_PAIRS)
    pairs = pair(
        probe(1, day_offset(0)), probe(2, day_offset(0)), final(20, day_offset(5))
    )
    assert pairs == [("0", 9), ("1", 8), ("1", 18), ("1", 19)]
    assert namespace.read(PAIRING_READINGS).count() == 4
