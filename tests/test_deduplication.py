"""Tests that deduplication keeps task size bounded as batches grow. All readings are synthetic."""

import pytest

from tests.builders import NAN, day_offset, make_reading, collect_sorted_rows
from tests.faults import stopped_at
from tests.test_growth import get_shuffle_partition_counts
from waferline.operators.selection import project_points
from waferline.plans.tables import DISTINCT_READINGS
from waferline.schema import START_TIME_COL, VALUE_COL
from waferline.session import get_parallelism
from waferline.sources.namespace import Namespace
from waferline.streaming import readings, sizing


def deduplicate(namespace, inbox, rows):
    inbox.deliver(rows)
    readings.deduplicate_readings(namespace, project_points(inbox.stream()))
    return namespace.read(DISTINCT_READINGS)


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 4_000)


def test_partition_count_scales_with_batch_and_overlapping_history(
    spark, namespace, inbox, tiny_tasks, monkeypatch
):
    input_partitions, shuffle_partitions = [], []

    def spy_append_unseen(ns, table, batch, batch_id, original=readings.append_unseen):
        input_partitions.append(batch.rdd.getNumPartitions())
        original(ns, table, batch, batch_id)

    def spy_append_batch(ns, table, df, batch_id, original=Namespace.append_batch):
        shuffle_partitions.append(min(get_shuffle_partition_counts(df, "wafer_nr")))
        original(ns, table, df, batch_id)

    monkeypatch.setattr(readings, "append_unseen", spy_append_unseen)
    monkeypatch.setattr(Namespace, "append_batch", spy_append_batch)
    for count, start in (
        (1, day_offset(0)),
        (4_000, day_offset(0)),
        (1, day_offset(0)),
        (1, day_offset(1)),
    ):
        rows = [make_reading("A", n, 0, n, start) for n in range(count)]
        distinct = deduplicate(namespace, inbox, rows)

    first, large, late_duplicate, next_day = shuffle_partitions
    assert distinct.count() == 4_001
    assert (
        min(input_partitions[1], large, late_duplicate)
        > get_parallelism(spark)
        >= max(first, next_day)
    )


def test_deduplicates_edge_cases_when_partition_count_changes(
    namespace, inbox, tiny_tasks
):
    edge_cases = [
        make_reading(None, None, None, NAN, None),
        make_reading("A", 0, 0, None),
        make_reading("B", 0, 0, -0.0),
    ]
    duplicates = [
        make_reading("B", 0, 0, 0.0, ingested_at=day_offset(1, seconds=n))
        for n in range(3_000)
    ]
    for rows in (
        edge_cases * 2,
        [],
        [*edge_cases, *duplicates, make_reading("B", 0, 0, 1)],
    ):
        distinct = deduplicate(namespace, inbox, rows)
    actual = collect_sorted_rows(
        distinct,
        "wafer_nr",
        distinct[VALUE_COL].cast("string"),
        START_TIME_COL,
        "batch_id",
    )
    assert actual == [
        ("A", None, day_offset(0), "0"),
        ("B", "0.0", day_offset(0), "0"),
        ("B", "1.0", day_offset(0), "2"),
        (None, "NaN", None, "0"),
    ]


def test_session_config_is_restored_after_failure(spark, namespace, inbox):
    original_conf = spark.conf.getAll
    with stopped_at(Namespace, "append_batch"):
        deduplicate(namespace, inbox, [make_reading("A", 0, 0, 1)])
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("given", "used"), [("1m", 1 << 20), ("1g", sizing.FILE_BYTES_PER_TASK)]
)
def test_max_partition_bytes_is_capped_but_never_increased(spark, given, used):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(conf_key, given)
    with sizing.limit_input_partition_size(session):
        assert session.conf.get(conf_key) == str(used)
    assert session.conf.get(conf_key) == given
