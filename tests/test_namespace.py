"""Tests for namespace tables: overwrites, upserts and failure recovery."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.builders import make_df, collect_sorted_rows
from tests.faults import stopped_at
from waferline.sources.namespace import BATCH_ID, Namespace, Table
from waferline.sources.scratch import get_scratch_dir

SCHEMA = {"name": "string", "amount": "int", "shelf": "string"}
PARTITIONED_TABLE = Table("shelved", ("name",), "shelf")
UNPARTITIONED_TABLE = Table("flat", ("name",))
SAMPLE_ROWS = [("a", 1, "top"), ("b", 2, "top"), ("c", 3, "it's/low"), (None, 4, "07")]


@pytest.fixture
def table_of(spark):
    return lambda rows: make_df(
        spark, (dict(zip(SCHEMA, row, strict=True)) for row in rows), SCHEMA
    )


@pytest.mark.parametrize("table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE])
def test_materialize_overwrites_existing_table(spark, namespace, table_of, table):
    namespace.materialize(table, table_of(SAMPLE_ROWS))
    namespace.materialize(table, namespace.read(table).filter("amount < 2"))
    assert (
        collect_sorted_rows(spark.sql(f"SELECT * FROM {namespace.name}.{table.name}"))
        == SAMPLE_ROWS[:1]
    )
    assert collect_sorted_rows(namespace.materialize(table, table_of([]))) == []


def test_failed_overwrite_preserves_existing_rows(namespace, table_of):
    namespace.materialize(UNPARTITIONED_TABLE, table_of(SAMPLE_ROWS))
    with pytest.raises(PySparkException, match="broken"):
        namespace.materialize(
            UNPARTITIONED_TABLE,
            table_of(SAMPLE_ROWS).filter(raise_error("broken").isNull()),
        )
    assert collect_sorted_rows(namespace.read(UNPARTITIONED_TABLE)) == SAMPLE_ROWS


@pytest.mark.parametrize("table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE])
def test_upsert_updates_inserts_and_moves_rows_across_partitions(
    spark, namespace, table_of, table
):
    changes = [("b", 20, "top"), ("c", 30, "top"), ("d", 5, "new"), (None, 40, "07")]
    for rows in (SAMPLE_ROWS, changes, changes, []):
        namespace.upsert(table, table_of(rows))
        catalog_rows = collect_sorted_rows(spark.table(namespace.full_name(table)))
        assert catalog_rows == (
            SAMPLE_ROWS if rows is SAMPLE_ROWS else [SAMPLE_ROWS[0], *changes]
        )


def test_upsert_rewrites_only_affected_partitions_and_cleans_up_staging(
    namespace, table_of
):
    original_files = set(
        namespace.materialize(PARTITIONED_TABLE, table_of(SAMPLE_ROWS)).inputFiles()
    )
    namespace.upsert(PARTITIONED_TABLE, table_of([("a", 10, "top")]))
    rewritten_files = original_files - set(
        namespace.read(PARTITIONED_TABLE).inputFiles()
    )
    assert {Path(file).parent.name for file in rewritten_files} == {"shelf=top"}
    assert (namespace.folder / "_staging" / PARTITIONED_TABLE.name).children() == []


@pytest.mark.parametrize("new_session", [False, True])
def test_upsert_recovers_from_interrupted_file_move(
    spark, namespace, table_of, new_session
):
    namespace.materialize(PARTITIONED_TABLE, table_of(SAMPLE_ROWS))
    with stopped_at(Namespace, "_move_files"):
        namespace.upsert(PARTITIONED_TABLE, table_of([("a", 10, "top")]))
    # Simulate the worst case: the old partition is deleted but its replacement is not yet in place.
    (namespace.folder / PARTITIONED_TABLE.name / "shelf=top").remove()
    if new_session:
        namespace = Namespace(spark, f"{namespace.name}_again", str(namespace.folder))
    assert collect_sorted_rows(namespace.read(PARTITIONED_TABLE)) == [
        ("a", 10, "top"),
        *SAMPLE_ROWS[1:],
    ]
    namespace.upsert(PARTITIONED_TABLE, table_of(SAMPLE_ROWS[:1]))
    assert collect_sorted_rows(namespace.read(PARTITIONED_TABLE)) == SAMPLE_ROWS


@pytest.mark.parametrize("table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE])
def test_interrupted_moves_do_not_lose_or_rewrite_staged_files(
    namespace, table_of, table
):
    namespace.materialize(table, table_of(SAMPLE_ROWS))
    changes = [("a", 10, "top"), ("c", 30, "it's/low")]
    with stopped_at(Namespace, "_move_files"):
        namespace.upsert(table, table_of(changes))
    staging_dir = Path(str(namespace.folder / "_staging").removeprefix("file:"))
    staged_inodes = {file.stat().st_ino for file in staging_dir.rglob("part-*")}
    with stopped_at(Namespace, "_move_files", after=True):
        namespace.read(table)
    assert collect_sorted_rows(namespace.read(table)) == [
        changes[0],
        SAMPLE_ROWS[1],
        changes[1],
        SAMPLE_ROWS[3],
    ]
    assert staged_inodes < {
        file.stat().st_ino for file in (staging_dir.parent / table.name).rglob("part-*")
    }


def test_description_persists_after_overwrite_and_catalog_reregistration(
    spark, namespace, table_of
):
    table = Table("told", description="What's in stock")
    for _ in range(2):
        namespace.materialize(table, table_of(SAMPLE_ROWS))
    reopened = Namespace(spark, f"{namespace.name}_again", str(namespace.folder))
    for ns in (namespace, reopened):
        assert collect_sorted_rows(ns.read(table)) == SAMPLE_ROWS
        assert (
            spark.catalog.getTable(ns.full_name(table)).description == table.description
        )


def test_append_batch_is_idempotent_on_replay(namespace, table_of):
    log_table = Table("log", partition=BATCH_ID)
    for batch_id, rows in (
        (0, SAMPLE_ROWS[:1]),
        (0, SAMPLE_ROWS[:1]),
        (1, []),
        (2, SAMPLE_ROWS[1:]),
        (2, SAMPLE_ROWS[1:]),
    ):
        namespace.append_batch(log_table, table_of(rows), batch_id)
    assert collect_sorted_rows(namespace.read(log_table), *SCHEMA) == SAMPLE_ROWS


def test_unregistered_tables_are_discovered_from_storage(spark, table_of, tmp_path):
    location = str(tmp_path / "wafer data%41")
    Namespace(spark, "first_session", location).materialize(
        PARTITIONED_TABLE, table_of(SAMPLE_ROWS)
    )
    assert (
        collect_sorted_rows(
            Namespace(spark, "spark_catalog.second_session", location).read(
                PARTITIONED_TABLE
            )
        )
        == SAMPLE_ROWS
    )
    with pytest.raises(ValueError, match="already exists"):
        Namespace(spark, "first_session", str(tmp_path / "elsewhere"))


def test_externally_written_data_is_never_overwritten(namespace, table_of):
    table_of(SAMPLE_ROWS).write.parquet(
        str(namespace.folder / UNPARTITIONED_TABLE.name)
    )
    with pytest.raises(FileExistsError):
        namespace.materialize(UNPARTITIONED_TABLE, table_of([]))


def test_namespaces_are_isolated(spark, namespace, table_of):
    namespace.materialize(UNPARTITIONED_TABLE, table_of(SAMPLE_ROWS))
    with pytest.raises(LookupError):
        Namespace.scratch(spark).read(UNPARTITIONED_TABLE)
    with pytest.raises(ValueError, match="not a namespace"):
        Namespace(spark, "two words")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    context = Mock(**{"getCheckpointDir.return_value": "file:/elsewhere/1"})
    session = Mock(sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc)
    session.conf = {"spark.checkpoint.dir": str(tmp_path)}
    get_scratch_dir(session)
    context.setCheckpointDir.assert_called_once_with(str(tmp_path))


def test_upsert_evaluates_changes_derived_from_target_table_once(spark, namespace):
    table = Table("counters", ("id",), "part")
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    initial_df = spark.range(10).selectExpr("id", "0 AS n", "string(id % 2) AS part")
    updates_df = (
        namespace.materialize(table, initial_df)
        .filter("id < 4")
        .selectExpr("id", "1 AS n", "part")
    )
    assert (
        namespace.upsert(
            table, updates_df.mapInArrow(count_rows, updates_df.schema)
        ).count()
        == 10
    )
    assert namespace.read(table).filter("n = 1").count() == 4
    assert row_counter.value == 4
