"""Tests for the command-line interface."""

import pytest

from tests.builders import (
    LIMITS,
    RULES,
    day_offset,
    make_df,
    collect_sorted_rows,
    make_triangle_readings,
    write_inputs,
)
from waferline.cli import main
from waferline.plans.tables import INGEST_RATE, MAP_IMAGES, PREDICTIONS
from waferline.schema import PRODUCT_RULES_SCHEMA


@pytest.fixture
def job(namespace, tmp_path):
    rows = [
        *make_triangle_readings("old"),
        *make_triangle_readings("new", start=day_offset(40)),
    ]
    write_inputs(
        tmp_path, {"measurements": rows, "product_rules": RULES, "chip_limits": LIMITS}
    )
    return [
        f"--source={tmp_path}/measurements.parquet",
        f"--rules={tmp_path}/product_rules.parquet",
        f"--limits={tmp_path}/chip_limits.parquet",
        f"--namespace={namespace.name}",
        "--since=2026-02-01",
    ]


def test_update_then_backfill(namespace, job):
    main(["update", *job])
    assert collect_sorted_rows(namespace.read(MAP_IMAGES), "wafer_nr") == [("new",)]
    main(["backfill", *job])
    assert collect_sorted_rows(namespace.read(MAP_IMAGES), "wafer_nr") == [
        ("new",),
        ("old",),
    ]


def test_onboard_extends_the_rules(spark, namespace, job, tmp_path):
    make_df(spark, RULES[1:], PRODUCT_RULES_SCHEMA).write.parquet(
        f"{tmp_path}/fewer_rules"
    )
    new_rules = f"--new-rules={tmp_path}/product_rules.parquet"
    main(["onboard", *job, f"--rules={tmp_path}/fewer_rules", new_rules])
    assert collect_sorted_rows(namespace.read(MAP_IMAGES), "wafer_nr", "has_image") == [
        ("new", True)
    ]


def test_refresh_applies_scoring_options(namespace, job):
    main(["refresh", *job, "--threshold=8", "--model-version=TIGHT"])
    predictions = collect_sorted_rows(
        namespace.read(PREDICTIONS), "substrate_id", "wafer_status", "model_version"
    )
    assert predictions == [("new", "FAIL", "TIGHT")]


def test_queries_are_listed_and_run_by_name(spark, job, tmp_path, capsys):
    main(["list"])
    assert "lot_yield: Each lot's" in capsys.readouterr().out
    main(["query", "lot_yield", f"--data={tmp_path}", f"--output={tmp_path}/result"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"), "lot") == [
        ("new",),
        ("old",),
    ]


def test_streaming_query_resumes_in_same_namespace(namespace, job, tmp_path):
    for _ in range(2):
        main(
            [
                "query",
                "stream_ingest_rate",
                f"--data={tmp_path}",
                f"--namespace={namespace.name}",
            ]
        )
    assert collect_sorted_rows(namespace.read(INGEST_RATE), "row_count") == [(3,)] * 8
