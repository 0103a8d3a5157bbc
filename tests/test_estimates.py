"""Tests comparing approximate query results with exact results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, count, count_distinct, sort_array

from tests.builders import collect_sorted_rows
from waferline.functions.instants import utc_date, utc_month
from waferline.functions.numeric import is_finite
from waferline.operators.joins import join_null_safe
from waferline.operators.normalize import center_by_median
from waferline.operators.signatures import ZONES, compute_map_signatures
from waferline.operators.similarity import find_approximate_neighbours
from waferline.queries import estimates, patterns
from waferline.queries.inputs import Inputs
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL


@pytest.fixture(params=["odd", "larger"])
def inputs(request, spark, odd_dir, data_root):
    return Inputs(
        spark, odd_dir if request.param == "odd" else str(data_root / "sf0.01")
    )


def assert_quantiles(result, df, key_cols, value_col, count_col, quantiles, rank_error):
    groups = df.groupBy(*key_cols).agg(
        sort_array(collect_list(value_col)).alias("ordered")
    )
    for group in join_null_safe(result, groups, key_cols, "full").collect():
        ordered = np.array(group.ordered)
        assert group[count_col] == len(ordered)
        for name, quantile in quantiles.items():
            ranks = np.flatnonzero(ordered == group[name]) + 1
            assert (
                np.abs(ranks - quantile * len(ordered)).min()
                <= rank_error * len(ordered) + 1
            )


def test_map_quantiles(inputs):
    result = estimates.approx_map_medians(inputs.spark, inputs.folder)
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    assert_quantiles(result, inputs.dies(), MAP_KEY, VALUE_COL, "dies", quantiles, 0.01)


def test_global_bounds(inputs):
    result = estimates.approx_global_bounds(inputs.spark, inputs.folder)
    maps = inputs.maps()
    dies = center_by_median(maps)
    quantiles = {"vmin": 0.005, "vmax": 0.995}
    assert_quantiles(result, dies, ["chip"], "centered_value", "dies", quantiles, 0.001)
    assert collect_sorted_rows(result, "chip", "maps") == collect_sorted_rows(
        maps.groupBy("chip").count()
    )


def test_daily_quantiles(inputs):
    result = estimates.approx_daily_quantiles(inputs.spark, inputs.folder)
    df = inputs.table("measurements").where(is_finite(col("value_real")))
    df = df.withColumn("run_date", utc_date(START_TIME_COL))
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    assert_quantiles(
        result, df, result.columns[:4], "value_real", "readings", quantiles, 0.002
    )


def test_distinct_counts(inputs):
    measurements = inputs.table("measurements").dropna(subset=START_TIME_COL)
    df = measurements.withColumn("run_month", utc_month(START_TIME_COL))
    counts = [
        count("*"),
        *map(count_distinct, ("input_substrate_name", "serial_number")),
    ]
    grains = {"month": ["product", "run_month"], "product": ["product"], "all": []}
    exact = {
        (grain, *row[: len(key)], *[None] * (2 - len(key))): row[len(key) :]
        for grain, key in grains.items()
        for row in df.groupBy(*key).agg(*counts).collect()
    }
    result = estimates.approx_distinct_counts(inputs.spark, inputs.folder).collect()
    assert len(result) == len(exact)
    for row in result:
        assert row.row_count == exact[row[:3]][0]
        assert row[4:] == pytest.approx(exact[row[:3]][1:], rel=0.05)


def compute_recall(neighbours, signatures):
    """Validate the neighbours against brute-force distances and return recall@5."""
    maps = signatures.toPandas().set_index("map_id")
    matches = neighbours.toPandas().sort_values("neighbour_rank")
    matches = dict(list(matches.groupby("map_id")))
    hits = []
    for _, chip_maps in maps.groupby("chip"):
        vectors = np.stack(chip_maps.signature)
        for map_id, vector in zip(chip_maps.index, vectors, strict=True):
            if len(chip_maps) == 1:
                assert map_id not in matches
                continue
            rows = matches[map_id]
            distances = np.linalg.norm(vectors - vector, axis=1)
            k = min(5, len(chip_maps) - 1)
            assert list(rows.neighbour_rank) == list(range(1, k + 1))
            assert len(set(rows.neighbour_id) & set(chip_maps.index) - {map_id}) == k
            assert rows.signature_distance.is_monotonic_increasing
            exact_distances = distances[chip_maps.index.get_indexer(rows.neighbour_id)]
            np.testing.assert_allclose(
                rows.signature_distance, exact_distances, atol=1e-9
            )
            hits.extend(exact_distances <= np.sort(distances)[k])
    return np.mean(hits)


def test_neighbour_search_is_exact_for_small_archive(inputs):
    signatures = compute_map_signatures(
        inputs.archive(), inputs.limits(), ["map_id", "chip"]
    )
    assert (
        compute_recall(
            patterns.approx_similar_maps(inputs.spark, inputs.folder), signatures
        )
        == 1
    )


def test_neighbour_recall_with_many_blocks_and_duplicate_signatures(spark):
    rng, size = np.random.default_rng(0), 1500
    centroids = rng.normal(size=(6, ZONES))[rng.integers(6, size=size)]
    vectors = centroids * rng.random((size, 1)) + rng.normal(0, 0.1, (size, ZONES))
    vectors[::3] = 0
    chips = ["Birch"] * 3 + ["Cedar"] + ["Alder"] * (size - 4)
    table = pa.table({"map_id": range(size), "chip": chips, "signature": list(vectors)})
    signatures = spark.createDataFrame(table)
    assert (
        compute_recall(
            find_approximate_neighbours(signatures, block_rows=100), signatures
        )
        >= 0.85
    )


def test_approx_similar_maps_meets_recall_target_with_many_blocks(spark, data_root):
    folder = str(data_root / "sf0.1")
    inputs = Inputs(spark, folder)
    maps = compute_map_signatures(
        inputs.archive(), inputs.limits(), ["map_id", "chip"]
    ).toPandas()
    kth_distances = {}
    for _, chip_maps in maps.groupby("chip"):
        vectors = np.stack(chip_maps.signature)
        distances = np.sort(np.linalg.norm(vectors[:, None] - vectors, axis=2))
        kth_distances |= dict(
            zip(chip_maps.map_id, distances[:, :6].max(axis=1), strict=True)
        )
    assert maps.chip.value_counts().max() > 3 * 60
    matches = patterns.approx_similar_maps(spark, folder, block_rows=60).toPandas()
    assert (
        matches.signature_distance <= matches.map_id.map(kth_distances) + 1e-9
    ).mean() >= 0.8
    assert matches.groupby("map_id").neighbour_id.nunique().to_dict() == dict.fromkeys(
        kth_distances, 5
    )
