"""Tests for the machine learning jobs, evaluated on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import (
    LIMITS,
    RULES,
    day_offset,
    make_edge_case_rows,
    collect_sorted_rows,
    make_triangle_readings,
    write_inputs,
)
from tests.faults import stopped_at
from waferline.models.classifier import MIN_DIES, DefectClassifier, classify_stored_maps
from waferline.models.final_test import fit_resistant_line
from waferline.models.image_features import extract_image_features
from waferline.operators.images import rasterize_wafermaps
from waferline.operators.joins import join_null_safe
from waferline.operators.maps import clean_wafermaps
from waferline.operators.signatures import compute_map_signatures
from waferline.plans import learning as jobs
from waferline.plans.tables import (
    DEFECT_PREDICTIONS,
    LIVE_DEFECT_PREDICTIONS,
    PATTERN_COMPONENTS,
    PATTERN_CLUSTERS,
)
from waferline.queries import learning, streams
from waferline.queries.inputs import Inputs
from waferline.queries.learning import TRAIN_BEFORE
from waferline.schema import MAP_KEY, STORED_MAPS_SCHEMA
from waferline.sources.namespace import Namespace
from waferline.sources.scratch import checkpoint
from waferline.streaming.scoring import classify_arriving_maps


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def medium(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def signatures(medium):
    return checkpoint(compute_map_signatures(medium.maps(), medium.limits()))


@pytest.fixture(scope="module")
def unlabelled_dir(tmp_path_factory):
    """Return an input directory with readings for two identical maps and no training labels."""
    input_dir = tmp_path_factory.mktemp("unlabelled")
    tables = {
        "measurements": [
            *make_triangle_readings("A"),
            *make_triangle_readings("B", start=day_offset(100)),
        ],
        "product_rules": RULES,
        "chip_limits": LIMITS,
        "stored_maps": make_edge_case_rows()["stored_maps"],
    }
    write_inputs(input_dir, tables)
    return str(input_dir)


def test_defect_classifier_generalizes_to_held_out_wafers(spark, large_dir, namespace):
    maps = learning.classify_defects(
        spark, large_dir, namespace, version="V7"
    ).toPandas()
    assert jobs.has_model(namespace, "V7")
    assert set(
        collect_sorted_rows(namespace.read(DEFECT_PREDICTIONS), "model_version")
    ) == {("V7",)}
    test = maps[maps.data_split == "test"]
    assert (test.predicted_class == test.reviewed_class).mean() > 0.8
    assert maps.confidence.between(0, 1).all()
    assert set(maps.predicted_class) <= set(
        maps[maps.data_split == "train"].reviewed_class
    )
    assert (maps.reviewed_class.isna() == (maps.data_split == "unlabelled")).all()


def test_image_model_generalizes_to_held_out_wafers(spark, namespace, large_dir):
    inputs = Inputs(spark, large_dir)
    maps = checkpoint(inputs.maps())
    limits = inputs.limits()
    labels = inputs.labels()
    is_train = col("labeled_at") < lit(TRAIN_BEFORE)
    model = jobs.train_image_model(
        namespace, maps, limits, labels.where(is_train), "V1"
    )
    images = rasterize_wafermaps(
        maps.join(labels.where(~is_train), "wafer_nr"), limits, MAP_KEY
    )
    test = model.predict(
        extract_image_features(images, [*MAP_KEY, "defect_class"])
    ).toPandas()
    assert (test.predicted_class == test.defect_class).mean() > 0.7


def test_every_stored_image_is_classified_and_scored(spark, odd_dir):
    scored = learning.infer_image_model(spark, odd_dir).toPandas()
    assert len(scored) == Inputs(spark, odd_dir).table("stored_maps").count()
    assert (scored.predicted_class.notna() == scored.has_image).all()
    assert (scored.quality_score.between(0, 100) == scored.has_image).all()


def test_stored_image_predictions_beat_baseline_on_test_split(spark, large_dir):
    scored = learning.infer_image_model(spark, large_dir).toPandas()
    assert (scored.reviewed_class.isna() == (scored.data_split == "unlabelled")).all()
    test = scored[scored.has_image & (scored.data_split == "test")]
    baseline_accuracy = test.reviewed_class.value_counts(normalize=True).max()
    assert (
        test.predicted_class == test.reviewed_class
    ).mean() > baseline_accuracy + 0.25
    scores = test.quality_score.to_numpy()
    is_defect_free = test.reviewed_class == "none"
    assert (scores[is_defect_free, None] > scores[~is_defect_free]).mean() > 0.8


def test_classification_resumes_after_model_is_saved(spark, unlabelled_dir, namespace):
    with stopped_at(Namespace, "materialize"):
        learning.classify_defects(spark, unlabelled_dir, namespace)
    assert jobs.has_model(namespace, learning.DEFECT_MODEL)
    assert learning.classify_defects(spark, unlabelled_dir, namespace).count() == 2


def test_defective_maps_have_higher_anomaly_scores(spark, large_dir):
    test_labels = (
        Inputs(spark, large_dir).labels().where(col("labeled_at") >= lit(TRAIN_BEFORE))
    )
    maps = (
        learning.map_anomaly_scores(spark, large_dir)
        .join(test_labels, "wafer_nr", "left")
        .toPandas()
    )
    assert np.isfinite(maps.anomaly_score).all()
    test = maps.dropna(subset="defect_class")
    assert not test.is_reference.any()
    scores = test.anomaly_score.to_numpy()
    is_defect_free = test.defect_class == "none"
    assert (scores[~is_defect_free, None] > scores[is_defect_free]).mean() > 0.9


def test_final_value_predictions_beat_baseline_on_test_split(spark, large_dir):
    dies = learning.predict_final_test(spark, large_dir).toArrow().to_pandas()
    assert dies.serial_number.is_unique
    assert np.isfinite(dies.predicted_value).all()
    train, test = (dies[dies.data_split == split] for split in ("train", "test"))
    baseline_error = (test.final_value - train.final_value.median()).abs().median()
    assert (test.final_value - test.predicted_value).abs().median() < baseline_error / 2


def test_resistant_line_is_robust_to_outliers(spark):
    def fit(pairs):
        return fit_resistant_line(
            spark.createDataFrame(pairs, ["probe_value", "final_value"])
        )

    inliers = [
        (40 + n / 8, 5 + 0.75 * (40 + n / 8) + (n % 3 - 1) / 1000) for n in range(90)
    ]
    outliers = [
        (-999.0, 40.0),
        (40.0, -999.0),
        (0.0, 0.0),
        (-999.0, -999.0),
        (950.0, 41.0),
    ]
    assert fit(inliers + outliers * 2) == pytest.approx((5, 0.75), abs=0.01)
    assert fit([(40.0, 41.0)]) == (41, 0)


def test_clusters_are_compact_and_centroid_distances_are_correct(
    medium, signatures, namespace
):
    result = learning.cluster_map_patterns(medium.spark, medium.folder, namespace)
    maps = join_null_safe(result, signatures, MAP_KEY, "full").toPandas()
    vectors = np.stack(maps.signature)
    cluster_ids = sorted(set(maps.cluster_id))
    assert cluster_ids == list(range(8))
    centroids = np.stack(
        [vectors[maps.cluster_id == n].mean(axis=0) for n in cluster_ids]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[maps.index, maps.cluster_id]
    np.testing.assert_allclose(maps.signature_distance, assigned_distances, atol=1e-9)
    assert (distances.argmin(axis=1) == maps.cluster_id).mean() >= 0.95
    assert (maps.signature_distance**2).sum() <= 0.6 * len(maps) * vectors.var(
        axis=0
    ).sum()

    _, sizes, stored_centroids = zip(
        *collect_sorted_rows(namespace.read(PATTERN_CLUSTERS)), strict=True
    )
    assert list(sizes) == np.bincount(maps.cluster_id).tolist()
    np.testing.assert_allclose(stored_centroids, centroids, atol=1e-9)


def test_principal_components_match_numpy_svd(medium, signatures, namespace):
    result = learning.map_principal_components(medium.spark, medium.folder, namespace)
    stored_components = {
        row.component: row for row in namespace.read(PATTERN_COMPONENTS).collect()
    }
    scores = join_null_safe(result, signatures, MAP_KEY, "full").toPandas()
    assert set(scores.component) == {1, 2, 3, 4}
    for component, maps in scores.groupby("component"):
        centered = np.stack(maps.signature) - np.stack(maps.signature).mean(axis=0)
        _, singular_values, directions = np.linalg.svd(centered)
        expected = centered @ directions[component - 1]
        np.testing.assert_allclose(
            maps.score, expected * np.sign(expected @ maps.score), atol=1e-6
        )
        explained_variance_ratio = (
            singular_values[component - 1] ** 2 / (singular_values**2).sum()
        )
        np.testing.assert_allclose(maps.explained_share, explained_variance_ratio)
        component_row = stored_components[component]
        recomputed_scores = (
            np.stack(maps.signature) - component_row.mean_signature
        ) @ component_row.direction
        np.testing.assert_allclose(maps.score, recomputed_scores, atol=1e-9)


def test_rows_are_preserved_without_training_data(spark, unlabelled_dir):
    def run(query, *columns):
        return collect_sorted_rows(query(spark, unlabelled_dir), *columns)

    assert (
        run(learning.classify_defects, "predicted_class", "confidence")
        == [(None, None)] * 2
    )
    assert (
        run(learning.map_anomaly_scores, "is_reference", "anomaly_score")
        == [(False, None)] * 2
    )
    assert run(learning.predict_final_test, "predicted_value") == [(None,)] * 6
    assert (
        run(learning.cluster_map_patterns, "cluster_id", "signature_distance")
        == [(0, 0)] * 2
    )
    assert run(learning.map_principal_components) == []
    classes = set(run(streams.stream_classify_maps, "scored", "predicted_class"))
    assert classes == {(True, "none"), (False, None)}


def test_saved_model_version_is_never_overwritten(spark, namespace):
    empty_df = spark.createDataFrame([], "features array<double>, defect_class string")
    jobs.train_model(namespace, empty_df, "V1")
    with pytest.raises(FileExistsError):
        jobs.train_model(namespace, empty_df, "V1")


def test_classifier_trains_on_single_class(spark):
    examples = spark.createDataFrame(
        [([1.0, 2.0], "spot")], ["features", "defect_class"]
    )
    prediction = DefectClassifier.train(examples, "V1").predict(examples).first()
    assert (prediction.predicted_class, prediction.confidence) == ("spot", 1)


def test_streaming_predictions_match_batch_predictions(namespace, inbox, medium):
    limits = medium.limits()
    examples = jobs.build_labelled_features(medium.maps(), limits, medium.labels())
    trained_model = jobs.train_model(namespace, examples, "V1")
    loaded_model = jobs.load_model(namespace, "V1")
    versions = medium.table("stored_maps").toArrow().to_pylist()
    inbox.deliver(versions[::2], STORED_MAPS_SCHEMA)
    with stopped_at(Namespace, "append_batch", after=True):
        classify_arriving_maps(
            namespace, inbox.stream(STORED_MAPS_SCHEMA), limits, loaded_model
        )
    inbox.deliver(versions[1::2], STORED_MAPS_SCHEMA)
    classify_arriving_maps(
        namespace, inbox.stream(STORED_MAPS_SCHEMA), limits, loaded_model
    )

    expected = classify_stored_maps(
        clean_wafermaps(inbox.snapshot(STORED_MAPS_SCHEMA)), limits, trained_model
    )
    assert collect_sorted_rows(
        namespace.read(LIVE_DEFECT_PREDICTIONS), *expected.columns
    ) == collect_sorted_rows(expected)
    chip_by_map_id = {row["map_id"]: row["chip"] for row in versions}
    chips_with_limits = {chip for (chip,) in collect_sorted_rows(limits, "chip")}
    for row in expected.collect():
        assert row.scored == (
            chip_by_map_id[row.map_id] in chips_with_limits and row.dies >= MIN_DIES
        )
        assert row.scored == (row.predicted_class is not None)
