"""Machine learning queries on wafer maps and inspection labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from waferline.models import anomaly, final_test, patterns
from waferline.operators.labels import NO_DEFECT, get_latest_labels
from waferline.operators.signatures import compute_map_signatures
from waferline.plans import archive, learning, tables
from waferline.queries.inputs import Inputs
from waferline.schema import MAP_KEY
from waferline.settings import FINAL_TEST, Selection
from waferline.sources.namespace import Namespace

# Time-based split: models train on data known before the cutoff and are evaluated on later data.
TRAIN_BEFORE = datetime(2026, 4, 1, tzinfo=UTC)
ARCHIVE_TRAIN_BEFORE = datetime(2026, 3, 1, tzinfo=UTC)
DEFECT_MODEL = "DEFECT_FOREST_V1"
IMAGE_MODEL = "IMAGE_FOREST_V2"


def classify_defects(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    train_before: datetime = TRAIN_BEFORE,
    version: str = DEFECT_MODEL,
) -> DataFrame:
    """Train a defect classifier on labelled wafers and return each map's predicted class."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    examples = learning.build_labelled_features(
        inputs.maps(), inputs.limits(), inputs.labels()
    )
    scored = learning.classify_maps(namespace, examples, train_before, version)
    return scored.select(
        *MAP_KEY, "data_split", "reviewed_class", "predicted_class", "confidence"
    )


def map_anomaly_scores(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Compute anomaly scores against defect-free wafers, which also detects unknown patterns."""
    inputs = Inputs(spark, data_dir)
    examples = learning.build_labelled_features(
        inputs.maps(), inputs.limits(), inputs.labels()
    )
    is_known_good = (col("defect_class") == NO_DEFECT) & (
        col("labeled_at") < lit(train_before)
    )
    is_reference = is_known_good.eqNullSafe(True).alias("is_reference")
    return anomaly.compute_anomaly_scores(
        examples.select(*MAP_KEY, is_reference, "features")
    )


def cluster_map_patterns(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Fit and save eight pattern clusters and return each map's cluster and centroid distance."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    fit = patterns.cluster_patterns(
        compute_map_signatures(inputs.maps(), inputs.limits())
    )
    namespace.materialize(tables.PATTERN_CLUSTERS, fit.model)
    return fit.maps


def map_principal_components(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Fit and save the top four spatial principal components and return each map's scores."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    fit = patterns.fit_pca(compute_map_signatures(inputs.maps(), inputs.limits()))
    namespace.materialize(tables.PATTERN_COMPONENTS, fit.model)
    return fit.maps


def predict_final_test(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each probed die's final test value to screen out bad dies before packaging."""
    inputs = Inputs(spark, data_dir)
    final_test_points = inputs.points(
        Selection(FINAL_TEST, series_suffix=None, earliest_start=None)
    )
    outcomes = final_test.build_die_outcomes(
        inputs.readings(), final_test_points, train_before
    )
    return final_test.predict_final_values(outcomes)


def infer_image_model(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    train_before: datetime = ARCHIVE_TRAIN_BEFORE,
) -> DataFrame:
    """Classify and score each stored map's image, training on labelled wafers first if needed."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    limits = inputs.limits()
    archive_labels = get_latest_labels(inputs.table("stored_wafer_labels"))
    rendered = archive.render_archive_images(
        namespace, inputs.table("stored_maps"), limits
    )
    images = learning.label_images(rendered, archive_labels, train_before)
    if not learning.has_model(namespace, IMAGE_MODEL):
        maps, labels = inputs.maps(), inputs.labels()
        learning.train_image_model(namespace, maps, limits, labels, IMAGE_MODEL, images)
    scored = learning.score_images(
        namespace, images, learning.load_model(namespace, IMAGE_MODEL)
    )
    return scored.drop(*MAP_KEY, "confidence", "prediction_timestamp")
