"""Train defect models on inspected wafers and write their predictions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from waferline.models.classifier import DefectClassifier
from waferline.models.features import extract_map_features
from waferline.models.image_features import extract_image_features
from waferline.operators.images import rasterize_wafermaps
from waferline.operators.labels import attach_labels
from waferline.operators.maps import add_layer_metadata
from waferline.plans.tables import DEFECT_PREDICTIONS, IMAGE_PREDICTIONS
from waferline.schema import MAP_KEY
from waferline.sources.namespace import Namespace
from waferline.sources.scratch import checkpoint

_MODELS = "_models"


def build_labelled_features(
    maps: DataFrame, limits: DataFrame, labels: DataFrame
) -> DataFrame:
    """Extract pattern features for each map and attach the wafer's label, if any."""
    return attach_labels(extract_map_features(maps, limits, MAP_KEY), labels)


def has_model(namespace: Namespace, version: str) -> bool:
    """Return whether a saved model exists for this version."""
    return (namespace.folder / _MODELS / version).exists()


def load_model(namespace: Namespace, version: str) -> DefectClassifier:
    """Load a saved model version from the namespace."""
    return DefectClassifier.load(namespace.folder / _MODELS, version)


def train_model(
    namespace: Namespace, examples: DataFrame, version: str
) -> DefectClassifier:
    """Train a model on the labelled examples and save it as a new version."""
    model = DefectClassifier.train(examples.filter(isnotnull("defect_class")), version)
    model.save(namespace.folder / _MODELS)
    return model


def classify_maps(
    namespace: Namespace, examples: DataFrame, train_before: datetime, version: str
) -> DataFrame:
    """Train on maps labelled before the cutoff, then write and return predictions for all maps.

    Maps labelled later form the ``test`` split for evaluation. An existing model version is
    reused without retraining, so an interrupted job can be rerun.
    """
    examples = checkpoint(examples.withColumn("data_split", _data_split(train_before)))
    if has_model(namespace, version):
        model = load_model(namespace, version)
    else:
        model = train_model(
            namespace, examples.filter(col("data_split") == "train"), version
        )
    is_trained = lit(bool(model.classes))
    predictions = model.predict(examples).select(
        *MAP_KEY,
        "data_split",
        col("defect_class").alias("reviewed_class"),
        *(
            when(is_trained, col(name)).alias(name)
            for name in ("predicted_class", "confidence")
        ),
        "model_version",
    )
    with_metadata = add_layer_metadata(predictions, "gold", "prediction_timestamp")
    return namespace.materialize(DEFECT_PREDICTIONS, with_metadata)


def label_images(
    images: DataFrame, labels: DataFrame, train_before: datetime
) -> DataFrame:
    """Attach wafer labels to archive images and assign ``data_split`` by label date."""
    return attach_labels(images, labels).withColumn(
        "data_split", _data_split(train_before)
    )


def train_image_model(
    namespace: Namespace,
    maps: DataFrame,
    limits: DataFrame,
    labels: DataFrame,
    version: str,
    archive: DataFrame | None = None,
) -> DefectClassifier:
    """Rasterize the labelled wafer maps, train a model on the images and save it.

    If given, ``archive`` is the output of ``label_images``; its ``train`` split is also used.
    """
    labelled_maps = attach_labels(maps.select(*MAP_KEY, "wafer_map"), labels)
    images = rasterize_wafermaps(
        labelled_maps.filter(isnotnull("defect_class")), limits, MAP_KEY
    )
    examples = extract_image_features(images, [*MAP_KEY, "defect_class"])
    if archive is not None:
        archive_train = archive.filter(col("data_split") == "train")
        archive_examples = extract_image_features(
            archive_train, ["map_id", "defect_class"]
        )
        examples = examples.unionByName(archive_examples, allowMissingColumns=True)
    return train_model(namespace, examples, version)


def score_images(
    namespace: Namespace, images: DataFrame, model: DefectClassifier
) -> DataFrame:
    """Write and return a defect class and quality score for each row from ``label_images``.

    The score is the probability, in percent, that the wafer is defect-free. Predictions are null
    for rows without an image, and for all rows if the model had no training data.
    """
    predictions = model.predict(extract_image_features(images, ["map_id"]))
    scored = images.join(
        predictions.filter(lit(bool(model.classes))), "map_id", "left"
    ).select(
        "map_id",
        *MAP_KEY,
        "has_image",
        "data_split",
        col("defect_class").alias("reviewed_class"),
        "predicted_class",
        "confidence",
        F.round(100 * col("sound_chance"), 2).alias("quality_score"),
        lit(model.version).alias("model_version"),
    )
    with_metadata = add_layer_metadata(scored, "gold", "prediction_timestamp")
    return namespace.materialize(IMAGE_PREDICTIONS, with_metadata)


def _data_split(train_before: datetime) -> Column:
    return (
        when(isnull("defect_class"), "unlabelled")
        .when(col("labeled_at") < lit(train_before), "train")
        .otherwise("test")
    )
