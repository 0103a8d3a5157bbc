"""Random forest classifier for wafer defect patterns."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    col,
    element_at,
    lit,
    when,
)

from waferline.models.features import extract_map_features
from waferline.operators.joins import attach_chip_limits
from waferline.operators.labels import NO_DEFECT
from waferline.operators.per_map import repartition_maps
from waferline.sources.files import SharedPath
from waferline.sources.scratch import checkpoint

# Minimum number of dies needed to detect a pattern.
MIN_DIES = 20


@dataclass(frozen=True)
class DefectClassifier:
    """A trained classifier. If trained on no data, it has no stages and reports zero confidence."""

    version: str
    fitted: PipelineModel

    @classmethod
    def train(
        cls, examples: DataFrame, version: str, num_trees: int = 40, max_depth: int = 8
    ) -> "DefectClassifier":
        """Train on rows with a ``features`` array and a ``defect_class`` label."""
        # Bootstrap sampling depends on row order, so fix the order to make training reproducible.
        train_df = repartition_maps(examples, examples.columns).select(
            "features", "defect_class"
        )
        train_df = checkpoint(
            _with_vector(train_df.sortWithinPartitions(*train_df.columns))
        )
        if train_df.isEmpty():
            return cls(version, PipelineModel([]))
        # handleInvalid="keep" adds an extra label index, which allows training on a single class.
        indexer = StringIndexer(
            inputCol="defect_class", outputCol="label", handleInvalid="keep"
        )
        forest = RandomForestClassifier(
            featuresCol="vector", numTrees=num_trees, maxDepth=max_depth, seed=0
        )
        return cls(version, Pipeline(stages=[indexer, forest]).fit(train_df))

    @classmethod
    def load(cls, model_dir: SharedPath, version: str) -> "DefectClassifier":
        """Load a saved model version from ``model_dir``."""
        return cls(version, PipelineModel.load(str(model_dir / version)))

    def save(self, model_dir: SharedPath) -> None:
        """Save the model under its version, using a staging directory to hide partial writes."""
        if (model_dir / self.version).exists():
            raise FileExistsError(f"model version {self.version} is taken")
        staging_dir = model_dir / f"_draft_{uuid4().hex}"
        self.fitted.save(str(staging_dir))
        staging_dir.move_to(model_dir / self.version)

    @property
    def classes(self) -> list[str]:
        """The defect classes seen in training."""
        return list(self.fitted.stages[0].labels) if self.fitted.stages else []

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the predicted class, confidence and no-defect probability."""
        passthrough_cols = df.drop("features").columns
        classes = self.classes
        if classes:
            df = self.fitted.stages[-1].transform(_with_vector(df))
            probs = F.slice(vector_to_array(col("probability")), 1, len(classes))
        else:
            classes, probs = [NO_DEFECT], lit([0.0])
        best_index = array_position(probs, array_max(probs)).cast("int")
        no_defect_prob = (
            probs[classes.index(NO_DEFECT)] if NO_DEFECT in classes else lit(0.0)
        )
        return df.select(
            *passthrough_cols,
            element_at(lit(classes), best_index).alias("predicted_class"),
            array_max(probs).alias("confidence"),
            no_defect_prob.alias("sound_chance"),
            lit(self.version).alias("model_version"),
        )


def classify_stored_maps(
    maps: DataFrame, limits: DataFrame, model: DefectClassifier
) -> DataFrame:
    """Classify each map of usable dies; ``scored`` requires chip limits and enough dies."""
    die_count = array_size("wafer_map").cast("long")
    is_scored = col("xmin").isNotNull() & (die_count >= MIN_DIES)
    map_stats = attach_chip_limits(maps, limits).select(
        "map_id", die_count.alias("dies"), is_scored.alias("scored")
    )
    predictions = model.predict(extract_map_features(maps, limits, ["map_id"]))
    return map_stats.join(predictions, "map_id", "left").select(
        *map_stats.columns,
        *(
            when(col("scored"), col(c)).alias(c)
            for c in ("predicted_class", "confidence")
        ),
        lit(model.version).alias("model_version"),
    )


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector(col("features"))).drop("features")
