"""Unsupervised spatial pattern analysis: k-means clustering and PCA on zone signatures."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, count, inline, lit, struct

from waferline.functions.arrays import array_sum
from waferline.operators.joins import broadcast_if_small
from waferline.operators.signatures import signature_distance
from waferline.schema import MAP_KEY
from waferline.sources.scratch import checkpoint

_COMPONENT_SCHEMA = "component int, explained_share double, mean_signature array<double>, direction array<double>"


class FitResult(NamedTuple):
    """A small table of fitted model parameters, and the per-map assignments or scores."""

    model: DataFrame
    maps: DataFrame


def cluster_patterns(
    signatures: DataFrame,
    key_cols: Sequence[str] = MAP_KEY,
    num_clusters: int = 8,
    num_inits: int = 3,
) -> FitResult:
    """Run k-means and return cluster sizes and centroids, and each map's cluster and distance.

    K-means can converge to a poor local optimum, so the lowest-cost of ``num_inits`` runs is kept.
    """
    features_df = _with_vectors(signatures, key_cols)
    if _mean_if_varied(features_df) is None:
        assignments = features_df.withColumn("cluster_id", lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster_id", maxIter=50, tol=0.01
        )
        models = (kmeans.setSeed(seed).fit(features_df) for seed in range(num_inits))
        assignments = min(models, key=lambda m: m.summary.trainingCost).transform(
            features_df
        )
    centroids = broadcast_if_small(
        assignments.groupBy("cluster_id").agg(
            count("*").alias("maps"),
            vector_to_array(Summarizer.mean(col("features"))).alias("mean_signature"),
        )
    )
    distance = signature_distance(col("signature"), col("mean_signature"))
    members = assignments.join(centroids, "cluster_id")
    return FitResult(
        centroids,
        members.select(*key_cols, "cluster_id", distance.alias("signature_distance")),
    )


def fit_pca(
    signatures: DataFrame, key_cols: Sequence[str] = MAP_KEY, num_components: int = 4
) -> FitResult:
    """Return principal components and per-map scores. Both are empty if there is no variance."""
    features_df = _with_vectors(signatures, key_cols)
    mean, components = _mean_if_varied(features_df), []
    if mean is not None:
        pca_model = PCA(k=num_components, inputCol="features").fit(features_df)
        component_pairs = zip(
            pca_model.explainedVariance, pca_model.pc.toArray().T, strict=True
        )
        components = [
            (index, float(variance_ratio), mean, _normalize_sign(direction))
            for index, (variance_ratio, direction) in enumerate(
                component_pairs, start=1
            )
        ]
    component_array = array(*(struct(*map(lit, row)) for row in components))
    component_rows = inline(component_array.cast(f"array<struct<{_COMPONENT_SCHEMA}>>"))
    scores = features_df.select("*", component_rows).select(
        *key_cols, "component", "explained_share", _projection().alias("score")
    )
    return FitResult(features_df.sparkSession.range(1).select(component_rows), scores)


def _with_vectors(signatures: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    vector = array_to_vector(col("signature")).alias("features")
    return checkpoint(signatures.select(*key_cols, "signature", vector))


def _mean_if_varied(df: DataFrame) -> list[float] | None:
    """Return the mean signature, or ``None`` if there are fewer than two distinct signatures."""
    if df.isEmpty():
        return None
    (stats,) = df.agg(
        Summarizer.metrics("mean", "min", "max").summary(df.features)
    ).first()
    return stats.mean.tolist() if stats.min != stats.max else None


def _normalize_sign(direction: np.ndarray) -> list[float]:
    """Make the largest-magnitude loading positive so that score signs are stable across runs."""
    return (direction * np.sign(direction[np.abs(direction).argmax()])).tolist()


def _projection() -> Column:
    zones = arrays_zip("signature", "mean_signature", "direction")
    return array_sum(
        zones, lambda zone: (zone.signature - zone.mean_signature) * zone.direction
    )
