"""Gold layer jobs for scoring features, predictions and summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_remove, array_size, col, explode

from waferline.operators.joins import join_null_safe
from waferline.operators.profiling import DUPLICATE, audit_features
from waferline.operators.scoring import (
    build_daily_summary,
    sort_newest_first,
    build_normalized_wafermaps,
    score_wafers,
)
from waferline.operators.selection import filter_usable_points
from waferline.operators.yields import compute_daily_counts
from waferline.plans import tables
from waferline.settings import Scoring
from waferline.sources.namespace import Namespace
from waferline.sources.scratch import checkpoint


def build_features(namespace: Namespace, points: DataFrame) -> DataFrame:
    """Rebuild the feature table from the usable points and return it."""
    return namespace.materialize(
        tables.FEATURES, build_normalized_wafermaps(filter_usable_points(points))
    )


def validate_features(namespace: Namespace, features: DataFrame) -> DataFrame:
    """Split feature records into validated and quarantine tables; return one row per problem.

    A record whose only problem is duplication is considered valid and is written once.
    """
    audited = checkpoint(audit_features(features))
    is_valid = array_size(array_remove("problems", DUPLICATE)) == 0
    namespace.materialize(tables.QUARANTINED_FEATURES, audited.filter(~is_valid))
    namespace.materialize(
        tables.VALIDATED_FEATURES, audited.filter(is_valid).drop("problems")
    )
    return audited.select(
        "record_id", explode("problems").alias("problem"), "substrate_id"
    )


def publish_predictions(
    namespace: Namespace, features: DataFrame, scoring: Scoring = Scoring()
) -> DataFrame:
    """Score ``features``, then overwrite and return the predictions table, including the maps."""
    return namespace.materialize(tables.PREDICTIONS, score_wafers(features, scoring))


def publish_summary(namespace: Namespace) -> DataFrame:
    """Rebuild the daily summary from the stored predictions and return it, newest first."""
    summary = build_daily_summary(namespace.read(tables.PREDICTIONS))
    return sort_newest_first(namespace.materialize(tables.DAILY_SUMMARY, summary))


def record_predictions(
    namespace: Namespace, features: DataFrame, scoring: Scoring
) -> None:
    """Deduplicate, score and upsert records into the history; other versions are not rewritten."""
    records = features.drop("wafer_map", "wafer_map_normalized").dropDuplicates(
        ["record_id"]
    )
    namespace.upsert(tables.PREDICTION_HISTORY, score_wafers(records, scoring))


def compare_versions(
    namespace: Namespace, old_version: str, new_version: str
) -> DataFrame:
    """Compare the wafer status from two model versions for records scored by both."""
    history = namespace.read(tables.PREDICTION_HISTORY)
    status = col("wafer_status")
    version = col("model_version")
    baseline = history.filter(version == old_version).select(
        "record_id", status.alias("old_status")
    )
    return (
        history.filter(version == new_version)
        .join(baseline, "record_id")
        .select(
            "record_id",
            "substrate_id",
            "spread",
            "old_status",
            status.alias("new_status"),
            (status != col("old_status")).alias("changed"),
            version,
        )
    )


def publish_counts(namespace: Namespace, verdicts: DataFrame) -> DataFrame:
    """Overwrite and return the published daily pass and fail counts."""
    return namespace.materialize(
        tables.PUBLISHED_COUNTS, compute_daily_counts(verdicts)
    )


def restate_counts(namespace: Namespace, verdicts: DataFrame) -> DataFrame:
    """Update published daily counts that differ from ``verdicts`` and return the changed days."""
    table = tables.PUBLISHED_COUNTS
    count_cols = ("passed", "failed")
    before_cols = {name: f"{name}_before" for name in count_cols}
    after_cols = {name: f"{name}_after" for name in count_cols}
    joined = join_null_safe(
        namespace.read(table).withColumnsRenamed(before_cols),
        compute_daily_counts(verdicts).withColumnsRenamed(after_cols),
        table.key,
        "full",
    ).fillna(0)
    changed_days = checkpoint(
        joined.filter(array(*before_cols.values()) != array(*after_cols.values()))
    )

    def drop_empty_days(_: DataFrame, daily_counts: DataFrame) -> DataFrame:
        return daily_counts.filter(col("passed") + col("failed") > 0)

    corrections = changed_days.select(
        *table.key, *(col(after_cols[name]).alias(name) for name in count_cols)
    )
    namespace.upsert(table, corrections, drop_empty_days)
    return changed_days
