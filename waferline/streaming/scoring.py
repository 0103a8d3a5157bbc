"""Streaming record scoring and wafer map classification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from waferline.functions.instants import utc_date
from waferline.functions.numeric import is_finite
from waferline.functions.verdict import mean_score
from waferline.models.classifier import DefectClassifier, classify_stored_maps
from waferline.operators.maps import clean_wafermaps
from waferline.operators.scoring import verdict_counts, with_verdict
from waferline.plans.tables import (
    LIVE_DEFECT_PREDICTIONS,
    LIVE_SUMMARY,
    SUMMARY_RECORDS,
)
from waferline.schema import START_TIME_COL
from waferline.settings import Scoring
from waferline.sources.namespace import Namespace
from waferline.streaming.history import (
    append_unseen,
    filter_by_batch,
    get_start_dates,
    filter_by_start_dates,
)
from waferline.streaming.sinks import write_incremental


def summarize_records(
    namespace: Namespace, features: DataFrame, threshold: float = Scoring.threshold
) -> None:
    """Maintain verdict counts and the mean score per start date over deduplicated records.

    Dates affected by a batch are recomputed from all records seen so far. A record without two
    finite bounds gets a verdict but no score.
    """
    has_finite_bounds = is_finite(col("min_value")) & is_finite(col("max_value"))
    avg_score = (mean_score(when(has_finite_bounds, col("quality_score"))) / 100).alias(
        "avg_quality_score"
    )
    prediction_date = utc_date(START_TIME_COL).alias("prediction_date")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_unseen(namespace, SUMMARY_RECORDS, batch_df, batch_id)
        stored_records = namespace.read(SUMMARY_RECORDS)
        affected_records = filter_by_start_dates(
            stored_records, get_start_dates(filter_by_batch(stored_records, batch_id))
        )
        daily_summary = (
            with_verdict(affected_records, threshold)
            .groupBy(prediction_date)
            .agg(*verdict_counts(), avg_score)
        )
        namespace.upsert(LIVE_SUMMARY, daily_summary)

    records = features.select(
        "record_id", "substrate_id", "min_value", "max_value", START_TIME_COL
    )
    write_incremental(namespace, LIVE_SUMMARY, records, write_batch)


def classify_arriving_maps(
    namespace: Namespace,
    map_versions: DataFrame,
    limits: DataFrame,
    model: DefectClassifier,
) -> None:
    """Append one prediction, tagged with the model version, for each newly written map."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = classify_stored_maps(clean_wafermaps(batch_df), limits, model)
        namespace.append_batch(LIVE_DEFECT_PREDICTIONS, predictions, batch_id)

    maps = map_versions.select("map_id", "chip", "wafer_map")
    write_incremental(namespace, LIVE_DEFECT_PREDICTIONS, maps, write_batch)
