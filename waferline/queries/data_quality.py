"""Data quality checks and profiling for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from waferline.operators import profiling
from waferline.operators.selection import filter_process_step, project_points
from waferline.plans.gold import validate_features
from waferline.queries.inputs import Inputs
from waferline.settings import PROBER
from waferline.sources.namespace import Namespace


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each selection filter and the rows retained, per product."""
    inputs = Inputs(spark, data_dir)
    return profiling.selection_funnel(inputs.table("measurements"), inputs.rules())


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, non-finite and duplicate data per product, process and measurement."""
    return profiling.source_profile(Inputs(spark, data_dir).table("measurements"))


def feature_audit(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Quarantine feature records inconsistent with their maps and return one row per problem."""
    namespace = namespace or Namespace.scratch(spark)
    return validate_features(namespace, Inputs(spark, data_dir).table("wafer_features"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from run start to ingestion for each chip's selected rows."""
    return profiling.arrival_lateness(Inputs(spark, data_dir).points())


def observed_chip_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's probed positions with its configured chip limits."""
    inputs = Inputs(spark, data_dir)
    probe_rows = filter_process_step(
        inputs.table("measurements"), PROBER, series_suffix=None
    )
    return profiling.observed_chip_extent(project_points(probe_rows), inputs.limits())
