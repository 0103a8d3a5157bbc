"""Readers for the input tables and the standard datasets shared by most queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waferline import schema
from waferline.operators.labels import get_latest_labels
from waferline.operators.maps import (
    assemble_wafermaps,
    clean_wafermaps,
    deduplicate_dies,
    wafer_stats,
)
from waferline.operators.per_map import repartition_maps
from waferline.operators.scoring import with_verdict
from waferline.operators.selection import select_points, filter_usable_points
from waferline.settings import Selection
from waferline.sources.readers import scan_stream, scan_table

SCHEMAS = {
    "measurements": schema.MEASUREMENTS,
    "product_rules": schema.PRODUCT_RULES_SCHEMA,
    "chip_limits": schema.CHIP_LIMITS_SCHEMA,
    "stored_maps": schema.STORED_MAPS_SCHEMA,
    "wafer_features": schema.WAFER_FEATURES_SCHEMA,
    "defect_labels": schema.DEFECT_LABELS_SCHEMA,
    "stored_wafer_labels": schema.DEFECT_LABELS_SCHEMA,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored in ``folder`` as ``<name>.parquet`` files or directories."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return scan_stream(self.spark, self.path(name), SCHEMAS[name])

    def rules(self) -> DataFrame:
        return self.table("product_rules")

    def limits(self) -> DataFrame:
        return self.table("chip_limits")

    def labels(self) -> DataFrame:
        """Return the latest defect label for each inspected wafer."""
        return get_latest_labels(self.table("defect_labels"))

    def points(self, selection: Selection = Selection()) -> DataFrame:
        """Return the selected measurements."""
        return select_points(self.table("measurements"), self.rules(), selection)

    def point_stream(self, selection: Selection = Selection()) -> DataFrame:
        """Return the selected measurements as a streaming DataFrame."""
        return select_points(self.stream("measurements"), self.rules(), selection)

    def readings(self) -> DataFrame:
        """Return the selected measurements that have a position and a finite value."""
        return filter_usable_points(self.points())

    def dies(self) -> DataFrame:
        """Deduplicate readings by map and position, keeping the maximum value."""
        return deduplicate_dies(
            self.readings().drop(schema.START_TIME_COL, "ingested_at")
        )

    def maps(self) -> DataFrame:
        """Assemble wafer maps from the readings."""
        return assemble_wafermaps(self.readings())

    def verdicts(self) -> DataFrame:
        """Compute each map's statistics, status and score from the readings."""
        return with_verdict(wafer_stats(self.readings()))

    def archive(self) -> DataFrame:
        """Return all archived map versions, keeping only usable dies."""
        versions = self.table("stored_maps")
        # A large archive already has enough read parallelism, so it skips the shuffle.
        if len(versions.inputFiles()) < self.spark.sparkContext.defaultParallelism:
            versions = repartition_maps(versions, ["map_id"])
        return clean_wafermaps(versions)
