"""Build tables with one map per wafer, from consolidated runs and from final test results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from waferline.operators.maps import assemble_wafermaps
from waferline.operators.retests import WAFER_KEY, consolidate_runs
from waferline.operators.tracing import locate_final_test_dies
from waferline.plans.tables import FINAL_TEST_MAPS, FINAL_WAFER_MAPS, UNLOCATED_DIES
from waferline.schema import VALUE_COL
from waferline.settings import Scoring
from waferline.sources.namespace import Namespace
from waferline.sources.scratch import checkpoint


def publish_final_maps(
    namespace: Namespace, maps: DataFrame, threshold: float = Scoring.threshold
) -> DataFrame:
    """Overwrite and return the table of each wafer's consolidated runs and status."""
    return namespace.materialize(FINAL_WAFER_MAPS, consolidate_runs(maps, threshold))


def map_final_tests(
    namespace: Namespace, final_tests: DataFrame, probes: DataFrame
) -> DataFrame:
    """Write each wafer's final test map, quarantine unlocated dies and return all dies."""
    dies = checkpoint(locate_final_test_dies(final_tests, probes))
    is_located = isnotnull("wafer_nr")
    points = dies.filter(is_located).withColumnRenamed("final_value", VALUE_COL)
    namespace.materialize(FINAL_TEST_MAPS, assemble_wafermaps(points, key=WAFER_KEY))
    namespace.materialize(
        UNLOCATED_DIES, dies.filter(~is_located).drop("wafer_nr", "x", "y")
    )
    return dies
