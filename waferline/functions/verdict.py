"""Pass/fail status and quality score, computed from a map's minimum and maximum values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, rint, when

from waferline.settings import Scoring

PASS = "PASS"
FAIL = "FAIL"


def wafer_status(
    min_value: Column, max_value: Column, threshold: float = Scoring.threshold
) -> Column:
    """Return PASS if the spread is below the threshold, else FAIL. A null or NaN spread fails."""
    return when(max_value - min_value < threshold, PASS).otherwise(FAIL)


def quality_score(min_value: Column, max_value: Column) -> Column:
    """Return min as a percentage of max, rounded to 2 decimals, or 0 if max is not positive."""
    return when(max_value > 0, F.round(min_value / max_value * 100, 2)).otherwise(0.0)


def count_status(status: str) -> Column:
    """Return an aggregate expression counting rows with the given ``wafer_status``."""
    return count_if(col("wafer_status") == status)


def mean_score(score: Column) -> Column:
    """Return an aggregate expression for the mean score, in hundredths.

    Whole hundredths sum without floating-point error, so the result is independent of row order.
    """
    return avg(rint(score * 100))
