"""Yield reports. Most take per-map *verdicts* from ``with_verdict(wafer_stats(...))``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    grouping_id,
    least,
    lit,
    max_by,
    min_by,
    regexp_replace,
    row_number,
    struct,
    unix_date,
    when,
)

from waferline.functions.instants import utc_date, utc_month, utc_week
from waferline.functions.verdict import FAIL, PASS, count_status, wafer_status
from waferline.operators.labels import NO_DEFECT
from waferline.operators.maps import resolve_duplicate_value, aggregate_by_position
from waferline.operators.retests import WAFER_KEY, run_sort_keys
from waferline.schema import MAP_KEY, START_TIME_COL
from waferline.settings import Scoring


def compute_daily_counts(verdicts: DataFrame) -> DataFrame:
    """Count passed and failed maps per UTC start date."""
    return verdicts.groupBy(utc_date(START_TIME_COL).alias("prediction_date")).agg(
        count_status(PASS).alias("passed"), count_status(FAIL).alias("failed")
    )


def daily_yield_trend(verdicts: DataFrame) -> DataFrame:
    """Compute each chip's pass rate per day and over a rolling window of seven calendar days."""
    window_7d = (
        Window.partitionBy("chip").orderBy(unix_date("run_date")).rangeBetween(-6, 0)
    )
    return (
        verdicts.groupBy("chip", utc_date(START_TIME_COL).alias("run_date"))
        .agg(F.count("*").alias("maps"), count_status(PASS).alias("passed"))
        .withColumns(
            {
                "pass_rate": col("passed") / col("maps"),
                "maps_7d": F.sum("maps").over(window_7d),
                "pass_rate_7d": F.sum("passed").over(window_7d)
                / F.sum("maps").over(window_7d),
            }
        )
    )


def yield_rollup(verdicts: DataFrame) -> DataFrame:
    """Roll up counts and the mean die value by chip, month and session, with subtotals and a total.

    ``grain`` distinguishes a subtotal row from the group of maps with a null session.
    """
    rollup_cols = ["chip", "run_month", "measurement_session"]
    grain = lit(["session", "month", "chip", "all"])[bit_count(grouping_id())]
    die_count = col("measurement_count")
    return (
        verdicts.withColumn("run_month", utc_month(START_TIME_COL))
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("maps"),
            count_status(PASS).alias("passed"),
            count_distinct("wafer_nr").alias("wafers"),
            F.sum(die_count).alias("dies"),
            (F.sum(die_count * col("mean_value")) / F.sum(die_count)).alias(
                "mean_value"
            ),
        )
        .select("grain", *rollup_cols, "maps", "passed", "wafers", "dies", "mean_value")
    )


def extract_lot(wafer_name: Column) -> Column:
    """Return the wafer name up to its last hyphen, or the full name if it has no hyphen."""
    return regexp_replace(wafer_name, r"-[^-]*\z", "")


def lot_yield(verdicts: DataFrame) -> DataFrame:
    """Compute first-pass and final yield per lot."""
    passed = col("wafer_status") == PASS
    sort_key = struct(*run_sort_keys())
    wafers = (
        verdicts.dropna(subset=["wafer_nr"])
        .groupBy(*WAFER_KEY)
        .agg(
            F.count("*").alias("runs"),
            min_by(passed, sort_key).alias("at_first"),
            max_by(passed, sort_key).alias("at_last"),
        )
    )
    return wafers.groupBy("chip", extract_lot(col("wafer_nr")).alias("lot")).agg(
        F.count("*").alias("wafers"),
        count_if(col("runs") > 1).alias("retested"),
        count_if("at_first").alias("passed_first"),
        count_if("at_last").alias("passed_final"),
        (count_if("at_last") / F.count("*")).alias("final_yield"),
    )


def threshold_sweep(
    verdicts: DataFrame, labels: DataFrame, thresholds: Iterable[int] = range(1, 21)
) -> DataFrame:
    """Count passing maps, test escapes and false alarms per chip and integer threshold."""
    is_defective = col("defect_class") != NO_DEFECT
    passed = col("step") < col("threshold")
    # Only the floor of the spread matters for integer thresholds, so pre-aggregate on it to reduce
    # a wafer with many maps to a few rows before joining the labels.
    spread_counts = verdicts.groupBy(*WAFER_KEY, floor("spread").alias("step")).count()
    conditions = {
        "maps": lit(True),
        "passed": passed,
        "escapes": passed & is_defective,
        "false_alarms": ~passed & ~is_defective,
    }
    return (
        spread_counts.join(labels, "wafer_nr", "left")
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("chip", "threshold")
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def duplicate_policy_impact(
    points: DataFrame, threshold: float = Scoring.threshold
) -> DataFrame:
    """Return the status under each policy for maps with duplicate dies. Expects usable points."""
    policies = ("max", "mean", "latest")
    status_cols = [f"status_by_{policy}" for policy in policies]
    resolved_values = (
        resolve_duplicate_value(policy).alias(policy) for policy in policies
    )
    return (
        aggregate_by_position(points, F.count("*").alias("readings"), *resolved_values)
        .groupBy(*MAP_KEY)
        .agg(
            count_if(col("readings") > 1).alias("repeated_dies"),
            *(
                wafer_status(F.min(policy), F.max(policy), threshold).alias(status_col)
                for policy, status_col in zip(policies, status_cols, strict=True)
            ),
        )
        .filter(col("repeated_dies") > 0)
        .withColumn("policy_decides", least(*status_cols) != greatest(*status_cols))
    )


def worst_maps_per_week(verdicts: DataFrame, count: int = 5) -> DataFrame:
    """Return each chip's lowest-scoring maps per UTC week, breaking ties by largest spread."""
    window = Window.partitionBy("chip", "week_start").orderBy(
        "quality_score", desc("spread"), *(asc_nulls_last(name) for name in MAP_KEY)
    )
    return (
        verdicts.withColumn("week_start", utc_week(START_TIME_COL))
        .withColumn("review_rank", row_number().over(window))
        .filter(col("review_rank") <= count)
        .select(*MAP_KEY, "week_start", "review_rank", "quality_score", "spread")
    )
