"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from waferline.functions.instants import utc_date, utc_month
from waferline.functions.numeric import is_finite
from waferline.operators.normalize import with_median
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14


def estimate_map_quantiles(dies: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Return each map's die count and approximate p05, p50 and p95, given valid die rows."""
    quantiles = _approx_quantiles(
        col(VALUE_COL), {"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error
    )
    return dies.groupBy(*MAP_KEY).agg(count("*").alias("dies"), *quantiles)


def estimate_robust_bounds(
    maps: DataFrame, tail: float = 0.005, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate per-chip scaling bounds, trimming a ``tail`` fraction of centred values at each end."""
    dies = with_median(maps).select(
        "chip", "median_value", posexplode("wafer_map.rh").alias("index", VALUE_COL)
    )
    centered = col(VALUE_COL) - col("median_value")
    return dies.groupBy("chip").agg(
        count_if(col("index") == 0).alias("maps"),
        count("*").alias("dies"),
        *_approx_quantiles(centered, {"vmin": tail, "vmax": 1 - tail}, rank_error),
    )


def estimate_daily_quantiles(
    measurements: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of finite values per measurement and day."""
    value = col("value_real")
    return (
        measurements.filter(is_finite(value))
        .groupBy(
            "product",
            "process",
            "measurement_name",
            utc_date(START_TIME_COL).alias("run_date"),
        )
        .agg(
            count("*").alias("readings"),
            *_approx_quantiles(
                value, {"p01": 0.01, "p50": 0.5, "p99": 0.99}, rank_error
            ),
        )
    )


def estimate_distinct_counts(measurements: DataFrame) -> DataFrame:
    """Count rows and estimate distinct wafers and dies per product-month, per product and overall.

    The source is read once; the coarser grains are unions of the monthly sketches.
    """
    distinct_cols = {"wafers": "input_substrate_name", "serials": "serial_number"}

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the HLL sketch ignores empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_BITS)

    grain = lit(["month", "product", "all"])[bit_count(grouping_id())]
    return (
        measurements.dropna(subset=[START_TIME_COL])
        .groupBy("product", utc_month(START_TIME_COL).alias("run_month"))
        .agg(
            count("*").alias("rows"),
            *(build_sketch(distinct_cols[name]).alias(name) for name in distinct_cols),
        )
        .rollup("product", "run_month")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
        .select("grain", "product", "run_month", "row_count", *distinct_cols)
    )


def _approx_quantiles(
    value: Column, probabilities: Mapping[str, float], rank_error: float
) -> list[Column]:
    estimates = percentile_approx(
        value, list(probabilities.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
