"""Correlation between different measurements of the same dies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from waferline.operators.bundles import explode_bundle
from waferline.operators.lanes import SALT
from waferline.operators.maps import deduplicate_into_bundles
from waferline.schema import MAP_KEY, VALUE_COL
from waferline.session import estimate_num_partitions


def measurement_correlation(points: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per product and measurement pair, over dies that have both.

    The correlation is null if either measurement is constant. Readings are deduplicated first, so
    the list collected per die holds at most one value for each measurement in the test program.
    """
    run_key = [name for name in MAP_KEY if name != "measurement_name"]
    # collect_list makes Spark sort the dies, which is much faster with a hash as the first key.
    site_key = [xxhash64(*run_key, "x", "y"), SALT, *run_key, "x", "y"]
    num_partitions = estimate_num_partitions(points)
    bundles = deduplicate_into_bundles(
        points.dropna(subset=["chip", "measurement_name"]), num_partitions
    )
    # A position has the same salt in every map, so a salt bucket with one measurement has no pairs.
    measurement_count = count("*").over(Window.partitionBy(*run_key, SALT))
    reading = struct(
        col("measurement_name").alias("name"), col(VALUE_COL).alias("value")
    )
    reading_count = array_size("readings")
    a = col("a.value")
    b = col("b.value")
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return (
        bundles.repartition(num_partitions, *run_key, SALT)
        .withColumn("measurements", measurement_count)
        .filter(col("measurements") > 1)
        .select(*MAP_KEY, SALT, explode_bundle())
        .groupBy(*site_key)
        .agg(sort_array(collect_list(reading)).alias("readings"))
        .filter(reading_count > 1)
        .select("chip", "readings", posexplode("readings").alias("index", "a"))
        .withColumn("b", explode(F.slice("readings", col("index") + 2, reading_count)))
        .groupBy(
            col("chip").alias("product"),
            col("a.name").alias("name_a"),
            col("b.name").alias("name_b"),
        )
        .agg(
            count("*").alias("sites"), when(has_variance, pearson).alias("correlation")
        )
    )
