"""Alerts and health metrics for the measurement stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    raise_error,
    session_window,
    struct,
    to_json,
    when,
    window,
)

from waferline.functions.instants import (
    elapsed_microseconds,
    to_microseconds,
    period_index,
)
from waferline.functions.numeric import is_finite
from waferline.operators.profiling import is_late
from waferline.plans.tables import (
    ARRIVAL_BURSTS,
    FAIL_ALERTS,
    INGEST_RATE,
    RUNNING_SPREADS,
)
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.settings import Scoring
from waferline.sources.namespace import Namespace
from waferline.streaming.sinks import (
    upsert_batch_idempotently,
    upsert_stream,
    write_incremental,
)


def raise_fail_alerts(
    namespace: Namespace, readings: DataFrame, threshold: float = Scoring.threshold
) -> None:
    """Append one alert per map, with the ingestion time at which its spread reaches the threshold.

    A state table holds each map's running count and range, merged into the next batch as an extra
    row. Batches should arrive in ``ingested_at`` order. If out-of-order data could change an
    alert's timestamp or metrics, the stream fails before writing anything for that batch.
    """
    agg_exprs = [
        F.sum("readings").alias("readings"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min(START_TIME_COL).alias(START_TIME_COL),
    ]
    last_arrival = F.max("ingested_at").alias("ingested_at")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_spreads(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            running_window = Window.partitionBy(*MAP_KEY).orderBy("ingested_at")
            spread = F.max("high").over(running_window) - F.min("low").over(
                running_window
            )
            alert = struct(
                lit(batch_id).cast("long").alias("raised_in"),
                col("ingested_at").alias("alert_at"),
                F.sum("readings").over(running_window).alias("readings_so_far"),
                spread.alias("spread"),
            )
            return (
                existing_df.withColumn("known", lit(True))
                .unionByName(updates_df.withColumn("known", lit(False)))
                .withColumn(
                    "alert", coalesce("alert", when(spread >= threshold, alert))
                )
                .groupBy(*MAP_KEY)
                .agg(*agg_exprs, last_arrival, _first_alert(batch_id).alias("alert"))
            )

        updates_df = batch_df.groupBy(*MAP_KEY, "ingested_at").agg(
            *agg_exprs, lit(None).alias("alert")
        )
        affected_df = upsert_batch_idempotently(
            namespace, RUNNING_SPREADS, updates_df, merge_spreads, batch_id
        )
        triggered_df = affected_df.filter(col("alert.raised_in") == batch_id)
        alerts_df = triggered_df.select(*MAP_KEY, "alert.*").drop("raised_in")
        namespace.append_batch(FAIL_ALERTS, alerts_df, batch_id)

    value = col(VALUE_COL)
    initial_stats = lit(1).alias("readings"), value.alias("low"), value.alias("high")
    df = readings.select(*MAP_KEY, START_TIME_COL, "ingested_at", *initial_stats)
    write_incremental(namespace, FAIL_ALERTS, df, write_batch)


def _first_alert(batch_id: int) -> Column:
    """Aggregate to a map's earliest alert, raising if out-of-order data could have changed it."""
    alert = F.min("alert")
    is_stored = col("known")
    arrival = col("ingested_at")
    last_stored_at = F.max(when(is_stored, arrival))
    first_new_at = F.min(when(~is_stored, arrival))
    is_ambiguous = when(
        alert.raised_in < batch_id, first_new_at <= alert.alert_at
    ).otherwise((first_new_at < last_stored_at) & (alert.alert_at <= last_stored_at))
    key_json = to_json(struct(*MAP_KEY), {"ignoreNullFields": "false"})
    error = raise_error(concat(lit("readings arrived out of order for map "), key_json))
    return when(is_ambiguous, error).otherwise(alert)


def monitor_ingest_rate(
    namespace: Namespace,
    measurements: DataFrame,
    period: str = "24 hours",
    step: str = "6 hours",
) -> None:
    """Maintain total, invalid and late row counts per product over sliding ingestion-time windows.

    No watermark is used, so files can be processed in any order. The state is only a few counters
    per product and window.
    """
    counts_df = measurements.groupBy(
        window("ingested_at", period, step), "product"
    ).agg(
        count("*").alias("row_count"),
        count_if(~is_finite(col("value_real"))).alias("bad_values"),
        count_if(is_late()).alias("late_rows"),
    )
    rates_df = counts_df.select(
        col("window.start").alias("period_start"), *counts_df.columns[1:]
    )
    upsert_stream(namespace, INGEST_RATE, rates_df)


def track_arrival_bursts(
    namespace: Namespace, measurements: DataFrame, gap: timedelta = timedelta(hours=2)
) -> None:
    """Track arrival bursts per measurement session, split by inactivity longer than ``gap``.

    A session's latest burst is included while still open, and a late file can merge two bursts.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("row_count").alias("row_count"),
        F.sum("null_values").alias("null_values"),
    ]

    def merge_bursts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        duration_micros = elapsed_microseconds("first_at", "last_at") + to_microseconds(
            gap
        )
        burst = session_window(
            "first_at", format_string("%d microseconds", duration_micros)
        )
        merged_df = (
            existing_df.unionByName(updates_df)
            .groupBy("measurement_session", burst)
            .agg(*agg_exprs)
        )
        return merged_df.drop("session_window")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rows in the same gap-sized time bucket always share a burst, so pre-aggregating reduces
        # even the busiest session to a few rows per day before session windowing.
        time_bucket = period_index("first_at", gap).alias("stretch")
        updates_df = (
            batch_df.groupBy("measurement_session", time_bucket)
            .agg(*agg_exprs)
            .drop("stretch")
        )
        upsert_batch_idempotently(
            namespace, ARRIVAL_BURSTS, updates_df, merge_bursts, batch_id
        )

    df = measurements.select(
        "measurement_session",
        col("ingested_at").alias("first_at"),
        col("ingested_at").alias("last_at"),
        lit(1).alias("row_count"),
        isnull("value_real").cast("int").alias("null_values"),
    )
    write_incremental(namespace, ARRIVAL_BURSTS, df, write_batch)
