"""Test that salted joins match plain joins while spreading skewed keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import canonicalize_rows
from waferline.llm.crowds import SkewedKeys, salted_join

ROWS = "id long, key binary"
VALUES = "key binary, value string"
SKEWED_ROWS = [(n, b"hot" if n % 3 == 0 else b"%d" % n) for n in range(1200)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_skewed_key_and_matches_plain_join(
    table, shuffled_joins, how
):
    left_df = table([*SKEWED_ROWS, (None, b"hot"), (None, b"hot"), (1, None)], ROWS)
    right_df = table(
        [(b"hot", "a"), (b"hot", "b"), (b"1", "c"), (b"none", "d"), (None, "e")], VALUES
    )
    joined_df = salted_join(left_df, right_df, "key", "id", how)
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert canonicalize_rows(row[:-1] for row in rows) == canonicalize_rows(
        left_df.join(right_df, "key", how).collect()
    )
    partition_counts = Counter(row.task for row in rows if row.key == b"hot")
    assert max(partition_counts.values()) < partition_counts.total() / 3


def test_salted_join_spreads_null_keys(table, shuffled_joins):
    left_df = table([(n, None) for n in range(300)], ROWS)
    right_df = table([(b"1", "a")], VALUES)
    rows = (
        salted_join(left_df, right_df, "key", "id", "left")
        .select(spark_partition_id())
        .collect()
    )
    assert len(rows) == 300 and max(Counter(rows).values()) < 100


def test_salted_join_spreads_skewed_key_with_auto_broadcast_enabled(
    spark, table, shuffled_joins
):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    right_df = table([(b"hot", "a")] + [(b"%d" % n, "b") for n in range(5000)], VALUES)
    joined_df = salted_join(table(SKEWED_ROWS, ROWS), right_df.distinct(), "key", "id")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert (
        max(Counter(row.task for row in rows if row.key == b"hot").values()) < 400 / 3
    )


def test_salt_bucket_counts_scale_with_key_weights(table, shuffled_joins):
    weights_df = table(
        [("a", 500), ("b", 470), ("c", 30), ("d", 0), ("e", None)], "key string, n long"
    )
    assert SkewedKeys(weights_df, "key", weight="n").lanes == {"a": 16, "b": 16}


def test_salted_join_handles_empty_inputs(table):
    assert salted_join(table([], ROWS), table([], VALUES), "key", "id").collect() == []
