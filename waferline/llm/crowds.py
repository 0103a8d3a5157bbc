"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
is not the case when joining a group's aggregate back to its rows, so hot keys are salted here.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from waferline.operators.joins import join_null_safe
from waferline.session import get_parallelism


class SkewedKeys:
    """The values of ``key`` whose total weight in ``df`` exceeds the average weight per task.

    Each hot key gets one salt bucket (``lane``) per task's worth of weight. There are fewer hot
    keys than tasks, which bounds the data collected and broadcast. Without a ``weight`` column,
    every row has weight 1.
    """

    def __init__(
        self, df: DataFrame, key: Column | str, weight: str | None = None
    ) -> None:
        n_tasks = get_parallelism(df.sparkSession)
        keys = df.select(key, weight or lit(1)).toDF("key", "weight")
        totals = keys.rollup("key").agg(
            F.sum("weight").alias("sum"), grouping("key").alias("all")
        )
        # The grand total sorts first.
        top_totals = totals.orderBy(desc("all"), desc("sum")).limit(n_tasks).collect()
        self.lanes = {
            row.key: math.ceil(row.sum * n_tasks / top_totals[0].sum)
            for row in top_totals[1:]
            if row.sum and row.sum * n_tasks > top_totals[0].sum
        }
        self._key_type = keys.schema["key"].dataType

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        salt: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner or left join on ``key``. Salting does not affect the result.

        For each hot key, ``left`` rows are distributed across salt buckets by hashing ``salt``,
        and ``right`` rows are replicated to every bucket.
        """
        if not self.lanes:
            return left.join(right, key, how)
        hot_key_structs = (
            struct(
                lit(hot_key).cast(self._key_type).alias(key), lit(n_salts).alias("lane")
            )
            for hot_key, n_salts in self.lanes.items()
        )
        hot_keys = broadcast(left.sparkSession.tvf.inline(array(*hot_key_structs)))
        n_salts = coalesce("lane", lit(1)).cast("long")
        left, right = (
            join_null_safe(side, hot_keys, [key], "left") for side in (left, right)
        )
        salted = left.withColumn("lane", pmod(xxhash64(salt), n_salts))
        replicated = right.withColumn("lane", explode(sequence(lit(0), n_salts - 1)))
        # Force a sort-merge join: broadcasting the left side would put all of a hot key's output
        # back in the task that holds its right-side rows.
        return salted.join(replicated.hint("merge"), [key, "lane"], how).drop("lane")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, salt: Column | str, how: str = "inner"
) -> DataFrame:
    """Detect the hot keys in ``left`` and join using ``SkewedKeys.join``."""
    return SkewedKeys(left, key).join(left, right, key, salt, how)
