"""Defect labels from manual wafer inspection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, max_by, pmod, sequence, struct

from waferline.schema import MAP_KEY

NO_DEFECT = "none"


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return ``defect_class`` and ``labeled_at`` from each named wafer's latest completed review."""
    return (
        reviews.dropna(subset=["wafer_nr", "defect_class"])
        .groupBy("wafer_nr")
        .agg(
            max_by("defect_class", struct("labeled_at", "label_id")).alias(
                "defect_class"
            ),
            F.max("labeled_at").alias("labeled_at"),
        )
    )


def attach_labels(maps: DataFrame, labels: DataFrame, num_salts: int = 8) -> DataFrame:
    """Left join wafer labels onto maps; unlabelled wafers get nulls.

    The join is salted because maps are heavily skewed towards the check wafer. Salting also
    shuffles both sides, which adaptive query execution needs to split the skewed key further.
    """
    salted_maps = maps.withColumn("_salt", pmod(F.hash(*MAP_KEY), lit(num_salts)))
    replicated_labels = labels.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_maps.join(replicated_labels, ["wafer_nr", "_salt"], "left").drop(
        "_salt"
    )
