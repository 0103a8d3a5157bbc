"""Document toxicity scoring with a subword classifier trained on labelled examples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, octet_length, xxhash64

from waferline.llm.corpus import select_id_and_text
from waferline.llm.subwords import SubwordClassifier, TrainingConfig
from waferline.llm.tasks import make_chunked_udf, broadcast_object

MAX_EXAMPLES = 6_000
MAX_EXAMPLE_BYTES = 14 << 20


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier on the documents that ``labels_df`` marks as ``toxic`` (1) or not (0).

    Training uses a deterministic stratified sample of full texts, capped at ``max_examples`` rows
    and ``max_example_bytes``. Each class gets half the budget and is reweighted to its true frequency.
    Null labels and ids are ignored, conflicting labels resolve to toxic, and texts are deduplicated.
    If several texts share an id, the one that sorts first is used.
    """
    toxic = col("toxic")
    sample_key = xxhash64("doc_id", lit(training.seed))
    clean_labels_df = labels_df.select(
        col("doc_id").cast("long"), toxic.cast("int")
    ).dropna()
    doc_labels_df = (
        clean_labels_df.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    class_samples = [
        doc_labels_df.filter(toxic == label)
        .orderBy(sample_key)
        .limit(max_examples // 2)
        for label in (0, 1)
    ]
    text_size = octet_length("text")
    max_class_bytes = max_example_bytes // 2
    examples = (
        select_id_and_text(docs_df)
        .fillna({"text": ""})
        .filter(text_size <= max_class_bytes)
        .join(broadcast(class_samples[0].union(class_samples[1])), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max(toxic).alias("toxic"), F.min(sample_key).alias("draw"))
        .withColumn(
            "filled", F.sum(text_size).over(Window.partitionBy("toxic").orderBy("draw"))
        )
        .filter(col("filled") <= max_class_bytes)
        .toArrow()
        .sort_by("draw")
    )
    class_counts = np.array(
        clean_labels_df.agg(count_if(toxic == 0), count_if(toxic == 1)).first()
    )
    sample_labels = examples["toxic"].to_numpy()
    sample_weights = (
        class_counts[sample_labels]
        / np.bincount(sample_labels, minlength=2)[sample_labels]
    )
    return SubwordClassifier(
        examples["text"].combine_chunks(), sample_labels, sample_weights, training
    )


def score_toxicity(docs_df: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability that its full text is toxic.

    The score depends only on the text. Null and empty texts score the same as a text with no salient
    n-grams. Rows are scored independently, so duplicate rows and duplicate or null ids are
    preserved. An empty corpus returns an empty DataFrame.
    """
    get_model = broadcast_object(docs_df.sparkSession, model)
    score_udf = make_chunked_udf(
        lambda texts: pa.array(get_model().probabilities(texts)), "double"
    )
    return select_id_and_text(docs_df).select(
        "doc_id", score_udf("text").alias("score")
    )
