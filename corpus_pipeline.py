"""Preprocess raw documents into token IDs for training.

Quality filtering runs first so that deduplication never retains a low-quality copy. Near-duplicate
removal precedes substring deduplication, and decontamination runs on the final training text.
Each stage reads the previous stage's materialized output, so its input can be inspected afterwards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from waferline.llm.bpe import encode_texts
from waferline.llm.decontamination import decontaminate
from waferline.llm.near_duplicates import drop_near_duplicates
from waferline.llm.pieces import tokenizer_path
from waferline.llm.quality import filter_quality
from waferline.llm.queries import WORD_TOKENIZER, read_table
from waferline.llm.repeats import remove_repeats
from waferline.sources.scratch import new_scratch_path

# 32 MB per worker. Executor heaps have grown by the last stage, leaving less memory for Python.
WORD_CACHE_SLOTS = 500_009


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars`` if present."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``n_tokens`` and token ``ids``."""
    encoded_df = encode_texts(
        docs, tokenizer_path(WORD_TOKENIZER), cache_slots=WORD_CACHE_SLOTS
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(str(scratch_dir / name))
        docs = spark.read.parquet(str(scratch_dir / name))
    return docs
