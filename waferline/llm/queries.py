"""Predefined queries over the corpus tables in a directory, each taking ``(spark, data_dir)``.

Large outputs are reported as digests, which can be used to compare runs.
"""

import zlib
from importlib.resources import files
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from waferline.llm.bpe import encode_texts
from waferline.llm.corpus import split_words
from waferline.llm.decontamination import find_contamination
from waferline.llm.minhash import SimilarityConfig
from waferline.llm.near_duplicates import find_near_duplicates
from waferline.llm.pieces import tokenizer_path
from waferline.llm.quality import assess_quality
from waferline.llm.repeats import find_repeats
from waferline.llm.sharding import ShardTree, assign_shards
from waferline.llm.tasks import id_bytes, make_chunked_udf
from waferline.llm.token_files import write_token_files
from waferline.llm.toxicity import fit_toxicity, score_toxicity
from waferline.llm.web_text import extract_main_text
from waferline.sources.readers import scan_table
from waferline.sources.scratch import new_scratch_path

SCHEMAS = {
    "documents": {"doc_id": "long", "text": "string"},
    "benchmark": {"item_id": "string", "text": "string"},
    "labels": {"doc_id": "long", "toxic": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    },
}
BYTE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
WORD_TOKENIZER = "word_bpe_49k.json"
SHARD_TREE = ShardTree.uniform(regions=3, racks_per_region=2, shards_per_rack=4)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns listed in ``SCHEMAS`` from ``<data_dir>/<name>.parquet``."""
    return scan_table(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def get_reference_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which expects a view named after each table."""
    return (files("waferline.llm") / "sql" / f"{name}.sql").read_text()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(concat_ws(",", "item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, filter decision and quality probability."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = assess_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the labels held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot with 24 shards, and its shard after adding a 25th."""
    text = coalesce("text", lit(""))
    docs = read_table(spark, data_dir, "documents").withColumns(
        {"size": octet_length(text).cast("long") + 8, "text_crc32": crc32(text)}
    )
    return assign_shards(docs, SHARD_TREE).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        SHARD_TREE.grown().locate(col("doc_id"))["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        bounds = pairwise(id_lists.offsets.to_numpy())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
        )

    docs = read_table(spark, data_dir, "documents")
    output_dir = str(new_scratch_path(spark, "tokens"))
    stored_df = write_token_files(
        docs, output_dir, tokenizer_path(BYTE_TOKENIZER), END_ID
    ).documents()
    crc32_udf = make_chunked_udf(compute_checksums, "long", id_bytes)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32_udf("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words deduplication removes from each document, and a digest of the rest."""
    kept_digest = _sha256(concat_ws(" ", split_words(col("text")))).alias("kept_sha256")
    deduped_df = find_repeats(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "n_words", "n_removed", kept_digest)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, tokenizer_path(WORD_TOKENIZER), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
