"""Test the built-in reports on sample tables against SQL, the tokenizers library and labels."""

import hashlib
import html
import re
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import canonicalize_rows
from waferline.llm import queries
from waferline.llm.pieces import tokenizer_path
from waferline.llm.preferences import format_preferences, collect_turns
from waferline.llm.quality import apply_quality_rules


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir, query_name):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
    return pa.table(connection.sql(queries.get_reference_sql(query_name)))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_groups", "repeated_passages"]
)
def test_report_matches_reference_sql(spark, folder, name):
    assert_same_rows(
        getattr(queries, name)(spark, folder).toArrow(), run_reference_sql(folder, name)
    )


def test_quality_metrics_match_reference_sql_and_verdicts_match_labels(spark, folder):
    report = queries.quality_verdicts(spark, folder).toArrow()
    assert_same_rows(
        report.drop_columns(["kept", "quality"]),
        run_reference_sql(folder, "quality_measures"),
    )
    predictions = {
        row["doc_id"]: row["kept"]
        for row in report.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row
        for row in read_parquet_rows(folder, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.97 * len(labels)


def test_toxicity_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in scores_by_id.values()
    )
    held_out_rows = [
        row
        for row in read_parquet_rows(data_dir, "labels")
        if scores_by_id[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scores_by_id[row["doc_id"]].predicted
            for row in held_out_rows
            if row["toxic"] == label
        ]
        assert predictions.count(label) >= 0.8 * len(predictions) > 0


def test_shard_placement(spark, folder):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(folder, "documents")
    }
    rows = queries.shard_placement(spark, folder).collect()
    expected = (
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert canonicalize_rows(row[:3] for row in rows) == canonicalize_rows(expected)
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in rows
    )


def test_stored_tokens(spark, folder):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    expected = []
    start = 0
    for row in sorted(
        read_parquet_rows(folder, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [
            *reference_tokenizer.encode(row["text"], add_special_tokens=False).ids,
            2,
        ]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert canonicalize_rows(
        queries.stored_tokens(spark, folder).collect()
    ) == canonicalize_rows(expected)


def test_token_round_trip(spark, folder):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for row in read_parquet_rows(folder, "documents"):
        ids = reference_tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
            )
        )
    report_df = queries.token_round_trip(spark, folder)
    assert get_executed_plan(report_df).count("ArrowEvalPython") == 1
    assert canonicalize_rows(report_df.collect()) == canonicalize_rows(expected)


def test_page_texts_match_article_element_contents(spark, folder):
    expected = []
    for row in read_parquet_rows(folder, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert canonicalize_rows(
        queries.page_texts(spark, folder).collect()
    ) == canonicalize_rows(expected)


def test_plans_avoid_unnecessary_python_udfs_and_shuffles(spark, folder):
    turns_df = collect_turns(queries.read_table(spark, folder, "conversations"))
    for native_df in (
        apply_quality_rules(queries.read_table(spark, folder, "documents")),
        format_preferences(
            turns_df.selectExpr("turns as chosen", "reverse(turns) as rejected")
        ),
        queries.shard_placement(spark, folder),
    ):
        assert not re.search(
            "Python|Arrow|Pandas|SinglePartition", get_executed_plan(native_df)
        )
    plan = get_executed_plan(
        queries.benchmark_contamination(spark, folder).where("contaminated")
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
