"""End-to-end pipeline tests on a synthetic corpus with an injected test case for each stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    canonicalize_rows,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from waferline.llm.pieces import tokenizer_path
from waferline.llm.queries import WORD_TOKENIZER

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(100, 60)
ITEM = generate_text(101, 24)


@pytest.fixture
def folder_of(table, tmp_path):
    def write_inputs(rows):
        docs = table(
            [(*row, None, "web", len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
        )
        add_conflicting_columns(docs, "kept", "ids").write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table([(1, ITEM)], "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_removes_dirty_content_and_keeps_clean_documents(spark, folder_of):
    clean_rows = [
        *((i, generate_text(i, 120)) for i in range(20)),
        (20, f"{generate_text(20, 48)} {PASSAGE}"),
    ]
    dirty_rows = [
        (30, generate_text(30, 120).replace(" ", "### ")),
        (31, generate_text(1, 120)),
        (32, replace_random_words(generate_text(2, 120), 0, 1)),
        (33, f"{PASSAGE}\n{generate_text(33, 48)}"),
        (34, f"{generate_text(34, 48)} {ITEM}"),
    ]
    valid_edge_cases = [
        (900, generate_text(900, 40)),
        (900, generate_text(901, 40)),
        (None, generate_text(902, 30)),
        (907, generate_text(907, 30_000)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = [
        (doc_id, tokenizer.encode(text).ids)
        for doc_id, text in (
            *clean_rows,
            (33, generate_text(33, 48)),
            *valid_edge_cases,
        )
    ]
    result = corpus_pipeline.run(
        spark, folder_of([*clean_rows, *dirty_rows, *make_edge_case_rows()])
    ).collect()
    assert canonicalize_rows(
        (row.doc_id, row.ids) for row in result
    ) == canonicalize_rows(expected)
    assert all(row.n_tokens == len(row.ids) for row in result)


def test_recomputes_n_chars_after_substring_dedup(spark, table):
    rows = [
        (1, PASSAGE, "en", "web", len(PASSAGE)),
        (2, f"{PASSAGE} more", "en", "web", 999),
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, table(rows, DOCUMENTS_SCHEMA), ""
    )
    assert canonicalize_rows(deduped_df.collect()) == canonicalize_rows(
        [rows[0], (2, "more", "en", "web", 4)]
    )


def test_pipeline_handles_empty_corpus(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).collect() == []
