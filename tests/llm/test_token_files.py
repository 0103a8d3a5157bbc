"""Test token file contents, Parquet layout and range reads."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    canonicalize_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from waferline.llm.pieces import tokenizer_path
from waferline.llm.queries import BYTE_TOKENIZER
from waferline.llm.token_files import TokenFileLayout, write_token_files

# Synthetic documents with unsorted IDs.
ROWS = [
    *((n * 37 % 300, generate_text(n, n % 90)) for n in range(300)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, table, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    layout = TokenFileLayout(request.param, row_group_bytes=16_000, page_bytes=8_000)
    docs_df = add_conflicting_columns(table(ROWS), "part", "ids")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_store = write_token_files(
            docs_df, str(output_dir), tokenizer_path(BYTE_TOKENIZER), 2, layout
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return token_store, output_dir, request.param


def test_documents_are_ordered_and_match_reference_tokenizer(written):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    rows = written[0].documents().orderBy("start").collect()
    expected = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, 2])
        for doc_id, text in ROWS
    ]
    assert canonicalize_rows(
        (row.doc_id, row.ids) for row in rows
    ) == canonicalize_rows(expected)
    doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in rows] == [*doc_ids, None, None, None]
    assert [row.n_tokens for row in rows] == [len(row.ids) for row in rows]
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]


def test_files_are_sorted_encoded_and_indexed(written):
    _, output_dir, encoding = written
    files = [
        pq.ParquetFile(path)
        for path in sorted((output_dir / "tokens").glob("*.parquet"))
    ]
    doc_ids = [
        n
        for file in files
        for n in file.read(["doc_id"])["doc_id"].drop_null().to_pylist()
    ]
    assert doc_ids == sorted(doc_ids)
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files) > 1
    expected_encoding = (
        "RLE_DICTIONARY" if encoding == "dictionary" else "DELTA_BINARY_PACKED"
    )
    assert expected_encoding in row_groups[0].column(4).encodings
    for row_group in row_groups:
        assert "DELTA_BINARY_PACKED" in row_group.column(2).encodings
        assert (
            row_group.column(2).has_column_index
            and row_group.column(4).has_offset_index
        )


def test_reads_arbitrary_token_ranges(written):
    token_store = written[0]
    token_ids = [
        id_
        for row in token_store.documents().orderBy("start").collect()
        for id_ in row.ids
    ]
    for start, stop in (
        (700, 705),
        (3, len(token_ids) - 9),
        (5, 5),
        (len(token_ids), len(token_ids) + 4),
    ):
        chunks = token_store.token_range(start, stop).orderBy("start").collect()
        assert [id_ for chunk in chunks for id_ in chunk.ids] == token_ids[start:stop]


def test_writes_empty_corpus_and_rejects_overwrite(table, tmp_path):
    args = (str(tmp_path), tokenizer_path(BYTE_TOKENIZER), 2)
    assert write_token_files(table([]), *args).documents().collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(table(ROWS), *args)
