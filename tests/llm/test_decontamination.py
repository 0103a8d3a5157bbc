"""Test benchmark decontamination against a brute-force n-gram search. All text is synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    canonicalize_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from waferline.llm import decontamination
from waferline.llm.decontamination import WindowIndex, decontaminate, find_contamination
from waferline.llm.words import ALPHANUMERIC, TokenizedTexts

BENCHMARK_SCHEMA = "item_id long, text string"
LONG_ITEM = generate_text(1, 25)
BENCHMARK = [
    (10, LONG_ITEM),
    (9, " ".join(LONG_ITEM.split()[:12])),
    (9, "What is 6 x 7?"),
    (3, "été Σ"),
    (3, "été Σ"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]
DOCUMENTS = [
    (
        1,
        f"{generate_text(2, 30)} {LONG_ITEM.upper().replace(' ', ', ')} {generate_text(3, 5)}",
    ),
    (2, " ".join(LONG_ITEM.split()[5:14])),
    (3, " ".join(LONG_ITEM.split()[14:24])),
    (4, "So: what_is 6 X 7? Again, what is 6 x 7"),
    (5, "a Nameless item"),
    *make_edge_case_rows(),
]


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(text))


def brute_force_contamination(doc_id, text):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = tokenize_words(item_text)
        size = min(len(item_words), 10)
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hit_positions |= set(range(i, i + size))
                item_ids.add(item_id)
    return doc_id, len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("broadcast_text_bytes", [1 << 20, 130])
def test_contamination_matches_brute_force_for_single_and_multiple_scans(
    table, broadcast_text_bytes
):
    docs = add_conflicting_columns(table(DOCUMENTS), "n_words", "spans")
    rows = find_contamination(
        docs, table(BENCHMARK, BENCHMARK_SCHEMA), 10, broadcast_text_bytes
    ).collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in rows]
    assert canonicalize_rows(actual) == canonicalize_rows(
        brute_force_contamination(*row) for row in DOCUMENTS
    )
    spans = {row.doc_id: [tuple(span) for span in row.spans] for row in rows}
    assert (spans[1], spans[2], spans[4]) == ([(30, 25)], [], [(1, 5), (7, 5)])


def test_removes_only_contaminated_documents_or_spans(table):
    docs = add_conflicting_columns(
        table(DOCUMENTS), "n_hit", "found", "spans", "clean_text"
    )
    benchmark_df = table(BENCHMARK, BENCHMARK_SCHEMA)
    clean_rows = [row for row in docs.collect() if row.doc_id not in (1, 3, 4, 5, -7)]
    decontaminated_df = decontaminate(docs, benchmark_df)
    assert decontaminated_df.dtypes == docs.dtypes
    assert canonicalize_rows(decontaminated_df.collect()) == canonicalize_rows(
        clean_rows
    )
    redacted_rows = decontaminate(docs, benchmark_df, remove="spans").collect()
    texts = {row.doc_id: row.text for row in redacted_rows}
    assert (texts[1], texts[3], texts[4]) == (
        f"{generate_text(2, 30)} {generate_text(3, 5)}",
        "",
        "So: Again, ",
    )
    assert len(redacted_rows) == len(DOCUMENTS)
    assert set(canonicalize_rows(clean_rows)) <= set(canonicalize_rows(redacted_rows))


def test_handles_empty_corpus_or_benchmark(table):
    assert (
        find_contamination(table([]), table(BENCHMARK, BENCHMARK_SCHEMA)).collect()
        == []
    )
    assert canonicalize_rows(
        decontaminate(table(DOCUMENTS), table([], BENCHMARK_SCHEMA)).collect()
    ) == canonicalize_rows(DOCUMENTS)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "hash_windows",
        lambda _, starts, __: np.zeros(len(starts), np.uint64),
    )
    index = WindowIndex(
        pa.array(["a", "b", "c"]), pa.array(["one two", "two one", "one two"]), 2
    )
    words = TokenizedTexts(pa.array(["one one two three", "two"]), ALPHANUMERIC)
    starts, _, item_ids = index.occurrences(words)
    assert set(starts) == {1}
    assert item_ids.to_pylist() == [["a", "c"], []]
