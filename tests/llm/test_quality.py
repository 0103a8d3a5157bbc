"""Test quality metrics against a Python reference and the label model against ground truth."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    canonicalize_rows,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
    add_conflicting_columns,
)
from waferline.llm.label_model import BAD, fit_label_model
from waferline.llm.quality import assess_quality, filter_quality

# Synthetic documents. The low-quality ones are deliberately corrupted with symbols.
GOOD_DOCS = [(doc_id, generate_text(doc_id, 60 + doc_id)) for doc_id in range(40)]
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(100 + n, 80).replace(" ", sep))
    for n, sep in enumerate(["### ", " | "] * 3)
]
REPEATED_LINE_DOC = (
    50,
    "\n".join(f"{generate_text(50 + line, 25)}\nand so on." for line in range(6)),
)


def compute_expected_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    metrics = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *metrics, failed


def test_metrics_match_python_reference(table):
    passage = generate_text(7, 9)
    rows = [
        (1, f"{passage} {generate_text(8, 42)} {passage}"),
        (2, f"{passage} {generate_text(8, 41)} {passage}"),
        (3, "a " * 9),
        (4, "a " * 8),
        (5, "x\nx\n x\n\n\n \n \nx\r\nx"),
        (6, generate_text(9, 19)),
        (7, generate_text(9, 20)),
        (8, "la " * 20_000),
        *LOW_QUALITY_DOCS,
        *make_edge_case_rows(),
    ]
    report_df = assess_quality(add_conflicting_columns(table(rows), "n_words", "votes"))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    results = report_df.collect()
    assert canonicalize_rows(
        [row[name] for name in columns] for row in results
    ) == canonicalize_rows(compute_expected_metrics(*r) for r in rows)
    failed_by_id = {row.doc_id: row.base_failed for row in results}
    assert [failed_by_id[doc_id] for doc_id in (1, 2, 6, 7)] == [
        False,
        True,
        True,
        False,
    ]
    assert not any(row.kept for row in results if row.base_failed)


def test_filter_tolerates_single_bad_vote_and_drops_low_quality_docs(table):
    docs_df = add_conflicting_columns(
        table(
            [
                *GOOD_DOCS,
                REPEATED_LINE_DOC,
                REPEATED_LINE_DOC,
                *LOW_QUALITY_DOCS,
                (60, None),
            ]
        ),
        "kept",
        "words",
    )
    repeated_line_row = assess_quality(docs_df).filter("doc_id = 50").first()
    assert BAD in repeated_line_row.votes
    assert repeated_line_row.quality > 0.9
    filtered_df = filter_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert canonicalize_rows(filtered_df.collect()) == canonicalize_rows(
        docs_df.filter("doc_id <= 50").collect()
    )


def test_filter_preserves_clean_and_empty_corpora(table):
    assert filter_quality(table([*GOOD_DOCS, *[REPEATED_LINE_DOC] * 20])).count() == 60
    assert filter_quality(table([])).collect() == []


def test_label_model_recovers_accuracies_from_votes():
    rng = random.Random(1)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)
    counts = Counter()
    for _ in range(20_000):
        true_label = 1 if rng.random() < 0.6 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        counts[tuple(vote if rng.random() < 0.8 else 0 for vote in votes)] += 1
    model = fit_label_model(counts, len(accuracies))
    assert model.good_share == pytest.approx(0.6, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.04)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.04)
    assert model.probability((1, 0, 0, -1, -1)) > 0.5
