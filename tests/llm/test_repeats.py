"""Test passage deduplication against a brute-force sliding-window reference on synthetic text."""

import math
import random
from itertools import product

import pytest

from tests.llm.corpora import (
    canonicalize_rows,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
    add_conflicting_columns,
)
from waferline.llm.anchors import DIFFERENCE_COVERS, DifferenceCover
from waferline.llm.repeats import find_repeats, remove_repeats


def make_corpus(window):
    """Build repeats at and just below the window size across alignments, plus many near matches."""
    rng = random.Random(window)
    texts = []
    period = min(DifferenceCover(window).period, 7)
    for seed, (offset_a, offset_b, shortfall) in enumerate(
        product(range(period), range(period), (0, 1))
    ):
        passage = generate_text(1000 + seed, window - shortfall)
        texts += [
            f"{generate_text(2000 + seed, offset_a)} {passage}",
            f"{generate_text(3000 + seed, offset_b)} {passage}",
        ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)]
    texts += [
        f"{generate_text(n, n)}\n{generate_text(99, 70)}\t{generate_text(50 + n, 9)}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (800, f"{generate_text(800, 60)} " * 2),
        *make_edge_case_rows(),
    ]
    rng.shuffle(rows)
    return rows


def brute_force_repeats(rows, window):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs):
        for i in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + window]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs, strict=True):
        starts = [
            i
            for i in range(len(words))
            if min_rank_by_ngram.get(tuple(words[i : i + window]), rank) < rank
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


@pytest.mark.parametrize(
    ("window", "parcel_bytes"), [(13, 1 << 20), (13, 600), (50, 5000), (3, 5000)]
)
def test_find_repeats_matches_brute_force(table, window, parcel_bytes):
    rows = make_corpus(window)
    results = find_repeats(
        add_conflicting_columns(table(rows), "n_words"), window, parcel_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in results
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(
        brute_force_repeats(rows, window)
    )
    assert all(
        sum(span.n_words for span in row.spans) == row.n_removed for row in results
    )


def test_remove_repeats_preserves_other_content_and_drops_emptied_rows(table):
    passage = generate_text(1, 13)
    rows = [
        (2, f" Start\n\n{passage}\tend  "),
        (1, f"  {passage}\n"),
        (3, passage),
        (4, None),
        (5, " "),
    ]
    expected_rows = [(2, " Start\n\nend  "), rows[1], *rows[3:]]
    docs_df, expected_df = (
        add_conflicting_columns(table(data), "n_removed", "parcel")
        for data in (rows, expected_rows)
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert canonicalize_rows(deduplicated_df.collect()) == canonicalize_rows(
        expected_df.collect()
    )


def test_handles_empty_corpus_and_null_text(table):
    assert find_repeats(table([])).collect() == []
    assert canonicalize_rows(
        find_repeats(table([(1, None)])).collect()
    ) == canonicalize_rows([(1, None, 0, 0, [])])


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period for a, b in product(DIFFERENCE_COVERS[period], repeat=2)
    } == set(range(period))
