"""Test near-duplicate clustering against brute-force pairwise comparison. All text is synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    canonicalize_rows,
    replace_random_words,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
    add_conflicting_columns,
)
from waferline.llm.components import connected_components
from waferline.llm.minhash import SimilarityConfig, CandidateVerifier, compute_sketches
from waferline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def make_numbered_text(n_words):
    return " ".join(f"w{i}" for i in range(n_words))


def make_corpus():
    """Build a corpus with near-threshold variants, chained edits, exact copies and boundary pairs."""
    variants = [
        replace_random_words(generate_text(1, 120), seed, seed % 5)
        for seed in range(150)
    ]
    chain = [generate_text(2, 120)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 2))
    boundary_cases = [
        make_numbered_text(104),
        make_numbered_text(84),
        make_numbered_text(67),
        "Two words",
        "two  WORDS",
        "two words more",
    ]
    texts = [
        *variants,
        *chain,
        *boundary_cases,
        *[generate_text(3, 50)] * 20,
        *(generate_text(n, 60) for n in range(10, 30)),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def brute_force_near_duplicates(rows, shingle_size=5):
    words = [split_on_whitespace(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in words
    ]
    clusters = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            clusters = [
                clusters[a] if cluster == clusters[b] else cluster
                for cluster in clusters
            ]
    for (doc_id, _), shingles, doc_cluster in zip(
        rows, shingle_sets, clusters, strict=True
    ):
        member_ids = {
            row[0]
            for row, cluster in zip(rows, clusters, strict=True)
            if cluster == doc_cluster
        }
        canonical_id = min(member_ids - {None}, default=None)
        yield doc_id, len(shingles), canonical_id, canonical_id == doc_id


@pytest.mark.parametrize("block_shingles", [400_000, 3_000])
def test_clusters_match_brute_force_regardless_of_block_size(table, block_shingles):
    docs = add_conflicting_columns(table(make_corpus()), "component_id", "digest")
    actual = find_near_duplicates(docs, block_shingles=block_shingles).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        brute_force_near_duplicates(make_corpus())
    )


def test_keeps_one_unmodified_row_per_cluster(table):
    text = generate_text(5, 200)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (4, text.upper()),
        (5, generate_text(6, 200)),
        *make_edge_case_rows(),
    ]
    docs = add_conflicting_columns(table(rows), "row_key", "kept")
    duplicates = {(3, text), (4, text.upper()), (None, generate_text(900, 40))}
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = canonicalize_rows(
        row for row in docs.collect() if (row.doc_id, row.text) not in duplicates
    )
    assert canonicalize_rows(deduped_df.collect()) == sorted(set(expected))


def test_empty_corpus_has_no_clusters(table):
    assert find_near_duplicates(table([])).collect() == []


def test_connected_components_on_shuffled_path_and_star_graphs(table):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(200, leaf) for leaf in range(100, 130)] * 2
    roots = connected_components(table(edges, "node long, root long")).collect()
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 130), 200)
    ]
    assert canonicalize_rows(roots) == canonicalize_rows(expected)


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    assert SimilarityConfig().posteriors(32)[22] == pytest.approx(
        density[grid > 0.8].sum() / density.sum()
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    words = make_numbered_text(1004).split()
    similar, dissimilar = (
        [" ".join(words[i : i + n]) for i in range(200)] for n in (804, 404)
    )
    signatures = compute_sketches(
        pa.array([" ".join(words), *similar, *dissimilar]), SimilarityConfig()
    ).field("signature")
    hashes = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(401, -1)
    candidates = CandidateVerifier(SimilarityConfig()).survivors(
        hashes, 0, np.arange(1, 401)
    )
    assert candidates.tolist() == list(range(1, 201))


def test_identical_signatures_still_require_exact_jaccard_check():
    texts = pa.array(
        [make_numbered_text(104), make_numbered_text(83), make_numbered_text(130)[3:]]
    )
    signatures = (
        compute_sketches(texts[:1], SimilarityConfig())
        .field("signature")
        .take([0, 0, 0])
    )
    assert CandidateVerifier(SimilarityConfig()).link(
        texts, signatures, np.arange(3), []
    ).tolist() == [0, 1, 2]
