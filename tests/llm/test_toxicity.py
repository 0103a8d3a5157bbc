"""Test the toxicity classifier. All texts, insults and misspellings are synthetic test data."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from waferline.llm.subwords import SubwordClassifier, TrainingConfig
from waferline.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("nincompoop", "blockhead", "dunderpate")
SMALL_TRAINING_CONFIG = TrainingConfig(hash_bits=18)


@pytest.fixture(scope="module")
def model(table):
    texts = [
        f"{generate_text(n, 40)} {'' if n % 4 else INSULTS[n % 3]}" for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
        (900, 0),
        (903, 0),
        (907, 0),
    ]
    docs_df = add_conflicting_columns(
        table([*enumerate(texts), *make_edge_case_rows()]), "toxic", "draw"
    )
    return fit_toxicity(
        docs_df,
        table(labels + edge_case_labels, LABELS_SCHEMA),
        300,
        80_000,
        SMALL_TRAINING_CONFIG,
    )


def test_flags_unseen_misspellings_but_not_clean_text(table, model):
    suffixes = [
        "NINCOMPOOP",
        "nincompooop!",
        "blockheads",
        "dunderpatte",
        "",
        "kindly",
        "head",
    ]
    docs_df = table(
        [
            (n, f"{generate_text(7000 + n, 20)} {suffix}")
            for n, suffix in enumerate(suffixes)
        ]
    )
    scores = dict(score_toxicity(docs_df, model).collect())
    assert [scores[n] >= 0.5 for n in range(7)] == [True] * 4 + [False] * 3
    assert np.abs(model.embeddings).max() > 0


def test_scores_all_edge_case_rows_without_truncation(table, model):
    toxic_suffix_doc = (1, f"{generate_text(1, 5000)} {'blockhead ' * 500}")
    rows = score_toxicity(
        add_conflicting_columns(
            table([toxic_suffix_doc, *make_edge_case_rows()]), "score"
        ),
        model,
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1
    assert all(0 <= row.score < 0.5 for row in rows if row.doc_id != 1)
    scores = dict(rows)
    assert scores[1] > 0.5
    assert scores[903] == scores[904] == scores[906]
    assert score_toxicity(table([]), model).collect() == []


def test_fits_with_no_labels_or_single_class(table):
    docs_df = table([(1, generate_text(1, 30))])
    for labels, min_score, max_score in (([], 0.5, 0.5), ([(1, 0)], 0, 0.1)):
        model = fit_toxicity(
            docs_df, table(labels, LABELS_SCHEMA), training=SMALL_TRAINING_CONFIG
        )
        assert min_score <= score_toxicity(docs_df, model).first().score <= max_score


def test_detects_rare_insult_among_thousands_of_more_predictive_ngrams():
    rng = random.Random(0)
    common_insults = [
        "".join(rng.choices(string.ascii_lowercase, k=14)) for _ in range(100)
    ]
    suffixes = common_insults * 30 + ["dunderpate"] * 15 + [""] * 3000
    texts = pa.array(
        [f"{generate_text(n, 8)} {suffix}" for n, suffix in enumerate(suffixes)]
    )
    labels = np.array([int(bool(suffix)) for suffix in suffixes])
    model = SubwordClassifier(texts, labels, np.ones(len(labels)), TrainingConfig())
    unseen_texts = [
        f"{generate_text(9000, 8)} {suffix}"
        for suffix in ("", "dunderpate", *common_insults)
    ]
    assert (model.probabilities(pa.array(unseen_texts)) >= 0.5).tolist() == [False] + [
        True
    ] * 101
    assert len(model.embeddings) > 4000
