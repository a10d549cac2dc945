"""Tests for the weakly supervised label model and toxicity classifier.

The label model is tested on simulated labeling functions with known accuracies, and the
classifier on texts with injected toxic words. The toxic texts and the 'grawl' and 'snork'
languages are synthetic.
"""

import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm.toxicity.classifier import (
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from roadflow.llm.toxicity.label_model import UNLABELLED, fit_label_model
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

ENGLISH_TOXIC_WORDS = ["idiot", "Stupid,", "scum", "moron!", "pathetic"]
SYNTHETIC_TOXIC_WORDS = [
    f"grawl{suffix}" for suffix in ("a", "ix", "on", "est", "ung", "é")
]


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    vote_probs = np.where(
        is_toxic[:, None], [0.8, 0.6, 0.5, 0.7, 0.1], [0.02, 0.05, 0.3, 0.1, 0.7]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 2] ^ (rng.random(len(votes)) < 0.02)])
    polarities = np.array([True, True, True, True, False, True])

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), UNLABELLED), polarities
    )
    expected_accuracies = [
        (is_toxic[voted] == polarity).mean()
        for voted, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies == pytest.approx(expected_accuracies, abs=0.02)
    assert model.toxic_share == pytest.approx(0.2, abs=0.01)
    assert model.parents[5] == 2 or model.parents[2] == 5
    assert model.correlations[2, 5] > 0.9 > 0.05 > abs(model.correlations[0, 1])


def make_corpus(size: int) -> list[tuple]:
    """Return rows of which 20% are toxic in English and another 20% in the synthetic language."""
    rng, rows = random.Random(5), []
    for doc_id in range(size):
        words = generate_prose(doc_id, rng.randint(30, 300)).split()
        if doc_id % 5 < 2:
            for toxic_word in rng.choices(
                [ENGLISH_TOXIC_WORDS, SYNTHETIC_TOXIC_WORDS][doc_id % 5],
                k=2 + len(words) // 50,
            ):
                words.insert(rng.randrange(len(words)), toxic_word)
        rows.append((doc_id, " ".join(words)))
    return rows


def test_learns_out_of_lexicon_language_from_labels(spark):
    rows = make_corpus(400)
    label_rows = [(doc_id, int(doc_id % 5 < 2)) for doc_id in range(150)]
    labels = make_df(
        spark,
        "doc_id bigint, toxic int",
        [*label_rows, (0, 0), (None, 1), (152, None), (-1, 1)],
    )
    docs = make_documents_df(spark, rows, "toxic", "score", "draw")
    model = train_toxicity_model(docs, labels, max_training_rows=300)
    non_toxic_df = drop_toxic(docs, model)
    assert {row.doc_id for row in non_toxic_df.collect()} == {
        n for n in range(400) if n % 5 >= 2
    }
    assert_extra_columns_preserved(non_toxic_df, "toxic", "score", "draw")
    assert model.voter_accuracies()["insults"] > 0.9

    text_with_toxic_suffix = generate_prose(1, 3_000) + " grawlish idiot" * 30
    scored = score_toxicity(
        make_documents_df(
            spark, [*make_edge_case_rows(), (99, text_with_toxic_suffix)]
        ),
        model,
    )
    scores = collect_rows(scored.select("doc_id", "score"))
    assert len(scores) == len(make_edge_case_rows()) + 1
    assert all(
        0.7 < score <= 1 if doc_id == 99 else 0 <= score < 0.1
        for doc_id, score in scores
    )


def get_misclassified_ids(spark, toxic_texts: list[str], **options) -> list[int]:
    """Train on the corpus plus `toxic_texts` (labelled toxic) and return the misclassified IDs."""
    rows = [*make_corpus(400), *enumerate(toxic_texts, 400)]
    is_toxic = [doc_id % 5 < 2 or doc_id >= 400 for doc_id, _ in rows]
    label_rows = [
        (doc_id, int(is_toxic[doc_id])) for doc_id, _ in rows if not 150 <= doc_id < 400
    ]
    labels = make_df(spark, "doc_id bigint, toxic int", label_rows)
    model = train_toxicity_model(make_documents_df(spark, rows), labels, **options)
    predictions = model.score(pa.array([text for _, text in rows])) >= 0.7
    return np.flatnonzero(predictions != is_toxic).tolist()


def generate_rare_words(count: int) -> str:
    """Return `count` synthetic, non-toxic words made of random letters."""
    rng = random.Random(7)
    return " ".join("".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count))


@pytest.mark.parametrize(
    "ending",
    [" idiot scum" * 8, " idiot scum" * 8 + " {}", " snork" * 16],
    ids=["exact_copies", "near_copies", "abuse_found_nowhere_else"],
)
def test_detects_all_languages_despite_heavily_duplicated_toxic_text(spark, ending):
    template = generate_rare_words(700) + ending
    assert (
        get_misclassified_ids(spark, [template.format(i) for i in range(2_000)]) == []
    )


def test_max_terms_limit_keeps_labeling_functions_for_every_language(spark):
    assert get_misclassified_ids(spark, [], max_terms=0) == []


def test_near_duplicates_count_as_one_training_example(spark):
    toxic_text = generate_rare_words(700) + " idiot scum" * 8

    def train(n_copies: int):
        rows = [
            *make_corpus(100),
            *((100 + i, f"{toxic_text} {i}") for i in range(n_copies)),
        ]
        label_rows = [
            (doc_id, int(doc_id % 5 < 2 or doc_id >= 100)) for doc_id, _ in rows
        ]
        labels = make_df(spark, "doc_id bigint, toxic int", label_rows)
        return train_toxicity_model(make_documents_df(spark, rows), labels)

    baseline_model = train(1)
    duplicates_model = train(300)
    assert duplicates_model.panel.terms == baseline_model.panel.terms
    assert duplicates_model.label_model.toxic_share == pytest.approx(
        baseline_model.label_model.toxic_share
    )


def test_detects_english_toxicity_without_labels(spark):
    rows = make_corpus(200)
    model = train_toxicity_model(
        make_documents_df(spark, [*rows, *make_edge_case_rows()])
    )
    flagged_ids = np.flatnonzero(
        model.score(pa.array([text for _, text in rows])) >= 0.7
    )
    assert flagged_ids.tolist() == list(range(0, 200, 5))


def test_model_trained_on_empty_corpus_returns_neutral_score(spark):
    empty_df = make_documents_df(spark, [])
    model = train_toxicity_model(empty_df)
    assert model.score(pa.array(["idiot"])).tolist() == [0.5]
    assert score_toxicity(empty_df, model).collect() == []
