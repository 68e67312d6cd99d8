from collections import Counter
from itertools import product

import numpy as np
import pytest

from fleetgauge.llm.crf import forward_backward
from fleetgauge.llm.language_id import (
    SamplingLimits,
    identify_languages,
    filter_by_language_score,
    train,
)
from tests.comparison import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_rows(first_id: int, count: int, num_words: int) -> list[tuple]:
    languages = list(SYLLABLES) * (count // len(SYLLABLES))
    return [
        (doc_id, generate_text(doc_id, num_words, lang), lang)
        for doc_id, lang in enumerate(languages, first_id)
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    docs = with_conflicting_columns(
        documents(spark, make_labelled_rows(0, 150, 120) + make_edge_case_rows())
    )
    return train(docs, SamplingLimits(stretches=400))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    sequence_lengths = np.array([2, 0, 5, 1, 3])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for word_indices in filter(
        len, np.split(np.arange(11), np.cumsum(sequence_lengths)[:-1])
    ):
        paths = np.array(list(product(range(3), repeat=len(word_indices))))
        weights = np.exp(
            scores[word_indices, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[word_indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions, sequence_lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_predicts_language_of_held_out_documents(spark, tagger):
    rows = make_labelled_rows(1_000, 90, 8)
    predictions_df = identify_languages(
        documents(spark, [row[:2] for row in rows]), tagger
    )
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in rows
    ]


def test_detects_code_switching_and_labels_unknown_words_from_context(spark, tagger):
    text = f"{generate_text(1, 9, 'de')} keitung 123 éçeau {generate_text(2, 14, 'fr')} ыы {generate_text(3, 14, 'fr')}"
    (row,) = collect_dicts(identify_languages(documents(spark, [(1, text)]), tagger))
    assert [tuple(span.values()) for span in row["spans"]] == [
        ("de", 0, 10),
        ("fr", 11, 41),
    ]
    assert (row["lang_pred"], row["score"]) == ("fr", pytest.approx(0.75, abs=0.03))
    assert all(np.diag(tagger.transitions) == tagger.transitions.max(axis=1))


def test_texts_without_letters_are_undetermined(odd_docs, tagger):
    predictions = collect_dicts(identify_languages(odd_docs, tagger))
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    undetermined = {
        (row["doc_id"], row["score"])
        for row in predictions
        if row["lang_pred"] not in SYLLABLES
    }
    assert undetermined == {(doc_id, 0) for doc_id in (901, 902, 903, None, 2**63 - 1)}
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_filter_drops_documents_without_dominant_language(spark, tagger):
    multilingual_text = "\n".join(generate_text(5, 20, lang) for lang in SYLLABLES)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (1, generate_text(1, 20)),
                (2, multilingual_text),
                (3, "1 2 3"),
                (4, None),
            ],
        )
    )
    assert collect_dicts(filter_by_language_score(docs, tagger)) == collect_dicts(
        docs.filter("doc_id = 1")
    )


def test_training_is_independent_of_row_order(spark):
    rows = make_labelled_rows(0, 30, 40)
    first, second = (
        train(documents(spark, ordered_rows), SamplingLimits(documents=5))
        for ordered_rows in (rows, rows[::-1])
    )
    assert np.array_equal(first.weights, second.weights)


def test_handles_empty_input(spark, no_docs, tagger):
    assert identify_languages(no_docs, tagger).count() == 0
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, "word")]), train(no_docs))
    ) == [(1, "und", 0.0, [])]
