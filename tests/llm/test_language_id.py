"""Tests for the linear-chain CRF against brute force, and language ID on held-out text."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import SYLLABLES, generate_text
from tests.samples import collect_sorted_rows
from wattmark.llm import crf
from wattmark.llm.language_id import identify_languages, train_language_model


def path_score(emissions, transitions, path):
    return (
        emissions[path, range(len(path))].sum() + transitions[path[:-1], path[1:]].sum()
    )


def enumerate_paths(emissions, transitions):
    paths = np.array(list(product(range(len(transitions)), repeat=emissions.shape[1])))
    return paths, np.exp([path_score(emissions, transitions, path) for path in paths])


def test_marginals_match_path_enumeration_across_blocks(monkeypatch):
    monkeypatch.setattr(crf, "BLOCK_LENGTH", 2)
    rng = np.random.default_rng(0)
    chains = [rng.normal(size=(3, length)) for length in (1, 7, 2, 5)]
    transitions = rng.normal(size=(3, 3)) + 6 * np.eye(3)
    expected = []
    for chain in chains:
        paths, weights = enumerate_paths(chain, transitions)
        expected.append(
            [weights @ (paths == label) / weights.sum() for label in range(3)]
        )
    starts = np.concatenate([np.arange(chain.shape[1]) == 0 for chain in chains])
    actual = crf.marginals(np.hstack(chains), starts, transitions)
    np.testing.assert_allclose(actual, np.hstack(expected), atol=1e-5)


def test_gradients_match_finite_difference_of_log_likelihood():
    rng = np.random.default_rng(1)
    labels = np.array([0, 0, 2, 1])
    parameters = [rng.normal(size=(3, 4)), rng.normal(size=(3, 3))]
    perturbation = [1e-6 * rng.normal(size=values.shape) for values in parameters]

    def log_likelihood(emissions, transitions):
        return path_score(emissions, transitions, labels) - np.log(
            enumerate_paths(emissions, transitions)[1].sum()
        )

    gradients = crf.gradients(parameters[0], np.arange(4) == 0, parameters[1], labels)
    delta = log_likelihood(*map(np.add, parameters, perturbation)) - log_likelihood(
        *parameters
    )
    assert sum(map(np.vdot, gradients, perturbation)) == pytest.approx(delta, rel=1e-3)


@pytest.fixture(scope="module")
def labelled(frame):
    rows = [
        (generate_text(seed, 120, lang), lang)
        for lang in SYLLABLES
        for seed in range(25)
    ]
    return frame(
        "text string, lang string", *rows, (None, "aa"), ("123", "bb"), ("other", None)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_identifies_language_of_held_out_texts_of_any_length(model, documents):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (6, 40, 30_000)]
    docs = documents(
        *(generate_text(100 + n_words, n_words, lang) for lang, n_words in cases),
        lang="wrong",
    )
    result = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in result] == [lang for lang, _ in cases]
    assert all(0.9 < row[2] <= 1 for row in result)


def test_detects_language_switch_at_correct_word(model, documents):
    text = f"{generate_text(200, 30)} 42 -- {generate_text(201, 8, 'cc')} schung ta ri berkeit"
    (row,) = identify_languages(documents(text), model).collect()
    assert [tuple(span) for span in row.lang_spans] == [
        (0, 29, "aa"),
        (32, 39, "cc"),
        (40, 43, "bb"),
    ]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(30 / 42, abs=0.02))


def test_texts_without_letters_are_undetermined(model, documents):
    docs = documents(None, "", "12 + 3 😀", "жано", "жано", ids=[1, 2, None, 4, 4])
    docs = docs.withColumn("score", F.lit("x"))
    result = collect_sorted_rows(identify_languages(docs, model), "lang_pred", "score")
    assert result == [("cc", pytest.approx(1, abs=0.1))] * 2 + [("und", 0)] * 3
    assert identify_languages(documents(), model).isEmpty()


def test_model_trained_without_labels_predicts_undetermined(documents):
    docs = documents("some words", lang=None)
    assert collect_sorted_rows(
        identify_languages(docs, train_language_model(docs)), "lang_pred"
    ) == [("und",)]


def test_training_does_not_depend_on_partitioning(model, labelled):
    np.testing.assert_array_equal(
        train_language_model(labelled.repartition(5)).weights, model.weights
    )


def test_training_sample_is_deduplicated(labelled):
    duplicates_df = labelled.filter(F.col("text") == generate_text(0, 120))
    duplicates_df = duplicates_df.withColumn(
        "lang", F.explode(F.array_repeat("lang", 3000))
    )
    # No word reaches lexicon_share=1 in its language, so only the sample can affect the weights.
    baseline_model, model_with_duplicates = (
        train_language_model(df, sample_size=60, lexicon_share=1, steps=5)
        for df in (labelled, labelled.union(duplicates_df))
    )
    np.testing.assert_array_equal(model_with_duplicates.weights, baseline_model.weights)
