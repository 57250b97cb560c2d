"""Test language identification: gradients, held-out accuracy and edge cases."""

import numpy as np
import pytest

from runledger.llm.language.identify import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from runledger.llm.language.network import PADDING, ByteGru
from runledger.llm.reports import document_languages, read_corpus
from tests.compare import get_physical_plan, sorted_rows
from tests.llm.samples import SYLLABLES, documents, prose, with_clashing_columns


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, prose(doc_id, 30, language), language)
        for doc_id in range(30)
        for language in SYLLABLES
    ]
    invalid_rows = [(None, None, "silent"), (1, "1234", "digits"), (2, prose(0), None)]
    return fit_language_model(documents(rows + invalid_rows), steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(rng.normal(0, 0.5, array.shape) for array in ByteGru.random(3, 4, rng))
    )
    sequences = rng.choice([0, 1, 2, PADDING], (7, 5)).astype(np.uint8)
    labels = rng.integers(3, size=5)
    _, gradients = network.loss_and_gradient(sequences, labels)
    for name, gradient in gradients._asdict().items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            network._replace(
                **{name: getattr(network, name) + delta}
            ).loss_and_gradient(sequences, labels)[0]
            for delta in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_position_probabilities_use_bidirectional_context():
    network = ByteGru.random(2, 8, np.random.default_rng(0))
    middle_probs = network.position_probabilities(
        np.array([list(b"axa"), list(b"bxa"), list(b"axb")], np.uint8).T
    )[1, 0]
    assert len(set(middle_probs.tolist())) == 3


def test_predicts_language_of_held_out_documents(spark, typical_dir):
    predictions = (
        document_languages(spark, typical_dir)
        .join(read_corpus(spark, typical_dir), "doc_id")
        .collect()
    )
    held_out_matches = [
        row.lang_pred == row.lang for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == 1000
        and len(held_out_matches) > 200
        and np.mean(held_out_matches) > 0.98
    )


def test_prediction_uses_full_text(model):
    text = f"{prose(1, 20_000, 'south')} {prose(2, 60_000, 'north')}"
    prediction = identify_languages(documents([text]), model).first()
    north_fraction = 1 - len(prose(1, 20_000, "south").encode()) / len(text.encode())
    assert (prediction.lang_pred, prediction.score) == (
        "north",
        pytest.approx(north_fraction, abs=0.03),
    )


def test_texts_without_letters_are_undetermined_and_duplicates_are_preserved(model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ٣ …"),
        (None, prose(99, 9, "east")),
        (None, prose(99, 9, "east")),
    ]
    docs_df = with_clashing_columns(documents(rows))
    predictions_df = identify_languages(docs_df, model)
    assert (
        model.languages == ("east", "north", "south")
        and predictions_df.columns == docs_df.columns
    )
    assert [row.lang_pred for row in predictions_df.collect()] == [
        "und",
        "und",
        "und",
        "east",
        "east",
    ]
    assert [row.score > 0 for row in predictions_df.collect()] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_filters_by_language_and_min_score(model):
    mixed_text = f"{prose(5, 100, 'north')} {prose(5, 100, 'south')}"
    docs_df = with_clashing_columns(
        documents([prose(70), prose(70, 50, "south"), mixed_text, None])
    )
    filtered_df = filter_by_language(docs_df, model, ["north", "und"], min_score=0.8)
    assert filtered_df.collect() == docs_df.filter("doc_id = 0").collect()


@pytest.mark.parametrize("bound", [{}, {"max_texts": 300}])
def test_fit_includes_all_languages_in_large_label_set(spark, bound):
    languages = [f"made-up-{i:03}" for i in range(300)]
    docs_df = documents(
        [
            (doc_id, prose(doc_id, 5), language)
            for doc_id, language in enumerate(languages * 3)
        ]
    )
    assert fit_language_model(docs_df, units=8, steps=1, **bound).languages == tuple(
        languages
    )


def test_fit_raises_when_language_count_exceeds_max_texts(spark):
    with pytest.raises(ValueError, match="3 languages"):
        fit_language_model(
            documents([(0, prose(0, 5, language), language) for language in SYLLABLES]),
            max_texts=2,
        )


def test_handles_empty_input_and_empty_training_set(model):
    assert identify_languages(documents([]), model).isEmpty()
    empty_model = fit_language_model(documents([]))
    assert sorted_rows(
        identify_languages(documents(["text"]), empty_model).select(
            "lang_pred", "score"
        )
    ) == [("und", 0)]
    assert filter_by_language(documents(["text"]), empty_model).isEmpty()
