import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from rarescore.errors import InputError
from rarescore.llm.language import (
    LanguageSettings,
    count_ngrams,
    fit_languages,
    identify_languages,
    filter_identified,
)
from rarescore.llm.queries import language_predictions
from tests.llm.corpus import SYLLABLES, make_documents, edge_case_rows, random_text
from tests.support import load, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    """Language classifier fitted on texts with 10% label noise."""
    rng, languages = random.Random(1), list(SYLLABLES)
    rows = [
        (n, random_text(rng, 30, languages[n % 3]), languages[(n + (n % 10 == 0)) % 3])
        for n in range(900)
    ]
    return fit_languages(make_documents(spark, rows + edge_case_rows(rng)))


def test_counts_ngrams_per_text():
    texts = ["Ab, ab!", "", "É?é"]
    row_indices, _, counts = count_ngrams(texts, 24)
    for row_index, normalized in enumerate([" ab ab ", " ", " é é "]):
        ngrams = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(counts[row_indices == row_index]) == sorted(ngrams.values())


def test_classifies_unseen_texts_with_scores_reflecting_label_noise(spark, model, rng):
    rows = [
        (n, random_text(rng, 30, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    predictions = collect_sorted_tuples(
        identify_languages(make_documents(spark, rows), model)
    )
    assert [lang for _, lang, _ in predictions] == [lang for _, _, lang in rows]
    assert np.mean([score for *_, score in predictions]) == pytest.approx(0.9, abs=0.06)
    assert model.temperature != 1
    assert (model.weights == 0).mean() > 0.05


def test_prediction_uses_full_text(spark, model, rng):
    text = f"{random_text(rng, 3000, 'aa')} {random_text(rng, 30_000, 'bb')}"
    assert (
        identify_languages(make_documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_handles_edge_cases(spark, model, rng):
    rows = [row for row in edge_case_rows(rng) if row[0] != 9008]
    docs_df = make_documents(spark, rows)
    predictions = collect_sorted_tuples(identify_languages(docs_df, model))
    assert len(predictions) == len(rows)
    undetermined = [(doc_id, "und", 0.0) for doc_id in (9000, 9001, 9002, 9003, None)]
    assert [row for row in predictions if row[1] != "aa"] == undetermined
    assert collect_sorted_tuples(
        filter_identified(docs_df, model, 0.0)
    ) == collect_sorted_tuples(docs_df.where("text RLIKE '[a-z]'"))
    assert filter_identified(docs_df, model, min_score=1.0).isEmpty()


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    predictions_df = identify_languages(
        make_documents(spark, [(1, "word")]), zero_weight_model
    )
    assert collect_sorted_tuples(predictions_df) == [(1, "aa", pytest.approx(1 / 3))]


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = make_documents(spark, [])
    unlabelled_df = make_documents(spark, [(1, "word"), (2, "42")])
    untrained_model = fit_languages(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert collect_sorted_tuples(
        identify_languages(unlabelled_df, untrained_model)
    ) == [(1, "und", 0.0), (2, "und", 0.0)]
    assert collect_sorted_tuples(
        filter_identified(unlabelled_df, untrained_model), "doc_id"
    ) == [(1,)]


def test_rejects_too_many_languages(spark):
    docs_df = make_documents(spark, [(n, "word", f"lang{n}") for n in range(3)])
    with pytest.raises(InputError, match="more languages"):
        fit_languages(docs_df, LanguageSettings(max_languages=2))


def test_held_out_accuracy_on_supplied_documents(spark, supplied_dir):
    predictions_pdf = language_predictions(spark, supplied_dir).toPandas()
    held_out_pdf = predictions_pdf.merge(
        load(supplied_dir, "documents"), on="doc_id"
    ).query("held_out")
    assert len(held_out_pdf) == pytest.approx(len(predictions_pdf) / 5, rel=0.2)
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.99
