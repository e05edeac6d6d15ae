"""Tests for language identification: held-out accuracy, rejection, and scores against a reference TF-IDF."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from sitesieve.llm import jobs
from sitesieve.llm.language import LanguageModel, with_language
from tests.llm.support import (
    documents,
    collect_sorted,
    prose,
    get_sample_path,
    with_conflicting_columns,
    with_duplicate_and_null_id,
)


def fit_language_model(spark, examples, **options):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, lang string, text string")
    )
    return LanguageModel.fit(with_duplicate_and_null_id(docs_df, 0), **options)


def predict_languages(spark, model, texts):
    return [
        row["language"]
        for row in collect_sorted(with_language(documents(spark, texts), model))
    ]


@pytest.fixture(scope="module")
def model(shuffling):
    examples = [
        (language, prose(seed, 150, language))
        for language in ("aa", "bb")
        for seed in range(30)
    ]
    invalid_examples = [("aa", None), ("zz", "123"), (None, prose(0, 150, "cc"))]
    return fit_language_model(
        shuffling, examples + invalid_examples, rows_per_language=20
    )


def test_predicts_language_of_held_out_documents(spark):
    ground_truth_df = jobs.read_corpus_table(
        spark, get_sample_path("sf0.01"), "documents"
    )
    rows = (
        jobs.document_languages(spark, get_sample_path("sf0.01"))
        .join(ground_truth_df.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_short_and_very_long_texts_are_accepted(spark, model):
    cases = [
        (language, word_count)
        for language in ("aa", "bb")
        for word_count in (1, 2, 5, 40, 150_000)
    ]
    predictions = predict_languages(
        spark,
        model,
        [prose(100, word_count, language) for language, word_count in cases],
    )
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        (language, False) for language, _ in cases
    ]


def test_unknown_languages_are_rejected_but_report_nearest_language(spark, model):
    predictions = predict_languages(
        spark, model, [prose(1, 100, "cc"), prose(1, 100, "dd"), prose(1, 6, "dd")]
    )
    assert all(
        row["rejected"] and row["lang_pred"] in ("aa", "bb") and 0 <= row["score"] < 0.3
        for row in predictions
    )
    assert set(model.languages) == {"aa", "bb"}


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 + 3.5", "\u0301\N{GRINNING FACE}"]
    )
    assert {
        (row["lang_pred"], row["score"], row["rejected"]) for row in predictions
    } == {("und", 0, True)}


def test_multi_script_language_gets_a_centroid_per_script(spark):
    examples = [
        ("both", prose(seed, 150, "dd" if seed % 5 < 2 else "aa")) for seed in range(21)
    ]
    texts = [prose(50, 300, "aa"), prose(50, 300, "dd")]
    single_centroid, multi_centroid = (
        predict_languages(
            spark,
            fit_language_model(spark, examples, centroids_per_language=count),
            texts,
        )
        for count in (1, 4)
    )
    assert (
        max(row["score"] for row in single_centroid)
        < 0.9
        < min(row["score"] for row in multi_centroid)
    )


def test_score_is_tf_idf_cosine_similarity_and_ties_break_alphabetically(spark):
    def count_ngrams(text):
        padded = [f" {word} " for word in re.findall("[a-z]+", text.lower())]
        return Counter(
            word[i : i + size]
            for word in padded
            for size in (2, 3)
            for i in range(len(word) - size + 1)
        )

    def vectorize(text):
        # There are four rows because the first is duplicated; each of the three languages is weighted as 4/3 rows.
        language_counts = {
            ngram: sum(ngram in count_ngrams(example) for _, example in examples)
            for ngram in count_ngrams(text)
        }
        idf = {
            ngram: 1 + math.log(5 / (1 + 4 / 3 * num_languages))
            for ngram, num_languages in language_counts.items()
        }
        weights = {
            ngram: (1 + math.log(count)) * idf[ngram]
            for ngram, count in count_ngrams(text).items()
        }
        return {
            ngram: weight / math.hypot(*weights.values())
            for ngram, weight in weights.items()
        }

    examples = [("z", "other words"), ("y", "banana band"), ("x", "banana band")]
    [prediction] = predict_languages(
        spark, fit_language_model(spark, examples), ["A bandana, or 2 BANANAS"]
    )
    cosine = sum(
        weight * vectorize("banana band").get(ngram, 0)
        for ngram, weight in vectorize("a bandana or bananas").items()
    )
    assert (prediction["lang_pred"], prediction["score"]) == (
        "x",
        pytest.approx(cosine, abs=1e-6),
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = fit_language_model(spark, [])
    assert [
        (row["lang_pred"], row["rejected"])
        for row in predict_languages(spark, empty_model, ["word", ""])
    ] == [
        ("und", False),
        ("und", True),
    ]
    assert predict_languages(spark, empty_model, []) == []
