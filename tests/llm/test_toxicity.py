"""Test held-out toxicity accuracy and check the Kneser-Ney models against the formula. All insults are synthetic."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from sitesieve.llm import jobs, toxicity
from sitesieve.llm.kneser_ney import KneserNey
from sitesieve.llm.texts import Words
from sitesieve.llm.toxicity import ToxicityModel, score_toxicity
from sitesieve.llm.word_blocks import Block, iter_blocks, hash_word_forms
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    get_sample_path,
    with_duplicate_and_null_id,
)
from tests.support.plans import get_map_in_arrow_row_counts

INSULTS = [
    "grobbly",
    "snarf",
    *(f"vexxor{suffix}" for suffix in "abcdefghijklmnopqrst"),
]


def make_toxic_text(seed, num_words=150, insults=INSULTS, count=4):
    rng = random.Random(seed)
    words = prose(seed, num_words).split(" ")
    for _ in range(count):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def fit_toxicity_model(spark, examples):
    labels_df = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
        "doc_id long, toxic int",
    )
    return ToxicityModel.fit(
        with_duplicate_and_null_id(documents(spark, [text for text, _ in examples]), 0),
        labels_df,
    )


def predict_scores(spark, model, texts):
    return [
        row["score"]
        for row in collect_sorted(score_toxicity(documents(spark, texts), model))
    ]


def make_mixed_examples():
    duplicate_text = f"{make_toxic_text(1)} harmless bystander"
    toxic_texts = [make_toxic_text(seed) for seed in range(40)] + [duplicate_text] * 60
    clean_texts = [prose(seed, 150) for seed in range(100, 300)] + [None, ""]
    return [
        *((text, 1) for text in toxic_texts),
        *((text, 0) for text in clean_texts),
        (make_toxic_text(2), None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(spark, make_mixed_examples())


def test_held_out_predictions_match_labels(spark):
    labels_df = jobs.read_corpus_table(spark, get_sample_path("sf0.1"), "labels")
    rows = (
        jobs.document_toxicity(spark, get_sample_path("sf0.1"))
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[1, 1] > 30 * confusion[0, 1]
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)


def test_detects_sparse_insults_at_any_text_length_and_in_unseen_inflections(
    spark, model
):
    toxic_texts = [
        make_toxic_text(500, 5, count=1),
        make_toxic_text(501, 100_000, count=900),
        make_toxic_text(502, insults=["VEXXORIZED"]),
    ]
    assert min(predict_scores(spark, model, toxic_texts)) > 0.7
    assert (
        max(
            predict_scores(
                spark, model, [prose(503, num_words) for num_words in (1, 150, 100_000)]
            )
        )
        < 0.1
    )


def test_duplicate_toxic_texts_do_not_make_benign_words_toxic(spark, model):
    assert predict_scores(spark, model, [f"{prose(504, 20)} harmless bystander"]) < [
        0.1
    ]


def test_score_is_normalised_by_length(spark, model):
    single_score, repeated_score = predict_scores(
        spark,
        model,
        [
            f"ka {make_toxic_text(505, 400, count=1)} ka " * repeats
            for repeats in (1, 50)
        ],
    )
    assert single_score == pytest.approx(repeated_score)


def test_heavily_duplicated_toxic_example_does_not_change_scores(spark):
    duplicate = (make_toxic_text(600, 3_000), 1)
    examples = [*dict.fromkeys(make_mixed_examples()), duplicate]
    texts = [*(make_toxic_text(seed) for seed in range(601, 611)), prose(611, 150)]
    scores = predict_scores(
        spark,
        fit_toxicity_model(spark, examples + [duplicate] * (len(examples) // 2)),
        texts,
    )
    assert min(scores[:-1]) > 0.7 and scores[-1] < 0.1
    assert scores == pytest.approx(
        predict_scores(spark, fit_toxicity_model(spark, examples), texts)
    )


def test_phrase_from_single_toxic_text_raises_score_depending_on_word_order(
    spark, model
):
    texts = [
        f"ka lo {phrase} mi"
        for phrase in ("harmless bystander", "bystander harmless", "unheard phrase")
    ]
    rows = collect_sorted(score_toxicity(documents(spark, texts), model))
    assert all(
        rows[0][metric] > rows[1][metric] > rows[2][metric]
        for metric in ("margin", "score")
    )


def test_margins_match_unpruned_bigram_models(spark, model):
    def cyclic_bigrams(text):
        words = Words([text or ""]).spellings()
        return list(zip(words[-1:] + words, words))

    examples = {example for example in make_mixed_examples() if example[1] is not None}
    occurrences = [
        (label, *bigram, 1)
        for text, label in examples
        for bigram in cyclic_bigrams(text)
    ]
    counts_df = spark.createDataFrame(
        occurrences, "label int, context string, symbol string, uses long"
    )
    texts = [make_toxic_text(3), make_toxic_text(511), prose(506, 50), *EDGE_CASE_TEXTS]
    bigrams_df = spark.createDataFrame(
        [bigram for text in texts for bigram in cyclic_bigrams(text)],
        ["context", "symbol"],
    )
    probability_rows = (
        KneserNey(counts_df, len({occurrence[2] for occurrence in occurrences}) + 1)
        .with_probabilities(bigrams_df)
        .collect()
    )
    log_ratios = {
        (row.context, row.symbol): np.log(row.probability_1 / row.probability_0)
        for row in probability_rows
    }
    expected = [
        np.mean([log_ratios[bigram] for bigram in cyclic_bigrams(text)] or [0])
        for text in texts
    ]
    actual = collect_sorted(score_toxicity(documents(spark, texts), model))
    assert [row["margin"] for row in actual] == pytest.approx(expected)


def test_edge_case_texts_score_as_clean_and_empty_texts_score_equally(spark, model):
    texts = [prose(506, 50), *EDGE_CASE_TEXTS]
    scores = dict(zip(texts, predict_scores(spark, model, texts), strict=True))
    assert max(scores.values()) < 0.01
    assert scores[None] == scores[""] == scores[" "]
    assert scores["a"] == pytest.approx(scores["two words"])
    assert predict_scores(spark, model, []) == []


def test_scores_duplicate_rows_and_null_ids(spark, model):
    rows = collect_sorted(
        score_toxicity(
            with_duplicate_and_null_id(
                documents(spark, [make_toxic_text(507), "ka"]), 0
            ),
            model,
        )
    )
    assert [(row["doc_id"], row["score"] > 0.7) for row in rows] == [
        (0, True),
        (0, True),
        (1, False),
        (None, True),
    ]


def test_model_too_large_to_broadcast_or_prefilter_gives_same_scores(spark, shuffling):
    texts = [
        make_toxic_text(508),
        make_toxic_text(509, count=1),
        "snarf snarf vexxorized",
        prose(510, 80),
        *EDGE_CASE_TEXTS,
    ]
    saturated_filter = spark.sparkContext.broadcast(np.array([-1]))
    large_model = fit_toxicity_model(shuffling, make_mixed_examples())._replace(
        sieve=saturated_filter
    )
    assert not large_model.vocabulary.is_small
    assert predict_scores(shuffling, large_model, texts) == pytest.approx(
        predict_scores(spark, fit_toxicity_model(spark, make_mixed_examples()), texts)
    )


@pytest.mark.parametrize("examples", [[], [("only ordinary text", 0)]])
def test_predicts_nothing_toxic_when_a_class_is_missing(spark, examples):
    scores = predict_scores(
        spark, fit_toxicity_model(spark, examples), [None, "word", make_toxic_text(1)]
    )
    assert len(set(scores)) == 1 and 0 <= scores[0] <= 0.5


def test_kneser_ney_probabilities_sum_to_one_and_match_formula(spark):
    counts = {
        (0, 0, 0): 90,
        (0, 0, 1): 2,
        (0, 1, 0): 2,
        (1, 0, 0): 40,
        (1, 0, 2): 5,
        (1, 2, 2): 1,
        (1, 2, 0): 4,
    }
    counts_df = spark.createDataFrame(
        [(*key, count) for key, count in counts.items()],
        ["label", "context", "symbol", "uses"],
    )
    bigrams_df = spark.createDataFrame(
        list(itertools.product(range(4), repeat=2)), ["context", "symbol"]
    )
    probability_rows = sorted(
        KneserNey(counts_df, 4).with_probabilities(bigrams_df).collect()
    )

    def smooth(symbol_counts, symbol, lower_order_prob):
        return (
            (
                max(symbol_counts[symbol] - 0.75, 0)
                + 0.75 * len(symbol_counts) * lower_order_prob
            )
            / symbol_counts.total()
            if symbol_counts
            else lower_order_prob
        )

    def expected_probability(label, context, symbol):
        pooled_prob = smooth(Counter(key[2] for key in counts), symbol, 1 / 4)
        class_prob = smooth(
            Counter(key[2] for key in counts if key[0] == label), symbol, pooled_prob
        )
        bigram_counts = Counter(
            {
                key[2]: count
                for key, count in counts.items()
                if key[:2] == (label, context)
            }
        )
        return smooth(bigram_counts, symbol, class_prob)

    for label, context in itertools.product(range(2), range(4)):
        actual = [
            row[f"probability_{label}"]
            for row in probability_rows
            if row.context == context
        ]
        assert sum(actual) == pytest.approx(1) and min(actual) > 0
        assert actual == pytest.approx(
            [expected_probability(label, context, symbol) for symbol in range(4)]
        )


def test_stored_bigrams_and_shuffled_words_average_under_four_bytes(spark):
    rng = random.Random(0)
    tokenized_texts = [
        [f"w{rng.randrange(500)}" for _ in range(2_000)] for _ in range(30)
    ]
    model = fit_toxicity_model(
        spark, [(" ".join(words), i % 2) for i, words in enumerate(tokenized_texts)]
    )
    bigrams = {
        (i % 2, *bigram)
        for i, words in enumerate(tokenized_texts)
        for bigram in zip(words[-1:] + words, words)
    }
    assert model.vocabulary.measures["total_both"] == len(bigrams)
    assert model.vocabulary.measures["bytes"] < 4 * len(bigrams)
    keyed_df = documents(
        spark, [" ".join(words) for words in tokenized_texts]
    ).withColumnRenamed("doc_id", "key")
    assert model.layout.blocks(keyed_df).toArrow().nbytes < 4 * sum(
        map(len, tokenized_texts)
    )


def test_shard_count_does_not_change_scores(spark, model, monkeypatch):
    texts = [make_toxic_text(512), prose(513, 80), "snarf unheard"]
    monkeypatch.setattr(toxicity, "_SHARD_BYTES", 10_000)
    sharded_model = fit_toxicity_model(spark, make_mixed_examples())
    assert sharded_model.layout.shards > 3 * model.layout.shards
    assert predict_scores(spark, sharded_model, texts) == pytest.approx(
        predict_scores(spark, model, texts)
    )


def test_emits_at_most_one_row_per_text_per_core_regardless_of_shard_count(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "_SHARD_BYTES", 20_000)
    sharded_model = fit_toxicity_model(spark, make_mixed_examples())
    num_cores = spark.sparkContext.defaultParallelism
    scored_df = score_toxicity(
        documents(spark, [prose(seed, 150) for seed in range(700, 900)]), sharded_model
    )
    assert (
        sharded_model.layout.shards >= 3 * num_cores and len(scored_df.collect()) == 200
    )
    assert 200 <= max(get_map_in_arrow_row_counts(scored_df)) <= 200 * num_cores


def test_distinct_texts_with_same_or_null_id_are_scored_separately(spark, model):
    texts = [make_toxic_text(514), prose(515, 80)]
    docs_df = spark.createDataFrame(
        list(itertools.product([7, None], texts)), "doc_id long, text string"
    )
    scores = sorted(row.score for row in score_toxicity(docs_df, model).collect())
    assert scores == pytest.approx(sorted(2 * predict_scores(spark, model, texts)))


def test_blocks_round_trip_int64_values_and_unicode_words():
    words = Words(
        [
            " ".join(
                chr(code_point) * 2
                for code_point in range(0x20000)
                if not 0xD800 <= code_point < 0xE000
            )
        ]
    )
    columns = [
        np.array([0, 254, 255, 256, -1, 2**63 - 1, -(2**63)]),
        np.empty(0, np.int64),
    ]
    (decoded,) = iter_blocks([Block(1, 2, words.spellings(), columns).row()])
    assert [column.tolist() for column in decoded.columns] == [
        column.tolist() for column in columns
    ]
    assert np.array_equal(
        hash_word_forms(decoded.spellings)[0], words.hashes().view(np.int64)
    )
