"""Tests for text chunking, tokenization, hashing, holdout splits and sampling."""

import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitesieve.llm.learning import (
    LogisticModel,
    binary_labels,
    is_held_out,
    sample_per_class,
)
from sitesieve.llm.texts import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    Words,
    broadcast,
    iter_text_chunks,
)


def test_chunks_respect_size_limits_without_splitting_texts():
    texts = [
        None,
        "x" * 3 * CHUNK_BYTES,
        *["y" * (CHUNK_BYTES // 2)] * 3,
        *[""] * 2 * CHUNK_ROWS,
    ]
    chunks = [
        chunk for _, chunk in iter_text_chunks([pa.record_batch({"text": texts})])
    ]
    assert sum(chunks, []) == [text or "" for text in texts]
    assert all(
        len(chunk) == 1
        or (len(chunk) <= CHUNK_ROWS and len("".join(chunk)) <= CHUNK_BYTES)
        for chunk in chunks
    )


@given(st.lists(st.text("abAé9 .\n\0_", max_size=30), min_size=1, max_size=5))
def test_words_and_hashes_are_independent_of_chunking(texts):
    words = Words(texts)
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    assert (words.spellings(), words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert words.hashes().tolist() == [
        Words([word]).hashes()[0] for word in words.spellings()
    ]
    assert words.hashes(2).tolist() == [
        Words([word[:2]]).hashes()[0] for word in words.spellings()
    ]
    assert len(set(words.hashes())) == len(set(words.spellings()))


def test_tokenizes_unspaced_scripts_by_character():
    assert Words(["ab日本cd"]).spellings() == ["ab", "日", "本", "cd"]


def test_broadcast_model_works_without_package_installed(spark):
    broadcast_model = broadcast(spark, LogisticModel(np.zeros(1), 0.0))
    script = f"import pickle; print(pickle.load(open({broadcast_model._path!r}, 'rb')).probability([[1.0]]))"
    assert (
        subprocess.run(
            [sys.executable, "-I", "-c", script], capture_output=True, text=True
        ).stdout
        == "[0.5]\n"
    )


def test_holds_out_one_third_by_crc32_of_id(spark):
    rows = spark.range(-20, 20).select("id", is_held_out("id")).collect()
    assert rows == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in range(-20, 20)
    ]


def test_null_and_conflicting_labels_are_ignored(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
    ]
    labels_df = binary_labels(
        spark.createDataFrame(rows, "doc_id long, good int"), "good"
    )
    assert sorted(labels_df.collect()) == [(1, 1), (2, 0)]


def test_stratified_sample_keeps_all_of_small_classes_and_is_independent_of_partitioning(
    either_way,
):
    df = either_way.range(3000).select(
        F.col("id").alias("doc_id"), (F.col("id") < 7).alias("label")
    )
    first_sample, second_sample = (
        sorted(sample_per_class(df.repartition(num_partitions), "label", 50).collect())
        for num_partitions in (1, 5)
    )
    assert first_sample == second_sample
    assert Counter(row.label for row in first_sample) == {True: 7, False: 50}


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.normal(5, 2, 20_000), np.ones(20_000)])
    labels = rng.random(20_000) < LogisticModel(np.array([1.5, 0]), -7.0).probability(
        features
    )
    model = LogisticModel.fit(features, labels)
    assert [*model.weights, model.intercept] == pytest.approx([1.5, 0, -7], rel=0.05)
