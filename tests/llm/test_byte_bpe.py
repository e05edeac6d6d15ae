"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
import string
import struct
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from sitesieve.llm import jobs
from sitesieve.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    get_sample_path,
    with_duplicate_and_null_id,
)
from tests.support.world import get_executed_plan

BYTES = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(jobs.resolve_vocabulary_path(jobs.BYTE_VOCABULARY))


def encode_with_reference(vocabulary, texts):
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def assert_round_trip(spark, vocabulary, texts, **options):
    encoded_df = encode(documents(spark, texts), vocabulary, **options)
    rows = collect_sorted(
        encoded_df.withColumn("decoded", decode("token_ids", vocabulary))
    )
    assert [row["token_ids"] for row in rows] == encode_with_reference(
        vocabulary, texts
    )
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]


@pytest.mark.parametrize("name", [jobs.BYTE_VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def test_round_trips_edge_case_and_random_texts(spark, name):
    rng = random.Random(1)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS))
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)
    ]
    repetitive_texts = [
        char * length + suffix
        for char in "a0.- \n"
        for length in range(1, 20)
        for suffix in ("", f"b{char * 5}")
    ]
    assert_round_trip(
        spark,
        Vocabulary.read(jobs.resolve_vocabulary_path(name)),
        EDGE_CASE_TEXTS + random_texts + repetitive_texts,
    )


def test_round_trips_long_texts_and_words_when_dictionary_overflows(spark, vocabulary):
    long_word = "".join(random.Random(2).choices(string.ascii_letters, k=30_000))
    repetitive_texts = ["a" * 1_000_001, "=" * 9_999, " " * 20_000, "ha" * 9_000]
    texts = [*(prose(seed, 60_000) for seed in range(5)), long_word, *repetitive_texts]
    assert_round_trip(spark, vocabulary, texts, dictionary_words=100)


def test_overlapping_pairs_merge_from_the_left(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aaab", k=rng.randrange(1, 40))) for _ in range(500)]
    assert_round_trip(
        spark,
        Vocabulary([*BYTES, b"aa", b"ab", b"aaaa", b"abab", b"aaa", b"bb", b"baa"]),
        texts,
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    docs_df = with_duplicate_and_null_id(documents(spark, ["Hello"]), 0)
    assert [
        tuple(row.values()) for row in collect_sorted(encode(docs_df, vocabulary))
    ] == [(0, [15496])] * 2 + [(None, [15496])]
    assert encode(documents(spark, []), vocabulary).count() == 0


def test_encode_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        encode(documents(spark, ["x"]), Vocabulary(BYTES))
    )


def test_decode_skips_unknown_ids_and_preserves_invalid_utf8(spark):
    ids_df = spark.createDataFrame(
        [(0, [97, None, -1, 999, 0xC3]), (1, None)], "doc_id long, ids array<int>"
    )
    decoded_df = ids_df.withColumn("ids", decode(F.col("ids"), Vocabulary(BYTES)))
    assert [row["ids"] for row in collect_sorted(decoded_df)] == [b"a\xc3", None]


@pytest.mark.parametrize("pieces", [BYTES[1:], [*BYTES, b"abc", b"ab"]])
def test_rejects_vocabulary_not_derivable_from_merges(pieces):
    with pytest.raises(ValueError, match="token"):
        Vocabulary(pieces)


def test_job_hashes_token_ids_and_decoded_text(spark, vocabulary):
    texts = [
        row["text"]
        for row in collect_sorted(
            jobs.read_corpus_table(spark, get_sample_path("sf0.001"), "documents")
        )
    ]
    expected = [
        (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in zip(texts, encode_with_reference(vocabulary, texts))
    ]
    rows = collect_sorted(jobs.byte_bpe_round_trip(spark, get_sample_path("sf0.001")))
    assert [tuple(row.values())[1:] for row in rows] == expected
