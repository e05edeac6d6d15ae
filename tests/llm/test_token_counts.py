"""Test prefix token counts against a SentencePiece reference that encodes each prefix separately."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sitesieve.llm import jobs, token_counts
from sitesieve.llm.token_counts import PrefixCounter, with_prefix_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    get_sample_path,
    with_duplicate_and_null_id,
)


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter.read(jobs.resolve_vocabulary_path(jobs.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(jobs.resolve_vocabulary_path(jobs.PIECE_VOCABULARY))
    )


def count_prefix_tokens(tokenizer, text):
    return [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=400, deadline=None)
@given(st.data())
def test_prefix_counts_match_sentencepiece(counter, library, data):
    pieces = st.integers(259, 31_999).map(library.id_to_piece)
    repeated_chars = st.builds(
        str.__mul__, st.sampled_from(" a-.=\n\r0"), st.integers(1, 40)
    )
    text = "".join(
        data.draw(st.lists(pieces | repeated_chars | st.text(max_size=4), max_size=8))
    )
    assert counter.tables([text]).to_pylist() == [count_prefix_tokens(library, text)]


def test_persisted_prefix_counts_support_truncation_and_budget_queries(
    spark, counter, library, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "An unsurprisingly international understanding",
        prose(1, 60, "bb"),
    ]
    with_prefix_counts(documents(spark, texts), counter).write.parquet(
        str(tmp_path / "tables")
    )
    prefix_tokens = F.col("prefix_tokens")
    result_df = spark.read.parquet(str(tmp_path / "tables")).select(
        "doc_id",
        prefix_tokens,
        token_counts.total_tokens(prefix_tokens),
        F.array(
            *(
                token_counts.tokens_in_prefix(prefix_tokens, num_chars)
                for num_chars in (-1, 7, 10_000)
            )
        ),
        F.array(
            *(
                token_counts.longest_prefix_within(prefix_tokens, budget)
                for budget in range(8)
            )
        ),
    )
    for text, row in zip(texts, collect_sorted(result_df), strict=True):
        counts = count_prefix_tokens(library, text or "")
        max_lengths = [
            max(end for end, count in enumerate(counts) if count <= budget)
            for budget in range(8)
        ]
        assert list(row.values())[1:] == [
            counts,
            counts[-1],
            [0, counts[:8][-1], counts[-1]],
            max_lengths,
        ]


def test_longer_prefix_can_have_fewer_tokens(counter):
    [counts] = counter.tables(["international"]).to_pylist()
    assert counts[-1] == 1 < max(counts)


def test_handles_very_long_texts_and_words(spark, counter, library):
    texts = [
        prose(2, 150_000),
        prose(3, 20_000).replace(" ", ""),
        "a" * 100_001,
        " " * 50_000,
        "日本" * 30_000,
    ]
    totals_df = with_prefix_counts(documents(spark, texts), counter).select(
        "doc_id", token_counts.total_tokens(F.col("prefix_tokens")).alias("tokens")
    )
    assert [row["tokens"] for row in collect_sorted(totals_df)] == [
        len(library.encode(text)) for text in texts
    ]


def test_full_cache_does_not_change_counts(library, monkeypatch):
    monkeypatch.setattr(token_counts, "_MEMO_ENTRIES", 3)
    small_cache_counter = PrefixCounter.read(
        jobs.resolve_vocabulary_path(jobs.PIECE_VOCABULARY)
    )
    text = prose(4, 50)
    assert small_cache_counter.tables([text]).to_pylist() == [
        count_prefix_tokens(library, text)
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, counter):
    rows = collect_sorted(
        with_prefix_counts(
            with_duplicate_and_null_id(documents(spark, ["a"]), 0), counter
        )
    )
    assert [(row["doc_id"], row["prefix_tokens"]) for row in rows] == [
        (0, [0, 1]),
        (0, [0, 1]),
        (None, [0, 1]),
    ]
    assert with_prefix_counts(documents(spark, []), counter).collect() == []


def test_job_counts_tokens_in_full_documents(spark, library):
    texts = [
        row["text"]
        for row in collect_sorted(
            jobs.read_corpus_table(spark, get_sample_path("sf0.001"), "documents")
        )
    ]
    rows = collect_sorted(jobs.document_token_counts(spark, get_sample_path("sf0.001")))
    for text, row in zip(texts, rows, strict=True):
        tokens = len(library.encode(text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()),
            tokens,
            tokens > 4096,
        )
        assert len(library.encode(text[: row["fitting_chars"]])) == min(tokens, 4096)
    assert any(row["over_limit"] for row in rows)
