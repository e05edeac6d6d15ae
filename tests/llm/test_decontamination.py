"""Tests for greedy string tiling and benchmark contamination detection against a brute-force reference."""

import itertools
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sitesieve.llm import jobs
from sitesieve.llm.decontamination import find_contamination, greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    get_sample_path,
    with_duplicate_and_null_id,
)


def find_tiles_brute_force(doc, item, min_length):
    doc, item, tiles = list(doc), list(item), []

    def match_at(item_start, doc_start):
        pairs = zip(doc[doc_start:], item[item_start:])
        return (
            doc_start,
            item_start,
            len(list(itertools.takewhile(lambda pair: pair[0] == pair[1], pairs))),
        )

    while True:
        matches = itertools.starmap(
            match_at, itertools.product(range(len(item)), range(len(doc)))
        )
        doc_start, item_start, length = tile = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_length:
            return tiles
        doc[doc_start : doc_start + length] = ["taken in the document"] * length
        item[item_start : item_start + length] = ["taken in the item"] * length
        tiles.append(tile)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=20),
    st.integers(1, 4),
)
def test_tiling_selects_longest_unmarked_match_first(doc, item, min_length):
    assert greedy_tiles(
        np.array(doc), np.array(item), min_length
    ) == find_tiles_brute_force(doc, item, min_length)


def test_detects_reordered_edited_and_embedded_items(either_way):
    item = words(prose(1, 40, "bb"))
    parts = [" ".join(item[start : start + 8]) for start in range(0, 40, 8)]
    cases = {
        f"{prose(2, 100_000)} {' '.join(item).upper()}! {prose(3, 50)}": 1.0,
        f" {prose(4, 9)} ".join(reversed(parts)): 1.0,
        ", ".join("edit" if i % 10 == 9 else word for i, word in enumerate(item)): 0.9,
        " ".join(item[:20]): 0.5,
        " ".join(item[:19]): 0.0,
        f" {parts[0]} ka " * 50: 0.0,
        " ".join(sorted(item)): 0.0,
        **dict.fromkeys(EDGE_CASE_TEXTS, 0.0),
    }
    items_df = benchmark(
        either_way,
        [None, "", "two words", " ".join(item), " ".join(item), "; ".join(item)],
    )
    rows = collect_sorted(
        find_contamination(
            with_duplicate_and_null_id(documents(either_way, cases), 1), items_df
        )
    )
    expected = [1.0, *cases.values(), 1.0]
    assert [row["coverage"] for row in rows] == expected
    assert [(row["contaminated"], row["n_items"], row["item_id"]) for row in rows] == [
        (True, 2, 3) if coverage else (False, 0, None) for coverage in expected
    ]
    assert rows[0]["tiles"] == [{"doc_word": 100_000, "item_word": 0, "words": 40}]


def test_finds_all_matches_with_boilerplate_and_repetitive_texts(either_way):
    rng = random.Random(5)

    def make_random_text(length):
        return " ".join(rng.choices("abcde", k=length))

    boilerplate = "which of the following is true"
    items = list(
        {f"{boilerplate} {make_random_text(rng.randrange(14))}" for _ in range(25)}
    )
    texts = [
        f"{make_random_text(rng.randrange(50))} {rng.choice([boilerplate, '', rng.choice(items)[12:]])}"
        for _ in range(40)
    ]
    rows = collect_sorted(
        find_contamination(
            documents(either_way, texts), benchmark(either_way, items), 3, 0.7
        )
    )
    for doc, row in zip(texts, rows, strict=True):
        coverages = [
            sum(tile[2] for tile in find_tiles_brute_force(words(doc), words(item), 3))
            / len(words(item))
            for item in items
        ]
        above_threshold = [coverage for coverage in coverages if coverage >= 0.7]
        assert (row["n_items"], row["coverage"]) == (
            len(above_threshold),
            max(above_threshold, default=0),
        )
        assert row["item_id"] == (
            coverages.index(max(above_threshold)) if above_threshold else None
        )
    assert 5 < sum(row["contaminated"] for row in rows) < 35


def test_single_repeated_word_yields_one_tile(spark):
    [row] = find_contamination(
        documents(spark, ["la " * 200_000]), benchmark(spark, ["la " * 500])
    ).collect()
    assert row.tiles == [(0, 0, 500)]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert (
        not find_contamination(documents(spark, [prose(1, 9)]), benchmark(spark, []))
        .first()
        .contaminated
    )
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [prose(1, 9)])
        ).collect()
        == []
    )


def test_job_flags_exactly_the_documents_containing_an_item(spark):
    def read_normalized_texts(table_name, id_column):
        rows = collect_sorted(
            jobs.read_corpus_table(spark, get_sample_path("sf0.01"), table_name),
            id_column,
        )
        return [" ".join(words(row["text"])) for row in rows]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        any(item in text for item in items)
        for text in read_normalized_texts("documents", "doc_id")
    ]
    assert [
        row["contaminated"]
        for row in collect_sorted(
            jobs.benchmark_contamination(spark, get_sample_path("sf0.01"))
        )
    ] == expected
    assert any(expected)
