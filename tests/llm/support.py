"""Synthetic corpora for the tests. All languages, words and toxic terms are invented."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.world import get_sample_folder

SYLLABLES = {
    "aa": "ka lo mi nu ta we ha po li ma".split(),
    "bb": "str ung sch eck pfe ötz gri ber üch zwe".split(),
    "cc": "qué eau oir gne ieu jou çon vai rré oux".split(),
    "dd": "жа ро ни ща бу ле ды фо".split(),
}

# Synthetic edge cases: null, empty, whitespace, control characters, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "1234567890 3.14 -- !!!",
    "it's we'll THEY'RE don't ' s",
    "  leading and trailing   \n\n",
    "nul\x00and\x1c\x1f\x85\xa0\u2003\u2028\ufeffseparators",
    "İstanbul ẞ ǅ ﬁ Ａ e\u0301 ²½ ٣",
    "日本語のテキスト、한국어 \N{GRINNING FACE}\N{ZERO WIDTH JOINER}\N{GOTHIC LETTER AHSA}",
    "<|endoftext|> <s></s><unk> <0x41> \N{LOWER ONE EIGHTH BLOCK}x \\ $0 \ufffd",
]

# Column names that the operators themselves use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "score keep label host path evidence features language toxicity margin fingerprint component component_id row "
    "rows seed item coverage contaminated findings license token_ids n_tokens prefix_tokens doc stays position state "
    "segment loss rank query_id task count _rank _salt"
).split()


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate sentences in a synthetic language in which short words are the most frequent."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with IDs from 0, plus conflicting columns that every operator must tolerate."""
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    )


def with_duplicate_and_null_id(docs: DataFrame, doc_id: int) -> DataFrame:
    """Append two copies of the given document: an exact duplicate and one with a null ID."""
    duplicate_df = docs.where(F.col("doc_id") == doc_id)
    return docs.union(duplicate_df).union(
        duplicate_df.withColumn("doc_id", F.lit(None).cast("long"))
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts sorted by ``key``, with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def get_sample_path(name: str) -> str:
    """Return the path to a folder of sample tables."""
    return str(get_sample_folder(name))
