"""Pipeline tests on a synthetic corpus with documents for every filter stage to remove."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitesieve.llm.jobs import SCHEMAS
from tests.llm.support import collect_sorted, prose, with_conflicting_columns

BENCHMARK_ITEM = prose(900, 30)
CLEAN_TEXTS = {
    doc_id: prose(doc_id, 200_000 if doc_id == 7 else 120, ("aa", "bb")[doc_id % 2])
    for doc_id in range(60)
}
# Maps each stage to the documents it should remove. The low-quality texts are deliberately corrupted.
BAD_TEXTS_BY_STAGE = {
    "quality": {
        **{
            doc_id: prose(doc_id, 120).replace(" ", "$$$ ")
            for doc_id in range(100, 120)
        },
        120: None,
        121: "",
    },
    "language": {200: prose(200, 120, "dd")},
    "near_duplicates": {
        300: CLEAN_TEXTS[1],
        301: CLEAN_TEXTS[2].swapcase().swapcase() + "\n",
        302: CLEAN_TEXTS[7] + " Eck.",
    },
    "decontamination": {
        400: f"{prose(400, 60)} {BENCHMARK_ITEM}",
        401: " ".join(reversed(BENCHMARK_ITEM.split("."))),
    },
}


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (
            doc_id,
            text,
            ("aa", "bb")[doc_id % 2] if doc_id in range(50) else None,
            None,
            None,
        )
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"])
    ).withColumn("a.b", F.lit(1))
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS), None)
        for doc_id in (*range(40), *range(100, 115))
    ]
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM), (None, None)], SCHEMAS["benchmark"]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_removes_only_its_target_documents(either_way, tmp_path):
    texts = CLEAN_TEXTS | {
        doc_id: text
        for bad_texts in BAD_TEXTS_BY_STAGE.values()
        for doc_id, text in bad_texts.items()
    }
    docs_df = write_corpus(
        either_way,
        tmp_path,
        [*texts.items(), (3, CLEAN_TEXTS[3]), (None, prose(999, 120))],
    )
    encoded_df = corpus_pipeline.run(either_way, str(tmp_path), str(tmp_path / "out"))

    remaining_ids = sorted([*texts, 3])
    for stage, bad_texts in BAD_TEXTS_BY_STAGE.items():
        remaining_ids = [doc_id for doc_id in remaining_ids if doc_id not in bad_texts]
        if stage == "near_duplicates":
            remaining_ids.remove(3)
        stage_df = either_way.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.dtypes == docs_df.dtypes
        assert [(row["doc_id"], row["text"]) for row in collect_sorted(stage_df)] == [
            (doc_id, texts[doc_id]) for doc_id in remaining_ids
        ]
    assert [
        (row["doc_id"], row["decoded_sha256"], row["n_tokens"] > 0)
        for row in collect_sorted(encoded_df)
    ] == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest(), True)
        for doc_id, text in CLEAN_TEXTS.items()
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality", [3, 3]),
        ("language", [3, 3]),
        ("near_duplicates", [0, 3]),
        ("decontamination", [0, 1, 2, 3, 3]),
        ("byte_bpe", [0, 1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_null_blank_and_duplicate_rows_in_isolation(
    spark, tmp_path, stage, kept
):
    docs_df = write_corpus(
        spark,
        tmp_path,
        [
            (0, None),
            (1, ""),
            (2, " \n"),
            (3, CLEAN_TEXTS[3]),
            (3, CLEAN_TEXTS[3]),
            (None, "word"),
        ],
    )
    assert [
        row["doc_id"]
        for row in collect_sorted(
            dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path))
        )
    ] == kept
