"""Tests for the quality classifier: held-out accuracy and site-level priors."""

import pytest
from pyspark.sql import functions as F

from sitesieve.llm import jobs
from sitesieve.llm.quality import score_quality, with_site_priors
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    get_sample_path,
    with_duplicate_and_null_id,
)


def junk(seed):
    """Return deliberately corrupted, low-quality text."""
    return prose(seed, 80).upper().replace(" ", "!! ")


def labelled(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")


def compute_site_priors(spark, scores_by_site):
    """Compute priors from each site's text scores and return the row of the last document per site."""
    rows = [
        (*site.split("/"), float(score))
        for site, scores in scores_by_site.items()
        for score in scores
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored_df = spark.createDataFrame(
        rows_with_ids, ["doc_id", "host", "path", "text_score"]
    )
    return {
        f"{row['host']}/{row['path']}": row
        for row in collect_sorted(with_site_priors(scored_df))
    }


def test_held_out_predictions_match_labels(spark):
    labels_df = jobs.read_corpus_table(spark, get_sample_path("sf0.01"), "labels")
    rows = (
        jobs.document_quality(spark, get_sample_path("sf0.01"))
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    is_correct = [
        row.keep == row.quality
        for row in rows
        if row.held_out and row.quality is not None
    ]
    assert len(rows) == 1000 and len(is_correct) > 100
    assert sum(is_correct) / len(is_correct) > 0.98


def test_sparse_sites_shrink_toward_parent_prior(either_way):
    rows_by_site = compute_site_priors(
        either_way,
        {
            "good/": [1] * 190 + [0] * 10,
            "bad/": [1] * 10 + [0] * 190,
            "mixed/essays": [1] * 100,
            "mixed/spam": [0] * 100,
            "good/new": [0],
            "small/": [0, 0],
            "single/": [0],
        },
    )
    path_priors = {site: row["path_prior"] for site, row in rows_by_site.items()}
    assert path_priors["single/"] == pytest.approx(0.5, abs=0.01)
    assert (
        path_priors["bad/"]
        < 0.06
        < 0.2
        < path_priors["small/"]
        < path_priors["single/"]
    )
    assert (
        path_priors["good/new"]
        == pytest.approx(rows_by_site["good/new"]["host_prior"])
        == pytest.approx(0.945, abs=0.01)
    )
    assert path_priors["mixed/spam"] < 0.02 and path_priors["mixed/essays"] > 0.98
    assert rows_by_site["mixed/spam"]["host_prior"] == pytest.approx(0.5, abs=0.01)


def test_sites_within_sampling_noise_get_global_prior(spark):
    rows_by_site = compute_site_priors(
        spark, {f"host{i}/": [0] * (9 + i % 3) + [1] * 30 for i in range(9)}
    )
    assert [row["path_prior"] for row in rows_by_site.values()] == pytest.approx(
        [0.75] * 9, abs=0.005
    )


def test_site_prior_changes_prediction_only_for_borderline_texts(spark):
    borderline_text = f"{prose(0, 40)} {junk(0)[:300]}"
    texts = [
        *(prose(seed, 80) for seed in range(40)),
        *map(junk, range(40)),
        *[borderline_text] * 12,
        junk(99),
        prose(99, 80),
    ]
    is_good_site = F.expr("doc_id < 40 OR doc_id >= 80 AND doc_id % 2 = 0")
    url = F.when(
        is_good_site, "https://WWW.Essays.example:8080/2025/a?b=/c/"
    ).otherwise("spam.example/page.html")
    labels_df = labelled(spark, [1] * 40 + [0] * 40 + [1, 0] * 5)
    rows = collect_sorted(
        score_quality(documents(spark, texts).withColumn("url", url), labels_df, "url")
    )
    assert [row["keep"] for row in rows[-4:]] == [True, False, False, True]
    assert {(row["host"], row["path"]) for row in rows} == {
        ("essays.example", "2025"),
        ("spam.example", ""),
    }


def test_scores_all_edge_case_rows(either_way):
    texts = [
        *(prose(seed, 80) for seed in range(20)),
        *map(junk, range(20)),
        prose(0, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_duplicate_and_null_id(documents(either_way, texts), 0).withColumn(
        "source", F.lit(None).cast("string")
    )
    rows = collect_sorted(
        score_quality(docs_df, labelled(either_way, [1] * 20 + [0] * 20 + [None]))
    )
    assert [row["keep"] for row in rows[:46]] == [True] * 21 + [False] * 20 + [True] + [
        False
    ] * 4
    assert len(rows) == len(texts) + 2 and rows[-1]["keep"]
    assert all(0 <= row["score"] <= 1 for row in rows)


@pytest.mark.parametrize("qualities", [[], [0, 0]])
def test_drops_only_blank_texts_when_a_label_class_is_missing(spark, qualities):
    docs_df = documents(spark, [prose(1, 30), junk(1), ""]).withColumn(
        "source", F.lit("site")
    )
    assert [
        row["keep"]
        for row in collect_sorted(score_quality(docs_df, labelled(spark, qualities)))
    ] == [True, True, False]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, []).withColumn("source", F.lit("site"))
    assert score_quality(docs_df, labelled(spark, [0, 1])).collect() == []
