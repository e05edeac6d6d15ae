"""Corpus preprocessing: filter by quality and language, remove near-duplicates, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. Every stage but the last
only filters rows and preserves all input columns, regardless of their names. Empty input produces empty output.
Filter results are keyed by ``doc_id``: rows that share an ID are dropped together, and null IDs are always dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.llm import byte_bpe
from sitesieve.llm.decontamination import find_contamination
from sitesieve.llm.jobs import (
    BYTE_VOCABULARY,
    parallelize_scan,
    read_corpus_table,
    resolve_vocabulary_path,
)
from sitesieve.llm.language import LanguageModel, with_language
from sitesieve.llm.quality import score_quality
from sitesieve.llm.simhash import near_duplicates
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.ordering import get_first_rows
from sitesieve.runtime import new_output_dir


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a ``doc`` struct, avoiding collisions with temporary columns."""
    return parallelize_scan(docs).select("doc_id", "text", F.struct("*").alias("doc"))


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join documents against the excluded IDs. Text is shuffled only if there are too many IDs to broadcast."""
    excluded_ids = LookupTable(excluded_df.select("doc_id"), ["doc_id"])
    keyed_df = docs.where(F.isnotnull("doc_id")).select(
        "doc_id", F.struct("*").alias("doc")
    )
    return excluded_ids.join(keyed_df, [], "left_anti").select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    scores_df = score_quality(
        parallelize_scan(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return _exclude_documents(docs, scores_df.where("NOT keep"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no language in ``lang``. A null ``lang`` is allowed."""
    model = LanguageModel.fit(parallelize_scan(docs))
    return (
        with_language(_wrap_documents(docs), model)
        .where("doc_id IS NOT NULL AND NOT language.rejected")
        .select("doc.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Documents with no words also form a cluster."""
    clusters_df = near_duplicates(parallelize_scan(docs))
    is_canonical = F.expr("any(doc_id = component_id)").alias("stays")
    id_stats_df = clusters_df.groupBy("doc_id").agg(
        F.count("*").alias("rows"), is_canonical
    )
    duplicate_ids = LookupTable(
        id_stats_df.where("rows > 1 OR NOT stays"),
        ["doc_id"],
        repeated=F.count_if("stays"),
    )
    unique_df = _exclude_documents(docs, duplicate_ids.rows)
    if not duplicate_ids.measures["repeated"]:
        return unique_df
    repeated_df = duplicate_ids.join(_wrap_documents(docs), []).where("stays")
    return unique_df.union(
        get_first_rows(repeated_df, ["doc_id"], [F.desc("text")]).select("doc.*")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty text never matches."""
    contamination_df = find_contamination(
        parallelize_scan(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, contamination_df.where("contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded tokens."""
    vocabulary = byte_bpe.Vocabulary.read(resolve_vocabulary_path(BYTE_VOCABULARY))
    return byte_bpe.encode(parallelize_scan(docs), vocabulary).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "decoded_sha256": F.sha2(byte_bpe.decode("token_ids", vocabulary), 256),
        }
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each output to ``<out_dir>/<stage>`` and return the final output.

    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or new_output_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
