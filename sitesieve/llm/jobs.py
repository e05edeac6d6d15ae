"""Job entry points that run each operator on a directory of corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.llm import byte_bpe, token_counts
from sitesieve.llm.chat import ChatTemplate, format_conversations
from sitesieve.llm.decontamination import find_contamination
from sitesieve.llm.language import LanguageModel, with_language
from sitesieve.llm.learning import is_held_out
from sitesieve.llm.licenses import scan_licenses
from sitesieve.llm.prefix_forest import find_nearest_neighbours
from sitesieve.llm.quality import score_quality
from sitesieve.llm.simhash import near_duplicates
from sitesieve.llm.toxicity import ToxicityModel, score_toxicity
from sitesieve.runtime import spread

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Spark's default batch sizes suit narrow rows. With full documents, several batches of tens of megabytes each can be
# in memory at once.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def resolve_vocabulary_path(name: str) -> Path:
    """Return the path to a vocabulary file, resolving a relative name against ``TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


def parallelize_scan(docs: DataFrame) -> DataFrame:
    """Distribute a document scan across all cores and set small session batch sizes unless already configured."""
    conf = docs.sparkSession.conf
    for key, value in _SMALL_BATCH_CONF.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return spread(docs, "doc_id")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parallelize_scan(read_corpus_table(spark, data_dir, "documents"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str = BYTE_VOCABULARY
) -> DataFrame:
    """Encode and decode each document, returning digests of both results for comparison across runs and tools."""
    vocab = byte_bpe.Vocabulary.read(resolve_vocabulary_path(vocabulary))
    packed_ids = [
        token_id.to_bytes(4, "little") for token_id in range(len(vocab.pieces))
    ]
    return byte_bpe.encode(_read_documents(spark, data_dir), vocab).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.concatenate_pieces("token_ids", packed_ids), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode("token_ids", vocab), 256).alias("decoded_sha256"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it."""
    scored = score_quality(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir),
        threshold=threshold,
    )
    return scored.withColumn("held_out", is_held_out())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices in each document and identify the most restrictive one."""
    return scan_licenses(_read_documents(spark, data_dir))


def chat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as text segments with loss flags, and report out-of-order turns."""
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), ChatTemplate()
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using a model fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    predictions = with_language(docs, LanguageModel.fit(docs.where(~is_held_out())))
    return predictions.select("doc_id", is_held_out().alias("held_out"), "language.*")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicates(_read_documents(spark, data_dir), shingle_words, max_bits)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = PIECE_VOCABULARY,
    max_tokens: int = 4096,
) -> DataFrame:
    """Count each document's tokens and how many of its characters fit in a context window of ``max_tokens``."""
    counter = token_counts.PrefixCounter.read(resolve_vocabulary_path(vocabulary))
    prefix_tokens = F.col("prefix_tokens")
    return token_counts.with_prefix_counts(
        _read_documents(spark, data_dir), counter
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.total_tokens(prefix_tokens).cast("long").alias("n_tokens"),
        (token_counts.total_tokens(prefix_tokens) > max_tokens).alias("over_limit"),
        token_counts.longest_prefix_within(prefix_tokens, max_tokens).alias(
            "fitting_chars"
        ),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.5
) -> DataFrame:
    """Flag documents that contain a benchmark item, even if reordered, and report the match positions."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, min_coverage=min_coverage
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, count: int = 20, query_every: int = 20
) -> DataFrame:
    """Find nearest neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, count
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(
        docs, ToxicityModel.fit(docs, _read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "margin",
    )
