"""Toxicity scoring with two Kneser-Ney bigram models (Kneser and Ney 1995), for toxic and non-toxic text.

Both models count every unigram and bigram in the deduplicated labelled texts. Each backs off from its own bigrams to
its own continuation counts, and then to the continuation counts of both classes, so an expression unseen in one class
still has a small probability there. Texts are treated as circular, with the first word following the last, so
repeating a text does not change its score.

A few words can make a long text toxic, but their signal in the log-likelihood ratio is lost in the noise from all the
other words. The score therefore also uses the fraction of words associated with toxic text. Each word contributes a
probability to that fraction, estimated from the continuation counts of the word or one of its stems.

The counts are sharded, and the shard count grows with the labelled data. Words are shuffled to their shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.llm.bigram_shards import (
    HELD_OUT_FLAG,
    BigramCounts,
    LogRatioTerms,
    count_bigrams,
    build_model_blocks,
    model_sizes,
    unseen_log_ratio,
)
from sitesieve.llm.bit_filter import build_bit_filter
from sitesieve.llm.kneser_ney import LABELS
from sitesieve.llm.learning import (
    LogisticModel,
    binary_labels,
    sample_per_class,
    sigmoid,
)
from sitesieve.llm.texts import with_memory_release
from sitesieve.llm.word_blocks import (
    Block,
    ShardLayout,
    WordOccurrences,
    iter_blocks,
    hash_word_forms,
    sum_over_shards,
    decode_occurrences,
)
from sitesieve.operators.lookup import LookupTable
from sitesieve.runtime import checkpoint_with_metrics

# Assumed frequency ratio of a toxicity-associated word form in toxic versus non-toxic text.
_TOXIC_WORD_RATIO = 25
# Calibration scales the toxic word fraction linearly up to this value and logarithmically above it.
_SHARE_UNIT = 1e-3
# The margin of a short text is mostly noise, so its weight is regularized more than that of the toxic word fraction.
_RIDGE_PENALTIES = np.array([1.0, 0.01])
_CALIBRATION_INTERVAL = 3
# Approximate bytes of labelled text per shard.
_SHARD_BYTES = 12 * 2**20
_FILTER_BITS_PER_WORD = 8


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _text_digest() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per ``label`` and text ``digest``, with ``bytes``, the lowest ``doc_id`` and its ``repeats``."""
    digests = docs.select(
        "doc_id",
        _text_digest().alias("digest"),
        F.zeroifnull(F.octet_length("text")).alias("bytes"),
    )
    labelled = LookupTable(binary_labels(labels, "toxic"), ["doc_id"]).join(
        digests, ["digest"]
    )
    grouped = (
        labelled.groupBy(labelled.columns).count().groupBy("label", "digest", "bytes")
    )
    return grouped.agg(
        F.min("doc_id").alias("doc_id"), F.min_by("count", "doc_id").alias("repeats")
    )


def _load_example_texts(examples: DataFrame, key: Column, docs: DataFrame) -> DataFrame:
    """Return ``key`` and ``text`` for rows from ``_deduplicate_examples``. Texts are read in place, not persisted."""
    example_keys = examples.select(
        "doc_id", "digest", "repeats", key.cast("long").alias("key")
    )
    lookup = LookupTable(
        example_keys, ["doc_id", "digest"], repeated=F.count_if(F.col("repeats") > 1)
    )
    matched = lookup.join(
        docs.select("doc_id", "text", _text_digest().alias("digest")), ["text"]
    ).fillna("", ["text"])
    if lookup.measures["repeated"]:
        matched = matched.where("repeats = 1").union(
            matched.where("repeats > 1").distinct()
        )
    return matched.select("key", "text")


def _with_text_key(docs: DataFrame) -> DataFrame:
    """Add a ``key`` that identifies the text: a unique integer ``doc_id``, which compresses well, or else a digest."""
    if dict(docs.dtypes)["doc_id"] not in ("int", "bigint"):
        return docs.withColumn("key", _text_digest())
    duplicate_ids = LookupTable(
        docs.groupBy("doc_id").count().where("count > 1"), ["doc_id"]
    )
    key = F.coalesce(F.when(F.isnull("count"), F.col("doc_id")), _text_digest())
    return duplicate_ids.join(docs, ["text"], "left").select(
        *docs.columns, key.alias("key")
    )


def _extract_known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        yield pa.record_batch({"word": hash_word_forms(block.spellings)[0]})


def _chances(
    forms: np.ndarray, continuations: np.ndarray, sizes: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the distinct word forms and the posterior probability that each is associated with toxic text.

    The prior odds are one to the number of words. Kneser-Ney continuation counts (one per distinct preceding word) keep
    near-duplicates of a toxic text from inflating its harmless words. A trailing zero covers all unknown forms.
    """
    is_counted = forms != forms[0]
    is_counted[0] = True
    form_indices, unique_forms = pd.factorize(forms[is_counted])
    nontoxic_counts, toxic_counts = (
        np.bincount(form_indices, counts)
        for counts in continuations[:, np.nonzero(is_counted)[1]]
    )
    (_, num_toxic_bigrams, num_bigrams), (_, _, num_words) = sizes
    toxic_fraction = num_toxic_bigrams / max(num_bigrams, 1)
    log_ratio = toxic_counts * math.log(_TOXIC_WORD_RATIO) - (
        toxic_counts + nontoxic_counts
    ) * math.log1p((_TOXIC_WORD_RATIO - 1) * toxic_fraction)
    return pd.Index(unique_forms), np.append(
        sigmoid(log_ratio - math.log1p(num_words))
        * (toxic_counts + nontoxic_counts > 0),
        0.0,
    )


class _ModelShard:
    """One shard of the bigram models, loaded for scoring words."""

    def __init__(
        self, blocks: list[Block], shards: int, sizes: np.ndarray, is_trial: bool
    ) -> None:
        counts = BigramCounts(blocks[0], is_trial)
        forms = hash_word_forms(blocks[0].spellings)
        self._words = {word: idx for idx, word in enumerate(blocks[0].spellings)}
        self._terms = LogRatioTerms(counts, blocks[1:], shards, sizes)
        self._forms, self._chances = _chances(forms, counts.continuations, sizes)
        self._codes, self._own_chances = pd.Index(
            counts.codes[counts.own_codes]
        ), self._highest_chances(forms)

    def _highest_chances(self, forms: np.ndarray) -> np.ndarray:
        return (
            self._chances[self._forms.get_indexer(forms.ravel())]
            .reshape(forms.shape)
            .max(axis=0)
        )

    def rated(self, spellings: Sequence[str], uses: WordOccurrences) -> np.ndarray:
        """Return two rows: each occurrence's log-ratio term, and the highest toxic probability among its forms."""
        frequent_indices = self._codes.get_indexer(uses.ranks)
        word_indices = np.append(
            np.array([self._words.get(word, -1) for word in spellings], np.intp),
            frequent_indices,
        )
        probabilities = np.append(
            self._highest_chances(hash_word_forms(spellings)),
            self._own_chances[frequent_indices],
        )
        return np.stack(
            [
                self._terms.of(uses.contexts, word_indices[uses.symbols]),
                probabilities[uses.symbols],
            ]
        )


def _score_shard(
    _: int, blocks: Iterator[Block], shards: int, sizes: np.ndarray, is_trial: bool
) -> Iterator[pa.RecordBatch]:
    """Yield per-text partial sums over the words in one shard. The model blocks must precede the text blocks."""
    model = None
    for is_model, group in groupby(blocks, lambda block: block.part < shards):
        if is_model:
            model = _ModelShard(list(group), shards, sizes, is_trial)
            continue
        for block in group:
            occurrences = decode_occurrences(block)
            scores = (
                model.rated(block.spellings, occurrences)
                if model
                else np.zeros((2, len(occurrences.owners)))
            )
            word_counts, log_ratio_sums, probability_sums = (
                np.bincount(occurrences.owners, weights) for weights in (None, *scores)
            )
            yield pa.record_batch(
                {
                    "key": occurrences.keys,
                    "words": word_counts,
                    "ratio": log_ratio_sums,
                    "chance": probability_sums,
                }
            )


def _with_toxicity_measures(
    texts: DataFrame, df: DataFrame, model: ToxicityModel, is_trial: bool = False
) -> DataFrame:
    """Add each text's ``margin`` and toxic word fraction (``share``) to ``df``, joining on ``key``."""
    shards = model.layout.shards
    sizes = model_sizes(model.vocabulary, is_trial)
    blocks = build_model_blocks(model.vocabulary, shards, is_trial).union(
        model.layout.blocks(texts, model.sieve)
    )
    score_fn = partial(_score_shard, shards=shards, sizes=sizes, is_trial=is_trial)
    sums = sum_over_shards(
        blocks, shards, score_fn, "key long, words long, ratio double, chance double"
    )
    margin = F.col("ratio") / F.col("words") + unseen_log_ratio(sizes)
    share = F.col("chance") / F.col("words")
    means = sums.select("key", margin.alias("margin"), share.alias("share"))
    return df.join(means.hint("merge"), "key", "left").fillna(0.0, ["margin", "share"])


def _feature_columns() -> list[Column]:
    return [
        F.asinh("margin").alias("margin"),
        F.asinh(F.col("share") / _SHARE_UNIT).alias("share"),
    ]


class ToxicityModel(NamedTuple):
    """A vocabulary with bigram counts, its membership filter, the shard layout and the score calibration model."""

    vocabulary: LookupTable
    sieve: Broadcast
    layout: ShardLayout
    calibration: LogisticModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, calibration_rows: int = 5_000
    ) -> ToxicityModel:
        """Train on every ``text`` whose ``labels.toxic`` is 0 or 1. Null and conflicting labels are ignored.

        Texts are deduplicated per label. Only the calibration is fitted on a sample, of at most ``calibration_rows``
        texts per class. The models overfit their training texts, so the sample is at most a third of each class and is
        scored by trial models trained on the rest, unless a class is too small to hold any out. The final models are
        trained on the sample too. If either class has no words, all texts get the same score.
        """
        class_counts = {
            str(label): F.count_if(F.col("label") == label) for label in LABELS
        }
        examples, metrics = checkpoint_with_metrics(
            _deduplicate_examples(docs, labels), bytes=F.sum("bytes"), **class_counts
        )
        can_hold_out = (
            min(metrics[name] for name in class_counts) >= _CALIBRATION_INTERVAL
        )

        def sample_class(label: int) -> DataFrame:
            sample_size = min(
                metrics[str(label)] // (_CALIBRATION_INTERVAL if can_hold_out else 1),
                calibration_rows,
            )
            class_examples = examples.where(F.col("label") == label).selectExpr(
                "digest AS doc_id", "label"
            )
            return sample_per_class(class_examples, "label", sample_size).toDF(
                "digest", "label"
            )

        sample = LookupTable(
            sample_class(0)
            .union(sample_class(1))
            .withColumn("spared", F.lit(HELD_OUT_FLAG)),
            ["digest", "label"],
        )
        texts = _load_example_texts(
            sample.join(examples, [], "left"),
            F.col("label") + F.zeroifnull("spared"),
            docs,
        )
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        model = cls._uncalibrated(
            texts,
            num_cores * math.ceil((metrics["bytes"] or 1) / _SHARD_BYTES / num_cores),
        )
        if not model_sizes(model.vocabulary, is_trial=False).all():
            return model._replace(
                calibration=LogisticModel(
                    np.zeros(2), math.log((metrics["1"] + 1) / (metrics["0"] + 1))
                )
            )

        calibration_texts = _load_example_texts(
            sample.join(examples, []), F.col("digest"), docs
        )
        scored = _with_toxicity_measures(
            calibration_texts,
            sample.rows.withColumnRenamed("digest", "key"),
            model,
            is_trial=can_hold_out,
        )
        feature_table = scored.select("key", "label", *_feature_columns()).toArrow()
        feature_table = feature_table.sort_by(
            [("key", "ascending"), ("label", "ascending")]
        )
        features = np.column_stack([feature_table["margin"], feature_table["share"]])
        return model._replace(
            calibration=LogisticModel.fit(
                features, feature_table["label"].to_numpy(), ridge=_RIDGE_PENALTIES
            )
        )

    @classmethod
    def _uncalibrated(cls, texts: DataFrame, shards: int) -> ToxicityModel:
        layout = ShardLayout.suited_to(texts, shards)
        vocabulary = count_bigrams(texts, layout)
        words = vocabulary.rows.mapInArrow(
            with_memory_release(_extract_known_words), "word long"
        )
        vocabulary_filter = build_bit_filter(
            words, "word", vocabulary.measures["kinds_both"] or 0, _FILTER_BITS_PER_WORD
        )
        return cls(
            vocabulary, vocabulary_filter, layout, LogisticModel(np.zeros(2), 0.0)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``margin`` for every row. Both measures depend only on the row's ``text``.

    ``score`` is the probability that the text is toxic, and ``margin`` is the toxic minus the non-toxic log-likelihood
    per word. A text that is null or has no words has a margin and toxic word fraction of zero. Duplicate rows and rows
    with a null id are all scored, and other columns are ignored.
    """
    calibration = model.calibration
    log_odds = (
        sum(
            feature * weight
            for feature, weight in zip(_feature_columns(), calibration.weights.tolist())
        )
        + calibration.intercept
    )
    texts = _with_text_key(docs.select("doc_id", "text"))
    return _with_toxicity_measures(texts, texts.drop("text"), model).select(
        "doc_id", _sigmoid(log_odds).alias("score"), "margin"
    )
