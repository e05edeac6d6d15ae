"""Score document quality with hierarchical empirical Bayes, combining text features with site-level priors.

A logistic classifier maps each text's features to evidence, a log-likelihood ratio. Its scores are aggregated over
all documents into beta-binomial posteriors: each host is shrunk toward the corpus, and each path toward its host.
The shrinkage strength is estimated from the between-group variance by the method of moments (Kleinman 1973). A
document's prior is the leave-one-out posterior of its path, so that its own text is not counted twice.
"""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.llm.learning import LogisticModel, binary_labels, sample_per_class
from sitesieve.llm.texts import Words, mix_bits, map_texts
from sitesieve.operators.lookup import LookupTable
from sitesieve.runtime import checkpoint, checkpoint_with_metrics

_CHARACTER_KINDS = (
    "letter",
    "capital",
    "digit",
    "space",
    "line break",
    "stop",
    "punctuation",
    "symbol",
)
_FEATURE_COUNT = 2 * (len(_CHARACTER_KINDS) + 5)
# Bounds on prior strength, as a pseudo-count of documents. The lower bound stops a single document on the same site
# from determining another's classification.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e12
# Captures the host and the first directory of the path, skipping any scheme, user, "www." and port.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        kind = "line break" if character == "\n" else "space"
    elif category[0] in "LM":
        kind = "capital" if category == "Lu" else "letter"
    elif category[0] == "P" and character not in "!#%&*@\\_":
        kind = "stop" if character in ".?。" else "punctuation"
    else:
        kind = "digit" if category[0] == "N" else "symbol"
    return _CHARACTER_KINDS.index(kind)


def _flag_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return a mask with one true value per repeated hash occurrence in each text, in hash order, not word order."""
    sorted_keys = np.sort(words.owners.astype(np.uint64) << 48 | hashes >> 16)
    return sorted_keys == words.previous(sorted_keys)


def extract_text_features(texts: list[str]) -> np.ndarray:
    """Return one row of language-agnostic features per text: character class ratios, word lengths and repetition."""
    words = Words(texts)
    num_kinds = len(_CHARACTER_KINDS)
    characters = words.characters
    hashes = words.hashes()
    lengths = words.ends - words.starts
    kind_counts = np.bincount(
        characters.owners() * num_kinds + characters.mapped(_classify_character)[1:],
        minlength=len(texts) * num_kinds,
    )
    ratios = np.column_stack(
        [
            kind_counts.reshape(-1, num_kinds) / np.diff(characters.offsets)[:, None],
            words.means(np.minimum(lengths, 30) / 30),
            words.means(lengths <= 3),
            words.means(hashes == words.previous(hashes)),
            words.means(
                _flag_repeated_words(words, mix_bits(words.previous(hashes)) ^ hashes)
            ),
            1 / (1 + words.counts),
        ]
    )
    return np.hstack([ratios, np.sqrt(ratios)])


def _fit_evidence_model(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> LogisticModel:
    """Fit the log-likelihood ratio of good versus bad text. Return a zero model unless both classes have examples."""
    sampled_labels = LookupTable(
        sample_per_class(labels, "label", rows_per_class),
        ["doc_id"],
        max_rows=2 * rows_per_class,
    )
    features = map_texts(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    examples_df = sampled_labels.join(
        docs.select("doc_id", "text"), ["text"]
    ).withColumn("features", features)
    training_data = (
        examples_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_good = training_data["label"].to_numpy()
    if len(set(is_good)) < 2:
        return LogisticModel(np.zeros(_FEATURE_COUNT), 0.0)
    model = LogisticModel.fit(np.stack(training_data["features"].to_numpy()), is_good)
    return model._replace(
        intercept=model.intercept - math.log(is_good.mean() / (1 - is_good.mean()))
    )


def _logit(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(clipped / (1 - clipped))


def _posterior(prior: Column) -> Column:
    """Return the probability that a document is good given its prior and ``evidence``, or 0 if it has no text."""
    return F.coalesce(
        0.5 + 0.5 * F.tanh((F.col("evidence") + _logit(prior)) / 2), F.lit(0.0)
    )


def _estimate_prior_strength(
    between: float, variance: float, degrees: float, room: float
) -> float:
    """Estimate the weight of a parent's rate as the prior for its groups, as a pseudo-count of documents.

    ``between`` is the between-group sum of squares. Sampling noise accounts for ``degrees * variance`` of it, and it
    would reach ``room * variance`` if every group were all good or all bad.
    """
    excess = between - degrees * variance
    if degrees <= 0 or excess <= 0 or room - degrees < 1e-6:
        return _STRONGEST_PRIOR
    return min(
        max(variance * (room - degrees) / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def with_site_priors(text_scores_df: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to a DataFrame with ``doc_id``, ``host``, ``path`` and ``text_score``."""
    path_stats_df = text_scores_df.groupBy("host", "path").agg(
        F.count("*").cast("double").alias("path_docs"),
        F.sum("text_score").alias("path_good"),
    )
    path_lookup = LookupTable(
        path_stats_df,
        ["host", "path"],
        groups=F.count("*"),
        squares=F.expr("sum(pow(path_good, 2) / path_docs)"),
    )
    host_stats_df = path_lookup.rows.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"),
        F.sum("path_good").alias("host_good"),
        F.expr("sum(pow(path_docs, 2)) / sum(path_docs)").alias("typical_path"),
    )
    host_lookup = LookupTable(
        host_stats_df,
        ["host"],
        groups=F.count("*"),
        docs=F.sum("host_docs"),
        good=F.sum("host_good"),
        squares=F.expr("sum(pow(host_good, 2) / host_docs)"),
        typical_host=F.expr("sum(pow(host_docs, 2)) / sum(host_docs)"),
        typical_paths=F.sum("typical_path"),
    )
    host_metrics, path_metrics = (
        {name: value or 0 for name, value in lookup.measures.items()}
        for lookup in (host_lookup, path_lookup)
    )
    total_docs = max(host_metrics["docs"], 1)
    total_good = host_metrics["good"]
    host_strength = _estimate_prior_strength(
        between=host_metrics["squares"] - total_good**2 / total_docs,
        variance=(total_good - total_good**2 / total_docs) / max(total_docs - 1, 1),
        degrees=host_metrics["groups"] - 1,
        room=total_docs - host_metrics["typical_host"],
    )
    path_strength = _estimate_prior_strength(
        between=path_metrics["squares"] - host_metrics["squares"],
        variance=(total_good - host_metrics["squares"])
        / max(total_docs - host_metrics["groups"], 1),
        degrees=path_metrics["groups"] - host_metrics["groups"],
        room=total_docs - host_metrics["typical_paths"],
    )

    def compute_leave_one_out_prior(
        level: str, parent_rate: Column, strength: float
    ) -> Column:
        other_good = F.col(f"{level}_good") - F.col("text_score")
        other_docs = F.col(f"{level}_docs") - 1
        return (other_good + strength * parent_rate) / (other_docs + strength)

    return (
        path_lookup.join(host_lookup.join(text_scores_df, ["doc_id"]), ["doc_id"])
        .withColumn(
            "host_prior",
            compute_leave_one_out_prior(
                "host", F.lit((total_good + 1) / (total_docs + 2)), host_strength
            ),
        )
        .select(
            *text_scores_df.columns,
            "host_prior",
            compute_leave_one_out_prior(
                "path", F.col("host_prior"), path_strength
            ).alias("path_prior"),
        )
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    url_col: str = "source",
    threshold: float = 0.5,
    rows_per_class: int = 10_000,
) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``, and a URL or bare host name in the ``url_col`` column).

    Returns ``doc_id``, ``score`` (the probability of good quality), ``keep`` (whether the score meets the threshold),
    and the score's components: ``host``, ``path``, ``text_score``, ``host_prior`` and ``path_prior``.

    The classifier is trained on at most ``rows_per_class`` documents for each value of ``labels.quality``; null and
    conflicting labels are ignored. Site statistics cover all rows, including duplicates, and rows without a URL are
    grouped as one site. Null or blank text scores 0 and is not kept. If the labels do not include both good and bad
    documents, the classifier cannot be trained and all non-blank rows are kept.
    """
    labels_df, label_metrics = checkpoint_with_metrics(
        binary_labels(labels, "quality"),
        rate=F.expr("(count_if(label = 1) + 1) / (count(*) + 2)"),
    )
    model = _fit_evidence_model(docs, labels_df, rows_per_class)

    def compute_evidence(texts: list[str]) -> pa.Array:
        is_blank = np.array([not text or text.isspace() for text in texts])
        return pa.array(
            extract_text_features(texts) @ model.weights + model.intercept,
            mask=is_blank,
        )

    normalized_url = F.lower(F.trim(F.coalesce(F.col(url_col), F.lit(""))))
    evidence_df = docs.select(
        "doc_id",
        F.regexp_extract(normalized_url, _URL_PATTERN, 1).alias("host"),
        F.regexp_extract(normalized_url, _URL_PATTERN, 2).alias("path"),
        map_texts(compute_evidence, "double").alias("evidence"),
    )
    text_scores_df = checkpoint(evidence_df).withColumn(
        "text_score", _posterior(F.lit(label_metrics["rate"]))
    )
    scored_df = with_site_priors(text_scores_df).withColumn(
        "score", _posterior(F.col("path_prior"))
    )
    should_keep = F.col("evidence").isNotNull() & (
        F.col("score") >= (threshold if model.weights.any() else 0)
    )
    component_cols = ["host", "path", "text_score", "host_prior", "path_prior"]
    return scored_df.select(
        "doc_id", "score", should_keep.alias("keep"), *component_cols
    )
