"""Nearest-centroid language identification on TF-IDF vectors of character n-grams (Damashek 1995).

Each language has several centroids, fitted with spherical k-means, to support multiple scripts or registers.
Only letters are used, case is ignored, and n-grams are hashed into a fixed number of dimensions.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.llm.learning import sample_per_class
from sitesieve.llm.texts import (
    Characters,
    broadcast,
    iter_text_chunks,
    lengths_to_offsets,
    map_texts,
    release_memory,
)
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.ordering import get_first_rows

UNDETERMINED = "und"
# Each centroid takes 256 kB, so this caps the broadcast model at 256 MB.
MAX_CENTROIDS = 1024

_DIMENSION_BITS = 16
_DIMENSIONS = 2**_DIMENSION_BITS
_LLOYD_PASSES = 8
_RESULT_TYPE = (
    "struct<lang_pred:string, score:double, distance:double, rejected:boolean>"
)


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


class _SparseVectors(NamedTuple):
    """A batch of sparse vectors in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    grams: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, texts: list[str]) -> _SparseVectors:
        """Count the character bigrams and trigrams within each text's words, including word boundaries."""
        characters = Characters(
            [text if any(map(str.isalpha, text)) else "" for text in texts]
        )
        letters = characters.mapped(_normalize_letter)
        row_prefixes = characters.owners() << _DIMENSION_BITS
        is_letter = letters != 0
        hash_multiplier = np.uint32(0x9E3779B1)
        bigram_hashes = (
            letters[:-1] * np.uint32(0x01000193) + letters[1:]
        ) * hash_multiplier
        trigram_hashes = (bigram_hashes[:-1] + letters[2:]) * hash_multiplier
        bigram_keys = (row_prefixes | bigram_hashes >> (32 - _DIMENSION_BITS))[
            is_letter[:-1] | is_letter[1:]
        ]
        trigram_keys = (row_prefixes[:-1] | trigram_hashes >> (32 - _DIMENSION_BITS))[
            is_letter[1:-1]
        ]
        keys, counts = np.unique(
            np.concatenate([bigram_keys, trigram_keys]), return_counts=True
        )
        offsets = lengths_to_offsets(
            np.bincount(keys >> _DIMENSION_BITS, minlength=len(texts))
        )
        return cls(offsets, (keys % _DIMENSIONS).astype(np.int32), counts)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def weighted(self, idf: np.ndarray) -> _SparseVectors:
        """Convert counts to L2-normalized TF-IDF vectors with sublinear term frequency."""
        values = (1 + np.log(self.values.astype(np.float32))) * idf[self.grams]
        row_ids = self.owners()
        return self._replace(
            values=(
                values / np.sqrt(np.bincount(row_ids, values**2))[row_ids]
            ).astype(np.float32)
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each column of ``centroids``, one row per vector."""
        rows = map(slice, self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        return np.array(
            [self.values[row] @ centroids.take(self.grams[row], axis=0) for row in rows]
        )


def _inverse_document_frequencies(docs: DataFrame, sizes: dict[str, int]) -> np.ndarray:
    """Compute the smoothed IDF of each dimension over all rows, given the row count per language in ``sizes``.

    Languages are weighted equally. Otherwise the most common language's n-grams would get the lowest IDF, and its
    texts would be misclassified whenever they quote another language.
    """
    total = sum(sizes.values())
    lang_weights = {
        language: total / (len(sizes) * size) for language, size in sizes.items()
    }

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_DIMENSIONS)
        for rows, texts in iter_text_chunks(batches):
            vectors = _SparseVectors.count(texts)
            weights = np.array(
                [lang_weights[lang] for lang in rows["lang"].to_pylist()]
            )
            sums += np.bincount(vectors.grams, weights[vectors.owners()], _DIMENSIONS)
        yield pa.record_batch({"gram": np.flatnonzero(sums), "docs": sums[sums > 0]})

    partial_counts = docs.select("lang", "text").mapInArrow(
        count_doc_frequencies, "gram long, docs double"
    )
    grams, sums = map(
        np.array, partial_counts.groupBy("gram").agg(F.sum("docs")).toArrow().columns
    )
    return (
        1 + np.log((1 + total) / (1 + np.bincount(grams, sums, _DIMENSIONS)))
    ).astype(np.float32)


def _spherical_kmeans(vectors: _SparseVectors, count: int) -> np.ndarray:
    """Run spherical k-means from a round-robin assignment and return up to ``count`` unit centroids as rows."""
    row_ids = vectors.owners()
    assignments = np.arange(len(vectors.offsets) - 1) % count
    for _ in range(_LLOYD_PASSES):
        sums = np.bincount(
            assignments[row_ids] * _DIMENSIONS + vectors.grams,
            vectors.values,
            count * _DIMENSIONS,
        )
        sums = sums.reshape(count, -1)[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments = vectors.cosines(np.ascontiguousarray(centroids.T)).argmax(axis=1)
    return centroids


def _fit_centroids(examples: DataFrame, idf: np.ndarray, count: int) -> pa.Table:
    """Return ``lang`` and ``centroid`` rows. Texts are vectorized map-side, and one task clusters each language."""

    def vectorize(texts: list[str]) -> pa.Array:
        vectors = _SparseVectors.count(texts).weighted(idf)
        fields = [
            pa.ListArray.from_arrays(vectors.offsets, array)
            for array in (vectors.grams, vectors.values)
        ]
        return pa.StructArray.from_arrays(fields, ["grams", "values"])

    def cluster_language(group: pa.Table) -> pa.Table:
        grams, values = (
            column.combine_chunks()
            for column in group.sort_by("doc_id").select(["grams", "values"])
        )
        vectors = _SparseVectors(
            lengths_to_offsets(grams.value_lengths()),
            grams.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
        centroids = _spherical_kmeans(vectors, count)
        release_memory()
        return pa.table(
            {"lang": group["lang"][: len(centroids)], "centroid": list(centroids)}
        )

    vector = map_texts(
        vectorize, "struct<grams:array<int>, values:array<float>>"
    ).alias("vector")
    vectors = get_first_rows(
        examples.select("doc_id", "lang", vector),
        ["doc_id", "lang"],
        [F.desc("vector")],
    )
    non_empty = vectors.select("doc_id", "lang", "vector.*").where(F.size("grams") > 0)
    return (
        non_empty.groupBy("lang")
        .applyInArrow(cluster_language, "lang string, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )


class LanguageModel(NamedTuple):
    """IDF weights, a matrix with one centroid per column, and the language of each centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids_per_language: int = 4,
        rows_per_language: int = 2_000,
    ) -> LanguageModel:
        """Fit the model on ``text`` and ``lang``, using rows where ``lang`` and ``doc_id`` are not null.

        Document frequencies use all of those rows. Each language's centroids are fitted on a sample of at most
        ``rows_per_language`` rows, deduplicated by id and excluding texts without letters.
        """
        labelled = docs.select("doc_id", "lang", "text").dropna(
            subset=["doc_id", "lang"]
        )
        max_languages = MAX_CENTROIDS // centroids_per_language
        sizes = dict(labelled.groupBy("lang").count().take(max_languages + 1))
        if len(sizes) > max_languages:
            raise ValueError(
                f"over {max_languages} languages would need over {MAX_CENTROIDS} centroids"
            )
        idf = _inverse_document_frequencies(labelled, sizes)
        sampled_keys = sample_per_class(
            labelled.select("doc_id", "lang").distinct(), "lang", rows_per_language
        )
        sample = LookupTable(sampled_keys, ["doc_id", "lang"])
        centroid_table = _fit_centroids(
            sample.join(labelled, ["text"]), idf, centroids_per_language
        )
        centroids = (
            centroid_table["centroid"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _DIMENSIONS)
        )
        return cls(
            idf, np.ascontiguousarray(centroids.T), centroid_table["lang"].to_pylist()
        )

    def best_cosines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a grid of distinct n-gram counts and the maximum cosine similarity per count and centroid."""
        sizes = np.unique(np.geomspace(1, _DIMENSIONS, 256).round().astype(int))
        return sizes, np.sqrt(
            np.cumsum(np.sort(self.centroids**2, axis=0)[::-1], axis=0)[sizes - 1]
        )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    max_distance: float = 0.6,
    output_col: str = "language",
) -> DataFrame:
    """Add or replace the struct column ``output_col`` with a language prediction based only on each row's ``text``.

    - ``lang_pred`` is the language of the nearest centroid, with ties broken alphabetically.
    - ``score`` is the cosine similarity to that centroid.
    - ``distance`` is 1 minus the ratio of the score to the maximum achievable with the same number of n-grams, so
      short texts are not penalized.
    - ``rejected`` is true if the text matches no known language: its distance exceeds ``max_distance`` by more than
      the sampling error for its n-gram count.

    Texts that are null or contain no letters are labelled ``und`` with score 0 and rejected. A model with no
    languages labels every text ``und`` but rejects only those same texts.
    """
    broadcast_model = broadcast(docs.sparkSession, (model, *model.best_cosines()))

    def predict(texts: list[str]) -> pa.Array:
        local_model, sizes, best_cosines = broadcast_model.value
        vectors = _SparseVectors.count(texts).weighted(local_model.idf)
        gram_counts = np.diff(vectors.offsets)
        nearest = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        distance = np.zeros(len(texts))
        if local_model.languages:
            cosines = vectors.cosines(local_model.centroids).astype(float).clip(0, 1)
            nearest = cosines.argmax(axis=1)
            score = cosines.max(axis=1)
            distance = (
                1 - score / best_cosines[np.searchsorted(sizes, gram_counts), nearest]
            ).clip(0, 1)
        languages = np.array([*local_model.languages, UNDETERMINED], object)[
            np.where(gram_counts > 0, nearest, -1)
        ]
        tolerance = np.minimum(
            2.5 / np.sqrt(np.maximum(gram_counts, 1)), 0.9 * (1 - max_distance)
        )
        fields = [
            languages,
            score,
            distance,
            (gram_counts == 0) | (distance > max_distance + tolerance),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "distance", "rejected"]
        )

    return docs.withColumn(output_col, map_texts(predict, _RESULT_TYPE))
