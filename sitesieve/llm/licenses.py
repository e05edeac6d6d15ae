"""Detect licence notices in documents using conditional compression, then verify them by word alignment.

A block of text that contains a template compresses far better with that template as its dictionary. Templates are
filtered and ranked by the bytes they save relative to their own compressed size, and each candidate is then aligned
with the block word by word. The alignment decides the match, because many licences differ by a single word.

Only text near a template's cue words is compressed. Cues are chosen from the template so that every accepted match
contains at least one.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sitesieve.llm.license_templates import (
    CATEGORIES,
    CUE_WORDS,
    DECISIVE_WORDS,
    NEGATION_WORDS,
    TEMPLATES,
    LicenseTemplate,
)
from sitesieve.llm.texts import iter_text_chunks

# Tokenize a version number as a single word.
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# The fast strategy with a target length stores literals uncompressed, so savings reflect only the matches. With
# entropy coding, they would also depend on the rest of the block.
_COMPRESSION_PARAMS = dict(
    strategy=zstandard.STRATEGY_FAST,
    target_length=1,
    min_match=5,
    hash_log=13,
    window_log=17,
)
_FINDINGS_TYPE = (
    "array<struct<license_id:string, category:string, start:int, end:int, reduction:double, similarity:double, "
    "missing:array<string>, added:array<string>>>"
)


class Finding(NamedTuple):
    """A verified licence notice, with its character span and the words missing or added relative to its template."""

    license_id: str
    category: str
    start: int
    end: int
    reduction: float
    similarity: float
    missing: list[str]
    added: list[str]


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, normalizing the spelling of "licence" and of versions such as "2.0"."""
    return [
        word.lower().replace("licenc", "licens").removesuffix(".0")
        for word in _WORD_PATTERN.findall(text)
    ]


def _normalize_for_search(text: str) -> str:
    """Normalize text so that it contains the search form of every word from ``normalize_words`` as a substring."""
    return text.lower().replace("licenc", "licens").casefold()


def _is_decisive(word: str) -> bool:
    return word in DECISIVE_WORDS or word[:1].isdigit()


def _has_cue_word(text: str, cue_words: Sequence[str]) -> bool:
    normalized_text = _normalize_for_search(text)
    return any(word in normalized_text for word in cue_words)


def _cues(
    words: Sequence[str], preferred_cues: Sequence[str], min_similarity: float
) -> set[str]:
    """Select cue words such that every accepted match contains at least one.

    Use a decisive word if there is one. Otherwise, use one more word than the maximum number of edits allowed.
    """
    if decisive_words := list(filter(_is_decisive, words)):
        return {max(decisive_words, key=lambda word: (word[0].isalpha(), len(word)))}
    max_edits = max(
        edits
        for edits in range(len(words))
        if (len(words) - edits) / len(words) >= min_similarity
    )
    return set(
        sorted(
            words,
            key=lambda word: (_has_cue_word(word, preferred_cues), len(word)),
            reverse=True,
        )[: max_edits + 1]
    )


def align(
    template: Sequence[str], block: Sequence[str]
) -> tuple[range, int, list[str], list[str]]:
    """Find the first span of the block with the minimum word-level edit distance to the template.

    Returns the span, the edit distance, the missing words and the added words.
    """
    columns = np.arange(len(block) + 1)
    block_words = np.array(block, object)
    distances = np.zeros((len(template) + 1, len(columns)), int)
    for row, word in enumerate(template, 1):
        costs = np.append(
            row,
            np.minimum(
                distances[row - 1, :-1] + (block_words != word),
                distances[row - 1, 1:] + 1,
            ),
        )
        distances[row] = np.minimum.accumulate(costs - columns) + columns
    row, missing, added = len(template), [], []
    column = end = int(distances[row].argmin())
    while row:
        is_match = column > 0 and template[row - 1] == block[column - 1]
        is_deletion = (
            not is_match and distances[row, column] == distances[row - 1, column] + 1
        )
        is_insertion = (
            not (is_match or is_deletion)
            and distances[row, column] == distances[row, column - 1] + 1
        )
        if not (is_match or is_insertion):
            missing.append(template[row - 1])
        if not (is_match or is_deletion):
            added.append(block[column - 1])
        row = row - (not is_insertion)
        column = column - (not is_deletion)
    return range(column, end), int(distances[-1, end]), missing[::-1], added[::-1]


class TemplateGroup:
    """Templates of similar length, compared against blocks sized to that length so that matches are easy to detect."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_reduction: float,
        min_similarity: float,
        cue_words: Sequence[str] = (),
    ) -> None:
        self._templates = templates
        self._min_reduction = min_reduction
        self._min_similarity = min_similarity
        self._wordings = [normalize_words(template.text) for template in templates]
        self.cues = set().union(
            *(_cues(words, cue_words, min_similarity) for words in self._wordings)
        )
        self._longest_match = math.ceil(
            max(map(len, self._wordings)) * (2 - min_similarity)
        )
        params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
        encoded_texts = [" ".join(words).encode() for words in self._wordings]
        dictionaries = [
            zstandard.ZstdCompressionDict(text, zstandard.DICT_TYPE_RAWCONTENT)
            for text in encoded_texts
        ]
        self._unaided = zstandard.ZstdCompressor(compression_params=params)
        self._aided = [
            zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
            for zstd_dict in dictionaries
        ]
        self._full_savings = np.maximum(
            np.diag([self._savings(text) for text in encoded_texts]), 1
        )

    def may_match(self, vocabulary: set[str]) -> bool:
        """Check whether the vocabulary contains a cue and enough of any template to reach the minimum similarity."""
        coverages = (
            sum(word in vocabulary for word in words) / len(words)
            for words in self._wordings
        )
        return (
            not self.cues.isdisjoint(vocabulary)
            and max(coverages) >= self._min_similarity
        )

    def blocks(self, cue_positions: Sequence[int], word_count: int) -> Iterator[slice]:
        """Yield the word ranges around cue words.

        Long ranges are split into overlapping blocks, so that any notice fits entirely within one of them.
        """
        radius = self._longest_match
        is_near_cue = np.zeros(word_count, bool)
        for position in cue_positions:
            is_near_cue[max(position - radius, 0) : position + radius] = True
        for run_start, run_end in (
            np.flatnonzero(np.diff(is_near_cue, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            for start in range(
                run_start, max(run_end - radius, run_start + 1), 2 * radius
            ):
                yield slice(start, min(start + 3 * radius, run_end))

    def ranked(self, block: Sequence[str]) -> list[tuple[LicenseTemplate, float]]:
        """Return the templates that reach the minimum reduction, best first, each paired with its reduction.

        The reduction is the bytes a template saves on the block divided by the bytes it saves on its own text.
        """
        reductions = self._savings(" ".join(block).encode()) / self._full_savings
        order = np.argsort(-reductions, kind="stable")
        return [
            (self._templates[i], reductions[i])
            for i in order
            if reductions[i] >= self._min_reduction
        ]

    def confirmed(self, block: Sequence[str]) -> Iterator[tuple[Finding, int]]:
        """Yield each match verified by alignment, in word offsets, with the number of leading template words missing."""
        for template, reduction in self.ranked(block):
            words, unmatched = normalize_words(template.text), list(block)
            while (
                sum(word in unmatched for word in words) / len(words)
                >= self._min_similarity
            ):
                span, edit_distance, missing, added = align(words, unmatched)
                similarity = (len(words) - edit_distance) / len(words)
                if similarity < self._min_similarity:
                    break
                unmatched[span.start : span.stop] = [""] * len(span)
                if not any(map(_is_decisive, missing + added)):
                    missing_prefix_len = sum(
                        takewhile(bool, map(str.__eq__, words, missing))
                    )
                    yield Finding(
                        *template[:2],
                        span.start,
                        span.stop,
                        reduction,
                        similarity,
                        missing,
                        added,
                    ), missing_prefix_len

    def _savings(self, block: bytes) -> np.ndarray:
        return len(self._unaided.compress(block)) - np.array(
            [len(compressor.compress(block)) for compressor in self._aided]
        )


class LicenseScanner:
    """Reusable scanner that matches texts against licence templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cue_words: Sequence[str],
        min_reduction: float,
        min_similarity: float,
    ) -> None:
        preferred_cues = [_normalize_for_search(word) for word in cue_words]
        if not all(
            _has_cue_word(template.text, preferred_cues) for template in templates
        ):
            raise ValueError("every template must have one of the cue words")
        length_buckets = defaultdict(list)
        for template in templates:
            length_buckets[len(normalize_words(template.text)).bit_length()].append(
                template
            )
        self._families = [
            TemplateGroup(bucket, min_reduction, min_similarity, preferred_cues)
            for bucket in length_buckets.values()
        ]
        self._cues = sorted(
            {
                _normalize_for_search(cue)
                for group in self._families
                for cue in group.cues
            }
        )

    def scan(self, text: str) -> list[Finding]:
        """Return the notices in a text, in order. If matches overlap, keep the one with the most matching words."""
        if not _has_cue_word(text, self._cues):
            return []
        tokens = list(_WORD_PATTERN.finditer(text))
        is_covered = np.zeros(len(tokens), bool)
        findings = []
        matches = self._matches(normalize_words(text))
        for match in sorted(
            matches,
            key=lambda finding: (finding.start - finding.end) * finding.similarity,
        ):
            if not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                findings.append(
                    match._replace(
                        start=tokens[match.start].start(),
                        end=tokens[match.end - 1].end(),
                    )
                )
        return sorted(findings, key=lambda finding: finding.start)

    def _matches(self, words: list[str]) -> Iterator[Finding]:
        vocabulary = set(words)
        for group in self._families:
            if not group.may_match(vocabulary):
                continue
            cue_positions = [i for i, word in enumerate(words) if word in group.cues]
            for block in group.blocks(cue_positions, len(words)):
                for match, missing_prefix_len in group.confirmed(words[block]):
                    start = block.start + match.start
                    # If the template's leading words were substituted, a negation would precede the substitutes.
                    if NEGATION_WORDS.isdisjoint(
                        words[max(start - missing_prefix_len - 1, 0) : start]
                    ):
                        yield match._replace(start=start, end=block.start + match.end)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cue_words: Sequence[str] = CUE_WORDS,
    min_reduction: float = 0.2,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id`` and the licence notices detected in its ``text``.

    ``findings`` lists the notices in order, each with its span, relative size reduction, similarity to the template
    and differing words. ``licenses`` holds their distinct ids. ``license`` and ``category`` come from the most
    restrictive notice, with ties going to the earliest. Case, punctuation and line breaks are ignored.

    Text that is null, empty or has no notice produces empty arrays and nulls. Rows are processed independently, so
    duplicate rows and null ids are preserved.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the least similarity must be over 0 and at most 1")
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, cue_words, min_reduction, min_similarity)
        for batch, texts in iter_text_chunks(batches):
            findings = pa.array(map(scanner.scan, texts), findings_type)
            yield pa.record_batch({"doc_id": batch["doc_id"], "findings": findings})

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    findings_df = texts_df.mapInArrow(
        scan_partition, f"doc_id long, findings {_FINDINGS_TYPE}"
    )
    category_ranks = F.transform(
        "findings",
        lambda finding: F.array_position(F.lit(list(CATEGORIES)), finding.category),
    )
    most_restrictive = F.get(
        "findings",
        F.array_position(category_ranks, F.array_max(category_ranks)).cast("int") - 1,
    )
    return findings_df.select(
        "doc_id",
        most_restrictive.license_id.alias("license"),
        most_restrictive.category.alias("category"),
        F.array_distinct("findings.license_id").alias("licenses"),
        "findings",
    )
