"""Detect licence notices using a positional inverted index of rare words.

A first pass computes the document frequency of each template word. Each template is then indexed by its words with
the highest inverse document frequency (IDF) and their positions. Only those words are looked up when scanning a
document. Hits that agree on the template's start position form a candidate, which is accepted if it contains the
template's key phrases and enough of its IDF weight. One indexed word always belongs to a key phrase, so exact matches
are never missed, regardless of word frequencies. Documents are not shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import arrays, corpus
from riskloom.llm.license_templates import TEMPLATES, Template
from riskloom.llm.words import TokenizedTexts, is_alphanumeric
from riskloom.runtime import distribute_package, ensure_min_partitions

MIN_SCORE = 0.7

_INDEXED_WORDS = 8
_MAX_SLACK = 12
_CANDIDATES_PER_BATCH = 2048
_MATCH_TYPE = "struct<template:long,label:string,start:long,end:long,score:double>"
_RESULT_SCHEMA = f"doc_id long, n_words long, matches array<{_MATCH_TYPE}>"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan documents for licence notices and return ``doc_id``, ``n_words`` and ``matches``.

    Words are runs of ASCII letters, digits and characters from other scripts, with A to Z lowercased. Matches are
    sorted by ``start``, then by ``template`` (the template index). Each has the template's ``label``, zero-based
    ``start`` and exclusive ``end`` word offsets, and a ``score``: the fraction of the template's IDF weight matched
    near the expected positions. Each input row produces one output row, including duplicates and rows with a null id.
    Null or empty text has no words.

    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    distribute_package(docs.sparkSession)
    docs = ensure_min_partitions(corpus.select_texts(docs))
    vocabulary = pd.Index(
        np.unique(_tokenize([template.text for template in templates]).hashes)
    )
    index = _RareWordIndex(
        templates, vocabulary, _compute_idf(docs, vocabulary), min_score
    )
    return docs.mapInArrow(
        lambda batches: map(index.scan, arrays.iter_chunks(batches)), _RESULT_SCHEMA
    )


def _tokenize(texts: pa.Array | list[str]) -> TokenizedTexts:
    texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
    return TokenizedTexts.of(texts, lower=True, in_word=is_alphanumeric)


def _compute_idf(docs: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Compute the smoothed IDF of each word. An extra slot in the frequency array holds the total document count."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for chunk in arrays.iter_chunks(batches):
            words = _tokenize(chunk["text"])
            ids = vocabulary.get_indexer(words.hashes)
            doc_word_keys = np.unique(
                (arrays.segment_ids(words.bounds) * vocab_size + ids)[ids >= 0]
            )
            doc_freqs += np.append(
                np.bincount(doc_word_keys % vocab_size, minlength=vocab_size),
                len(chunk),
            )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "holders": doc_freqs})

    totals = (
        docs.mapInArrow(count_doc_freqs, "word long, holders long")
        .groupBy("word")
        .agg(F.sum("holders"))
    )
    doc_freqs = np.zeros(vocab_size + 1)
    for word_id, total in totals.collect():
        doc_freqs[word_id] = total
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


class _CompiledTemplate:
    """A template encoded as word ids. ``lead`` is the position of its rarest required word."""

    def __init__(
        self, template: Template, vocabulary: pd.Index, idf: np.ndarray
    ) -> None:
        texts = template.text, *(template.key_phrases or [template.text])
        self.ids, *phrases = (
            vocabulary.get_indexer(_tokenize([text]).hashes) for text in texts
        )
        self.weights = idf[self.ids] / idf[self.ids].sum()
        self.phrases = [self._positions_of(phrase, template) for phrase in phrases]
        required_positions = np.unique(np.concatenate(self.phrases))
        self.lead = required_positions[self.weights[required_positions].argmax()]
        self.indexed = np.union1d(
            np.argsort(-self.weights, kind="stable")[:_INDEXED_WORDS], [self.lead]
        )
        self.slack = min(len(self.ids) - len(required_positions), _MAX_SLACK)

    def _positions_of(self, phrase: np.ndarray, template: Template) -> np.ndarray:
        for start in range(len(self.ids) - len(phrase) + 1):
            if len(phrase) and np.array_equal(
                self.ids[start : start + len(phrase)], phrase
            ):
                return start + np.arange(len(phrase))
        raise ValueError(
            f"A key phrase of a template for {template.label} is not part of its text"
        )

    def verify(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        doc_start: np.ndarray,
        doc_end: np.ndarray,
    ) -> np.ndarray:
        """Score the candidates at ``starts`` within their document bounds. Those missing a key phrase score -1."""
        pos = starts[:, None] + np.arange(-self.slack, len(self.ids) + self.slack)
        context = np.where(
            (pos >= doc_start[:, None]) & (pos < doc_end[:, None]),
            ids.take(pos, mode="clip"),
            -1,
        )
        word_matches = sliding_window_view(context, len(self.ids), axis=1) == self.ids
        has_key_phrases = np.ones(len(starts), bool)
        for phrase in self.phrases:
            match_by_shift = word_matches[:, :, phrase].all(axis=2)
            has_key_phrases &= (
                match_by_shift[:, self.slack]
                if self.lead in phrase
                else match_by_shift.any(axis=1)
            )
        return np.where(
            has_key_phrases,
            np.maximum(1 - ~word_matches.any(axis=1) @ self.weights, 0),
            -1,
        )


class _RareWordIndex:
    """Inverted index mapping each indexed word to its (template, position) postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: pd.Index,
        idf: np.ndarray,
        min_score: float,
    ) -> None:
        self.vocabulary = vocabulary
        self.min_score = min_score
        self.labels = pa.array([template.label for template in templates], pa.string())
        self.patterns = [
            _CompiledTemplate(template, vocabulary, idf) for template in templates
        ]
        postings = [
            (pattern.ids[pos], i, pos)
            for i, pattern in enumerate(self.patterns)
            for pos in pattern.indexed
        ]
        word_ids, self.templates, self.positions = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T
        )
        # The last slot represents all out-of-vocabulary words.
        self.sizes = np.bincount(word_ids, minlength=len(vocabulary) + 1)
        self.firsts = arrays.lengths_to_offsets(self.sizes)

    def scan(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Scan a batch and return one ``_RESULT_SCHEMA`` row per document."""
        words = _tokenize(docs["text"])
        match_batches = list(
            self._matches(self.vocabulary.get_indexer(words.hashes), words.bounds)
        )
        spans = np.hstack(
            [np.empty((4, 0), np.int64), *(spans for spans, _ in match_batches)]
        )
        order = np.lexsort(spans[::-1])
        doc_idx, start, template, end = spans[:, order]
        score = np.concatenate([np.empty(0), *(scores for _, scores in match_batches)])[
            order
        ]
        fields = {
            "template": template,
            "label": self.labels.take(template),
            "start": start,
            "end": end,
            "score": score,
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        matches_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(docs) + 1)), matches
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "matches": matches_by_doc,
            }
        )

    def _matches(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as stacked (document index, start, template, end) arrays with their scores."""
        for template_idx, starts in self._candidates(ids):
            pattern = self.patterns[template_idx]
            doc_idx = np.searchsorted(bounds, starts + pattern.lead, "right") - 1
            lower = bounds[doc_idx]
            upper = bounds[doc_idx + 1]
            scores = pattern.verify(ids, starts, lower, upper)
            start = np.maximum(starts, lower) - lower
            end = np.minimum(starts + len(pattern.ids), upper) - lower
            is_match = scores >= self.min_score
            yield np.stack((doc_idx, start, np.full(len(doc_idx), template_idx), end))[
                :, is_match
            ], scores[is_match]

    def _candidates(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield template indices with start positions supported by the lead word and at least half the indexed words."""
        hit_positions = np.flatnonzero(self.sizes[ids])
        postings = arrays.concat_ranges(
            self.firsts[ids[hit_positions]], self.sizes[ids[hit_positions]]
        )
        templates = self.templates[postings]
        positions = self.positions[postings]
        starts = np.repeat(hit_positions, self.sizes[ids[hit_positions]]) - positions
        is_lead = (
            positions
            == np.array([pattern.lead for pattern in self.patterns], np.int64)[
                templates
            ]
        )
        for template_idx in np.unique(templates[is_lead]).tolist():
            pattern, template_mask = (
                self.patterns[template_idx],
                templates == template_idx,
            )
            votes = np.sort(starts[template_mask])
            anchors = starts[template_mask & is_lead]
            support = votes.searchsorted(
                anchors + pattern.slack, "right"
            ) - votes.searchsorted(anchors - pattern.slack)
            anchors = anchors[2 * support >= len(pattern.indexed)]
            for offset in range(0, len(anchors), _CANDIDATES_PER_BATCH):
                yield template_idx, anchors[offset : offset + _CANDIDATES_PER_BATCH]
