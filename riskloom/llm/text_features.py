"""Language-agnostic text features: length statistics, character class ratios and repetition metrics."""

import numpy as np
import pyarrow as pa

from riskloom.llm import arrays
from riskloom.llm.words import TokenizedTexts, ngram_hashes

_BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\v\f",
    "line_feed": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "enclosing": b"\"'()[]{}<>",
    "symbol": b"#$%&*+-/=@\\^_`|~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_NAMES = [*_BYTE_CLASSES, "control"]
_CLASS_OF_BYTE = np.full(256, len(_BYTE_CLASSES))
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members)] = _number
_IN_CLASS = np.eye(len(_CLASS_NAMES))[_CLASS_OF_BYTE]

FEATURES = [
    *(f"{name}_share" for name in _CLASS_NAMES),
    "byte_entropy",
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "top_line_share",
    "finished_line_share",
]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per full text. Nulls count as empty, and ratios with a zero denominator are 0."""
    feature_chunks = [
        _features(texts[chunk_slice])
        for chunk_slice in arrays.slice_by_text_bytes(texts)
    ]
    return np.concatenate([np.empty((0, len(FEATURES))), *feature_chunks]).astype(
        np.float32
    )


def _features(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of(texts, in_word=lambda data: data != ord("\n"))
    spans = zip(words.text_bounds[:-1].tolist(), (words.text_bounds[1:] - 1).tolist())
    byte_counts = np.stack(
        [np.bincount(words.data[start:end], minlength=256) for start, end in spans]
    )
    byte_shares = _share(byte_counts, byte_counts.sum(axis=1, keepdims=True))
    trigram_counts = np.maximum(words.counts - 2, 0)
    trigrams = ngram_hashes(words.hashes, 3)[
        arrays.concat_ranges(words.bounds[:-1], trigram_counts)
    ]
    has_terminator = np.isin(lines.data[lines.ends - 1], list(b'.!?"\r'))

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _share(arrays.segment_sums(values, words.bounds), words.counts)

    return np.column_stack(
        (
            _share(byte_counts @ _IN_CLASS, byte_counts.sum(axis=1, keepdims=True)),
            -(byte_shares * np.log2(np.where(byte_counts, byte_shares, 1))).sum(axis=1),
            words.counts,
            average_over_words(words.lengths),
            average_over_words((words.lengths > 1) & (words.lengths <= 3)),
            average_over_words(words.lengths > 20),
            *_diversity_ratios(words.hashes, words.counts),
            _diversity_ratios(trigrams, trigram_counts)[0],
            _share(words.counts, lines.counts),
            *_diversity_ratios(lines.hashes, lines.counts),
            _share(arrays.segment_sums(has_terminator, lines.bounds), lines.counts),
        )
    )


def _diversity_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct items and the relative frequency of its most common item."""
    keys = np.sort(
        np.repeat(np.arange(len(counts), dtype=np.uint64) << 48, counts) | hashes >> 16
    )
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    bounds = np.searchsorted(run_starts, arrays.lengths_to_offsets(counts))
    top_counts = np.zeros(len(counts))
    top_counts[counts > 0] = np.maximum.reduceat(
        np.diff(run_starts, append=len(keys)), bounds[:-1][counts > 0]
    )
    return _share(np.diff(bounds), counts), _share(top_counts, counts)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
