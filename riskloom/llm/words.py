"""Tokenize a chunk of texts into words and hash them without creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm import arrays

SPACE = 0x20

_LANE = 8
_LANE_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_LANE + 1)], np.uint64
)
_LENGTH_SALT = np.uint64(0x9E3779B97F4A7C15)
_LANE_SALT = np.uint64(0xC2B2AE3D27D4EB4F)
_NGRAM_BASES = 0xD6E8FEB86659FD93, 0xA0761D6478BD6435


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in UTF-8 bytes."""
    return data + (data - ord("A") < 26).view(np.uint8) * 32


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != SPACE) & (data - ord("\t") > 4)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return (data >= 0x80) | ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)


def ngram_hashes(word_hashes: np.ndarray, width: int, family: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` words. Hash families 0 and 1 are independent."""
    return arrays.mix64(arrays.rolling_hashes(word_hashes, width, _NGRAM_BASES[family]))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, stored as byte ranges of ``data``. Text i starts at word ``bounds[i]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        *,
        lower: bool = False,
        in_word: Callable[[np.ndarray], np.ndarray] = is_visible,
    ) -> Self:
        """Split into maximal runs of bytes matching ``in_word``, which must exclude line feeds. Nulls have no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, text_bounds = arrays.from_binary(terminated, np.uint8)
        data = np.concatenate(
            (lower_ascii(data) if lower else data, np.full(_LANE, ord("\n"), np.uint8))
        )
        edges = np.flatnonzero(np.diff(in_word(data), prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, read eight bytes at a time."""
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,))
        first_lanes = lanes[self.starts] & _LANE_MASKS.take(self.lengths, mode="clip")
        hashes = arrays.mix64(first_lanes + self.lengths.view(np.uint64) * _LENGTH_SALT)

        long_word_idx = np.flatnonzero(self.lengths > _LANE)
        n_extra = (self.lengths[long_word_idx] - 1) // _LANE
        word_idx = np.repeat(long_word_idx, n_extra)
        offsets = _LANE * arrays.concat_ranges(np.ones_like(n_extra), n_extra)
        extra_lanes = lanes[self.starts[word_idx] + offsets] & _LANE_MASKS.take(
            self.lengths[word_idx] - offsets, mode="clip"
        )
        np.add.at(
            hashes,
            word_idx,
            arrays.mix64(extra_lanes + offsets.view(np.uint64) * _LANE_SALT),
        )
        return hashes

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices`` to strings."""
        lengths = self.lengths[indices]
        word_bytes = self.data[arrays.concat_ranges(self.starts[indices], lengths)]
        return (
            arrays.to_binary(word_bytes, arrays.lengths_to_offsets(lengths))
            .cast(pa.string())
            .to_numpy(False)
            .tolist()
        )

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``keep_mask`` with single spaces."""
        indices = np.flatnonzero(keep_mask)
        bounds = np.searchsorted(indices, self.bounds)
        ends = self.ends[indices] + 1
        ends[bounds[1:][bounds[1:] > bounds[:-1]] - 1] -= 1
        edges = np.zeros(len(self.data), bool)
        edges[self.starts[indices]] = True
        edges[ends] ^= True
        space_delimited = self.data.copy()
        space_delimited[self.ends] = SPACE
        byte_bounds = arrays.lengths_to_offsets(ends - self.starts[indices])[bounds]
        return arrays.to_binary(
            space_delimited[np.logical_xor.accumulate(edges)], byte_bounds
        ).view(pa.string())
