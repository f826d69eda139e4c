"""Encode text as subword ids using a ``tokenizers`` file. Each worker encodes a word once and caches the result."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm import arrays
from riskloom.llm.words import TokenizedTexts
from riskloom.runtime import SizeLimitError

DEFAULT_FILE = "word_bpe_49k.json"
MAX_FILE_BYTES = 64 << 20

_SLOT_BITS = 22
_POOL_IDS = 1 << 23
_WORDS_PER_CALL = 256
_PROBE = "It's  a\tprobe,\n\n  Übel 12 of\r\nthem ... done "


@dataclass(frozen=True)
class SubwordEncoder:
    """A tokenizer that can be broadcast, so executors do not need a copy of its file."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a tokenizer from ``path``, defaulting to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        if file.stat().st_size > MAX_FILE_BYTES:
            raise SizeLimitError(f"{file} is larger than {MAX_FILE_BYTES:,} bytes")
        return cls(file.read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self.definition,)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with padding and truncation disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def size(self) -> int:
        """The vocabulary size."""
        return self.tokenizer.get_vocab_size()

    def encode(
        self, texts: pa.Array, eos_id: int, *, lower: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode full texts without special tokens, append ``eos_id`` to each, and return the ids and text offsets."""
        if self._ignores_spacing:
            words = TokenizedTexts.of(texts, lower=lower)
            ids, word_offsets = self._memory.ids_of(words)
            offsets = word_offsets[words.bounds]
        else:
            strings = (
                (pc.ascii_lower(texts) if lower else texts).fill_null("").to_pylist()
            )
            encoded = [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings
            ]
            ids = np.fromiter(chain(*encoded), np.uint32)
            offsets = arrays.lengths_to_offsets(list(map(len, encoded)))
        return np.insert(ids.astype("<u4"), offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _ignores_spacing(self) -> bool:
        """Whether encoding a text is equivalent to concatenating the encodings of its words."""
        encoding = self.tokenizer.encode(_PROBE, add_special_tokens=False)
        return (
            encoding.ids
            == self.tokenizer.encode(
                _PROBE.split(), is_pretokenized=True, add_special_tokens=False
            ).ids
        )

    @cached_property
    def _memory(self) -> "_WordMemory":
        return _WordMemory(self.tokenizer)


class _WordMemory:
    """A fixed-size cache of token ids by word hash. Collisions evict the old entry; a full pool clears the cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.slots = np.zeros(
            1 << _SLOT_BITS,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self.pool = np.empty(_POOL_IDS, np.min_scalar_type(tokenizer.get_vocab_size()))
        self.used = 0

    def ids_of(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offsets into them."""
        if self.used > _POOL_IDS:
            self.slots[:], self.used = 0, 0
        slot_idx = (words.hashes >> 64 - _SLOT_BITS).view(np.int64)
        entries = self.slots.take(slot_idx)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        _, first_idx, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        new_entries = self._learn(words, misses[first_idx])
        self.slots[slot_idx[misses[first_idx]]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        counts = entries["count"].astype(np.int64)
        return self.pool.take(
            arrays.concat_ranges(entries["start"], counts)
        ), arrays.lengths_to_offsets(counts)

    def _learn(self, words: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
        ids, counts = [], [np.empty(0, np.int64)]
        for batch in batched(words.spell(indices), _WORDS_PER_CALL):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        new_entries = np.empty(len(indices), self.slots.dtype)
        new_entries["hash"], new_entries["count"] = words.hashes[
            indices
        ], np.concatenate(counts)
        new_entries["start"] = (
            self.used + arrays.lengths_to_offsets(new_entries["count"])[:-1]
        )
        if self.used + len(ids) > len(self.pool):
            self.pool = np.resize(self.pool, self.used + len(ids))
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return new_entries
