"""Detect benchmark contamination in documents using approximate substring matching with a q-gram filter.

By the q-gram lemma, a passage of n characters copied with at most k edits retains at least n + 1 - q(k + 1) of its
q-grams, which lie on k + 1 adjacent diagonals of the document-benchmark alignment matrix. Shared q-grams are counted
in diagonal bands that overlap by half. Regions that reach the bound become candidates and are verified with a banded
alignment. The filter has no false negatives. See K. Rasmussen, J. Stoye and E. Myers, "Efficient q-Gram
Filters for Finding All Epsilon-Matches over a Given Length" (2006).

The benchmark is indexed in shards of bounded size. Each is broadcast for one scan, and documents are never shuffled.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from riskloom.llm import arrays, corpus
from riskloom.llm.words import SPACE
from riskloom.operators.reshape import union_all
from riskloom.runtime import distribute_package, ensure_min_partitions

SHARD_BYTES = 2 << 20

_LEAK_SCHEMA = (
    "doc_id long, item_id long, start long, end long, edits long, coverage double"
)
_LEAK_AGGREGATIONS = (
    ("start", F.min),
    ("end", F.max),
    ("edits", F.min),
    ("coverage", F.max),
)
_PADDING = 0
_HASH_BASE = 0x9E3779B1
_SEGMENT_PASSAGES = 128
_HITS_PER_BATCH = 1 << 20
_ALIGNMENTS_PER_BATCH = 4096


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for leaks. Matching ignores case and treats any run of non-alphanumerics as one separator.

    Items are split into passages of ``passage_chars``, one every ``step`` characters and one at the end, so any copied
    span of ``passage_chars + step`` contains a full passage. A shorter item is a single passage. Items below
    ``min_chars`` are too short to indicate copying and are skipped. A passage matches with up to ``error_rate`` edits
    per character.
    """

    passage_chars: int = 64
    step: int = 4
    min_chars: int = 24
    error_rate: float = 0.08
    q: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if (
            min(self.step, self.q, len(lengths)) < 1
            or self.error_rate < 0
            or self.shared_grams(lengths).min() < 1
        ):
            raise ValueError(
                "Every passage must keep a q-gram under its edits: lower q or the error rate"
            )

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared q-grams for each passage length, by the q-gram lemma."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)

    @property
    def strip(self) -> int:
        """Half the band width. Every alignment within the edit limit fits in two adjacent strips."""
        return int(self.edits(self.passage_chars)) + 1


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) with at least one matching passage.

    ``start`` and ``end`` span all matches, as code point offsets into the document; ``start`` may be off by the number
    of edits. ``edits`` is the lowest edit distance of any passage, and ``coverage`` is the fraction of the item's
    passages that match. Null and empty texts never match. In both tables, rows with the same id are all searched and
    their results aggregated, and a null id is treated as a regular id.

    Texts are never truncated, other columns are not read, and an empty input returns no rows.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    texts = ensure_min_partitions(corpus.select_texts(docs))
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .where(length("text") >= rule.min_chars)
        .distinct()
    )
    num_shards = max(1, math.ceil(corpus.total_bytes(items) / shard_bytes))
    shard_leaks = []
    for shard in range(num_shards):
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        index = spark.sparkContext.broadcast(_BenchmarkIndex(shard_items, rule))
        shard_leaks.append(
            corpus.materialize_intermediate(
                texts.mapInArrow(partial(_scan_for_leaks, index), _LEAK_SCHEMA)
            )
        )
        index.destroy()
    return (
        union_all(shard_leaks)
        .groupBy("doc_id", "item_id")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in _LEAK_AGGREGATIONS))
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Summarize leaks per ``doc_id``: ``contaminated``, ``n_items``, ``item_ids`` and the maximum ``coverage``."""
    default_rows = corpus.select_texts(docs).selectExpr(
        "doc_id", "bigint(NULL) AS item_id", "0D AS coverage"
    )
    rows = (
        find_leaks(docs, benchmark, rule)
        .select(*default_rows.columns)
        .union(default_rows)
    )
    return rows.groupBy("doc_id").agg(
        (F.max("coverage") > 0).alias("contaminated"),
        count_if(col("coverage") > 0).alias("n_items"),
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by ``find_leaks``, preserving all columns."""
    return corpus.without(
        docs, find_leaks(docs, benchmark, rule).select("doc_id").distinct()
    )


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    alnum_codes = np.flatnonzero(
        np.char.isalnum(np.arange(len(table), dtype=np.uint32).view("U1"))
    )
    table[alnum_codes] = [ord(chr(code).lower()[0]) for code in alnum_codes.tolist()]
    return table


class _TextBuffer:
    """Concatenated normalized texts, each padded on both sides so that no alignment can span two texts."""

    def __init__(self, texts: Sequence[str], gap: int) -> None:
        padding = " " * gap
        codes = _build_normalization_table().take(
            np.frombuffer(padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
        )
        gap_starts = arrays.lengths_to_offsets(
            np.array([len(text) + gap for text in texts], np.int64)
        )
        gap_positions = (gap_starts[:, None] + np.arange(gap)).ravel()
        keep_mask = codes != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        codes[gap_positions], keep_mask[gap_positions] = _PADDING, True
        self.sources = np.flatnonzero(keep_mask)
        self.codes = codes.take(self.sources)
        self.source_starts = gap_starts[:-1] + gap
        self.starts = np.searchsorted(self.sources, self.source_starts)
        ends = np.searchsorted(self.sources, gap_starts[1:])
        self.ends = ends - (self.codes[ends - 1] == SPACE)

    def gram_hashes(self, q: int) -> np.ndarray:
        """Return the rolling hash of the q-gram starting at each position."""
        return arrays.rolling_hashes(self.codes * np.uint32(_HASH_BASE), q, _HASH_BASE)

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map each buffer span to the index of the text containing its midpoint and its original start and end."""
        text_idx = self.starts.searchsorted((starts + ends) // 2, "right") - 1
        first = np.maximum(starts, self.starts[text_idx])
        last = np.minimum(ends, self.ends[text_idx]) - 1
        return (
            text_idx,
            self.sources[first] - self.source_starts[text_idx],
            self.sources[last] + 1 - self.source_starts[text_idx],
        )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A benchmark shard whose inverted index is built lazily on each worker."""

    items: pa.Table
    rule: MatchRule

    @cached_property
    def matcher(self) -> "_Matcher":
        return _Matcher(self.items["text"].to_pylist(), self.rule)


class _Matcher:
    """Match benchmark passages using an inverted index from q-grams to segments.

    A segment is a bounded run of one item's passages, so a long item costs no more per hit than a short one.
    """

    def __init__(self, items: Sequence[str], rule: MatchRule) -> None:
        self.rule = rule
        self.tape = _TextBuffer(items, rule.q)
        item_lengths = self.tape.ends - self.tape.starts
        passage_lengths = np.minimum(item_lengths, rule.passage_chars)
        self.passages_of_item = np.where(
            item_lengths >= rule.min_chars,
            -(-(item_lengths - passage_lengths) // rule.step) + 1,
            0,
        )
        self.items = np.repeat(np.arange(len(items)), self.passages_of_item)
        idx_in_item = arrays.concat_ranges(
            np.zeros_like(item_lengths), self.passages_of_item
        )
        self.lengths = passage_lengths[self.items]
        self.starts = self.tape.starts[self.items] + np.minimum(
            idx_in_item * rule.step, (item_lengths - passage_lengths)[self.items]
        )
        self.needed = rule.shared_grams(self.lengths)

        self.segments = np.append(
            np.flatnonzero(idx_in_item % _SEGMENT_PASSAGES == 0), len(self.items)
        )
        first = self.segments[:-1]
        last = self.segments[1:] - 1
        gram_counts = (
            self.starts[last] + self.lengths[last] - rule.q + 1 - self.starts[first]
        )
        positions = arrays.concat_ranges(self.starts[first], gram_counts)
        segment_ids = np.repeat(np.arange(len(first)), gram_counts)
        # Hash collisions only inflate hit counts, so they can add candidates but never drop a match.
        slot_bits = min(len(positions).bit_length() + 5, 23)
        self.shift = 32 - slot_bits
        slots = self.tape.gram_hashes(rule.q)[positions] >> self.shift
        order = np.argsort(slots)
        self.places = positions[order]
        self.owners = segment_ids[order]
        self.slot_bounds = arrays.lengths_to_offsets(
            np.bincount(slots, minlength=1 << slot_bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.slot_bounds) > 0

    def matches(self, docs: _TextBuffer) -> Iterator[np.ndarray]:
        """Yield arrays of passage index, edit distance and buffer end offset for each band where a passage matches."""
        slots = docs.gram_hashes(self.rule.q) >> self.shift
        positions = np.flatnonzero(self.occupied.take(slots))
        slots = slots.take(positions)
        posting_starts = self.slot_bounds.take(slots)
        hit_counts = self.slot_bounds.take(slots + 1) - posting_starts
        for batch_slice in arrays.slice_by_size(hit_counts, _HITS_PER_BATCH):
            # Overlap batches by a full match length so that matches crossing a batch boundary are not lost.
            window = slice(
                batch_slice.start,
                batch_slice.stop + self.rule.passage_chars + self.rule.strip,
            )
            postings = arrays.concat_ranges(posting_starts[window], hit_counts[window])
            candidates = self._regions(
                np.repeat(positions[window], hit_counts[window]),
                postings,
                len(docs.codes),
            )
            for start in range(0, candidates.shape[1], _ALIGNMENTS_PER_BATCH):
                yield self._align(
                    docs.codes, *candidates[:, start : start + _ALIGNMENTS_PER_BATCH]
                )

    def _regions(
        self, doc_positions: np.ndarray, postings: np.ndarray, buffer_length: int
    ) -> np.ndarray:
        """Return the passage index and first diagonal of each band where a passage reaches the q-gram lemma bound."""
        rule = self.rule
        item_positions = self.places.take(postings)
        offset = len(self.tape.codes) + self.rule.strip
        num_strips = (offset + buffer_length) // rule.strip + 2
        keys = (
            self.owners.take(postings) * num_strips
            + (doc_positions - item_positions + offset) // rule.strip
        )
        bands = self._busy_bands(keys, num_strips)

        # Prefilter with a small bitmap so that nearly all hits skip the band lookup.
        bitmap = np.zeros(1 << 16, bool)
        bitmap[np.concatenate((bands, bands + 1)) & 0xFFFF] = True
        candidates = np.flatnonzero(bitmap.take(keys & 0xFFFF))
        keys = np.concatenate((keys[candidates], keys[candidates] - 1))
        item_positions = np.tile(item_positions[candidates], 2)
        in_band = np.isin(keys, bands)
        hits = np.sort(
            bands.searchsorted(keys[in_band]) * offset + item_positions[in_band]
        )

        counts = np.diff(self.segments)[bands // num_strips]
        band_idx = np.repeat(np.arange(len(bands)), counts)
        passage_idx = arrays.concat_ranges(self.segments[bands // num_strips], counts)
        start_keys = band_idx * offset + self.starts[passage_idx]
        hit_counts = hits.searchsorted(
            start_keys + self.lengths[passage_idx] - rule.q + 1
        ) - hits.searchsorted(start_keys)
        return np.stack(
            (passage_idx, bands[band_idx] % num_strips * rule.strip - offset)
        )[:, hit_counts >= self.needed[passage_idx]]

    def _busy_bands(self, keys: np.ndarray, num_strips: int) -> np.ndarray:
        """Return the bands with enough hits across a whole segment. This cheap check prunes nearly all bands.

        A hit's key encodes its segment and strip. A band covers two adjacent strips and uses the key of the first.
        """
        sorted_keys = np.sort(keys)
        lookahead = self.needed.min() - 1
        start_keys = sorted_keys[: max(len(sorted_keys) - lookahead, 0)]
        start_keys = start_keys[sorted_keys[lookahead:] - start_keys <= 1]
        bands = np.union1d(start_keys - 1, start_keys)
        hit_counts = sorted_keys.searchsorted(bands + 2) - sorted_keys.searchsorted(
            bands
        )
        return bands[hit_counts >= self.needed[self.segments[bands // num_strips]]]

    def _align(
        self, doc_codes: np.ndarray, passage_idx: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Verify candidates with a vectorized banded edit distance between each passage and its closest substring."""
        width = 2 * self.rule.strip
        lengths = self.lengths[passage_idx]
        starts = self.starts[passage_idx]
        rows = np.arange(lengths.max() + width)[:, None]
        passage_chars = self.tape.codes.take(starts + rows, mode="clip")
        doc_chars = doc_codes.take(starts + diagonals + rows, mode="clip")
        costs, final_costs = np.zeros((2, width, len(passage_idx)), np.int32)
        for row in range(lengths.max()):
            deletion_costs = costs[1:] + 1
            costs += doc_chars[row : row + width] != passage_chars[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for stride in (1 << level for level in range((width - 1).bit_length())):
                np.minimum(costs[stride:], costs[:-stride] + stride, out=costs[stride:])
            np.copyto(final_costs, costs, where=lengths == row + 1)
        edits = final_costs.min(axis=0)
        ends = starts + diagonals + lengths + final_costs.argmin(axis=0)
        return np.stack((passage_idx, edits, ends))[
            :, edits <= self.rule.edits(lengths)
        ]


def _scan_for_leaks(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = index.value.matcher
    for chunk in arrays.iter_chunks(batches):
        buffer = _TextBuffer(chunk["text"].to_pylist(), matcher.rule.strip)
        passage_idx, edits, ends = np.hstack(
            [np.empty((3, 0), np.int64), *matcher.matches(buffer)]
        )
        if not len(passage_idx):
            continue
        doc_idx, starts, ends = buffer.locate(ends - matcher.lengths[passage_idx], ends)
        item_idx = matcher.items[passage_idx]
        leaks = pa.table(
            {
                "doc": doc_idx,
                "item": item_idx,
                "passage": passage_idx,
                "edits": edits,
                "start": starts,
                "end": ends,
            }
        )
        leaks = leaks.group_by(["doc", "item"], use_threads=False).aggregate(
            [
                ("start", "min"),
                ("end", "max"),
                ("edits", "min"),
                ("passage", "count_distinct"),
            ]
        )
        item_idx = arrays.column(leaks, "item")
        yield from pa.table(
            {
                "doc_id": chunk["doc_id"].take(arrays.column(leaks, "doc")),
                "item_id": index.value.items["item_id"].take(item_idx),
                "start": leaks["start_min"],
                "end": leaks["end_max"],
                "edits": leaks["edits_min"],
                "coverage": arrays.column(leaks, "passage_count_distinct")
                / matcher.passages_of_item[item_idx],
            }
        ).to_batches()
