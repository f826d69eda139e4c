"""Remove duplicate substrings using relative Lempel-Ziv parsing against all earlier text.

1. Split the corpus into reference blocks that overlap by one word less than a window. An index maps each window to
   the earliest block that contains it, which identifies all the blocks that can give a document a long match.
2. Join those blocks to the document. Together with the document's own prefix, they form its reference.
3. Factorize the document greedily against that reference, word by word. Greedy parsing alone would miss a duplicate
   that starts inside one factor and ends after it, so windows that cross a factor's end are checked too.
4. Treat factors at least one window long as duplicate spans.

Words are compared by 64-bit hashes. See S. Kuruppu, S. Puglisi and J. Zobel, "Relative Lempel-Ziv Compression of
Genomes for Large-Scale Storage and Retrieval" (2010).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, collect_set

from riskloom.llm import arrays, corpus, parcels
from riskloom.llm.words import TokenizedTexts, ngram_hashes
from riskloom.runtime import distribute_package, ensure_min_partitions

WINDOW_WORDS = 50
BLOCK_WORDS = 128

_INDEX_BYTES = 4 << 20
_LOOK_AHEAD = 256
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, text string"


def deduplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and the remaining ``text`` per document.

    A word is removed if it is in a window of ``window_words`` consecutive words that also occurs earlier: in a document
    with a smaller id, or at an earlier offset in the same one. Duplicates are detected on the original input, so the
    first occurrence is always kept. Spans are zero-based word offsets with an exclusive end. The remaining words are
    joined by single spaces; a null text has no words. Rows are deduplicated by id, keeping the greatest text, and rows
    with a null id are dropped. ``block_words`` is the reference block size and does not affect the result.

    Texts are never truncated, other columns are not read, and empty input produces no rows.
    """
    if window_words < 1 or block_words < 1:
        raise ValueError("Windows and blocks need at least one word")
    distribute_package(docs.sparkSession)
    docs = corpus.deduplicate_by_key(corpus.select_texts(docs))
    block_refs = corpus.materialize_intermediate(
        _find_reference_blocks(docs, window_words, block_words)
    )

    # Extract each block once, however many documents reference it; Spark splits the skewed join for hot blocks.
    source_blocks = block_refs.groupBy(col("source").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    extract = partial(_extract_blocks, window_words, block_words)
    blocks = docs.join(source_blocks.hint("shuffle_hash"), "doc_id").mapInArrow(
        extract, "source long, block int, words string"
    )
    doc_blocks = block_refs.join(blocks.hint("shuffle_hash"), ["source", "block"])
    references = (
        doc_blocks.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("words").alias("reference"))
    )
    docs_with_refs = docs.join(
        corpus.materialize_intermediate(references).hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    return docs_with_refs.mapInArrow(
        partial(_remove_duplicate_spans, window_words), _RESULT_SCHEMA
    )


def _find_reference_blocks(docs: DataFrame, window: int, block_words: int) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``block`` for blocks covering all text a document duplicates from others."""
    num_buckets = parcels.compute_bucket_count(
        docs.sparkSession, corpus.total_bytes(docs), _INDEX_BYTES
    )
    entries = ensure_min_partitions(docs).mapInArrow(
        partial(_build_index_entries, window, block_words, num_buckets),
        "address int, keys binary, docs binary, blocks binary",
    )
    index = parcels.group_by_bucket(entries, num_buckets)
    return index.applyInArrow(
        _find_earliest_blocks, "doc_id long, source long, block int"
    ).distinct()


def _window_starts(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word offset and text index of every window that fits within a single text."""
    counts = np.maximum(words.counts - window + 1, 0)
    return arrays.concat_ranges(words.bounds[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def _build_index_entries(
    window: int, block_words: int, addresses: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield window hashes with their document and block, packed into ``addresses`` buckets.

    Duplicates within a chunk are resolved map-side, so a window found in most documents is shuffled once per chunk.
    Each local match is emitted as two entries under a synthetic key: the source block and the duplicating document.
    """
    for chunk in arrays.iter_chunks(batches, limit=_INDEX_BYTES):
        chunk = chunk.sort_by("doc_id")
        words = TokenizedTexts.of(chunk["text"])
        starts, text_idx = _window_starts(words, window)
        keys, bucket_hashes = (
            ngram_hashes(words.hashes, window, family)[starts] for family in (0, 1)
        )
        doc_ids = arrays.column(chunk, "doc_id")[text_idx]
        blocks = (starts - words.bounds[text_idx]) // block_words

        first_idx = arrays.first_occurrence_indices(keys)
        is_first = first_idx == np.arange(len(first_idx))
        dup_ids, source_ids, source_blocks = _deduplicate_block_refs(
            doc_ids, doc_ids[first_idx], blocks[first_idx]
        )
        synthetic_keys = reduce(
            lambda acc, x: arrays.mix64(acc + x.view(np.uint64)),
            (dup_ids, source_ids, source_blocks),
            1,
        )
        yield parcels.pack_by_bucket(
            np.concatenate((bucket_hashes[is_first], synthetic_keys, synthetic_keys))
            % np.uint64(addresses),
            keys=np.concatenate((keys[is_first], synthetic_keys, synthetic_keys)),
            docs=np.concatenate((doc_ids[is_first], source_ids, dup_ids)),
            blocks=np.concatenate(
                (blocks[is_first], source_blocks, source_blocks)
            ).astype(np.int32),
        )


def _find_earliest_blocks(entries: pa.Table) -> pa.Table:
    """Map each later document containing a window to that window's block in the earliest document."""
    doc_ids = parcels.unpack(entries, "docs", np.int64)
    blocks = parcels.unpack(entries, "blocks", np.int32)
    window_ids = arrays.first_occurrence_indices(
        parcels.unpack(entries, "keys", np.uint64)
    )
    source_ids = doc_ids.copy()
    source_blocks = blocks.copy()
    np.minimum.at(source_ids, window_ids, doc_ids)
    is_earliest = doc_ids == source_ids[window_ids]
    source_blocks[window_ids[is_earliest]] = blocks[is_earliest]
    return pa.table(
        list(
            _deduplicate_block_refs(
                doc_ids, source_ids[window_ids], source_blocks[window_ids]
            )
        ),
        ["doc_id", "source", "block"],
    )


def _deduplicate_block_refs(
    doc_ids: np.ndarray, source_ids: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, ...]:
    cross_doc_idx = np.flatnonzero(doc_ids != source_ids)
    columns = ["doc", "source", "block"]
    block_refs = pa.table(
        [doc_ids[cross_doc_idx], source_ids[cross_doc_idx], blocks[cross_doc_idx]],
        columns,
    )
    block_refs = block_refs.group_by(columns, use_threads=False).aggregate([])
    return tuple(arrays.column(block_refs, name) for name in columns)


def _extract_blocks(
    window: int, block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        words, blocks = TokenizedTexts.of(chunk["text"]), chunk["blocks"].flatten()
        text_idx = np.repeat(np.arange(len(chunk)), chunk["blocks"].value_lengths())
        first = (
            words.bounds[text_idx] + blocks.to_numpy().astype(np.int64) * block_words
        )
        last = (
            np.minimum(first + block_words + window - 1, words.bounds[text_idx + 1]) - 1
        )
        block_texts = [
            words.data[start:end].tobytes()
            for start, end in zip(words.starts[first], words.ends[last])
        ]
        block_texts = pa.array(block_texts, pa.binary()).view(pa.string())
        yield pa.record_batch(
            {
                "source": chunk["doc_id"].take(text_idx),
                "block": blocks,
                "words": block_texts,
            }
        )


def _remove_duplicate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        reference = TokenizedTexts.of(chunk["reference"].flatten())
        block_to_text = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(chunk["reference"]).fill_null(0)
        )
        is_removed = np.zeros(len(words.starts), bool)
        for start, end in _find_long_matches(words, reference, block_to_text, window):
            is_removed[start:end] = True
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": arrays.segment_sums(is_removed, words.bounds),
                "spans": _mask_to_spans(is_removed, words.bounds),
                "text": words.joined(~is_removed),
            }
        )


def _find_long_matches(
    words: TokenizedTexts,
    reference: TokenizedTexts,
    block_to_text: np.ndarray,
    window: int,
) -> Iterator[tuple[int, int]]:
    """Greedily factorize each text against its blocks and own prefix. ``block_to_text`` maps blocks to text indices."""
    text_offset = len(reference.starts)
    hashes = np.concatenate((reference.hashes, words.hashes))
    (block_starts, block_idx), (text_starts, text_idx) = _window_starts(
        reference, window
    ), _window_starts(words, window)
    starts = np.concatenate((block_starts, text_starts + text_offset))
    max_lengths = np.concatenate(
        (
            reference.bounds[block_idx + 1] - block_starts,
            words.bounds[text_idx + 1] - text_starts,
        )
    )
    # Salt the keys with the text index so that each text has its own dictionary.
    keys = ngram_hashes(hashes, window)[starts] + np.concatenate(
        (block_to_text[block_idx], text_idx)
    ).astype(np.uint64)
    first_idx = arrays.first_occurrence_indices(keys)
    seeds = np.flatnonzero((first_idx < np.arange(len(keys))) & (starts >= text_offset))
    seed_starts, i = starts[seeds], 0
    while i < len(seeds):
        seed, start = seeds[i], seed_starts[i]
        length = _common_prefix_length(
            hashes,
            start,
            starts[first_idx[seed]],
            min(max_lengths[seed], max_lengths[first_idx[seed]]),
        )
        if length >= window:
            yield start - text_offset, start - text_offset + length
        i = max(i + 1, seed_starts.searchsorted(start + length - window + 1))


def _common_prefix_length(
    hashes: np.ndarray, left_start: int, right_start: int, limit: int
) -> int:
    for offset in range(0, limit, _LOOK_AHEAD):
        end = min(offset + _LOOK_AHEAD, limit)
        mismatches = (
            hashes[left_start + offset : left_start + end]
            != hashes[right_start + offset : right_start + end]
        )
        if mismatches[first_mismatch := mismatches.argmax()]:
            return offset + first_mismatch
    return limit


def _mask_to_spans(is_removed: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the maximal runs of removed words in each text."""
    positions = np.flatnonzero(is_removed)
    text_idx = np.searchsorted(bounds, positions, "right") - 1
    run_starts = np.flatnonzero(
        arrays.run_start_mask(positions - np.arange(len(positions)))
        | arrays.run_start_mask(text_idx)
    )
    starts = positions[run_starts] - bounds[text_idx[run_starts]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_starts, append=len(positions))], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(positions[run_starts], bounds), spans
    )
