"""Exact self-join of documents on the Jaccard similarity of their word shingles, using a token-group matrix.

1. Compute the document frequency of every shingle (token). A token found in only one document cannot contribute to an
   overlap, so sets are reduced to their shared tokens, and sets with too few of them are pruned.
2. Deduplicate identical sets and partition the rest into bounded groups of similar sets. Each group is stored with
   the union of its tokens, which is its row of the token-group matrix.
3. Generate candidate group pairs by joining on the columns of this sparse matrix. Two similar sets share one of their
   rarest tokens, so only those columns are joined (prefix filtering), and boilerplate produces no candidates.
4. Verify each candidate pair. A set's overlap with the other group's union is an upper bound on its overlap with any
   member. Exact overlaps are computed, with one matrix product, only for sets whose bound reaches the threshold.
5. Sets within half the allowed difference of a centre (the tokens most of them contain) form a clique. Groups in the
   same clique are never paired, so links in a large near-duplicate cluster are counted without pairwise comparison.
   Large cliques are also extended with near-duplicates that step 2 assigned to other groups.

Tokens are 64-bit hashes. See Y. Li, X. Yu and N. Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import compress, groupby
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, first, max_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm import arrays, components, corpus, parcels
from riskloom.llm.components import BlockMembers
from riskloom.llm.words import TokenizedTexts, ngram_hashes
from riskloom.operators.joins import skew_aware_join
from riskloom.runtime import distribute_package, get_shuffle_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.8
GROUP_SETS = 1024

_BLOCK_BYTES = 6 << 20
_GROUP_TOKENS = 1 << 20
_GROUP_CELLS = 1 << 23
_MIN_CLIQUE_SETS = 8
_COUNTS = "address int, keys binary, counts binary"
_SETS = "id long, size long, sum_a long, sum_b long, anchor long, rarest long, tokens binary"
_GROUPS = pa.schema(
    {
        **dict.fromkeys(
            ["group_id", "anchor", "clique", "smallest", "largest"], pa.int64()
        ),
        **dict.fromkeys(["ids", "copies", "probes", "centre"], pa.list_(pa.int64())),
        "content": pa.binary(),
    }
)


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters lowercased; a
    shorter text is one shingle. Documents are linked if their Jaccard similarity is at least ``threshold``, compared
    using integer arithmetic. ``component_id`` is the smallest id in the connected component. A null, empty or blank
    text has an empty set and is never linked. Rows are deduplicated by id, keeping the greatest text, and rows with a
    null id are dropped. Texts are never truncated, other columns are not read, and an empty input returns no rows.

    ``group_sets`` is the maximum number of sets per group and does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie above 0 and at most at 1, and a shingle needs a word"
        )
    distribute_package(docs.sparkSession)
    limit = Fraction(threshold).limit_denominator(1_000_000)
    sets = corpus.materialize_intermediate(
        _build_shared_token_sets(
            corpus.deduplicate_by_key(corpus.select_texts(docs)), shingle_words, limit
        )
    )

    linkable = sets.where("rarest > 0")
    dedup_keys = ["size", "sum_a", "sum_b"]
    members = corpus.materialize_intermediate(
        corpus.with_representatives(
            linkable.select("id", *dedup_keys), dedup_keys
        ).drop(*dedup_keys[1:])
    )
    representatives = linkable.join(
        members.where("id = representative")
        .select("id", "copies")
        .hint("shuffle_hash"),
        "id",
    )
    sort_keys = ["anchor", "size", "id"]
    sorted_sets = representatives.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    groups = corpus.materialize_intermediate(
        sorted_sets.mapInArrow(
            partial(_form_groups, group_sets, limit), from_arrow_schema(_GROUPS)
        )
    )

    singletons = sets.where("rarest <= 0").selectExpr(
        "id", "size", "id AS representative", "1L AS copies"
    )
    clustered = components.with_components(
        members.unionByName(singletons),
        _find_links(_grow_cliques(groups, limit), limit),
    )
    return clustered.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row per ``similarity_classes`` component, choosing the smallest id and preserving all columns."""
    docs = corpus.deduplicate_by_key(docs)
    duplicate_ids = (
        similarity_classes(docs, shingle_words, threshold)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return corpus.without(docs, duplicate_ids)


def _build_shared_token_sets(
    docs: DataFrame, shingle_words: int, limit: Fraction
) -> DataFrame:
    """Return one row per document, with its shared ``tokens`` sorted rarest first if it has enough to be linked.

    Documents are hash-partitioned into blocks by id. Each block requests a token's count only once, however many of
    its documents contain it, so frequent tokens do not cause skew.
    """
    num_buckets = parcels.compute_bucket_count(
        docs.sparkSession, corpus.total_bytes(docs), _BLOCK_BYTES
    )

    def count_block_tokens(key: tuple, block: pa.Table) -> pa.Table:
        keys = [
            _counter_keys(_shingle_sets(chunk["text"], shingle_words)[0], num_buckets)
            for chunk in arrays.iter_chunks([block])
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        packed_counts = parcels.pack_by_bucket(
            keys >> 32, keys=keys.astype(np.uint32), counts=counts.astype(np.uint32)
        )
        return pa.table(packed_counts).append_column(
            "block", pa.repeat(key[0], len(packed_counts))
        )

    def build_block_sets(block: pa.Table, token_counts: pa.Table) -> pa.Table:
        shared_keys = pd.Index(parcels.unpack(token_counts, "keys", np.uint64))
        counts = parcels.unpack(token_counts, "counts", np.int64)
        chunks = arrays.iter_chunks([block])
        return pa.concat_tables(
            _build_set_rows(
                chunk, shared_keys, counts, num_buckets, shingle_words, limit
            )
            for chunk in chunks
        )

    doc_blocks = parcels.group_by_bucket(
        docs.selectExpr("*", f"int(pmod(xxhash64(doc_id), {num_buckets})) AS address"),
        num_buckets,
    )
    partial_counts = parcels.group_by_bucket(
        doc_blocks.applyInArrow(count_block_tokens, f"{_COUNTS}, block int"),
        num_buckets,
    )
    global_counts = parcels.group_by_bucket(
        partial_counts.applyInArrow(_aggregate_token_counts, _COUNTS), num_buckets
    )
    return doc_blocks.cogroup(global_counts).applyInArrow(build_block_sets, _SETS)


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, along with the per-text offsets."""
    words = TokenizedTexts.of(texts, lower=True)
    # Zero padding after each text stops shingles from crossing texts and completes a short text's only shingle.
    starts = words.bounds + np.arange(len(words.bounds)) * (width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    tokens = ngram_hashes(padded, width)[arrays.concat_ranges(starts[:-1], counts)]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    distinct_mask = arrays.run_start_mask(tokens)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return tokens[distinct_mask], arrays.lengths_to_offsets(
        arrays.segment_sums(distinct_mask, offsets)
    )


def _counter_keys(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each token's bucket and 32-bit count key into one integer. A collision only overestimates frequency."""
    return ((tokens >> 32) * np.uint64(num_buckets) >> 32 << 32) | (tokens & 0xFFFFFFFF)


def _aggregate_token_counts(key: tuple, asked: pa.Table) -> pa.Table:
    """Sum the partial counts and return, per block, the totals of its tokens that occur in multiple documents."""
    keys, offsets = arrays.from_binary(asked["keys"], np.uint32)
    codes = pd.factorize(keys)[0]
    totals = np.bincount(codes, parcels.unpack(asked, "counts", np.uint32)).astype(
        np.int64
    )[codes]
    is_shared = totals > 1
    block_ids = np.repeat(arrays.column(asked, "block"), np.diff(offsets))[is_shared]
    return pa.table(
        parcels.pack_by_bucket(
            block_ids,
            keys=keys[is_shared] | np.uint64(key[0].as_py() << 32),
            counts=totals[is_shared],
        )
    )


def _build_set_rows(
    docs: pa.Table,
    shared_keys: pd.Index,
    key_counts: np.ndarray,
    num_buckets: int,
    width: int,
    limit: Fraction,
) -> pa.Table:
    """Build ``_SETS`` rows. Any similar set must contain one of a row's first ``rarest`` shared tokens (its prefix)."""
    tokens, offsets = _shingle_sets(docs["text"], width)
    slots = shared_keys.get_indexer(_counter_keys(tokens, num_buckets))
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * limit.numerator // limit.denominator)
    prefix_lengths = np.where(
        sizes > 0, arrays.segment_sums(slots >= 0, offsets) - min_overlap + 1, 0
    )
    anchors = np.zeros(len(docs), np.uint64)
    sorted_tokens = [None] * len(docs)
    for doc_idx in np.flatnonzero(prefix_lengths > 0):
        shared_idx = offsets[doc_idx] + np.flatnonzero(
            slots[offsets[doc_idx] : offsets[doc_idx + 1]] >= 0
        )
        shared_tokens = tokens[shared_idx]
        counts = key_counts[slots[shared_idx]]
        order = np.argsort(counts, kind="stable")
        sorted_tokens[doc_idx], median_count = (
            shared_tokens[order].tobytes(),
            counts[order[len(order) // 2]],
        )
        # A MinHash of tokens near the median frequency ignores boilerplate and edits, so most near-duplicates share it.
        anchors[doc_idx] = shared_tokens[
            (counts <= 2 * median_count) & (2 * counts >= median_count)
        ].min()
    checksums = [
        arrays.segment_sums(values, offsets, np.uint64).view(np.int64)
        for values in (tokens, arrays.mix64(tokens))
    ]
    columns = [
        docs["doc_id"],
        sizes,
        *checksums,
        anchors.view(np.int64),
        prefix_lengths,
        pa.array(sorted_tokens, pa.binary()),
    ]
    return pa.table(
        columns, ["id", "size", "sum_a", "sum_b", "anchor", "rarest", "tokens"]
    )


class _TokenSet(NamedTuple):
    id: int
    copies: int
    size: int
    anchor: int
    rarest: int
    tokens: np.ndarray


@dataclass(frozen=True)
class _SetGroup:
    """A group of similar sets, stored as the sorted ``union`` of their shared tokens and a membership bit matrix."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    def to_bytes(self) -> bytes:
        shape = np.array([len(self.ids), len(self.union)], np.int64)
        return b"".join(
            part.tobytes()
            for part in (
                shape,
                self.ids,
                self.copies,
                self.sizes,
                self.union,
                self.bits,
            )
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        num_sets, num_tokens = np.frombuffer(content, np.int64, 2)
        values = np.frombuffer(content, np.int64, 2 + 3 * num_sets + num_tokens)
        bits = np.frombuffer(content, np.uint8, offset=values.nbytes).reshape(
            num_sets, -1
        )
        return cls(
            *values[2:-num_tokens].reshape(3, num_sets), values[-num_tokens:], bits
        )

    def holds(self, columns: np.ndarray) -> np.ndarray:
        """Return the 0/1 membership matrix, one row per set, for the given indices into ``union``."""
        return np.unpackbits(self.bits, axis=1)[:, columns]

    def subset(self, mask: np.ndarray) -> Self:
        """Return a group of the selected sets. The union is unchanged, since a superset only loosens the bound."""
        return type(self)(
            self.ids[mask],
            self.copies[mask],
            self.sizes[mask],
            self.union,
            self.bits[mask],
        )

    def to_row(self) -> dict:
        """Return the ``_GROUPS`` columns that can be derived from the sets alone."""
        return {
            "group_id": self.ids[0],
            "smallest": self.sizes.min(),
            "largest": self.sizes.max(),
            "ids": self.ids,
            "copies": self.copies,
            "content": self.to_bytes(),
        }


def _form_groups(
    group_sets: int, limit: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a sorted stream of sets into groups by anchor. A group's sets all belong to one clique or to none."""
    for batch in arrays.iter_chunks(batches, "tokens", 8 * _GROUP_TOKENS):
        tokens, offsets = arrays.from_binary(batch["tokens"], np.int64)
        sets = map(
            _TokenSet,
            *(batch[name].to_pylist() for name in _TokenSet._fields[:-1]),
            np.split(tokens, offsets[1:-1]),
        )
        runs = (list(run) for _, run in groupby(sets, lambda member: member.anchor))
        splits = (split for run in runs for split in _split_off_clique(run, limit))
        yield pa.RecordBatch.from_pylist(
            [row for split in splits for row in _build_group_rows(*split, group_sets)],
            _GROUPS,
        )


def _split_off_clique(
    sets: Sequence[_TokenSet], limit: Fraction
) -> Iterator[tuple[Sequence[_TokenSet], np.ndarray | None]]:
    """Yield the clique members with their centre, if there are enough, then any remaining sets with ``None``."""
    if len(sets) >= _MIN_CLIQUE_SETS:
        columns, union = pd.factorize(
            np.concatenate([member.tokens for member in sets])
        )
        in_centre = 2 * np.bincount(columns) > len(sets)
        centre_overlap = arrays.segment_sums(
            in_centre[columns],
            arrays.lengths_to_offsets([len(member.tokens) for member in sets]),
        )
        in_clique = _clique_membership_mask(
            np.array([member.size for member in sets]),
            centre_overlap,
            in_centre.sum(),
            limit,
        )
        if in_clique.sum() >= _MIN_CLIQUE_SETS:
            yield list(compress(sets, in_clique)), union[in_centre]
            sets = list(compress(sets, ~in_clique))
    if sets:
        yield sets, None


def _clique_membership_mask(
    sizes: np.ndarray, held: np.ndarray, centre_size: int, limit: Fraction
) -> np.ndarray:
    """Return a mask of the sets in a centre's clique, given their ``sizes`` and their overlap with it (``held``).

    Two sets that lack m and m' of a centre's c tokens, and have e and e' extra tokens, have a similarity of at least
    (c - m - m') / (c + e + e'). That reaches the threshold t if m + t e is at most c (1 - t) / 2 for each of them.
    """
    difference = (centre_size - held) * limit.denominator + (
        sizes - held
    ) * limit.numerator
    return 2 * difference <= centre_size * (limit.denominator - limit.numerator)


def _build_group_rows(
    sets: Sequence[_TokenSet], centre: np.ndarray | None, group_sets: int
) -> Iterator[dict]:
    """Yield ``_GROUPS`` rows, recursively halving the sets until each group is within the size limits."""
    union, columns = np.unique(
        np.concatenate([member.tokens for member in sets]), return_inverse=True
    )
    if len(sets) > 1 and (
        len(sets) > group_sets or len(sets) * len(union) > _GROUP_CELLS
    ):
        yield from _build_group_rows(sets[: len(sets) // 2], centre, group_sets)
        yield from _build_group_rows(sets[len(sets) // 2 :], centre, group_sets)
        return
    membership = np.zeros((len(sets), len(union)), bool)
    membership[
        np.repeat(np.arange(len(sets)), [len(member.tokens) for member in sets]),
        columns,
    ] = True
    ids, copies, sizes = np.array([member[:3] for member in sets], np.int64).T
    yield _SetGroup(
        ids, copies, sizes, union, np.packbits(membership, axis=1)
    ).to_row() | {
        "anchor": sets[0].anchor,
        "clique": (
            None
            if centre is None
            else arrays.mix64(centre.view(np.uint64)).view(np.int64).sum()
        ),
        "centre": centre,
        "probes": np.unique(
            np.concatenate([member.tokens[: member.rarest] for member in sets])
        ),
    }


def _grow_cliques(groups: DataFrame, limit: Fraction) -> DataFrame:
    """Extend each multi-group clique with the qualifying sets of all groups whose anchor is in its centre.

    If an edit removes a cluster's anchor from a near-duplicate, another centre token becomes its anchor. This affects
    a fixed fraction of the cluster, so comparing those sets with the rest would be quadratic. If several cliques
    contain the anchor, the largest takes priority.
    """
    cliques = groups.where("clique IS NOT NULL").groupBy(col("clique").alias("host"))
    target_cliques = cliques.agg(
        count("*").alias("groups"), first("centre").alias("host_centre")
    ).where("groups > 1")
    target_cliques = corpus.materialize_intermediate(target_cliques)
    if target_cliques.isEmpty():
        return groups
    anchor_to_clique = target_cliques.select(
        "host", "groups", explode("host_centre").alias("anchor")
    )
    anchor_to_clique = anchor_to_clique.groupBy("anchor").agg(
        max_by("host", struct("groups", "host")).alias("host")
    )
    group_to_clique = skew_aware_join(
        groups.select("group_id", "anchor", "clique"),
        anchor_to_clique,
        ["anchor"],
        "inner",
    )
    group_to_clique = corpus.with_join_hint(
        group_to_clique.where("clique IS DISTINCT FROM host").select("group_id", "host")
    )
    candidates = skew_aware_join(
        groups.join(group_to_clique, "group_id"),
        target_cliques.drop("groups"),
        ["host"],
        "inner",
    )
    reassigned = candidates.mapInArrow(
        partial(_reassign_close_sets, limit), from_arrow_schema(_GROUPS)
    )
    return corpus.materialize_intermediate(
        groups.join(group_to_clique, "group_id", "anti").unionByName(reassigned)
    )


def _reassign_close_sets(
    limit: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each group into the sets that move to the target clique (``host``) and those that keep their assignment."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        group, centre = _SetGroup.from_bytes(row["content"]), row["host_centre"]
        centre_overlap = group.holds(np.flatnonzero(np.isin(group.union, centre))).sum(
            axis=1, dtype=np.int64
        )
        in_clique = _clique_membership_mask(
            group.sizes, centre_overlap, len(centre), limit
        )
        splits = (in_clique, row | {"clique": row["host"], "centre": centre}), (
            ~in_clique,
            row,
        )
        output_rows = [
            base_row | group.subset(mask).to_row()
            for mask, base_row in splits
            if mask.any()
        ]
        yield pa.RecordBatch.from_pylist(output_rows, _GROUPS)


def _find_links(groups: DataFrame, limit: Fraction) -> DataFrame:
    """Find links within cliques, within non-clique groups and between candidate group pairs."""
    contents = groups.select("group_id", "content")
    cross_pairs = (
        _meeting_groups(groups, limit)
        .join(contents.hint("merge"), "group_id")
        .join(contents.toDF("other_id", "other").hint("merge"), "other_id")
        # Verification is CPU-heavy for its input size, so stop Spark from coalescing it into a few tasks.
        .repartition(
            get_shuffle_partitions(groups.sparkSession), "group_id", "other_id"
        )
    )
    self_pairs = groups.where("clique IS NULL AND size(ids) > 1").selectExpr(
        "content", "binary(NULL) AS other"
    )
    candidate_pairs = cross_pairs.select("content", "other").union(self_pairs)
    verified_links = candidate_pairs.mapInArrow(
        partial(_compare_groups, limit), components.LINK_SCHEMA
    )
    clique_members = groups.where("clique IS NOT NULL").selectExpr(
        "inline(arrays_zip(ids, copies)) AS (id, copies)", "clique"
    )
    return verified_links.union(components.clique_links(clique_members))


def _meeting_groups(groups: DataFrame, limit: Fraction) -> DataFrame:
    """Return the candidate pairs (``group_id``, ``other_id``) that share a prefix token and pass the size filter.

    ``party`` is the clique id, or the group id for a group outside any clique. Groups are first joined to the other
    ``party`` values that share their tokens, so pairs within a clique are never generated.
    """
    party_expr = "coalesce(clique, group_id) AS party"
    left = groups.selectExpr(
        "explode(probes) AS token", party_expr, "group_id", "smallest", "largest"
    )
    right = left.toDF(
        "token", "other_party", "other_id", "other_smallest", "other_largest"
    )
    right_keys = right.select("token", "other_party").distinct()
    token_matches = left.join(right_keys.hint("merge"), "token").where(
        "party < other_party"
    )
    pairs = token_matches.join(right.hint("merge"), ["token", "other_party"]).where(
        f"largest * {limit.denominator} >= other_smallest * {limit.numerator}"
        f" AND other_largest * {limit.denominator} >= smallest * {limit.numerator}"
    )
    return pairs.select("group_id", "other_id").distinct()


def _compare_groups(
    limit: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for content, other_content in zip(batch["content"], batch["other"]):
            queries = _SetGroup.from_bytes(content.as_py())
            group = (
                _SetGroup.from_bytes(other_content.as_py())
                if other_content.is_valid
                else queries
            )
            links += _verify_candidates(queries, group, limit)
        yield components.build_link_batch(links)


def _verify_candidates(
    queries: _SetGroup, group: _SetGroup, limit: Fraction
) -> Iterator[np.ndarray]:
    """Prune queries by their overlap with the group's union, then yield the links that meet the Jaccard threshold."""
    _, query_cols, group_cols = np.intersect1d(
        queries.union, group.union, assume_unique=True, return_indices=True
    )
    membership = queries.holds(query_cols)
    max_overlap = np.minimum(membership.sum(axis=1, dtype=np.int64), group.sizes.max())
    is_candidate = (
        max_overlap * limit.denominator
        >= np.maximum(queries.sizes, group.sizes.min()) * limit.numerator
    )
    if is_candidate.any():
        exact_dtype = np.float32 if len(query_cols) < 1 << 24 else np.float64
        overlap = (
            membership[is_candidate].astype(exact_dtype)
            @ group.holds(group_cols).astype(exact_dtype).T
        ).astype(np.int64)
        union_sizes = queries.sizes[is_candidate, None] + group.sizes - overlap
        is_linked = overlap * limit.denominator >= union_sizes * limit.numerator
        if group is queries:
            is_linked &= queries.ids[is_candidate, None] < group.ids
        left = BlockMembers(queries.ids[is_candidate], queries.copies[is_candidate])
        yield components.summarize_block(
            left, BlockMembers(group.ids, group.copies), is_linked
        )
