"""Pack tokenised documents into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: tokens, documents and attention cost (the sum of squared piece lengths).
Pieces are processed in descending length order, and each is assigned to the best-fitting open sequence that satisfies
all three limits. See R. Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).

Pieces are hash-partitioned into shards of bounded size, which are packed independently. Each shard is a representative
sample of the length distribution, so the overhead is about one partially filled sequence per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct, xxhash64

from riskloom.llm import arrays, corpus
from riskloom.llm.subwords import SubwordEncoder
from riskloom.runtime import distribute_package, ensure_min_partitions

SEQUENCE_TOKENS = 4096
END_ID = 1
SHARD_PIECES = 12_000


@dataclass(frozen=True)
class BestFit:
    """Sequence capacity limits and the best-fit selection heuristic.

    ``attention_share`` is the attention budget as a fraction of the cost of one full-length piece. Capacities are
    normalised to 1 and weighted. The ``norm`` rule selects the sequence with the smallest residual capacity norm, and
    ``dot`` selects the one whose residual capacity has the smallest dot product with the piece's demand.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 512
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if (
            self.rule not in ("norm", "dot")
            or self.documents < 1
            or self.longest_piece < 1
        ):
            raise ValueError(
                "The rule must be norm or dot, and a sequence must have room for a token"
            )

    @property
    def capacity(self) -> np.ndarray:
        """The token, document and attention cost capacities of an empty sequence."""
        return np.array(
            [self.tokens, self.documents, int(self.attention_share * self.tokens**2)],
            np.float64,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length in tokens. Longer documents must be split."""
        return min(self.tokens, math.isqrt(int(self.capacity[2])))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign pieces in input order and return the sequence index and offset of each."""
        if lengths.max(initial=0) > self.longest_piece:
            raise ValueError(f"A piece is longer than {self.longest_piece} tokens")
        capacity, n_open = self.capacity, 0
        scale = np.array(self.weights) / capacity**2
        free_capacity = np.repeat(capacity[:, None], len(lengths), axis=1)
        sequences, offsets = np.empty((2, len(lengths)), np.int64)
        demands = np.column_stack((lengths, np.ones(len(lengths)), lengths**2))
        for piece, demand in enumerate(demands):
            candidates = np.flatnonzero(free_capacity[0, :n_open] >= demand[0])
            residual = free_capacity.take(candidates, axis=1) - demand[:, None]
            costs = (
                scale @ residual**2
                if self.rule == "norm"
                else (scale * demand) @ residual
            )
            costs[(residual[1] < 0) | (residual[2] < 0)] = np.inf
            if len(candidates) and costs[best := costs.argmin()] < np.inf:
                sequence = candidates[best]
            else:
                sequence, n_open = n_open, n_open + 1
            sequences[piece], offsets[piece] = (
                sequence,
                self.tokens - free_capacity[0, sequence],
            )
            free_capacity[:, sequence] -= demand
        return sequences, offsets


def split_into_pieces(
    docs: DataFrame,
    piece_tokens: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``piece_tokens`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).

    Each document is encoded as its subword ids followed by ``end_id``, so null or empty text produces one token. Only
    documents longer than ``piece_tokens`` are split. Rows are deduplicated by id, keeping the greatest text, and rows
    with a null id are dropped. Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    distribute_package(docs.sparkSession)
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        SubwordEncoder.load(tokenizer)
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            ids, bounds = encoder_bc.value.encode(chunk["text"], end_id)
            counts = -(-np.diff(bounds) // piece_tokens)
            doc_idx = np.repeat(np.arange(len(chunk)), counts)
            piece_idx = arrays.concat_ranges(np.zeros_like(counts), counts)
            piece_bounds = np.append(
                bounds[doc_idx] + piece_idx * piece_tokens, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * piece_tokens,
                    "length": np.diff(piece_bounds),
                    "ids": arrays.to_binary(ids, piece_bounds),
                }
            )

    docs = ensure_min_partitions(corpus.deduplicate_by_key(corpus.select_texts(docs)))
    return docs.mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, packer: BestFit = BestFit(), shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which must have a ``length`` and the key (``doc_id``, ``piece``).

    Pieces in a sequence are contiguous from offset 0. Ties in length are broken by key, so the result is independent
    of partitioning. Existing ``sequence_id`` and ``offset`` columns are replaced. Any additional columns are preserved
    and never sent to Python workers.
    """
    distribute_package(pieces.sparkSession)
    pieces = corpus.materialize_intermediate(pieces.drop("sequence_id", "offset"))
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    keys = ["doc_id", "piece"]

    def pack_shard(shard_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = packer.place(arrays.column(rows, "length"))
        packed = rows.select(keys).append_column(
            "sequence_id", pa.array(sequences * n_shards + shard_key[0].as_py())
        )
        return packed.append_column("offset", pa.array(offsets))

    piece_lengths = pieces.selectExpr("bigint(doc_id)", "int(piece)", "bigint(length)")
    by_shard = piece_lengths.withColumn(
        "shard", pmod(xxhash64(*keys), lit(n_shards))
    ).groupBy("shard")
    assignments = by_shard.applyInArrow(
        pack_shard, "doc_id long, piece int, sequence_id long, offset long"
    )
    return pieces.join(assignments.hint("shuffle_hash"), keys)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
