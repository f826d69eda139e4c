import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import packing, subwords
from riskloom.llm.packing import BestFit
from riskloom.llm.subwords import SubwordEncoder
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

TOKENIZER_EDGE_CASES = [
    "It's 12 o'clock ,'s",
    "e ́ é ΟΔΟΣ İ",
    "a<|endoftext|>b <|startoftext|>",
    "  \x1c \x85x",
]


def reference_token_ids(encoder, text):
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer_when_cache_overflows(monkeypatch, file):
    monkeypatch.setattr(subwords, "_SLOT_BITS", 6)
    monkeypatch.setattr(subwords, "_POOL_IDS", 3000)
    rng = random.Random(6)
    encoder = SubwordEncoder.load(os.path.join(os.environ["TOKENIZER_DIR"], file))
    for texts in (
        [None],
        TOKENIZER_EDGE_CASES,
        EDGE_CASE_TEXTS,
        *([random_text(rng, 100), *TOKENIZER_EDGE_CASES] for _ in range(12)),
    ):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == [reference_token_ids(encoder, text) for text in texts]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_respects_all_capacity_limits(rule):
    packer = BestFit(
        tokens=100, documents=5, attention_share=0.4, weights=(1, 1, 1), rule=rule
    )
    lengths = np.sort(
        np.random.default_rng(0).integers(1, packer.longest_piece + 1, 500)
    )[::-1]
    sequence_ids, _ = packer.place(lengths)
    for power, capacity in enumerate((5, 100, 4000)):
        assert np.bincount(sequence_ids, lengths**power).max() <= capacity
    assert (
        len(set(packer.place(np.ones(11, int))[0])) == 3
        and len(set(packer.place(np.array([50, 50]))[0])) == 2
    )
    with pytest.raises(ValueError, match="longer"):
        packer.place(np.array([64]))


def test_selects_sequence_with_least_remaining_capacity():
    sequence_ids, offsets = BestFit(tokens=10).place(np.array([6, 7, 3, 4]))
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 0], [0, 0, 7, 6])


def test_packing_is_near_optimal_contiguous_and_lossless(spark):
    rng = random.Random(7)
    packer = BestFit(tokens=256)
    encoder = SubwordEncoder.load()
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, "a " * 255, "a " * 256]
    texts += [random_text(rng, int(rng.expovariate(1 / 25))) for _ in range(900)]
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(documents(spark, texts), packer.longest_piece),
        packer,
        shard_pieces=500,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }

    reconstructed = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(reconstructed[row.doc_id]) == 256 * row.piece
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert list(reconstructed.values()) == [
        reference_token_ids(encoder, text) for text in texts
    ]
    lengths = list(map(len, sequences.values()))
    assert max(lengths) == 256 and sum(lengths) == sum(map(len, reconstructed.values()))
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 256)


def test_breaks_ties_independently_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = spark.range(60).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 3 + 2 AS length"
    )
    pieces_df = pieces_df.selectExpr("*", "'old' AS offset", "7 AS shard")
    single_partition_df, multi_partition_df = (
        packing.pack_pieces(pieces_df.repartition(n_partitions), BestFit(tokens=9), 25)
        for n_partitions in (1, 5)
    )
    assert single_partition_df.columns == [
        "doc_id",
        "piece",
        "length",
        "shard",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted(single_partition_df) == collect_sorted(multi_partition_df)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(documents(spark, [None] * 3, [2, 2, None]))
    )
    assert collect_sorted(packed_df.select("doc_id", "length", "offset")) == [(2, 1, 0)]
    assert (
        packing.pack_pieces(packing.split_into_pieces(documents(spark, []))).count()
        == 0
    )
