import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import arrays, corpus, parcels
from riskloom.llm.components import BlockMembers, connected_components, summarize_block
from riskloom.llm.words import TokenizedTexts
from riskloom.operators.reshape import create_small_table
from tests.helpers import collect_sorted
from tests.llm.corpora import documents, lower_ascii, find_component_roots, split

TEXTS = st.lists(
    st.none() | st.text("aAbé字 \n\t\x00", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.randoms())
def test_tokenize_hash_and_join_match_python_string_operations(texts, rng):
    tokenized = TokenizedTexts.of(
        pa.array(["skipped", *texts], pa.string())[1:], lower=True
    )
    expected = [split(lower_ascii(text)) for text in texts]
    all_tokens = sum(expected, [])
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.spell(np.arange(len(all_tokens))) == all_tokens
    assert (
        len(set(all_tokens))
        == len(set(tokenized.hashes))
        == len(set(zip(all_tokens, tokenized.hashes)))
    )
    keep_mask = [rng.random() < 0.6 for _ in all_tokens]
    mask_iter = iter(keep_mask)
    assert tokenized.joined(np.array(keep_mask, bool)).to_pylist() == [
        " ".join(token for token in tokens if next(mask_iter)) for tokens in expected
    ]


@pytest.mark.parametrize("width", [1, 2, 3, 4, 5, 8, 13, 20, 30, 31])
def test_rolling_hashes_match_polynomial_hash(width):
    values = np.random.default_rng(0).integers(0, 2**32, 30, np.uint32)
    expected = [
        sum(
            int(value) * 77**power
            for power, value in enumerate(values[start : start + width][::-1])
        )
        % 2**32
        for start in range(len(values) - width + 1)
    ]
    assert arrays.rolling_hashes(values, width, 77).tolist() == expected


def test_pack_by_bucket_preserves_entries_and_order_within_buckets():
    packed = pa.table(
        parcels.pack_by_bucket(np.array([300, 2, 300, 2, 7]), values=np.arange(5.0))
    )
    assert packed["address"].to_pylist() == [2, 7, 300]
    assert parcels.unpack(packed, "values", np.float64).tolist() == [1, 3, 4, 0, 2]
    assert len(parcels.pack_by_bucket(np.empty(0, int), values=np.empty(0))) == 0


@pytest.mark.parametrize("density", [0, 0.02, 0.06, 0.3, 1])
@pytest.mark.parametrize("first_right_id", [0, 15, 30])
def test_summarize_block_preserves_neighbor_counts_and_connectivity(
    density, first_right_id
):
    rng = np.random.default_rng(first_right_id)
    left = rng.permutation(30)
    right = rng.permutation(30) + first_right_id
    weights = rng.integers(1, 5, 60)
    adjacency = (rng.random((30, 30)) < density) & (left[:, None] < right)
    edges = [(left[row], right[column]) for row, column in np.argwhere(adjacency)]
    roots = find_component_roots(range(60), edges)
    neighbor_counts = [
        sum(weights[sum(edge) - node] for edge in edges if node in edge)
        for node in range(60)
    ]
    summary = summarize_block(
        BlockMembers(left, weights[left]),
        BlockMembers(right, weights[right]),
        adjacency,
    )
    assert summary.tolist() == [
        [node, roots[node], count]
        for node, count in enumerate(neighbor_counts)
        if count
    ]


def test_connected_components_handles_path_star_and_random_graphs_across_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 160)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_table(spark, edges, "a long, b long"), edges_per_task=50
    )
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplicate_by_key_drops_duplicate_and_null_ids(spark):
    docs = documents(spark, ["a", "b", None, None, "c"], [1, 1, 1, 2, None])
    deduplicated_df = corpus.deduplicate_by_key(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (1, "b"),
        (2, None),
    ]


def test_join_hint_broadcasts_only_within_row_limit(spark):
    def get_plan(limit):
        return (
            spark.range(9)
            .join(corpus.with_join_hint(spark.range(5), limit), "id")
            ._jdf.queryExecution()
            .toString()
        )

    assert "BroadcastHashJoin" in get_plan(5) and "ShuffledHashJoin" in get_plan(4)
