import random
from itertools import combinations

import pytest

from riskloom.llm import jaccard_join
from riskloom.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower_ascii,
    random_text,
    find_component_roots,
    split,
    words,
)


def brute_force(ids, texts, width, threshold_pct):
    shingles = {}
    for doc_id, tokens in zip(ids, map(split, map(lower_ascii, texts))):
        starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        shingles[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
    edges = [
        (left, right)
        for left, right in combinations(ids, 2)
        if shingles[left]
        and 100 * len(shingles[left] & shingles[right])
        >= threshold_pct * len(shingles[left] | shingles[right])
    ]
    roots = find_component_roots(ids, edges)
    return sorted(
        (doc, len(shingles[doc]), roots[doc], sum(doc in edge for edge in edges))
        for doc in ids
    )


def make_near_duplicate_corpus(rng):
    """Build a corpus with a large near-duplicate cluster, a chain of edits, exact duplicates and boilerplate-heavy texts."""
    base_words = words(rng, 120)
    revisions = [words(rng, 150)]
    boilerplate = random_text(rng, 60)
    for _ in range(25):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randint(0, 4)))
        for _ in range(120)
    ] + list(map(" ".join, revisions))
    texts += [
        f"{boilerplate}\n{random_text(rng, rng.randint(0, 25))}" for _ in range(60)
    ] + [random_text(rng, 30)] * 40
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(60)]
    long_doc = words(rng, 30_000)
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 50)),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "group_sets"), [(4, 85, 1024), (5, 80, 7), (1, 50, 32)]
)
def test_components_and_link_counts_match_brute_force(
    spark, many_partitions, width, percent, group_sets
):
    rng = random.Random(width)
    texts = make_near_duplicate_corpus(rng)
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    components_df = similarity_classes(
        documents(spark, texts, ids), width, percent / 100, group_sets
    )
    assert collect_sorted(components_df) == brute_force(ids, texts, width, percent)


@pytest.mark.parametrize("group_sets", [1024, 5])
def test_clusters_on_both_sides_of_clique_bound_match_brute_force(spark, group_sets):
    rng, texts = random.Random(8), []
    for base_tokens in (range(200), range(6, 206)):
        for _ in range(70):
            sampled_tokens = rng.sample(
                base_tokens, 200 - rng.choice([0, 1, 7, 14, 15, 16, 17])
            )
            texts.append(
                " ".join(
                    map(
                        str,
                        sampled_tokens
                        + rng.sample(
                            range(1000, 9000), rng.choice([0, 0, 1, 9, 18, 19])
                        ),
                    )
                )
            )
    texts += texts[::9]
    components_df = similarity_classes(documents(spark, texts), 1, 0.85, group_sets)
    assert collect_sorted(components_df) == brute_force(range(len(texts)), texts, 1, 85)


@pytest.fixture
def meetings(monkeypatch):
    """Capture the candidate group pairs compared by each similarity join."""
    captured_pairs = []
    original_fn = jaccard_join._meeting_groups

    def capture_pairs(*args):
        captured_pairs.append(original_fn(*args))
        return captured_pairs[-1]

    monkeypatch.setattr(jaccard_join, "_meeting_groups", capture_pairs)
    return captured_pairs


def test_counts_near_duplicates_without_group_comparisons(spark, meetings):
    base_text = random_text(random.Random(9), 100)
    components_df = similarity_classes(
        documents(spark, [f"{base_text} {i}" for i in range(500)]), group_sets=10
    )
    assert collect_sorted(
        components_df.select("component_id", "n_links").distinct()
    ) == [(0, 499)]
    assert meetings[0].isEmpty()


def test_counts_near_duplicates_regardless_of_edit_position(spark, meetings):
    base_words = words(random.Random(10), 120)
    texts = [
        " ".join([*base_words[:pos], f"{pos}-{variant}", *base_words[pos + 1 :]])
        for pos in range(120)
        for variant in range(5)
    ]
    components_df = similarity_classes(documents(spark, texts), group_sets=10)
    assert collect_sorted(
        components_df.select("component_id", "n_links").distinct()
    ) == [(0, 599)]
    assert meetings[0].isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(map(str, range(n_shingles + 3))) for n_shingles in (20, 17, 14)]
    assert collect_sorted(similarity_classes(documents(spark, texts), 4, 0.85)) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 14, 2, 0),
    ]


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        ["same text", "Same  text", "same text", None, None, "lost"],
        [5, 3, 3, 8, 9, None],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df.select("doc_id", "text")) == [
        (3, "same text"),
        (8, None),
        (9, None),
    ]


def test_handles_empty_input_and_blank_texts(spark):
    assert similarity_classes(documents(spark, [])).count() == 0
    assert collect_sorted(similarity_classes(documents(spark, [None, ""]))) == [
        (0, 0, 0, 0),
        (1, 0, 1, 0),
    ]
