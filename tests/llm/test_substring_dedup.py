import random

import pytest

from riskloom.llm.substring_dedup import deduplicate_substrings
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, split, words


def brute_force(ids, texts, window):
    seen, removed = set(), {}
    for doc_id, tokens in sorted(zip(ids, map(split, texts))):
        removed[doc_id] = set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


def make_overlapping_texts(rng, window):
    """Generate texts that mix new words with roughly window-sized spans copied from the same or earlier texts."""
    texts = [words(rng, 200)]
    for _ in range(150):
        texts.append(tokens := [])
        for _ in range(rng.randint(1, 8)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            tokens += source[
                start : start + rng.randint(window - 2, 3 * window)
            ] + words(rng, rng.randint(0, 2))
    texts += [rng.choices("ab", k=rng.randint(0, 150)) for _ in range(40)] + [
        texts[1]
    ] * 50
    return [
        rng.choice([" ", "\n", " \t "]).join(tokens)
        for tokens in [*texts, ["la"] * 40_000, words(rng, 20_000) * 2]
    ]


@pytest.mark.parametrize(("window", "block_words"), [(20, 128), (8, 5), (1, 3)])
def test_removed_words_match_brute_force(spark, many_partitions, window, block_words):
    rng = random.Random(window)
    texts = [*make_overlapping_texts(rng, window), *EDGE_CASE_TEXTS]
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    result = index_by_id(
        deduplicate_substrings(documents(spark, texts, ids), window, block_words)
    )
    expected = brute_force(ids, texts, window)
    assert len(result) == len(ids)
    for doc_id, tokens in zip(ids, map(split, texts)):
        row, removed = result[doc_id], expected[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(tokens), len(removed))
        assert [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ] == sorted(removed)
        assert row["text"] == " ".join(
            word for position, word in enumerate(tokens) if position not in removed
        )


def test_detects_duplicate_across_factor_boundary(spark):
    result = index_by_id(
        deduplicate_substrings(
            documents(spark, ["a b c d e", "c d e f", "a b c d e f g"]), window_words=4
        )
    )
    assert [result[doc_id]["text"] for doc_id in range(3)] == [
        "a b c d e",
        "c d e f",
        "g",
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result = deduplicate_substrings(
        documents(spark, ["a b c"] * 4, [2, 2, 7, None]), window_words=2
    )
    assert collect_sorted(result.select("doc_id", "n_removed")) == [(2, 0), (7, 3)]
    assert deduplicate_substrings(documents(spark, [])).count() == 0
