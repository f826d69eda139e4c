import random
import re

import numpy as np
import pytest

from riskloom.llm import decontamination
from riskloom.llm.decontamination import MatchRule
from riskloom.operators.reshape import create_small_table
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text


def make_benchmark(spark, texts, ids=None):
    return create_small_table(
        spark, zip(ids or range(len(texts)), texts), "item_id long, text string"
    )


def folded(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).lstrip()


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from the passage to any substring of the text, using the full DP table."""
    code_points = np.array(list(map(ord, text)), int)
    columns = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[1:] + 1, costs[:-1] + (code_points != ord(char))),
        )
        costs = np.minimum.accumulate(costs - columns) + columns
    return costs.min()


def brute_force(texts, items, rule):
    for item_id, item in enumerate(folded(item).rstrip() for item in items):
        length = min(len(item), rule.passage_chars)
        starts = (
            {*range(0, len(item) - length, rule.step), len(item) - length}
            if length >= rule.min_chars
            else ()
        )
        for doc_id, text in enumerate(map(folded, texts)):
            distances = [
                min_substring_edit_distance(item[start : start + length], text)
                for start in starts
            ]
            if n_matches := sum(
                distance <= rule.edits(length) for distance in distances
            ):
                yield doc_id, item_id, min(distances), n_matches / len(distances)


def add_typos(rng, text, n_edits):
    """Deliberately corrupt test text with random character insertions, deletions and substitutions."""
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 2)] = rng.choices("xyz", k=rng.randint(0, 2))
    return "".join(chars)


@pytest.mark.parametrize(
    ("rule", "shard_bytes"),
    [(MatchRule(), 1 << 20), (MatchRule(40, 25, 20, 0.15, 4), 300)],
)
def test_filtered_search_matches_brute_force_alignment(spark, rule, shard_bytes):
    rng = random.Random(9)
    items = [
        *(random_text(rng, n_words) for n_words in (4, 6, 9, 14, 25)),
        "yes",
        None,
        "?" * 50,
    ]
    texts = EDGE_CASE_TEXTS[:-1]
    for item in rng.choices(items[:5], k=150):
        noisy_item = add_typos(
            rng, item[rng.choice([0, 0, 9]) :], rng.randint(0, len(item) // 9)
        )
        texts.append(
            " ".join(
                [
                    random_text(rng, rng.randint(0, 4)),
                    noisy_item,
                    random_text(rng, rng.randint(0, 4)),
                ]
            ).strip()
        )
    leaks_df = decontamination.find_leaks(
        documents(spark, texts), make_benchmark(spark, items), rule, shard_bytes
    )
    expected = sorted(brute_force(texts, items, rule))
    assert (
        collect_sorted(leaks_df.select("doc_id", "item_id", "edits", "coverage"))
        == expected
        and 40 < len(expected) < 150
    )


def test_locates_reformatted_item_at_end_of_long_text(spark):
    rng = random.Random(10)
    item = (
        "which planet of the solar system has the greatest number of known moons today"
    )
    prefix = random_text(rng, 100_000)
    reformatted = item.upper().replace(" ", ",\n  ")
    leaks_df = decontamination.find_leaks(
        documents(spark, [f"{prefix} {reformatted}."]), make_benchmark(spark, [item])
    )
    assert collect_sorted(leaks_df) == [
        (0, 0, len(prefix) + 1, len(prefix) + 1 + len(reformatted), 0, 1.0)
    ]


def test_finds_passage_at_any_offset_in_long_item(spark):
    item = random_text(random.Random(12), 50_000)
    texts = [item[start : start + 68] for start in [*range(440, 600), len(item) - 68]]
    leaks_df = decontamination.find_leaks(
        documents(spark, [*texts, item[:50]]), make_benchmark(spark, [item])
    )
    assert collect_sorted(leaks_df.select("doc_id", "edits")) == [
        (doc_id, 0) for doc_id in range(len(texts))
    ]


def test_searches_repetitive_text_in_bounded_chunks(spark):
    leaks_df = decontamination.find_leaks(
        documents(spark, ["x" * 70_000]), make_benchmark(spark, ["x" * 40])
    )
    assert collect_sorted(leaks_df.select("edits", "coverage")) == [(0, 1.0)]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    item = "what is the boiling point of water at sea level"
    docs_df = documents(spark, [item, item, "clean", item, None], [1, 1, 2, None, 3])
    benchmark_df = make_benchmark(spark, [item] * 3, [7, 7, None])
    report = collect_sorted(decontamination.contamination_report(docs_df, benchmark_df))
    assert report == [
        (None, True, 2, [7], 1.0),
        (1, True, 2, [7], 1.0),
        (2, False, 0, [], 0.0),
        (3, False, 0, [], 0.0),
    ]
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted(
        clean_df.select("doc_id")
    ) == [(2,), (3,)]
    assert (
        decontamination.drop_contaminated(docs_df, make_benchmark(spark, [])).count()
        == 5
    )
    assert (
        decontamination.contamination_report(documents(spark, []), benchmark_df).count()
        == 0
    )
