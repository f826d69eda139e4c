import random
import re

import pytest

from riskloom.llm.license_scan import find_licenses
from riskloom.llm.license_templates import BASE_TEMPLATES, TEMPLATES, Template
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, lower_ascii


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def labels(row):
    return {match["label"] for match in row["matches"]}


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(3)
    fragments = [
        "MIT",
        "mit ",
        "License",
        " license ",
        "Apache_",
        "general-public\n",
        "é",
        "x",
        " ",
        "`",
        "2",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "ends with mit",
        "license starts",
        "MIT license " * 5000,
    ]
    results = index_by_id(
        find_licenses(documents(spark, texts, partitions=1), BASE_TEMPLATES)
    )
    phrases = [license_words(template.text) for template in BASE_TEMPLATES]
    for doc_id, tokens in enumerate(map(license_words, texts)):
        expected_matches = [
            (start, template_id)
            for start in range(len(tokens))
            for template_id, phrase in enumerate(phrases)
            if tokens[start : start + len(phrase)] == phrase
        ]
        assert results[doc_id]["n_words"] == len(tokens)
        assert [
            (match["start"], match["template"]) for match in results[doc_id]["matches"]
        ] == expected_matches


def test_every_template_matches_its_own_text(spark):
    results = index_by_id(
        find_licenses(
            documents(
                spark, [f"Some words. {template.text}." for template in TEMPLATES]
            )
        )
    )
    for template_id, template in enumerate(TEMPLATES):
        end = 2 + len(license_words(template.text))
        expected_match = {
            "template": template_id,
            "label": template.label,
            "start": 2,
            "end": end,
            "score": 1.0,
        }
        assert results[template_id]["matches"].count(expected_match) == 1


def test_fuzzy_match_requires_key_phrases(spark):
    notice = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is hereby")
    )
    texts = [
        notice.replace("any person", "every natural or legal body").replace(
            "merge, ", ""
        ),
        notice.replace("without restriction", "with some restriction"),
        "Permission is hereby granted to park here without restriction.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 3.0.",
    ]
    results = index_by_id(find_licenses(documents(spark, texts)))
    assert [labels(results[doc_id]) for doc_id in range(5)] == [
        {"mit"},
        set(),
        set(),
        {"cc-by-nc"},
        {"cc-by-nc-sa"},
    ]
    assert 0.7 < results[0]["matches"][0]["score"] < 1


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    licenses_df = find_licenses(documents(spark, ["MIT License"] * 3, [4, 4, None]))
    assert collect_sorted(licenses_df.selectExpr("doc_id", "size(matches)")) == [
        (None, 1),
        (4, 1),
        (4, 1),
    ]
    assert find_licenses(documents(spark, [])).count() == 0


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        find_licenses(
            documents(spark, []), [Template("odd", "some words", ("others",))]
        )
