"""All credentials in this module are fake test data."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import secret_scan
from riskloom.llm.secret_scan import RULES, Rule
from riskloom.llm.trigram_query import MATCH_ALL, AllOf, build_trigram_query
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents

FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "secret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "\U0001f600",
        "İ",
    ],
    *[
        "AKIA",
        "ABCDEFG1234567",
        "0123abcd",
        "deadbeef",
        "Zm9v/+_.-",
        "ghp_" + "x1" * 18,
        "xoxb-1234567890",
    ],
    *[
        "://me:hunter2@",
        "eyJabcdefghi.eyJabcdefghi.abcdefghi",
        "sk_live_" + "Q" * 16,
        "AIza" + "z" * 35,
    ],
    "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----",
]


def scanned(text, rules=RULES):
    return sorted(
        (match.start(), rule_id, match.end(), rule.kind)
        for rule_id, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def masked(text):
    parts, masked_end = [], 0
    for start, _, end, _ in scanned(text):
        parts += [text[masked_end:start], "[SECRET]"] if start >= masked_end else []
        masked_end = max(masked_end, end)
    return text and "".join(parts) + text[masked_end:]


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(subquery, text) for subquery in query.parts
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(400)
    ]
    chunk_boundary_texts = [
        ("é" * 500 + "." * padding + "token=abcdefghijklm") for padding in range(18, 28)
    ]
    overlapping_match_text = "token=secret = abcdefghijklmnop"
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *chunk_boundary_texts,
        overlapping_match_text,
        "\U0001f600 token: 0123456789abcdef " * 3000,
    ]


def test_findings_match_full_scan_without_python_udfs(spark, texts):
    ids = [(i - 50) * 37 for i in range(len(texts))]
    findings_df = secret_scan.find_secrets(documents(spark, texts, ids))
    rows = index_by_id(findings_df)
    assert [
        [tuple(finding.values()) for finding in rows[doc_id]["findings"]]
        for doc_id in ids
    ] == list(map(scanned, texts))
    assert {kind for text in texts for *_, kind in scanned(text)} == {
        rule.kind for rule in RULES
    }
    assert not re.search(
        "Python|Arrow|Pandas",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_masking_merges_overlaps_and_preserves_columns(spark, texts):
    docs_df = documents(spark, texts)
    masked_df = secret_scan.mask_secrets(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [row["text"] for _, row in sorted(index_by_id(masked_df).items())] == list(
        map(masked, texts)
    )


def test_index_returns_only_documents_with_required_trigrams(spark):
    docs_df = documents(spark, ["a TOKEN", "tok oke", "akia", "tok oke ken"])
    rules = secret_scan.BASE_RULES
    assert collect_sorted(
        secret_scan.find_candidates(secret_scan.build_trigram_index(docs_df), rules)
    ) == [(0, [0b1001, 0b0100, 0])]


def test_prebuilt_index_supports_new_rules(spark):
    docs_df = documents(spark, ["pin 1234", "PIN 1234", "5678"])
    for rules in ([Rule("pin", r"pin \d+")], [Rule("digits", r"\d{4}")]):
        results = index_by_id(
            secret_scan.find_secrets(
                docs_df, rules, secret_scan.build_trigram_index(docs_df)
            )
        )
        assert [len(results[doc_id]["findings"]) for doc_id in range(3)] == (
            [1, 0, 0] if rules[0].kind == "pin" else [1, 1, 1]
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    secret = "token=abcdefghijklm"
    findings_df = secret_scan.find_secrets(
        documents(spark, [secret, secret, "clean", secret], [1, 1, 1, None])
    )
    assert collect_sorted(findings_df.selectExpr("doc_id", "size(findings)")) == [
        (None, 1),
        (1, 0),
        (1, 1),
        (1, 1),
    ]
    assert secret_scan.mask_secrets(documents(spark, [])).count() == 0


def test_only_rules_without_required_trigrams_use_full_scan():
    assert [rule.kind for rule in RULES if rule.query == MATCH_ALL] == ["hex"]
    assert (
        build_trigram_query("abcd+") == "abc"
        and build_trigram_query("(?i)Ab[cC]") == "abc"
    )
    for pattern in (
        "abc|x",
        "(abc)?",
        "(?!abc)x",
        r"\p{L}abc",
        "[a-z&&[^b]]cde",
        "[a[b]]cd",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "ab", "Bca", "abc", "[ab]", "[^a]", ".", r"\b"]),
    lambda children: st.builds("({}|{})".format, children, children)
    | st.builds("{}{}{}".format, children, children, children)
    | st.builds(
        "(?:{}){}".format,
        children,
        st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}"]),
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=300)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "b", "ab", "Bca", "abc", " "]), max_size=6).map(
            "".join
        )
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(holds(query, text) for text in texts if re.search(pattern, text))
