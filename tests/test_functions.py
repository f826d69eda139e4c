import math

import pytest

from riskloom.functions import decisions, numeric, parsing, sql, tails
from riskloom.operators.reshape import create_small_table

INF, NAN = math.inf, math.nan


def evaluate_expression(spark, expression, values, schema="x double"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_small_table(spark, rows, schema)
        .selectExpr(expression)
        .collect()
    ]


def test_finite_or_null_preserves_finite_values(spark):
    values = [1.0, INF, -INF, 2.0, NAN, None, -1.7e308, 5e-324]
    assert evaluate_expression(spark, numeric.finite_or_null("x"), values) == [
        1,
        None,
        None,
        2,
        None,
        None,
        -1.7e308,
        5e-324,
    ]


def test_clip_returns_null_for_missing_and_non_finite_values(spark):
    assert evaluate_expression(
        spark, numeric.clip("x"), [2e10, -2e10, 3.0, None, INF, NAN]
    ) == [1e10, -1e10, 3, None, None, None]


def test_clip_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="lower bound"):
        numeric.clip("x", 1, 0)


def test_sentinel_to_null(spark):
    assert evaluate_expression(
        spark, numeric.sentinel_to_null("x"), [365243.0, -365243.0, NAN]
    ) == [None, -365243, None]


def test_safe_divide_by_zero_uses_numerator_sign(spark):
    pairs = [
        (1, 0),
        (-1, 0),
        (1, -0.0),
        (0, 0),
        (1, None),
        (None, 0),
        (INF, INF),
        (1, INF),
        (3, 2),
    ]
    expected = [INF, -INF, INF, None, None, None, None, 0, 1.5]
    assert (
        evaluate_expression(
            spark, numeric.safe_divide("a", "b"), pairs, "a double, b double"
        )
        == expected
    )


def test_positive_part_treats_missing_as_zero(spark):
    assert evaluate_expression(
        spark, numeric.positive_part("x"), [3.0, -3.0, None, NAN]
    ) == [3, 0, 0, 0]


def test_string_literals_and_identifiers_escape_special_characters(spark):
    texts = ["", "it's", "back\\slash", "${env:HOME}", "a`b.c", 'say "hi"\n', "Zoë 𝒳"]
    aliased_expressions = sql.aliased({text: sql.text(text) for text in texts[1:]})
    row = spark.range(1).selectExpr(*aliased_expressions, sql.texts(texts)).first()
    assert list(row) == [*texts[1:], texts]
    assert row.__fields__[:-1] == texts[1:]


def test_numeric_literals_round_trip(spark):
    values = [0.1, -1e-300, 1e22, INF, None, 1 / 3]
    assert spark.range(1).selectExpr(sql.numbers(values)).first()[0] == values


def test_decimal_parsing_is_strict(spark):
    valid = {"1.5": 1.5, " -2e1 ": -20, "+.5": 0.5, "3.": 3, "1e-999": 0}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1,5",
        "1 2",
        "1\n",
        "٣",
        ".",
        "e5",
        None,
    ]
    assert evaluate_expression(
        spark, parsing.parse_decimal("x"), [*valid, *invalid], "x string"
    ) == [*valid.values(), *[None] * len(invalid)]


def test_integer_parsing_is_exact_up_to_64_bits(spark):
    cases = {
        "2.0": 2,
        "1e3": 1000,
        "2.5": None,
        "1e-30": None,
        "9007199254740993": 2**53 + 1,
        "9007199254740993.5": None,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e999999999": None,
    }
    expression = parsing.parse_integral_decimal("x", parsing.parse_decimal("x"))
    assert evaluate_expression(spark, expression, cases, "x string") == list(
        cases.values()
    )


def test_normal_tail(spark):
    z_scores = [0, 0.01, 1, -1.959964, 2.886751, 6, 9, 1e6]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert evaluate_expression(
        spark, tails.normal_two_sided_tail("x"), z_scores
    ) == pytest.approx(expected, abs=1e-9)


def test_chi_square_tail_matches_closed_form(spark):
    def exact_tail(statistic, dof):
        x = statistic / 2
        powers = [dof / 2 - k for k in range(1, dof // 2 + 1)]
        terms = [math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in powers]
        return dof % 2 * math.erfc(math.sqrt(x)) + sum(terms)

    cases = [
        (dof * factor, dof)
        for dof in (1, 2, 3, 10, 37, 2000)
        for factor in (0.01, 0.9, 1.05, 2, 30, 1e4)
    ]
    actual = evaluate_expression(
        spark, tails.chi_square_tail("x", "dof"), cases, "x double, dof long"
    )
    assert actual == pytest.approx([exact_tail(*case) for case in cases], abs=1e-9)


def test_kolmogorov_tail_matches_tabulated_values(spark):
    actual = evaluate_expression(
        spark,
        tails.kolmogorov_tail("x"),
        [0, 0.1, 0.19, 1.2238479, 1.3580986, 1.6276236, 40, None],
    )
    assert actual == pytest.approx([1, 1, 1, 0.1, 0.05, 0.01, 0, None], abs=1e-7)


def test_probability_at_threshold_predicts_no_default(spark):
    labels = evaluate_expression(
        spark, decisions.decision_label(decisions.prediction("x")), [0.5, 0.51, None]
    )
    assert labels == ["Pas de défaut de paiement", "Défaut de paiement", None]
