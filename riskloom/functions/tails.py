"""Tail probabilities of test statistics, with an absolute error below 1e-9.

Spark SQL has no distribution functions. These series are evaluated once per tested column, not once per data row.
"""

import math

from riskloom.functions import sql


def kolmogorov_tail(t: str) -> str:
    """Return P(K > t) for the Kolmogorov distribution. Use 1 below 0.18, where the series converges slowly to 1."""
    series = f"aggregate(sequence(1, 40), 0D, (acc, k) -> acc + pow(-1, k - 1) * exp(-2 * pow(k * ({t}), 2)))"
    return f"if(({t}) < 0.18D, 1D, 2 * {series})"


def chi_square_tail(statistic: str, dof: str) -> str:
    """Return P(X > statistic) for the chi-square distribution with ``dof`` degrees of freedom.

    Computed as 1 - P(a, x) with a = dof/2 and x = statistic/2, using the power series of the incomplete gamma
    function (Abramowitz and Stegun 6.5.29).
    """
    a, x = f"(({dof}) / 2D)", f"(({statistic}) / 2D)"
    log_gamma_half = sql.number(math.lgamma(0.5))
    log_gamma = f"aggregate(sequence({dof}, 1, -2), ({dof}) % 2 * {log_gamma_half}, (acc, k) -> acc + ln(k / 2D))"
    n_terms = f"bigint(30 * sqrt({a}) + 150)"
    series = f"aggregate(sequence({n_terms}, 1, -1), 1D, (acc, k) -> 1 + acc * {x} / ({a} + k))"
    return f"""CASE
        WHEN {x} IS NULL OR {a} IS NULL THEN NULL
        WHEN {x} <= 0 OR {a} <= 0 THEN 1D
        WHEN {x} > {a} + 10 * sqrt({a}) + 30 THEN 0D
        ELSE greatest(0D, 1 - exp({a} * ln({x}) - {x} - {log_gamma}) * {series})
    END"""


def normal_two_sided_tail(z: str) -> str:
    """Return P(|Z| > |z|) for the standard normal distribution."""
    return chi_square_tail(f"pow({z}, 2)", "1")
