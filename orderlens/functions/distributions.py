"""Tail probabilities and critical values of the normal, t, chi-squared and F distributions.

Spark SQL has no special functions, but Spark bundles Apache Commons Math. The tail functions call it
via `java_method`, so a p-value is an ordinary column in the query plan and needs no Python worker.
"""

import math
from statistics import NormalDist

from orderlens.functions.sql import literal

MIN_P_VALUE = 1e-300
Z_CRITICAL_95 = NormalDist().inv_cdf(0.975)

# Above this many degrees of freedom, the incomplete beta function's argument is too close to 1
# for double precision, while the chi-squared limit is accurate.
_ASYMPTOTIC_DF = 1e9
# At or above this many degrees of freedom, the Cornish-Fisher expansion gives t quantiles to ten digits.
_MAX_SERIES_DF = 200


def chi_squared_tail(statistic: str, df: str) -> str:
    """Return the upper-tail probability of the chi-squared distribution, or null if the test is undefined."""
    return _p_value(
        f"({statistic}) IS NOT NULL AND {df} > 0", _upper_gamma(statistic, df)
    )


def f_tail(statistic: str, df1: str, df2: str) -> str:
    """Return the upper-tail probability of the F distribution, or null if the test is undefined."""
    scaled = f"({statistic}) * ({df1})"
    beta = _call_special_function(
        "Beta",
        "regularizedBeta",
        f"try_divide({df2}, {df2} + {scaled})",
        f"({df2}) / 2",
        f"({df1}) / 2",
    )
    tail = f"IF({df2} > {literal(_ASYMPTOTIC_DF)}, {_upper_gamma(scaled, df1)}, {beta})"
    return _p_value(f"({statistic}) >= 0 AND {df1} > 0 AND {df2} > 0", tail)


def t_two_sided(statistic: str, df: str) -> str:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_tail(f"pow({statistic}, 2)", "1", df)


def normal_two_sided(statistic: str) -> str:
    """Return the two-sided p-value of a standard normal statistic."""
    return chi_squared_tail(f"pow({statistic}, 2)", "1")


def normal_quantile(probability: str) -> str:
    """Return the standard normal quantile."""
    return f"(sqrt(2) * {_call_special_function('Erf', 'erfInv', f'2 * ({probability}) - 1')})"


def t_critical_95(df: int) -> float:
    """Return the Student's t critical value for a two-sided 95% confidence interval."""
    if df >= _MAX_SERIES_DF:
        z = Z_CRITICAL_95
        terms = (
            z,
            (z**3 + z) / 4,
            (5 * z**5 + 16 * z**3 + 3 * z) / 96,
            (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
            (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
        )
        return sum(term / df**power for power, term in enumerate(terms))
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        angle = (low + high) / 2
        low, high = (angle, high) if _central_t_mass(angle, df) < 0.95 else (low, angle)
    return math.sqrt(df) * math.tan(low)


def _central_t_mass(angle: float, df: int) -> float:
    """Compute P(|T| < sqrt(df) * tan(angle)) using the finite series in Abramowitz and Stegun, 26.7.3-4."""
    is_odd = df % 2
    term, series = math.cos(angle) ** is_odd, 0.0
    for power in range(is_odd, df - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    mass = math.sin(angle) * series
    return (angle + mass) * 2 / math.pi if is_odd else mass


def _call_special_function(class_name: str, method: str, *args: str) -> str:
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"double(java_method('org.apache.commons.math3.special.{class_name}', '{method}', {double_args}))"


def _upper_gamma(statistic: str, df: str) -> str:
    return _call_special_function(
        "Gamma", "regularizedGammaQ", f"({df}) / 2", f"greatest({statistic}, 0D) / 2"
    )


def _p_value(is_defined: str, tail: str) -> str:
    return f"CASE WHEN {is_defined} THEN IF({tail} < {literal(MIN_P_VALUE)}, 0D, {tail}) END"
