"""Significance checks, effect size labels and p-value formatting."""

from orderlens.functions.distributions import MIN_P_VALUE
from orderlens.functions.sql import literal

ALPHA = 0.05

# Cohen's conventional lower bounds for small, medium and large effects.
CRAMERS_V_THRESHOLDS = (0.1, 0.3, 0.5)
ETA_SQUARED_THRESHOLDS = (0.01, 0.06, 0.14)
COHENS_D_THRESHOLDS = (0.2, 0.5, 0.8)


def is_significant(p_value: str) -> str:
    """Check whether the null hypothesis is rejected. Evaluates to null if the test is undefined."""
    return f"({p_value} < {literal(ALPHA)})"


def effect_label(effect_size: str, thresholds: tuple[float, float, float]) -> str:
    """Label the absolute effect size as `negligible`, `small`, `medium` or `large` using inclusive lower bounds."""
    bounds = zip(
        ("large", "medium", "small", "negligible"), (*reversed(thresholds), 0.0)
    )
    cases = " ".join(
        f"WHEN abs({effect_size}) >= {literal(bound)} THEN '{label}'"
        for label, bound in bounds
    )
    return f"CASE {cases} END"


def format_p_value(p_value: str) -> str:
    """Format a p-value to six decimals, in scientific notation if very small, or as an upper bound on underflow."""
    return (
        f"CASE WHEN {p_value} < {literal(MIN_P_VALUE)} THEN '< {MIN_P_VALUE}' "
        f"WHEN {p_value} < 1e-6 THEN format_string('%.3e', {p_value}) "
        f"WHEN {p_value} IS NOT NULL THEN format_string('%.6f', {p_value}) END"
    )
