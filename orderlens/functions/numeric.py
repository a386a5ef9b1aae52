"""Log transforms, safe division and sample moments."""

from orderlens.functions.sql import raise_error


def validated_flag(column: str) -> str:
    """Return a 0/1 flag, failing the job on null or any other value."""
    return f"IF({column} IN (0, 1), {column}, {raise_error(f'{column} is not 0 or 1', column)})"


def validated_log1p(column: str) -> str:
    """Return `ln(1 + x)`, failing the job on negative values."""
    return f"IF({column} < 0, {raise_error(f'negative {column}', column)}, log1p({column}))"


def signed_log(value: str) -> str:
    """Return `sign(x) * ln(1 + |x|)`, a log transform that supports negative values such as losses."""
    return f"(signum({value}) * log1p(abs({value})))"


def signed_exp(value: str) -> str:
    """Invert the `signed_log` transform."""
    return f"(signum({value}) * expm1(abs({value})))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if it is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def mean(value: str) -> str:
    """Return an aggregate expression for the mean that is exact for constant columns."""
    return f"IF(min({value}) = max({value}), double(min({value})), avg({value}))"


def r_squared(actual: str, predicted: str) -> str:
    """Return an aggregate expression for R-squared, using the mean of the evaluated rows as the baseline."""
    return f"1 - try_divide(avg(pow({actual} - {predicted}, 2)), var_pop({actual}))"


def sample_variance(value: str) -> str:
    """Return an aggregate expression for the sample variance (n - 1 denominator)."""
    return _guarded_moment(value, f"var_samp({value})", fewest_rows=2)


def sample_skewness(value: str) -> str:
    """Return an aggregate expression for bias-corrected skewness. Spark's `skewness` is the population statistic."""
    n = f"double(count({value}))"
    return _guarded_moment(
        value, f"skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2)", fewest_rows=3
    )


def sample_kurtosis(value: str) -> str:
    """Return an aggregate expression for bias-corrected excess kurtosis."""
    n = f"double(count({value}))"
    corrected = (
        f"(({n} + 1) * kurtosis({value}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))"
    )
    return _guarded_moment(value, corrected, fewest_rows=4)


def _guarded_moment(value: str, estimate: str, fewest_rows: int) -> str:
    """Return the estimate, null for too few rows, or 0 for a constant column (merging partial sums adds rounding error)."""
    return (
        f"CASE WHEN count({value}) < {fewest_rows} THEN NULL "
        f"WHEN min({value}) = max({value}) THEN 0D ELSE {estimate} END"
    )
