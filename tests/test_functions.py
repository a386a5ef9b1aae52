"""Tests for the SQL expression helpers on small sets of values."""

import math
from datetime import datetime

import pytest

from orderlens.functions import dates, distributions, numeric, significance, text
from orderlens.functions.sql import literal
from orderlens.operators.frames import create_local_dataframe, summarise
from tests import brute_force


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="double"):
        return [
            row[0]
            for row in create_local_dataframe(spark, f"x {data_type}", zip(values))
            .selectExpr(expression)
            .collect()
        ]

    return evaluate_expression


def test_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "é\n",
        "",
        "-- no comment",
        -1.5,
        5e-324,
        -(2**63),
        math.inf,
        None,
        [1, 2],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parses_only_valid_timestamps_in_extract_format(evaluate):
    valid_cases = {
        "1/2/2023 3:04": datetime(2023, 1, 2, 3, 4),
        "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
    }
    dst_gap_cases = {"3/13/2022 2:30": datetime(2022, 3, 13, 2, 30)}
    invalid_inputs = [
        "2/29/2023 1:00",
        "13/1/2023 1:00",
        "1/1/2023 24:00",
        "1/1/23 1:00",
        "1/1/2023 1:00\n",
        "2023-01-01 01:00",
        None,
    ]
    cases = valid_cases | dst_gap_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(
        f"IF({dates.is_valid_timestamp('x')}, {dates.parse_timestamp('x')}, NULL)",
        cases,
        "string",
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("expression", "value", "kind", "complaint"),
    [
        (dates.parse_timestamp("x"), "soon", "string", "soon"),
        (dates.parse_timestamp("x"), None, "string", "unparsable x: null"),
        (text.format_zipcode("x"), 12345.5, "double", "fractional x"),
        (numeric.validated_log1p("x"), -0.5, "double", "negative x"),
    ],
)
def test_cleaning_expressions_raise_on_invalid_values(
    evaluate, expression, value, kind, complaint
):
    with pytest.raises(Exception, match=complaint):
        evaluate(expression, [value], kind)


def test_formats_zipcodes_as_digit_strings(evaluate):
    assert evaluate(text.format_zipcode("x"), [725.0, 123456789012.0, None]) == [
        "725",
        "123456789012",
        "Unknown",
    ]


def test_signed_exp_inverts_signed_log(evaluate):
    values = [-1234.5, -0.01, 0.0, 99.0]
    assert evaluate(
        numeric.signed_exp(numeric.signed_log("x")), values
    ) == pytest.approx(values)


def test_moments_are_null_with_too_few_rows_and_zero_for_constants(spark):
    df = create_local_dataframe(
        spark,
        "size long, x double",
        [(size, 0.1) for size in (1, 2, 3, 50) for _ in range(size)],
    )
    moments_df = summarise(
        df,
        ["size"],
        v=numeric.sample_variance("x"),
        s=numeric.sample_skewness("x"),
        k=numeric.sample_kurtosis("x"),
    )
    assert sorted(moments_df.collect()) == [
        (1, None, None, None),
        (2, 0, None, None),
        (3, 0, 0, None),
        (50, 0, 0, 0),
    ]


def test_tail_probabilities_match_numerical_integration(evaluate):
    statistics = [0.01, 1.0, 3.3412, 40.0, 300.0]
    tails_expr = f"array({distributions.chi_squared_tail('x', '27')}, {distributions.f_tail('x', '4', '180514')})"
    for statistic, actual in zip(statistics, evaluate(tails_expr, statistics)):
        expected = [
            brute_force.chi_squared_tail(statistic, 27),
            brute_force.f_tail(statistic, 4, 180514),
        ]
        assert actual == pytest.approx(expected, rel=1e-7, abs=0)


def test_tail_probabilities_at_extreme_values(evaluate):
    assert evaluate(
        distributions.chi_squared_tail("x", "2"), [0.0, 1390.0, 1e15, None]
    ) == [1, 0, 0, None]
    large_dof_p_values = evaluate(
        distributions.t_two_sided("x", "1e12"), [0.0, distributions.Z_CRITICAL_95, 1e6]
    )
    assert large_dof_p_values == pytest.approx([1, 0.05, 0])


@pytest.mark.parametrize("df", [1, 2, 3, 10, 199, 200, 144_387])
def test_t_critical_value_has_five_percent_two_sided_p_value(df):
    assert brute_force.t_two_sided(
        distributions.t_critical_95(df), df
    ) == pytest.approx(0.05, rel=1e-8)


def test_effect_size_labels_and_p_value_formatting(evaluate):
    labels = evaluate(
        significance.effect_label("x", significance.COHENS_D_THRESHOLDS),
        [0.19, -0.2, 0.5, 0.8, None],
    )
    assert labels == ["negligible", "small", "medium", "large", None]
    assert evaluate(
        significance.format_p_value("x"), [0.0, 1.2345e-9, 0.0704481, None]
    ) == [
        "< 1e-300",
        "1.235e-09",
        "0.070448",
        None,
    ]
