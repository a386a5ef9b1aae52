"""Column profiling: null counts, distinct counts, summary statistics and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlens.errors import DataError
from orderlens.functions.numeric import (
    mean,
    sample_kurtosis,
    sample_skewness,
    sample_variance,
)
from orderlens.functions.sql import literal, quote_identifier, stack
from orderlens.operators.frames import (
    with_columns,
    create_local_dataframe,
    name_series,
    aggregate_per_column,
    project,
    stack_series,
    summarise,
    union_all,
)
from orderlens.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    estimate_quantiles,
)

IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

_TYPE_CLASSES = {
    "integer": ("tinyint", "smallint", "int", "bigint"),
    "float": ("float", "double"),
    "datetime": ("date", "timestamp", "timestamp_ntz"),
    "bool": ("boolean",),
}
_COLUMNS_PER_SCAN = 10
# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_SHARDS = 1024


def classify_type(dtype: str) -> str:
    """Classify a Spark data type as `integer`, `float`, `datetime`, `bool` or `other`."""
    return next(
        (name for name, dtypes in _TYPE_CLASSES.items() if dtype in dtypes), "other"
    )


def count_nulls(frame: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the null count of each column that contains nulls."""
    count_exprs = ", ".join(
        f"count({quote_identifier(name)})" for name in frame.columns
    )
    row_count, non_null_counts = summarise(
        frame, total="count(*)", filled=f"array({count_exprs})"
    ).first()
    return row_count, {
        name: row_count - count
        for name, count in zip(frame.columns, non_null_counts)
        if count < row_count
    }


def require_complete(frame: DataFrame, expected_rows: int | None = None) -> None:
    """Raise `DataError` if the DataFrame contains nulls or does not have the expected row count."""
    row_count, null_counts = count_nulls(frame)
    if null_counts:
        raise DataError(f"nulls in {', '.join(null_counts)}")
    if expected_rows is not None and row_count != expected_rows:
        raise DataError(f"expected {expected_rows} rows but found {row_count}")


def count_distinct_values(frame: DataFrame) -> DataFrame:
    """Return each column's `total_rows`, `null_rows` and exact `distinct_values`, counting null as one value.

    Columns of the same type are counted together without casting. Each branch scans only its own
    columns, so a columnar table is read once overall.
    """
    columns_by_type: dict[str, list[tuple[str, str]]] = {}
    for index, (name, dtype) in enumerate(frame.dtypes):
        columns_by_type.setdefault(dtype, []).append(
            (str(index), quote_identifier(name))
        )
    unpivoted_dfs = [
        frame.selectExpr(
            stack(["series", "value"], columns[start : start + _COLUMNS_PER_SCAN])
        )
        for columns in columns_by_type.values()
        for start in range(0, len(columns), _COLUMNS_PER_SCAN)
    ]
    value_counts_df = union_all(
        project(
            summarise(df, ["series", "value"], lines="count(*)"),
            "series",
            "lines",
            missing="value IS NULL",
        )
        for df in unpivoted_dfs
    )
    agg_exprs = {
        "total_rows": "sum(lines)",
        "null_rows": "sum(IF(missing, lines, 0))",
        "distinct_values": "count(*)",
    }
    return name_series(
        summarise(value_counts_df, ["series"], **agg_exprs), column_name=frame.columns
    )


def estimate_distinct_counts(frame: DataFrame) -> DataFrame:
    """Return each column's non-null count (`filled_rows`) and HyperLogLog `distinct_estimate` in one fixed-memory pass.

    Sketches are merged first by shard of partitions and then by column, so no single task merges them all.
    """

    def build_agg_exprs(column: str) -> dict[str, str]:
        sketch_expr = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        return {"filled": f"count({column})", "sketch": sketch_expr}

    sharded_df = with_columns(frame, _shard=f"spark_partition_id() % {_SKETCH_SHARDS}")
    sketches_df = aggregate_per_column(
        sharded_df,
        {name: build_agg_exprs(quote_identifier(name)) for name in frame.columns},
        ["_shard"],
    )
    zero_counts_df = create_local_dataframe(
        frame.sparkSession,
        "column_name string, filled bigint",
        [(name, 0) for name in frame.columns],
    )
    return summarise(
        union_all([sketches_df, zero_counts_df]),
        ["column_name"],
        filled_rows="sum(filled)",
        distinct_estimate="least(hll_sketch_estimate(hll_union_agg(sketch, TRUE)), sum(filled))",
    )


def detect_constant_columns(frame: DataFrame) -> DataFrame:
    """Return each column's non-null count (`filled_rows`) and `is_constant` flag, treating null as a value.

    Values are compared by hash, so the values themselves are never shuffled.
    """

    def build_agg_exprs(column: str) -> dict[str, str]:
        has_single_value = f"count({column}) = count(*) AND min(xxhash64({column})) = max(xxhash64({column}))"
        return {
            "filled_rows": f"count({column})",
            "is_constant": f"count({column}) = 0 OR {has_single_value}",
        }

    return aggregate_per_column(
        frame, {name: build_agg_exprs(quote_identifier(name)) for name in frame.columns}
    )


def summary_statistics(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, standard deviation, min, max, exact quartiles, skewness and kurtosis."""
    quartiles = column_quantiles(frame, columns, list(QUARTILES.values()))
    quartile_exprs = {
        label: f"double({literal(values)}[series])"
        for label, values in zip(QUARTILES, zip(*quartiles.values()))
    }
    stats_df = summarise(
        stack_series(
            frame,
            ["value"],
            [[f"double({quote_identifier(name)})"] for name in columns],
        ),
        ["series"],
        n="count(value)",
        mean=mean("value"),
        std=f"sqrt({sample_variance('value')})",
        min_value="min(value)",
        **quartile_exprs,
        max_value="max(value)",
        skewness=sample_skewness("value"),
        kurtosis=sample_kurtosis("value"),
    )
    return name_series(stats_df, column_name=columns)


def outlier_report(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's quartiles, Tukey fences (1.5 * IQR) and outlier statistics."""
    quartiles = column_quantiles(frame, columns, [QUARTILES["q1"], QUARTILES["q3"]])

    def build_agg_exprs(name: str) -> dict[str, str]:
        value = f"double({quote_identifier(name)})"
        q1, q3 = (f"double({literal(quartile)})" for quartile in quartiles[name])
        lower, upper = tukey_fences(q1, q3)
        is_outlier = f"({value} < {lower} - {literal(FENCE_TOLERANCE)} OR {value} > {upper} + {literal(FENCE_TOLERANCE)})"
        return {
            "q1": q1,
            "q3": q3,
            "iqr": f"{q3} - {q1}",
            "lower_fence": lower,
            "upper_fence": upper,
            "outliers": f"count_if({is_outlier})",
            "outlier_pct": f"try_divide(100D * count_if({is_outlier}), count(*))",
            "negative_outliers": f"count_if({is_outlier} AND {value} < 0)",
            "min_value": f"min({value})",
            "max_value": f"max({value})",
            "skewness": sample_skewness(value),
        }

    return aggregate_per_column(
        frame, {name: build_agg_exprs(name) for name in columns}
    )


def tukey_fences(q1: str, q3: str) -> tuple[str, str]:
    """Return SQL expressions for the lower and upper Tukey fences."""
    margin = f"{literal(IQR_MULTIPLIER)} * ({q3} - {q1})"
    return f"({q1} - {margin})", f"({q3} + {margin})"


def estimate_percentiles(
    frame: DataFrame,
    columns: Sequence[str],
    group_column: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute approximate percentiles of each column, per group and overall. Overall rows have a null group."""
    rollup_df = project(
        frame,
        *columns,
        **{group_column: f"explode(array({quote_identifier(group_column)}, NULL))"},
    )
    unpivoted_df = stack_series(
        rollup_df,
        ["value"],
        [[f"double({quote_identifier(name)})"] for name in columns],
        keep=[group_column],
    )
    quantiles_df = estimate_quantiles(
        unpivoted_df,
        ["series", group_column],
        "value",
        [percentile / 100 for percentile in percentiles],
    )
    exploded_df = with_columns(
        name_series(quantiles_df, column_name=columns),
        place=f"explode(sequence(0, {len(percentiles) - 1}))",
    )
    return project(
        exploded_df,
        "column_name",
        group_column,
        percent=f"{literal(percentiles)}[place]",
        n="n",
        estimate="quantiles[place]",
    )
