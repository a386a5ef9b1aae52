"""DataFrame helpers shared by all operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.functions.sql import literal, quote_identifier, stack


def project(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select the given columns, followed by aliased SQL expressions."""
    return df.selectExpr(
        *map(quote_identifier, columns), *_alias_expressions(expressions)
    )


def identity_exprs(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to its quoted identifier, for use alongside other named expressions."""
    return {name: quote_identifier(name) for name in columns}


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Append columns from SQL expressions. Each expression may reference those defined before it."""
    return df.selectExpr("*", *_alias_expressions(expressions))


def summarise(
    df: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Compute named aggregates per group, or over the whole DataFrame if there are no keys."""
    if not keys:
        return df.selectExpr(*_alias_expressions(aggregates))
    return df.groupBy(*map(quote_identifier, keys)).agg(
        *map(F.expr, _alias_expressions(aggregates))
    )


def aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, str]], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute identically named aggregates for many columns in one pass, with one row per group and `column_name`."""
    structs = []
    for column, column_aggregates in aggregates.items():
        fields = {"column_name": literal(column), **column_aggregates}
        structs.append(f"struct({', '.join(_alias_expressions(fields))})")
    wide_df = summarise(df, keys, figures=f"array({', '.join(structs)})")
    return wide_df.selectExpr(*map(quote_identifier, keys), "inline(figures)")


def melt(
    df: DataFrame,
    values: Mapping[str, str],
    output_columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and named value. `output_columns` gives the name and value columns."""
    return df.selectExpr(
        *map(quote_identifier, keep),
        stack(output_columns, [(literal(name), sql) for name, sql in values.items()]),
    )


def stack_series(
    df: DataFrame,
    columns: Sequence[str],
    row_exprs: Iterable[Sequence[str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Emit one row per input row and `row_exprs` entry, indexed by `series`, a cheaper grouping key than names."""
    indexed_rows = [(str(index), *row) for index, row in enumerate(row_exprs)]
    return df.selectExpr(
        stack(["series", *columns], indexed_rows), *map(quote_identifier, keep)
    )


def name_series(df: DataFrame, /, **names: Sequence[str]) -> DataFrame:
    """Replace the `series` index with leading columns that hold its names. Use after aggregating."""
    name_exprs = {
        column: f"{literal(values)}[series]" for column, values in names.items()
    }
    return df.selectExpr(*_alias_expressions(name_exprs), "* EXCEPT (series)")


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position, so expressions need not reference names derived from the data."""
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as coefficients. Uses Arrow to avoid a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(column, field.type, from_pandas=True)
        for column, field in zip(columns, arrow_schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )


def rank_sort_keys(sort_keys: Iterable[tuple]) -> list[int]:
    """Return the 1-based ascending rank of each key. Keys are expected to be distinct."""
    keys = list(sort_keys)
    ranks = {key: rank for rank, key in enumerate(sorted(keys), start=1)}
    return [ranks[key] for key in keys]


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quote_identifier(name)}" for name, sql in expressions.items()]
