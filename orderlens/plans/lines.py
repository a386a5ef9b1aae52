"""Prepare order lines for analysis: fill null labels, parse the order timestamp and derive the targets.

Each cleaned column is defined once, in this module. Queries derive only the columns they need directly
from the extract, while jobs read the same columns from the materialised cleaned table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import DataError
from orderlens.functions.dates import format_timestamp, parse_timestamp, weekday_name
from orderlens.functions.numeric import validated_flag, validated_log1p, signed_log
from orderlens.functions.sql import literal, quote_identifier
from orderlens.functions.text import coalesce_unknown, format_zipcode
from orderlens.operators.frames import identity_exprs, with_columns, project
from orderlens.operators.quantiles import column_medians
from orderlens.schema import OPTIONAL_MEASURES, ORDER_LINES, PROFIT, QUANTITY, SALES
from orderlens.sources.tables import ResultFolder, read_table
from orderlens.sources.workspace import new_run_folder, results_folder

CLEANED_TABLE = "cleaned_lines"

CALENDAR_EXPRS = {
    "order_year": "bigint(year(order_time))",
    "order_month": "bigint(month(order_time))",
    "order_weekday": "bigint(weekday(order_time))",
    "order_weekday_name": weekday_name("order_time"),
}
LOG_TRANSFORMS = {
    "sales_log": validated_log1p(SALES),
    "benefit_signed_log": signed_log(PROFIT),
    "quantity_log": f"log1p({QUANTITY})",
}
TARGET_RULES = {
    "late": validated_flag("late_delivery_risk"),
    "loss": f"bigint({PROFIT} < 0)",
}

_CLEANING_EXPRS = {
    **{
        name: coalesce_unknown(name)
        for name, dtype in ORDER_LINES.items()
        if dtype == "string"
    },
    "customer_zipcode": format_zipcode("customer_zipcode"),
    "order_date": format_timestamp("order_time"),
    **CALENDAR_EXPRS,
    **LOG_TRANSFORMS,
    **TARGET_RULES,
}
_ORDER_TIME_DEPENDENTS = {"order_date", "order_time", *CALENDAR_EXPRS}


def apply_stateless_cleaning(raw_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns`, applying the cleaning rules that need no statistics. Columns with no rule pass through.

    Validation is lazy: an invalid value fails the job as soon as a result depends on it.
    """
    if _ORDER_TIME_DEPENDENTS.intersection(columns):
        raw_lines = with_columns(raw_lines, order_time=parse_timestamp("order_date"))
    return project(
        raw_lines,
        **{name: _CLEANING_EXPRS.get(name, quote_identifier(name)) for name in columns},
    )


def impute_medians(lines: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Impute numeric nulls with the column median. Integer columns keep their type if the median is an integer."""
    column_exprs = identity_exprs(lines.columns)
    for name, median in medians.items():
        if median is not None:
            is_safe_integer = median.is_integer() and abs(median) < 2**53
            column_exprs[name] = (
                f"coalesce({quote_identifier(name)}, {literal(int(median) if is_safe_integer else median)})"
            )
    return project(lines, **column_exprs) if medians else lines


def require_medians(raw_lines: DataFrame, medians: Mapping[str, float | None]) -> None:
    """Raise `DataError` if a measure is entirely null in non-empty input, as there is no median to impute."""
    if (
        null_columns := [name for name, median in medians.items() if median is None]
    ) and not raw_lines.isEmpty():
        raise DataError(f"no line has a value in {', '.join(null_columns)}")


def load_analysis_lines(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load the given order line columns from `data_dir`, cleaned and imputed to match the cleaned table."""
    raw_lines = read_table(spark, data_dir)
    medians = column_medians(
        raw_lines, [name for name in OPTIONAL_MEASURES if name in columns]
    )
    require_medians(raw_lines, medians)
    return impute_medians(apply_stateless_cleaning(raw_lines, columns), medians)


def stage_cleaned(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> tuple[str, str]:
    """Stage the cleaned columns that a job reads, and return the job's input and output paths."""
    folder = ResultFolder(spark, new_run_folder(spark, "job"))
    folder.write(CLEANED_TABLE, load_analysis_lines(spark, data_dir, columns))
    return folder.path(CLEANED_TABLE), folder.path("results")


def publish_result(name: str, df: DataFrame, data_dir: str) -> DataFrame:
    """Write a query result to the shared folder, overwriting the previous one, and return the stored table."""
    return ResultFolder(
        df.sparkSession, results_folder(df.sparkSession, "query", data_dir)
    ).write(name, df)
