"""CSV I/O for Latin-1 input extracts and UTF-8 table exports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.errors import SchemaError
from orderlens.functions.csv_records import split_record
from orderlens.functions.sql import raise_error, literal, map_lookup
from orderlens.operators.frames import with_columns, project, summarise
from orderlens.operators.joins import join_lookup
from orderlens.schema import ORDER_LINES
from orderlens.sources.csv_splitting import read_records
from orderlens.sources.files import resolve_input_pattern
from orderlens.sources.workspace import checkpointed

EXTRACT_ENCODING = "ISO-8859-1"

# Spreadsheet-style headers whose column name is not simply the header in snake case.
HEADER_ALIASES = {
    "Type": "payment_type",
    "Days for shipping (real)": "days_for_shipping_real",
    "Days for shipment (scheduled)": "scheduled_days",
    "order date (DateOrders)": "order_date",
    "Sales": "sales_amount",
    "shipping date (DateOrders)": "shipping_date",
}

# Quotes are escaped by doubling rather than with a backslash, and whitespace is not trimmed.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
EXPORT_OPTIONS = {**_DIALECT, "encoding": "UTF-8", "lineSep": "\n", "emptyValue": '""'}
# Spark reads a quoted empty string as null unless nullValue is set to a sentinel. Unquoted empty fields stay null.
_IMPORT_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\0null\0",
}
_DECLARED_COLUMNS = literal(list(ORDER_LINES))


@dataclass(frozen=True)
class ExtractFiles:
    """Parsed Latin-1 CSV files, each with its own header.

    `headers` has one row per file, with `absent_columns`, `extra_columns` and the duplicate-column flag
    `repeats_a_name`. `records` has each data record's `text`, the same header checks, and its `fields`
    in schema order. Missing columns are empty strings; `fields` is null if the record does not match its header.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, aliases: Mapping[str, str] = HEADER_ALIASES
    ) -> "ExtractFiles":
        """Read a file, or all files under a directory. Header names are trimmed and lowercased, and spaces become `_`."""
        normalised_name = "lower(replace(trim(name), ' ', '_'))"
        normalised_aliases = {
            alias.lower().replace(" ", "_"): column for alias, column in aliases.items()
        }
        records = read_records(spark, path, EXTRACT_ENCODING)
        header_records = summarise(
            records,
            ["file_name"],
            header_no="min(line_no)",
            text="min_by(text, line_no)",
        )
        names_expr = f"transform({split_record('text')}, name -> coalesce({map_lookup(normalised_name, normalised_aliases)}, {normalised_name}))"
        headers = project(
            with_columns(header_records, names=f"coalesce({names_expr}, array())"),
            "file_name",
            "header_no",
            width="size(names)",
            places=f"transform({_DECLARED_COLUMNS}, name -> int(array_position(names, name)) - 1)",
            absent_columns=f"array_except({_DECLARED_COLUMNS}, names)",
            extra_columns=f"array_except(names, {_DECLARED_COLUMNS})",
            repeats_a_name="size(array_distinct(names)) < size(names)",
        )
        headers = checkpointed(headers)
        data_records = join_lookup(
            records, headers, ["file_name"], spread_by="line_no"
        ).filter("line_no > header_no")
        fields_expr = "IF(size(given) = width, transform(places, place -> coalesce(get(given, place), '')), NULL)"
        temp_columns = ("header_no", "width", "places", "given")
        return cls(
            headers.drop(*temp_columns),
            with_columns(
                with_columns(data_records, given=split_record("text")),
                fields=fields_expr,
            ).drop(*temp_columns),
        )


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Read Latin-1 CSV extracts as typed order lines, keeping the schema columns present in every file.

    Types come from the declared schema and are never inferred. The job fails on missing input, a duplicate
    column name in a header, or a record that does not match its header or the declared types.
    """
    files = ExtractFiles.at(spark, path)
    missing_flags_sql = ", ".join(
        f"bool_or(array_contains(absent_columns, {literal(name)}))"
        for name in ORDER_LINES
    )
    has_duplicate_names, is_missing = summarise(
        files.headers,
        repeats="bool_or(repeats_a_name)",
        absent=f"array({missing_flags_sql})",
    ).first()
    if has_duplicate_names is not False:
        raise SchemaError(
            f"a header in {path} names a column twice"
            if has_duplicate_names
            else f"no readable extract at {path}"
        )

    column_exprs = {}
    for index, (name, dtype) in enumerate(ORDER_LINES.items()):
        if not is_missing[index]:
            cast_expr = f"coalesce(try_cast(fields[{index}] AS {dtype}), {raise_error(f'unreadable {name}', f'fields[{index}]')})"
            column_exprs[name] = f"IF(fields[{index}] = '', NULL, {cast_expr})"
    malformed_record_error = raise_error(
        "a record does not fit its header", "file_name || ':' || line_no"
    )
    return project(
        project(files.records, fields=f"coalesce(fields, {malformed_record_error})"),
        **column_exprs,
    )


def read_export_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of exported CSV files."""
    try:
        return (
            spark.read.options(**_IMPORT_OPTIONS)
            .csv(resolve_input_pattern(spark, path))
            .columns
        )
    except AnalysisException as error:
        raise SchemaError(
            f"no readable table at {path}: {error.getCondition()}"
        ) from error


def read_csv(
    spark: SparkSession, path: str, columns: StructType, lenient: bool = False
) -> DataFrame:
    """Read exported CSV files. A header mismatch fails the job, as does a type mismatch unless `lenient` is set."""
    reader = spark.read.schema(columns).options(**_IMPORT_OPTIONS, enforceSchema=False)
    return reader.csv(
        resolve_input_pattern(spark, path), mode="PERMISSIVE" if lenient else "FAILFAST"
    )
