"""Parse raw CSV records into typed order lines and quarantine records that would fail cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens import schema
from orderlens.functions.csv_records import (
    are_plain_decimals,
    are_plain_integers,
    number_in,
    split_record,
)
from orderlens.functions.dates import (
    is_valid_timestamp,
    format_timestamp,
    parse_timestamp,
)
from orderlens.functions.sql import literal
from orderlens.functions.text import is_fractional
from orderlens.operators.frames import (
    identity_exprs,
    with_columns,
    create_local_dataframe,
    project,
    summarise,
    union_all,
)
from orderlens.operators.joins import join_lookup
from orderlens.operators.versions import one_per_key
from orderlens.schema import (
    DISCOUNT_RATE,
    LINE_KEY,
    ORDER_LINES,
    PROFIT,
    QUANTITY,
    SALES,
)
from orderlens.sources.csv_files import EXTRACT_ENCODING
from orderlens.sources.files import has_matching_entry, escape_glob
from orderlens.sources.tables import (
    ResultFolder,
    read_stored_table,
    read_table,
    table_path,
)
from orderlens.sources.workspace import checkpointed, new_run_folder

ACCEPTED_LINES = "records/kind=accepted"
REJECTED_RECORDS = "records/kind=rejected"
LINEAGE_COLUMNS = ("record_id", "file_name", "line_no")
REQUIRED_FIELDS = (
    LINE_KEY,
    "order_date",
    SALES,
    PROFIT,
    QUANTITY,
    "late_delivery_risk",
)

_DECODED_PAYLOAD = f"decode(payload, '{EXTRACT_ENCODING}')"
_EXPECTED_HEADER = literal(list(ORDER_LINES))
_FIELDS = {name: f"get(fields, {index})" for index, name in enumerate(ORDER_LINES)}
_TYPED_FIELDS = {
    name: f"CAST({_FIELDS[name]} AS {dtype})" for name, dtype in ORDER_LINES.items()
}


def valid_header_expr() -> str:
    """Return a SQL predicate that is true for a first line listing exactly the schema's columns, in order."""
    return f"line_no = 1 AND {split_record(_DECODED_PAYLOAD)} <=> {_EXPECTED_HEADER}"


def first_error_expr() -> str:
    """Return a SQL expression for the first validation error, or `accepted`. Expects `fields` in schema order."""
    integer_fields = [
        _FIELDS[name] for name, dtype in ORDER_LINES.items() if dtype == "bigint"
    ]
    decimal_fields = [
        _FIELDS[name] for name, dtype in ORDER_LINES.items() if dtype == "double"
    ]
    error_conditions = {
        "fields": f"NOT size(fields) <=> {len(ORDER_LINES)}",
        "number": f"NOT ({are_plain_integers(integer_fields)} AND {are_plain_decimals(decimal_fields)})",
        "missing": " OR ".join(f"{_FIELDS[name]} = ''" for name in REQUIRED_FIELDS),
        "date": f"NOT {is_valid_timestamp(_FIELDS['order_date'])}",
        "zipcode": is_fractional(number_in(_FIELDS["customer_zipcode"])),
        "sales": f"{number_in(_FIELDS[SALES])} < 0",
        "target": f"{number_in(_FIELDS['late_delivery_risk'])} NOT IN (0, 1)",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{error}'"
        for error, condition in error_conditions.items()
    )
    return f"CASE {when_clauses} ELSE 'accepted' END"


def validate_records(records: DataFrame) -> DataFrame:
    """Add `fields` (the record split into strings) and `content` (the first validation error, or `accepted`)."""
    return with_columns(
        with_columns(records, fields=split_record(_DECODED_PAYLOAD)),
        content=first_error_expr(),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Deduplicate data records and add `fields` and `outcome`. A file without a valid header is rejected entirely."""
    file_status = summarise(
        records, ["file_name"], is_refused=f"NOT bool_or({valid_header_expr()})"
    )
    deduplicated = one_per_key(
        project(records.filter("line_no > 1"), *LINEAGE_COLUMNS, "payload"), "record_id"
    )
    flagged = join_lookup(
        deduplicated,
        checkpointed(file_status.filter("is_refused")),
        ["file_name"],
        spread_by="record_id",
        how="left",
    )
    return project(
        validate_records(flagged),
        *LINEAGE_COLUMNS,
        "payload",
        "fields",
        outcome="IF(is_refused, 'header', content)",
    )


def write_records(
    classified: DataFrame, lineage_columns: Sequence[str], results: ResultFolder
) -> tuple[DataFrame, DataFrame]:
    """Write typed accepted lines and rejected records with their raw payloads in one pass, and return both."""
    routed = project(
        classified,
        *lineage_columns,
        "outcome",
        kind="IF(outcome = 'accepted', 'accepted', 'rejected')",
        payload="IF(outcome = 'accepted', NULL, payload)",
        fields="IF(outcome = 'accepted', transform(fields, field -> IF(field = '', NULL, field)), NULL)",
    )
    typed = with_columns(routed, **_TYPED_FIELDS).drop("fields")
    results.write_partitioned("records", typed, "kind")
    record_schema = typed.drop("kind").schema

    def ensure_partition(name: str) -> DataFrame:
        # Write an empty table if the partition has no records, so downstream jobs can still read it.
        if not has_matching_entry(results.spark, results.root, name):
            results.write(
                name, create_local_dataframe(results.spark, record_schema, [])
            )
        return results.spark.read.schema(record_schema).parquet(
            escape_glob(results.path(name))
        )

    return ensure_partition(ACCEPTED_LINES), ensure_partition(REJECTED_RECORDS)


def audit_headers(records: DataFrame) -> DataFrame:
    """Compare each file's header with the schema. The lenient check ignores missing columns that cleaning drops."""
    deduplicated = project(
        records, *LINEAGE_COLUMNS, header=f"IF(line_no = 1, {_DECODED_PAYLOAD}, NULL)"
    ).distinct()
    file_headers = summarise(
        deduplicated,
        ["file_name"],
        records="count_if(line_no > 1)",
        named="coalesce(split(nullif(min_by(header, IF(line_no = 1, record_id, NULL)), ''), ','), array())",
    )
    duplicates_expr = (
        "filter(named, (name, place) -> array_position(named, name) <= place)"
    )
    return project(
        file_headers,
        "file_name",
        "records",
        named_columns="bigint(size(named))",
        missing_columns=f"sort_array(array_except({_EXPECTED_HEADER}, named))",
        unexpected_columns=f"sort_array(array_except(named, {_EXPECTED_HEADER}))",
        repeated_columns=f"sort_array(array_distinct({duplicates_expr}))",
        exact_match=f"named = {_EXPECTED_HEADER}",
        passes_strict="size(missing_columns) = 0",
        passes_lenient=f"NOT arrays_overlap(missing_columns, {literal(schema.KEPT_COLUMNS)})",
    )


def run_ingestion(
    spark: SparkSession, records_path: str, output_path: str
) -> DataFrame:
    """Write accepted lines for the cleaning job, and rejected records with their raw payload and rejection reason.

    Returns the union of both without the payload column.
    """
    results = ResultFolder.apart_from(spark, output_path, records_path)
    records = classify_records(
        read_stored_table(spark, records_path, [*LINEAGE_COLUMNS, "payload"])
    )
    return union_all(write_records(records, LINEAGE_COLUMNS, results)).drop("payload")


def ingest_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job and return each record's outcome, with the main fields of accepted records."""
    records = run_ingestion(
        spark,
        table_path(data_dir, "extract_records"),
        new_run_folder(spark, "ingestion"),
    )
    categorical_columns = (
        "product_name",
        "order_city",
        "order_country",
        "shipping_mode",
    )
    output_columns = (
        *categorical_columns,
        QUANTITY,
        DISCOUNT_RATE,
        SALES,
        PROFIT,
        "late_delivery_risk",
    )
    order_date = f"IF(outcome = 'accepted', {format_timestamp(parse_timestamp('order_date'))}, NULL)"
    return project(
        records,
        *LINEAGE_COLUMNS,
        "outcome",
        LINE_KEY,
        order_date=order_date,
        **identity_exprs(output_columns),
    )


def extract_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source file's header passes the strict and lenient schema checks."""
    return audit_headers(read_table(spark, data_dir, "extract_records"))
