"""Build the cleaned table from a folder of source CSV files, each with its own header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.sql import literal
from orderlens.operators.frames import project, union_all
from orderlens.plans.cleaning import CleaningRules, run_cleaning
from orderlens.plans.ingestion import ACCEPTED_LINES, first_error_expr, write_records
from orderlens.schema import KEPT_COLUMNS
from orderlens.sources.csv_files import EXTRACT_ENCODING, HEADER_ALIASES, ExtractFiles
from orderlens.sources.tables import ResultFolder

_LINEAGE_COLUMNS = ("file_name", "line_no")


def run_csv_cleaning(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    aliases: Mapping[str, str] = HEADER_ALIASES,
) -> DataFrame:
    """Quarantine invalid records from a CSV file or folder, then clean and validate the rest.

    An entire file is rejected if its header has duplicate names or lacks a column that cleaning retains.
    Writes each file's missing and extra columns to `headers`, accepted and rejected records to `records`,
    and the cleaning job's tables to `clean`. Returns each record's lineage and outcome, along with
    its cleaned columns if it was accepted.
    """
    results = ResultFolder.apart_from(spark, output_path, csv_path)
    files = ExtractFiles.at(spark, csv_path, aliases)
    results.write("headers", files.headers)
    invalid_header = (
        f"repeats_a_name OR arrays_overlap(absent_columns, {literal(KEPT_COLUMNS)})"
    )
    record_exprs = {
        "outcome": f"IF({invalid_header}, 'header', {first_error_expr()})",
        "payload": f"encode(text, '{EXTRACT_ENCODING}')",
    }
    accepted, rejected = write_records(
        project(files.records, *_LINEAGE_COLUMNS, "fields", **record_exprs),
        _LINEAGE_COLUMNS,
        results,
    )

    run_cleaning(spark, results.path(ACCEPTED_LINES), results.path("clean"))
    rules = CleaningRules.load(spark, results.path("clean/cleaning_rules"))
    audit_columns = (*_LINEAGE_COLUMNS, "outcome")
    return union_all(
        [
            rules.without_indicators(accepted, carry=audit_columns),
            project(rejected, *audit_columns),
        ]
    )
