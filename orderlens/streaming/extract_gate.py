"""Running counts of accepted and rejected extract records for each file.

Record content is validated once, on arrival. Header validity is tracked separately, so a
late-arriving header reclassifies the file's counts without reprocessing any records.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.frames import project, summarise, union_all
from orderlens.plans.ingestion import (
    LINEAGE_COLUMNS,
    valid_header_expr,
    validate_records,
)
from orderlens.sources.batches import BucketedTable, by_key_hash
from orderlens.sources.files import join_path
from orderlens.streaming.microbatch import (
    deduplicate_across_batches,
    process_available,
    prepare_replay_stream,
)

FILE_BUCKETS = 64

_VALID_HEADER = "'sound header'"
_COUNT_AGGREGATES = {"records": "sum(records)", "first_line_no": "min(first_line_no)"}


def run_gate_stream(records_df: DataFrame, folder: str) -> DataFrame:
    """Update the stored counts from each available micro-batch and return them."""
    spark = records_df.sparkSession
    filtered_df = records_df.filter(f"line_no > 1 OR ({valid_header_expr()})")
    validated_df = project(
        validate_records(filtered_df),
        *LINEAGE_COLUMNS,
        content=f"IF(line_no = 1, {_VALID_HEADER}, content)",
    )
    counts_table = _counts_table(spark, folder)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_records_df = deduplicate_across_batches(
            batch_df, "record_id", folder, batch_id
        )
        increments_df = project(
            new_records_df,
            "file_name",
            "content",
            records="1L",
            first_line_no="line_no",
        )
        combined_df = union_all(
            [counts_table.read(touched_by=batch_df, before=batch_id), increments_df]
        )
        counts_table.write(
            batch_id,
            summarise(combined_df, ["file_name", "content"], **_COUNT_AGGREGATES),
        )

    process_available(validated_df, folder, update_counts)
    return read_gate_counts(spark, folder)


def read_gate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return record counts by file and outcome as of the last committed batch."""
    has_header = f"bool_or(content = {_VALID_HEADER}) OVER (PARTITION BY file_name)"
    counts_df = (
        _counts_table(spark, folder)
        .read()
        .selectExpr("*", f"IF({has_header}, content, 'header') AS outcome")
    )
    return summarise(
        counts_df.filter(f"content != {_VALID_HEADER}"),
        ["file_name", "outcome"],
        **_COUNT_AGGREGATES,
    )


def stream_extract_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the extract records through the validation stream."""
    return run_gate_stream(
        *prepare_replay_stream(
            spark, data_dir, "extract_records", [*LINEAGE_COLUMNS, "payload"]
        )
    )


def _counts_table(spark: SparkSession, folder: str) -> BucketedTable:
    schema_ddl = (
        "file_name string, content string, records bigint, first_line_no bigint"
    )
    return BucketedTable(
        spark,
        join_path(folder, "tallies"),
        schema_ddl,
        by_key_hash("file_name", FILE_BUCKETS),
    )
