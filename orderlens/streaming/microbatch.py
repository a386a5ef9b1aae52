"""Shared streaming helpers for micro-batch processing and cross-batch deduplication.

Arbitrarily late rows must still be processed, so a watermark could never evict streaming state.
State is kept in bucketed tables instead, and each batch is written exactly once under its batch ID.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.frames import project
from orderlens.operators.versions import one_per_key
from orderlens.session import CASE_SENSITIVE_SETTING, cached
from orderlens.sources.batches import BatchTable, BucketedTable, by_key_range
from orderlens.sources.files import join_path
from orderlens.sources.replay import replay_as_stream
from orderlens.sources.tables import read_table
from orderlens.sources.workspace import new_run_folder


def process_available(
    stream_df: DataFrame, folder: str, batch_handler: Callable[[DataFrame, int], None]
) -> None:
    """Process all micro-batches available since the folder's last checkpoint, blocking until done."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, so this does not affect the caller's setting.
        batch_df.sparkSession.conf.set(CASE_SENSITIVE_SETTING, "true")
        with cached(batch_df):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", join_path(folder, "checkpoint")
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def deduplicate_across_batches(
    batch_df: DataFrame, key: str, folder: str, batch_id: int
) -> DataFrame:
    """Return one row per integer key not seen in an earlier batch. Seen keys are persisted under `folder`."""
    batch_keys_df = project(batch_df, key)
    seen_keys_table = BucketedTable(
        batch_df.sparkSession,
        join_path(folder, "seen_keys"),
        batch_keys_df.schema,
        by_key_range(key),
    )
    seen_keys_df = seen_keys_table.read(touched_by=batch_keys_df, before=batch_id)
    seen_keys_table.write(batch_id, seen_keys_df.union(batch_keys_df).distinct())
    return one_per_key(batch_df, key).join(seen_keys_df, key, "left_anti")


def append_deduplicated(
    stream_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    table_name: str,
) -> BatchTable:
    """Keep the first arrival per key, apply a row-wise transform, and append to `table_name` under `folder`."""
    table = BatchTable(
        stream_df.sparkSession,
        join_path(folder, table_name),
        transform(stream_df).schema,
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            batch_id,
            transform(deduplicate_across_batches(batch_df, key, folder, batch_id)),
        )

    process_available(stream_df, folder, append_batch)
    return table


def prepare_replay_stream(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return a stream replaying `columns` of a declared table, and a new output folder for the consuming job."""
    folder = new_run_folder(spark, "stream")
    source_df = project(
        read_table(spark, data_dir, table_name), "received_at", *columns
    )
    return replay_as_stream(source_df, join_path(folder, "arrivals")), join_path(
        folder, "output"
    )
