"""Change tracking for order lines: stable row IDs, comparison of re-exported versions, and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.operators.frames import with_columns, project
from orderlens.operators.joins import fits_broadcast
from orderlens.operators.ordering import add_row_ids
from orderlens.operators.versions import (
    compare_versions,
    get_latest_records,
    deduplicate_wide_rows,
)
from orderlens.schema import (
    CHANGE_VERSION_COLUMNS,
    LINE_KEY,
    ORDER_LINES,
    PRESERVED_MEASURES,
    PROFIT,
    SALES,
)
from orderlens.session import run_concurrently
from orderlens.sources.batches import BatchTable, BucketedTable, by_key_range
from orderlens.sources.files import join_path, require_disjoint_paths
from orderlens.sources.replay import split_by_arrival_time
from orderlens.sources.tables import read_raw, read_stored_table, read_table, table_path
from orderlens.sources.workspace import new_run_folder


class CurrentLinesTable:
    """A merge-on-read table holding the current version of every order line.

    The base extract is written once and is immutable. The latest change for each changed line is
    stored separately, bucketed by key, and a merge rewrites only the buckets affected by its batch.
    Merges are idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        changes_ddl = schema.to_ddl(schema.TABLES["order_line_changes"])
        self._extract = BatchTable(
            spark, join_path(path, "extract"), schema.to_ddl(ORDER_LINES)
        )
        self._winners = BucketedTable(
            spark, join_path(path, "winners"), changes_ddl, by_key_range(LINE_KEY)
        )

    def start_from(self, extract: DataFrame) -> None:
        """Write the base extract, deduplicated by line key, unless a previous run already wrote it."""
        self._extract.write(
            0, deduplicate_wide_rows(project(extract, *ORDER_LINES), LINE_KEY)
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes atomically."""
        existing = self._winners.read(touched_by=changes)
        candidates = existing.union(project(changes, *existing.columns))
        self._winners.write(
            self._winners.next_id(),
            get_latest_records(candidates, LINE_KEY, CHANGE_VERSION_COLUMNS),
        )

    def read(self) -> DataFrame:
        """Return each line's current row with its `origin` (`kept`, `updated` or `inserted`) and applied `change_id`.

        The extract is not shuffled as long as the changed keys are small enough to broadcast.
        """
        extract = self._extract.read()
        latest_changes = self._winners.read()
        keys = project(latest_changes, LINE_KEY)
        keys = F.broadcast(keys) if fits_broadcast(keys) else keys.hint("merge")
        unchanged = with_columns(
            extract.join(keys, LINE_KEY, "left_anti"),
            origin="'kept'",
            change_id="bigint(NULL)",
        )
        updated_keys = project(
            extract.join(keys, LINE_KEY, "left_semi"), LINE_KEY, origin="'updated'"
        )
        upserted = latest_changes.join(updated_keys, LINE_KEY, "left").fillna(
            {"origin": "inserted"}
        )
        columns = list(dict.fromkeys([LINE_KEY, "origin", "change_id", *ORDER_LINES]))
        return project(unchanged, *columns).union(project(upserted, *columns))


def run_upsert(
    spark: SparkSession, raw_path: str, changes_path: str, output_path: str
) -> DataFrame:
    """Write the base extract if needed, merge the changes in arrival order, and return the current lines."""
    for source_path in (raw_path, changes_path):
        require_disjoint_paths(spark, source_path, output_path)
    table = CurrentLinesTable(spark, output_path)

    def merge_batches() -> None:
        for batch in split_by_arrival_time(read_stored_table(spark, changes_path)):
            table.merge(batch)

    run_concurrently(
        spark, lambda: table.start_from(read_raw(spark, raw_path)), merge_batches
    )
    return table.read()


def upsert_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert job and return the lineage and outcome columns of each current line."""
    input_paths = table_path(data_dir), table_path(data_dir, "order_line_changes")
    outcome_columns = (
        "order_status",
        "days_for_shipping_real",
        "late_delivery_risk",
        schema.QUANTITY,
        SALES,
        PROFIT,
    )
    return project(
        run_upsert(spark, *input_paths, new_run_folder(spark, "current-lines")),
        LINE_KEY,
        "origin",
        "change_id",
        *outcome_columns
    )


def value_preservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether sales, profit and quantity in each line's latest version still match the extract."""
    extract = project(
        read_table(spark, data_dir), LINE_KEY, *PRESERVED_MEASURES
    ).dropDuplicates([LINE_KEY])
    changes = project(
        read_table(spark, data_dir, "order_line_changes"),
        LINE_KEY,
        *CHANGE_VERSION_COLUMNS,
        *PRESERVED_MEASURES
    )
    return compare_versions(
        extract,
        get_latest_records(changes, LINE_KEY, CHANGE_VERSION_COLUMNS),
        LINE_KEY,
        PRESERVED_MEASURES,
    )


def dense_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable, consecutive row IDs so tables can be joined after business keys are dropped."""
    numbered = add_row_ids(
        project(read_table(spark, data_dir), LINE_KEY, SALES, PROFIT)
    )
    return project(numbered, "row_id", LINE_KEY, "copy_no", SALES, PROFIT)
