"""Dashboard KPIs by month and shipping mode, maintained incrementally as order lines are updated.

The latest version of each line is stored in a bucketed table. Each batch retracts the affected
buckets from the totals, then adds their updated contents. Monetary amounts are summed as decimals,
so retractions leave no floating-point error.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.dates import format_year_month
from orderlens.operators.frames import project, summarise, union_all
from orderlens.operators.versions import get_latest_records
from orderlens.plans.lines import apply_stateless_cleaning
from orderlens.schema import (
    CHANGE_VERSION_COLUMNS,
    LINE_KEY,
    PROFIT,
    SALES,
    TARGETS,
    to_ddl,
)
from orderlens.sources.batches import BucketedTable, by_key_range
from orderlens.sources.files import join_path
from orderlens.streaming.microbatch import process_available, prepare_replay_stream

_GROUP_KEY_TYPES = {"order_period": "string", "shipping_mode": "string"}
_MONEY_TYPE = "decimal(38, 10)"
_SUM_TYPES = {
    "lines": "bigint",
    "late_lines": "bigint",
    "loss_lines": "bigint",
    "sales": _MONEY_TYPE,
    "profit": _MONEY_TYPE,
}


def run_kpi_stream(changes_df: DataFrame, folder: str) -> DataFrame:
    """Update the stored totals from each available micro-batch and return the KPIs."""
    spark = changes_df.sparkSession
    contributions_df = _contributions(changes_df)
    versions_table = BucketedTable(
        spark,
        join_path(folder, "line_versions"),
        contributions_df.schema,
        by_key_range(LINE_KEY),
    )
    totals_table = _totals_table(spark, folder)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = versions_table.read(touched_by=batch_df, before=batch_id)
        versions_table.write(
            batch_id,
            get_latest_records(
                previous_df.unionByName(batch_df), LINE_KEY, CHANGE_VERSION_COLUMNS
            ),
        )
        additions_df = project(
            versions_table.read(touched_by=batch_df, before=batch_id + 1),
            *_GROUP_KEY_TYPES,
            *_SUM_TYPES,
        )
        retractions_df = project(
            previous_df, *_GROUP_KEY_TYPES, **{name: f"-{name}" for name in _SUM_TYPES}
        )
        combined_df = union_all(
            [totals_table.read(before=batch_id), additions_df, retractions_df]
        )
        totals_table.write(
            batch_id,
            summarise(
                combined_df,
                list(_GROUP_KEY_TYPES),
                **{name: f"sum({name})" for name in _SUM_TYPES},
            ),
        )

    process_available(contributions_df, folder, update_totals)
    return read_monthly_kpis(spark, folder)


def read_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs as of the last committed batch."""
    return project(
        _totals_table(spark, folder).read().filter("lines > 0"),
        *_GROUP_KEY_TYPES,
        "lines",
        late_rate="late_lines / lines",
        loss_rate="loss_lines / lines",
        total_sales="double(round(sales, 2))",
        total_profit="double(round(profit, 2))",
    )


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changes through the KPI stream, counting only the latest version of each order line."""
    columns = [
        LINE_KEY,
        *CHANGE_VERSION_COLUMNS,
        "order_date",
        "shipping_mode",
        "late_delivery_risk",
        SALES,
        PROFIT,
    ]
    return run_kpi_stream(
        *prepare_replay_stream(spark, data_dir, "order_line_changes", columns)
    )


def _totals_table(spark: SparkSession, folder: str) -> BucketedTable:
    return BucketedTable(
        spark,
        join_path(folder, "totals"),
        to_ddl(_GROUP_KEY_TYPES | _SUM_TYPES),
        bucket="0",
    )


def _contributions(changes_df: DataFrame) -> DataFrame:
    """Compute each line version's contribution to the totals."""
    cleaned_df = apply_stateless_cleaning(
        changes_df,
        [
            LINE_KEY,
            *CHANGE_VERSION_COLUMNS,
            "order_year",
            "order_month",
            "shipping_mode",
            *TARGETS,
            SALES,
            PROFIT,
        ],
    )
    # The filter drops no rows. It forces date parsing, so an invalid date fails the stream even in a superseded version.
    return project(
        cleaned_df.filter("order_year IS NOT NULL"),
        LINE_KEY,
        *CHANGE_VERSION_COLUMNS,
        "shipping_mode",
        order_period=format_year_month("order_year", "order_month"),
        lines="1L",
        late_lines="late",
        loss_lines="loss",
        sales=f"CAST({SALES} AS {_MONEY_TYPE})",
        profit=f"CAST({PROFIT} AS {_MONEY_TYPE})",
    )
