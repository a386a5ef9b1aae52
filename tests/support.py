"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlens import schema
from orderlens.statements import load_statement

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def run_statement(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL statements in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in schema.TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(load_statement(name)).to_arrow_table().to_pandas()


@contextmanager
def temporary_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set Spark config keys. They are unset on exit, so use only keys that are not already set."""
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(actual, expected, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Assert that columns and rows match in any order, comparing floats within the given tolerance."""
    actual = to_pandas(actual) if isinstance(actual, DataFrame) else actual
    expected = pd.DataFrame(expected)
    assert sorted(actual.columns) == sorted(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )

    def normalize(pdf: pd.DataFrame) -> pd.DataFrame:
        sortable_pdf = pdf[sort_columns].map(
            lambda cell: tuple(cell) if isinstance(cell, list | np.ndarray) else cell
        )
        return (
            sortable_pdf.map(lambda cell: np.nan if cell is None else cell)
            .sort_values(sort_columns)
            .reset_index(drop=True)
        )

    left = normalize(actual)
    right = normalize(expected)
    for name in sort_columns:
        tolerance = (
            {"rtol": rtol, "atol": atol}
            if actual[name].dtype.kind == "f"
            else {"check_exact": True}
        )
        pd.testing.assert_series_equal(
            left[name], right[name], check_dtype=False, obj=name, **tolerance
        )


def make_order_line(key: int, **overrides) -> dict:
    """Build a valid synthetic order line with measures derived from `key`."""
    placeholders = {
        name: {"string": name, "double": 1.5, "bigint": 7}[dtype]
        for name, dtype in schema.ORDER_LINES.items()
    }
    shipping_mode = list(schema.SCHEDULED_DAYS)[key % 4]
    valid_values = {
        "order_item_id": key,
        "order_date": f"{key % 12 + 1}/{key % 28 + 1}/2023 9:05",
        "shipping_mode": shipping_mode,
        "scheduled_days": schema.SCHEDULED_DAYS[shipping_mode],
        "late_delivery_risk": key % 2,
        "customer_zipcode": 1000.0 + key,
        "latitude": 40.0 + key,
        "longitude": -70.0 - key,
        "benefit_per_order": 12.5 * (key % 5 - 1),
        "sales_amount": 100.0 + key,
        "order_item_discount": 2.0 * key,
        "order_item_discount_rate": key % 3 / 10,
        "order_item_quantity": key % 3 + 1,
        **dict.fromkeys(("order_item_total", "sales_per_customer"), 90.0 + key),
        **dict.fromkeys(("order_item_product_price", "product_price"), 30.0 + key),
    }
    return placeholders | valid_values | overrides


def change(
    change_id: int, key: int, exported_day: int, received_day: int = 0, **overrides
) -> dict:
    """Build a synthetic change record for a re-exported order line."""
    timestamps = {
        "exported_at": make_timestamp(exported_day),
        "received_at": make_timestamp(received_day),
    }
    return {"change_id": change_id, **timestamps, **make_order_line(key, **overrides)}


def make_timestamp(day_offset: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def make_arrow_table(rows: list[dict], table: str = "order_lines") -> pa.Table:
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in schema.TABLES[table].items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_table(
    data_dir: Path,
    rows: list[dict],
    table: str = "order_lines",
    exclude_columns: tuple[str, ...] = (),
) -> str:
    """Append rows to a table in `data_dir` as a new Parquet file and return the table's path."""
    (path := data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, table).drop_columns(list(exclude_columns)),
        path / f"{len(list(path.iterdir()))}.parquet",
    )
    return str(path)
