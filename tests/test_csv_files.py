"""Tests for CSV file ingestion. The malformed records are synthetic."""

import random

import pandas as pd
import pytest

from orderlens import schema
from orderlens.errors import SchemaError
from orderlens.plans.csv_cleaning import run_csv_cleaning
from orderlens.plans.ingestion import ACCEPTED_LINES, REJECTED_RECORDS
from orderlens.sources.tables import read_raw
from tests.support import make_order_line
from tests.test_ingestion import HEADER, format_csv, make_csv_record


def write_csv_records(path, *records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{record}\n" for record in records).encode("latin-1"))


def test_reads_csv_directory_with_spreadsheet_headers_in_any_order(spark, tmp_path):
    line = make_order_line(
        2, order_country="México ", customer_street='two\n"lines"', latitude=None
    )
    headers = {name: name.replace("_", " ").title() for name in reversed(line)} | {
        "payment_type": "Type",
        "days_for_shipping_real": "Days for shipping (real)",
        "order_date": "order date (DateOrders)",
    }
    write_csv_records(
        tmp_path / "sheet.csv", format_csv(headers.values(), map(line.get, headers))
    )
    write_csv_records(tmp_path / "plain.csv", HEADER, make_csv_record())
    lines_df = read_raw(spark, str(tmp_path))
    assert lines_df.dtypes == list(schema.ORDER_LINES.items())
    assert [row.asDict() for row in sorted(lines_df.collect())] == [
        make_order_line(1),
        line,
    ]


def test_strict_reader_raises_on_missing_input_or_malformed_record(spark, tmp_path):
    with pytest.raises(SchemaError, match="no readable extract"):
        read_raw(spark, str(tmp_path / "absent.csv"))
    write_csv_records(tmp_path / "short.csv", HEADER, make_csv_record(), "too,short")
    with pytest.raises(Exception, match="does not fit its header: short.csv:3"):
        read_raw(spark, str(tmp_path / "short.csv")).collect()


def test_quarantines_invalid_records_and_cleans_valid_records_across_files(
    spark, tmp_path
):
    partial_line = {
        name: value
        for name, value in make_order_line(7, latitude=None).items()
        if name != "product_price"
    }
    spreadsheet_headers = [
        f" {name.upper().replace('_', ' ')}" for name in [*partial_line, "gift_note"]
    ]
    mixed_records = [
        make_csv_record(),
        make_csv_record(latitude=47),
        "é",
        make_csv_record(sales_amount=-1),
    ]
    write_csv_records(tmp_path / "in" / "a.csv", HEADER, *mixed_records)
    write_csv_records(
        tmp_path / "in" / "depot" / "b.csv",
        "",
        format_csv(spreadsheet_headers),
        format_csv([*partial_line.values(), "hi\nthere"]),
    )
    write_csv_records(
        tmp_path / "in" / "c.csv", HEADER.replace("market", "bazaar"), make_csv_record()
    )
    write_csv_records(
        tmp_path / "in" / "d.csv", f"{HEADER},MARKET", f"{make_csv_record()},twice"
    )

    result_df = run_csv_cleaning(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(
        result_df.select("file_name", "line_no", "outcome", "latitude").collect()
    ) == [
        ("a.csv", 2, "accepted", 41),
        ("a.csv", 3, "accepted", 47),
        ("a.csv", 4, "fields", None),
        ("a.csv", 5, "sales", None),
        ("c.csv", 2, "header", None),
        ("d.csv", 2, "header", None),
        ("depot/b.csv", 3, "accepted", 44),
    ]
    header = (
        pd.read_parquet(tmp_path / "out" / "headers")
        .set_index("file_name")
        .loc["depot/b.csv"]
    )
    assert (list(header.absent_columns), list(header.extra_columns)) == (
        ["product_price"],
        ["gift_note"],
    )
    assert b"\xe9" in set(pd.read_parquet(tmp_path / "out" / REJECTED_RECORDS).payload)
    assert (
        pd.read_parquet(tmp_path / "out" / ACCEPTED_LINES).product_price.isna().sum()
        == 1
    )
    assert pd.read_parquet(
        tmp_path / "out" / "clean" / "validation" / "checks"
    ).passed.all()
