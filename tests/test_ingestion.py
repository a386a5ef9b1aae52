"""Tests for CSV record ingestion. The malformed records below are synthetic."""

import csv
import io

import pandas as pd

from orderlens import schema
from orderlens.plans import ingestion
from tests.support import make_arrow_table, make_timestamp, make_order_line, write_table

HEADER = ",".join(schema.ORDER_LINES)
LONG_STREET_ADDRESS = 'turn "left",\nthen ' * 2000


def format_csv(*rows) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_record(**overrides) -> str:
    return format_csv(make_order_line(1, **overrides).values())


def records(payloads_by_file: dict[str, list]) -> list[dict]:
    numbered_payloads = [
        (file_name, line_no, payload)
        for file_name, payloads in payloads_by_file.items()
        for line_no, payload in enumerate(payloads, start=1)
    ]
    return [
        {
            "record_id": record_id,
            "file_name": file_name,
            "line_no": line_no,
            "received_at": make_timestamp(0),
            "payload": None if payload is None else payload.encode("latin-1"),
        }
        for record_id, (file_name, line_no, payload) in enumerate(numbered_payloads)
    ]


def test_reports_first_validation_error_per_record_and_rerun_overwrites_output(
    spark, tmp_path
):
    edge_case_fields = {
        "customer_street": LONG_STREET_ADDRESS,
        "order_city": " Méxi\\co ",
        "market": None,
    }
    expected_outcomes = {
        make_csv_record(**edge_case_fields): "accepted",
        None: "fields",
        "": "fields",
        make_csv_record() + ",": "fields",
        make_csv_record() + ',"cut off': "fields",
        make_csv_record(order_item_quantity="2.0", order_date=None): "number",
        make_csv_record(latitude="41,37"): "number",
        make_csv_record(order_item_id=None, order_date="never"): "missing",
        make_csv_record(order_date="2/30/2023 1:00", sales_amount=-1): "date",
        make_csv_record(customer_zipcode=1.5): "zipcode",
        make_csv_record(sales_amount=-0.01): "sales",
        make_csv_record(late_delivery_risk=2): "target",
    }
    raw_records = records(
        {
            "sound": [HEADER, *expected_outcomes],
            "renamed": [HEADER.upper(), make_csv_record()],
        }
    )
    path = write_table(tmp_path, raw_records * 2, "extract_records")
    for _ in range(2):
        result_df = ingestion.run_ingestion(spark, path, str(tmp_path / "out"))
    assert [row.outcome for row in result_df.orderBy("record_id").collect()] == [
        *expected_outcomes.values(),
        "header",
    ]
    accepted_pdf = pd.read_parquet(tmp_path / "out" / ingestion.ACCEPTED_LINES)
    assert accepted_pdf[list(schema.ORDER_LINES)].to_dict("records") == [
        make_order_line(1, **edge_case_fields)
    ]
    rejected_pdf = pd.read_parquet(
        tmp_path / "out" / ingestion.REJECTED_RECORDS
    ).sort_values("record_id")
    assert list(rejected_pdf.payload) == [
        record["payload"] for record in raw_records[2:] if record["line_no"] > 1
    ]


def test_header_audit(spark):
    payloads_by_file = {
        "blank": [None, "x"],
        "lacks_personal": [HEADER.replace("customer_email,", "")],
        "repeats": [f"{HEADER},market, note"],
    }
    audit_df = ingestion.audit_headers(
        spark.createDataFrame(
            make_arrow_table(records(payloads_by_file) * 2, "extract_records")
        )
    )
    assert sorted(audit_df.collect()) == [
        ("blank", 1, 0, sorted(schema.ORDER_LINES), [], [], False, False, False),
        ("lacks_personal", 0, 52, ["customer_email"], [], [], False, False, True),
        ("repeats", 0, 55, [], [" note"], ["market"], False, True, True),
    ]
