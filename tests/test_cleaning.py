"""Tests for the outputs and rejection rules of the cleaning job, its validator and the CSV export."""

import pandas as pd
import pytest

from orderlens import cli
from orderlens.errors import LeakageError
from orderlens.plans import features
from orderlens.session import with_case_sensitivity
from tests.support import change, temporary_spark_conf, make_order_line, write_table


def test_logs_dropped_mismatched_column_and_retained_duplicate_column(spark, tmp_path):
    lines = [
        make_order_line(1, latitude=8.0, longitude=8.0),
        make_order_line(2, product_price=0.5, latitude=3.0, longitude=3.0),
    ]
    assert (
        cli.main(
            [
                "clean",
                "--raw",
                write_table(tmp_path, lines),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    log_pdf = pd.read_parquet(tmp_path / "out" / "cleaning_log")
    assert dict(
        log_pdf[log_pdf.event == "discrepancy"].set_index("column_name").detail
    ) == {
        "product_price": "dropped, but differs from order_item_product_price on 1 lines",
        "longitude": "identical to latitude, but the analysis needs both",
    }


def test_case_sensitive_session_inherits_conf_without_modifying_caller_session(spark):
    with temporary_spark_conf(spark, {"spark.sql.files.maxRecordsPerFile": "7"}):
        job_session = with_case_sensitivity(spark)
    assert [
        session.conf.get("spark.sql.caseSensitive") for session in (spark, job_session)
    ] == ["false", "true"]
    assert job_session.conf.get("spark.sql.files.maxRecordsPerFile") == "7"


def test_all_profiling_reports_are_written_and_exported_to_csv(spark, tmp_path):
    raw_path = write_table(
        tmp_path, [make_order_line(key, latitude=None) for key in range(6)]
    )
    reports_dir = str(tmp_path / "reports")
    assert cli.main(["profile", "--raw", raw_path, "--output", reports_dir]) == 0
    assert (
        cli.main(
            [
                "export-results",
                "--results",
                reports_dir,
                "--output",
                str(tmp_path / "csv"),
            ]
        )
        == 0
    )
    assert len(list((tmp_path / "csv").iterdir())) == 14
    coverage_pdf = pd.concat(
        map(pd.read_csv, (tmp_path / "csv" / "encoding_coverage").glob("*.csv"))
    )
    assert coverage_pdf.set_index("column_name").kept_labels["market"] == '["market"]'


@pytest.mark.parametrize(
    "column",
    ["loss", "benefit_signed_log", "order_status", "scheduled_days", "delivery_status"],
)
def test_model_spec_rejects_feature_leakage(column):
    with pytest.raises(LeakageError, match=column):
        features.ModelSpec("leaky", "late", numbers=("sales_amount", column))
