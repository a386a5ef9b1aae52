"""Tests that streams and upserts interrupted mid-batch neither lose nor duplicate rows."""

import re
from pathlib import Path

import pytest

from orderlens import schema
from orderlens.plans.changes import CurrentLinesTable
from orderlens.streaming.monthly_kpis import run_kpi_stream
from tests.support import (
    make_arrow_table,
    change,
    temporary_spark_conf,
    make_order_line,
    write_table,
)
from tests.test_ingestion import records

CHANGES_TABLE = "order_line_changes"


def create_file_stream(spark, folder, batches, table=CHANGES_TABLE):
    path, *_ = [write_table(folder, batch, table) for batch in batches]
    return (
        spark.readStream.schema(schema.to_ddl(schema.TABLES[table]))
        .option("maxFilesPerTrigger", 1)
        .parquet(path)
    )


def test_no_data_loss_without_success_markers_and_with_glob_characters_in_path(
    spark, tmp_path, capsys
):
    batches = [
        [change(1, key=1, exported_day=1)],
        [change(2, key=1, exported_day=2), change(3, key=5, exported_day=1)],
    ]
    stream_df = create_file_stream(spark, tmp_path, batches)
    output_folder = tmp_path / "out[1]"
    with temporary_spark_conf(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table = CurrentLinesTable(spark, str(output_folder))
        table.start_from(
            spark.createDataFrame(
                make_arrow_table([make_order_line(1), make_order_line(2)])
            )
        )
        for batch in batches:
            table.merge(spark.createDataFrame(make_arrow_table(batch, CHANGES_TABLE)))
        assert (
            sum(
                row.lines
                for row in run_kpi_stream(
                    stream_df, str(output_folder / "kpis")
                ).collect()
            )
            == 2
        )
    assert not list(output_folder.rglob("_SUCCESS"))
    current_df = table.read()
    current_df.explain()
    plan_above_first_scan = re.split(r"FileScan", capsys.readouterr().out)[0]
    assert "Exchange" not in plan_above_first_scan
    assert sorted(row[:3] for row in current_df.collect()) == [
        (1, "updated", 2),
        (2, "kept", None),
        (5, "inserted", 3),
    ]
