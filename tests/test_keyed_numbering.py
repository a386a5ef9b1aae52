"""Tests for assigning row IDs to wide rows in a single shuffle."""

import re

import pytest

from orderlens.operators import ordering
from tests.support import assert_same_rows, to_pandas


@pytest.mark.parametrize(
    "key",
    ["nullif(id % 900, 5)", "CASE id % 5 WHEN 0 THEN 7 WHEN 1 THEN 2000 ELSE id END"],
)
def test_add_row_ids_by_key_matches_add_row_ids_with_null_duplicate_and_hot_keys(
    spark, key
):
    df = spark.range(3000).selectExpr(
        f"{key} AS k", "nullif(string(id % 7 DIV 3), '1') AS text", "id % 2 / 2 AS x"
    )
    assert_same_rows(
        ordering.add_row_ids_by_key(df, range_rows=200),
        to_pandas(ordering.add_row_ids(df)),
    )


def test_add_row_ids_by_key_shuffles_once(spark, capsys):
    ordering.add_row_ids_by_key(
        spark.range(1000).selectExpr("id", "string(id) AS wide"), range_rows=200
    ).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bExchange ", plan)) == 1 and "ExistingRDD" not in plan
