"""Tests for deduplicating wide rows."""

import pytest

from orderlens.operators import versions


@pytest.mark.parametrize(("fits", "moved"), [(True, 20), (False, 1000)])
def test_shuffles_only_duplicate_key_rows_when_keys_fit_broadcast(
    spark, monkeypatch, fits, moved
):
    shuffled_row_counts = []
    original_one_per_key = versions.one_per_key
    monkeypatch.setattr(
        versions,
        "one_per_key",
        lambda input_df, key: shuffled_row_counts.append(input_df.count())
        or original_one_per_key(input_df, key),
    )
    monkeypatch.setattr(versions, "fits_broadcast", lambda _: fits)
    df = spark.range(1000).selectExpr(
        "nullif(id % 990, 4) AS k", "string(id % 990) AS text"
    )
    deduplicated_rows = versions.deduplicate_wide_rows(df, "k").collect()
    assert (
        len(deduplicated_rows) == 990
        and set(deduplicated_rows) == set(df.collect())
        and shuffled_row_counts == [moved]
    )
