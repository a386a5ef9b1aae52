"""Tests that jobs reading the same exported CSV files share a cache, so the files are parsed once."""

from orderlens.sources.tables import shared_csv_cache, read_cleaned
from tests.support import write_table

HEADER = "order_item_id,market,market_Europe,loss\n"


def test_csv_is_cached_inside_context_and_reparsed_after_exit(spark, tmp_path):
    (csv_path := tmp_path / "lines.csv").write_text(f"{HEADER}1,Europe,1,0\n")
    with shared_csv_cache(spark, str(tmp_path)):
        assert read_cleaned(spark, str(tmp_path), ["market"]).collect() == [("Europe",)]
        csv_path.write_text(f"{HEADER}2,Africa,0,1\n")
        assert read_cleaned(
            spark, str(tmp_path), ["order_item_id", "loss"]
        ).collect() == [(1, 0)]
    assert read_cleaned(spark, str(tmp_path), ["loss"]).collect() == [(1,)]
    assert read_cleaned(spark, str(tmp_path), ["market_Europe"]).collect() == [(0,)]


def test_read_cleaned_scans_shared_cache_directly(spark, tmp_path, capsys):
    (tmp_path / "lines.csv").write_text(f"{HEADER}1,Europe,1,0\n")
    with shared_csv_cache(spark, str(tmp_path)):
        read_cleaned(spark, str(tmp_path), ["market"]).explain()
    assert "InMemoryTableScan [market#" in capsys.readouterr().out
