"""Deduplication, latest-record selection and comparison of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.sql import names, quote_identifier
from orderlens.operators.frames import (
    with_columns,
    aggregate_per_column,
    project,
    summarise,
)
from orderlens.operators.joins import fits_broadcast
from orderlens.operators.ordering import count_duplicates
from orderlens.sources.workspace import checkpointed


def one_per_key(frame: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping an arbitrary row. Spark also applies the limit map-side, before the shuffle."""
    row_number_expr = f"row_number() OVER (PARTITION BY {quote_identifier(key)} ORDER BY {quote_identifier(key)})"
    return (
        with_columns(frame, _place=row_number_expr).filter("_place = 1").drop("_place")
    )


def deduplicate_wide_rows(frame: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide rows like `one_per_key`. If the duplicate keys can be broadcast, only their rows are shuffled."""
    duplicate_keys_df = checkpointed(
        count_duplicates(project(frame, _key=quote_identifier(key)))
        .filter("copies > 1")
        .drop("copies")
    )
    if not fits_broadcast(duplicate_keys_df):
        return one_per_key(frame, key)
    join_condition = F.expr(f"{quote_identifier(key)} <=> _key")
    unique_df, duplicates_df = (
        frame.join(F.broadcast(duplicate_keys_df), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(one_per_key(duplicates_df, key))


def get_latest_records(
    frame: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the record with the highest version for each key, using partial aggregation before the shuffle."""
    non_key_columns = [name for name in frame.columns if name != key]
    latest_df = summarise(
        frame,
        [key],
        winner=f"max_by(struct({names(non_key_columns)}), struct({names(version_columns)}))",
    )
    return latest_df.selectExpr(quote_identifier(key), "winner.*")


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compare each numeric column of two tables on their shared keys. Both must have one row per key."""
    struct_expr = f"struct({names(columns)})"
    joined_df = project(old_df, key, before=struct_expr).join(
        project(new_df, key, after=struct_expr), key, "full"
    )
    is_matched = "before IS NOT NULL AND after IS NOT NULL"

    def build_agg_exprs(old_value: str, new_value: str) -> dict[str, str]:
        mismatch_count = f"count_if({is_matched} AND NOT {old_value} <=> {new_value})"
        return {
            "compared_lines": f"count_if({is_matched})",
            "only_old": "count_if(after IS NULL)",
            "only_new": "count_if(before IS NULL)",
            "differing_lines": mismatch_count,
            "max_gap": f"coalesce(max(double(abs({old_value} - {new_value}))), 0D)",
            "negative_old": f"count_if({is_matched} AND {old_value} < 0)",
            "negative_new": f"count_if({is_matched} AND {new_value} < 0)",
            "preserved": f"{mismatch_count} = 0",
        }

    return aggregate_per_column(
        joined_df,
        {
            name: build_agg_exprs(
                f"before.{quote_identifier(name)}", f"after.{quote_identifier(name)}"
            )
            for name in columns
        },
    )
