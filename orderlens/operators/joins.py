"""Joins between a DataFrame with potentially skewed keys and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.sql import quote_identifier
from orderlens.operators.frames import with_columns, summarise
from orderlens.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20

_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether the DataFrame is small enough to broadcast, measured on the executors without collecting it."""
    row_count, size_bytes = df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return row_count <= max_rows and size_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add the lookup table's columns with an `inner` or `left` join on `join_keys`.

    Uses a broadcast join if the lookup is small and a salted join otherwise.
    The size check means the lookup is read twice, so persist it if it is expensive to compute.
    """
    if fits_broadcast(lookup_df, max_broadcast_rows):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, spread_by, how)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join to a large lookup table, using AQE skew handling if enabled and salting otherwise."""
    if all(df.sparkSession.conf.get(setting) == "true" for setting in _SKEW_SETTINGS):
        return df.join(lookup_df, list(join_keys))
    return salted_join(df, lookup_df, join_keys, spread_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an `inner` or `left` join, salted with a hash of `spread_by` to distribute each key across partitions.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    overhead. `df` is scanned twice, the first time only to find the salts of each key.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = with_columns(
        df, _salt=f"int(pmod(xxhash64({quote_identifier(spread_by)}), {num_salts}))"
    )
    key_salts_df = summarise(salted_df, join_keys, _salt="collect_set(_salt)")
    replicated_df = (
        lookup_df.hint("merge")
        .join(key_salts_df, list(join_keys))
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
