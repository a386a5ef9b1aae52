"""Globally ordered running totals and row numbers, without shuffling a whole group to one task.

Rows are range-partitioned by the sort key. Each partition is summed or numbered independently,
then offset by the totals of the preceding partitions.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.sql import is_in, names, quote_identifier
from orderlens.operators.frames import (
    identity_exprs,
    with_columns,
    create_local_dataframe,
    project,
    summarise,
)
from orderlens.sources.workspace import checkpointed

COPIES_PER_BLOCK = 50_000
ROWS_PER_RANGE = 250_000

_MIN_ROWS_PER_RANGE = 10_000
# Number of low bits in `monotonically_increasing_id` that store a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Range-partition by `keys` and `order`, and add each row's partition ID as `_range`.

    Pre-aggregate ties first, as equal values share a partition. Spark samples the range boundaries,
    so the result is checkpointed to give every downstream use the same partitions.
    """
    partitioned_df = df.repartitionByRange(*map(quote_identifier, [*keys, order]))
    return checkpointed(with_columns(partitioned_df, _range="spark_partition_id()"))


def add_running_totals(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order: str,
    weights: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add three per-group sums for each weight column of a DataFrame from `assign_range_partitions`.

    `<weight>_through` is the running total including the current row and its ties, `<weight>_tied`
    sums only the tied rows, and `<weight>_total` is the group total.
    """
    direction = "DESC" if descending else "ASC"
    keyed_df = with_columns(
        partitioned_df, _group=f"struct({names(keys)})" if keys else "_range < 0"
    )
    join_keys = ["_range", "_group"]

    offset_window = f"PARTITION BY _group ORDER BY _range {direction}"
    local_window = (
        f"PARTITION BY _range, _group ORDER BY {quote_identifier(order)} {direction}"
    )
    offset_exprs = {}
    local_exprs = {}
    cumulative_exprs = {}
    for weight in weights:
        offset_exprs[f"{weight}_before"] = (
            f"sum({weight}) OVER ({offset_window}) - {weight}"
        )
        offset_exprs[f"{weight}_total"] = f"sum({weight}) OVER (PARTITION BY _group)"
        local_exprs[f"{weight}_local"] = f"sum({weight}) OVER ({local_window})"
        local_exprs[f"{weight}_tied"] = (
            f"sum({weight}) OVER ({local_window} RANGE CURRENT ROW)"
        )
        cumulative_exprs[f"{weight}_through"] = f"{weight}_before + {weight}_local"

    subtotals_df = summarise(
        keyed_df, join_keys, **{weight: f"sum({weight})" for weight in weights}
    )
    # The join reuses the window's partitioning, so both share a single shuffle.
    joined_df = with_columns(keyed_df, **local_exprs).join(
        project(subtotals_df, *join_keys, **offset_exprs).hint("shuffle_hash"),
        join_keys,
    )
    sum_columns = [
        f"{weight}_{suffix}" for weight in weights for suffix in ("tied", "total")
    ]
    return project(
        joined_df,
        *(name for name in partitioned_df.columns if name != "_range"),
        *sum_columns,
        **cumulative_exprs,
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return summarise(df, df.columns, copies="count(*)")


def expand_duplicates(counts_df: DataFrame, block: int = COPIES_PER_BLOCK) -> DataFrame:
    """Reverse `count_duplicates`, numbering the duplicates with a 1-based `copy_no`.

    Only rows with more than `block` copies are shuffled, to distribute their blocks across tasks.
    """
    skewed_df = _split_into_blocks(counts_df.filter(f"copies > {block}"), block)
    repartitioned_df = skewed_df.repartition(
        F.expr(f"xxhash64({names(skewed_df.columns)})")
    )
    return _expand_blocks(
        _split_into_blocks(counts_df.filter(f"copies <= {block}"), block).union(
            repartitioned_df
        ),
        block,
    )


def add_row_ids(df: DataFrame) -> DataFrame:
    """Add a consecutive 0-based `row_id`, ordered by all columns, and a `copy_no` that numbers duplicates.

    IDs depend only on row contents, not on storage layout or read order. This takes two shuffles:
    one to count duplicates, and one to range-partition the rows before the duplicates are expanded.
    """
    sort_columns = [*map(quote_identifier, df.columns), "_first"]
    blocks_df = _split_into_blocks(count_duplicates(df), COPIES_PER_BLOCK)
    sorted_df = _expand_blocks(
        blocks_df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        COPIES_PER_BLOCK,
    )
    row_offset_expr = f"monotonically_increasing_id() & {2**_ROW_OFFSET_BITS - 1}"
    indexed_df = checkpointed(
        with_columns(sorted_df, _range="spark_partition_id()", _place=row_offset_expr)
    )

    partition_sizes = dict(
        sorted(summarise(indexed_df, ["_range"], size="count(*)").collect())
    )
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    partition_offsets_df = create_local_dataframe(
        df.sparkSession, "_range int, _start bigint", offsets
    )
    joined_df = indexed_df.join(F.broadcast(partition_offsets_df), "_range")
    return project(joined_df, *df.columns, "copy_no", row_id="_start + _place")


def add_row_ids_by_key(df: DataFrame, range_rows: int = ROWS_PER_RANGE) -> DataFrame:
    """Add the same IDs as `add_row_ids`, optimised for wide rows that have a leading integer key and are read once.

    Range boundaries and sizes use only the key, so rows are shuffled once and not checkpointed.
    Only skewed ranges fall back to `add_row_ids`, which distributes a hot key across tasks.
    """
    spark, (key, dtype) = df.sparkSession, df.dtypes[0]
    row_count, non_null_count = summarise(
        df, rows="count(*)", keyed=f"count({quote_identifier(key)})"
    ).first()
    if dtype not in ("int", "bigint") or not non_null_count:
        return add_row_ids(df)
    # Adding zero normalises -0.0 to 0.0, matching the behaviour of grouping.
    normalised_floats = {
        name: f"{quote_identifier(name)} + {dtype}(0)"
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    keyed_df = project(
        df,
        **identity_exprs(df.columns) | normalised_floats,
        _key=f"double({quote_identifier(key)})",
    )
    num_ranges = max(
        round(row_count / range_rows),
        min(row_count // _MIN_ROWS_PER_RANGE, spark.sparkContext.defaultParallelism),
        1,
    )
    boundaries = sorted(
        set(
            keyed_df.approxQuantile(
                "_key",
                [step / num_ranges for step in range(num_ranges)],
                0.05 / num_ranges,
            )
        )
    )
    bucketed_df = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_key", outputCol="_bucket"
    ).transform(keyed_df)
    ranged_df = project(
        bucketed_df, *df.columns, _piece="greatest(int(_bucket) - 1, 0)"
    )

    range_sizes = dict(
        sorted(summarise(ranged_df, ["_piece"], size="count(*)").collect())
    )
    skewed_ranges = {
        range_id: size
        for range_id, size in range_sizes.items()
        if size > 2 * range_rows
    }
    offsets = dict(zip(range_sizes, accumulate(range_sizes.values(), initial=0)))
    for range_id, preceding_skewed_rows in zip(
        skewed_ranges, accumulate(skewed_ranges.values(), initial=0)
    ):
        offsets[range_id] -= preceding_skewed_rows

    local_window = f"OVER (PARTITION BY _piece ORDER BY {names(df.columns)})"
    is_skewed = is_in("_piece", skewed_ranges)
    repartitioned_df = ranged_df.filter(f"NOT {is_skewed}").repartitionById(
        len(boundaries), "_piece"
    )
    id_exprs = {
        "copy_no": f"1L + row_number() {local_window} - rank() {local_window}",
        "row_id": f"row_number() {local_window} - 1L",
    }
    indexed_df = with_columns(repartitioned_df, **id_exprs)
    if skewed_ranges:
        indexed_df = indexed_df.unionByName(add_row_ids(ranged_df.filter(is_skewed)))
    joined_df = indexed_df.join(
        F.broadcast(
            create_local_dataframe(spark, "_piece int, _start bigint", offsets.items())
        ),
        "_piece",
    )
    return project(joined_df, *df.columns, "copy_no", row_id="_start + row_id")


def _split_into_blocks(counts_df: DataFrame, block: int) -> DataFrame:
    return with_columns(counts_df, _first=f"explode(sequence(1L, copies, {block}L))")


def _expand_blocks(blocks_df: DataFrame, block: int) -> DataFrame:
    expanded_df = with_columns(
        blocks_df,
        copy_no=f"explode(sequence(_first, least(_first + {block - 1}, copies)))",
    )
    return expanded_df.drop("copies", "_first")
