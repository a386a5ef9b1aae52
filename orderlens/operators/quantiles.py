"""Exact quantiles, interpolated linearly at position p * (n - 1).

Spark's built-in exact `percentile` gathers all of a group's distinct values in one task. This module
avoids that with iterative histogram refinement for a few ungrouped columns, and with running totals
over value counts for any number of groups.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlens.functions.sql import literal, quote_identifier, stack
from orderlens.operators.frames import with_columns, project, summarise
from orderlens.operators.ordering import assign_range_partitions, add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_BINS_PER_DOUBLING = 32
_BINS_PER_REFINEMENT = 4096
_MIN_EXPONENT = -1075
_SKETCH_SHARDS = 256
_SKETCH_ACCURACY = 4000
_SKETCH_POINTS = 1000


class _Bin(NamedTuple):
    """A histogram bin covering a column's values from `low` to `high`. `first_rank` counts the values below it."""

    column: str
    first_rank: int
    size: int
    low: float
    high: float


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column, ignoring nulls. Quantiles are None for a column with no values.

    The first pass counts values in logarithmic bins. Later passes subdivide the bins that contain a
    target rank until each has one distinct value. Only bin counts are shuffled and collected, and
    amounts in cents take two passes regardless of row count.
    """
    root_bins = [_Bin(column, 0, 0, -math.inf, math.inf) for column in columns]
    histograms = _split_bins(df, root_bins)
    counts = {
        parent_bin.column: sum(sub_bin.size for sub_bin in sub_bins)
        for parent_bin, sub_bins in histograms.items()
    }
    bins_by_rank = {
        (parent_bin.column, rank): parent_bin
        for parent_bin in histograms
        for probability in probabilities
        for rank in _bounding_ranks(probability, counts[parent_bin.column])
    }
    while histograms:
        for (column, rank), rank_bin in bins_by_rank.items():
            if sub_bins := histograms.get(rank_bin):
                bins_by_rank[column, rank] = sub_bins[
                    bisect_right(sub_bins, rank, key=lambda sub_bin: sub_bin.first_rank)
                    - 1
                ]
        histograms = _split_bins(
            df,
            sorted(
                {
                    rank_bin
                    for rank_bin in bins_by_rank.values()
                    if rank_bin.low < rank_bin.high
                }
            ),
        )

    def interpolate_quantile(column: str, probability: float) -> float | None:
        if column not in counts:
            return None
        lower, upper = (
            bins_by_rank[column, rank].low
            for rank in _bounding_ranks(probability, counts[column])
        )
        fraction = probability * (counts[column] - 1) % 1
        return lower if lower == upper else lower * (1 - fraction) + upper * fraction

    return {
        column: [
            interpolate_quantile(column, probability) for probability in probabilities
        ]
        for column in columns
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column."""
    return {
        column: median
        for column, (median,) in column_quantiles(df, columns, [0.5]).items()
    }


def value_counts(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Count rows (`lines`) per group and distinct non-null `value`. The result is range-partitioned and checkpointed."""
    values_df = project(
        df, *keys, value=f"double({quote_identifier(value_column)})"
    ).filter("value IS NOT NULL")
    return assign_range_partitions(
        summarise(values_df, [*keys, "value"], lines="count(*)"), keys, "value"
    )


def group_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's row count (`lines`) and named quantiles from the output of `value_counts`.

    `<name>_below` and `<name>_above` are the two values that a quantile is interpolated between.
    """
    neighbour_exprs, quantile_exprs = {}, {}
    for name, probability in probabilities.items():
        neighbour_exprs |= _neighbour_exprs(
            name, f"{literal(probability)} * (lines_total - 1)"
        )
        quantile_exprs[name] = _interpolation_expr(
            name, f"{literal(probability)} * (lines - 1)"
        )
    cumulative_df = add_running_totals(counts_df, keys, "value", ["lines"])
    return with_columns(
        summarise(cumulative_df, keys, lines="sum(lines)", **neighbour_exprs),
        **quantile_exprs,
    )


def quantile_grid(
    counts_df: DataFrame, keys: Sequence[str], num_steps: int
) -> DataFrame:
    """Compute each group's `quantile` at `step / num_steps` for every `step` from 1 to `num_steps - 1`.

    Each distinct value is a candidate only for the steps whose position is within one rank of it.
    """
    steps_per_rank = f"({num_steps} / greatest(lines_total - 1, 1))"
    step_ranges_df = with_columns(
        add_running_totals(counts_df, keys, "value", ["lines"]),
        first_step=f"greatest(ceil((lines_through - lines - 1) * {steps_per_rank}), 1)",
        last_step=f"least(floor(lines_through * {steps_per_rank}), {num_steps - 1})",
    ).filter("first_step <= last_step")
    candidates_df = with_columns(
        step_ranges_df, step="explode(sequence(first_step, last_step))"
    )
    position = f"step * (lines_total - 1) / {num_steps}"
    neighbours_df = summarise(
        candidates_df,
        [*keys, "step"],
        place=f"min({position})",
        **_neighbour_exprs("quantile", position),
    )
    return project(
        neighbours_df, *keys, "step", quantile=_interpolation_expr("quantile", "place")
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute each group's count `n` and approximate `quantiles` without sorting. Rank error is at most `0.00075 n`.

    Sketches are merged in two stages, so no single task merges them all. Each shard of partitions is
    reduced to evenly spaced quantile points, then the points from all shards are weighted and ranked.
    """
    sketch_probabilities = literal(
        [(index + 0.5) / _SKETCH_POINTS for index in range(_SKETCH_POINTS)]
    )
    sharded_df = project(
        df,
        *keys,
        value=f"double({quote_identifier(value_column)})",
        _shard=f"spark_partition_id() % {_SKETCH_SHARDS}",
    )
    sketch_expr = (
        f"percentile_approx(value, {sketch_probabilities}, {_SKETCH_ACCURACY})"
    )
    sketches_df = summarise(
        sharded_df, [*keys, "_shard"], weight="count(value)", points=sketch_expr
    )
    points_df = project(sketches_df, *keys, "weight", point="explode(points)")
    quantiles_expr = f"percentile(point, {literal(probabilities)}, weight)"
    return summarise(
        points_df, keys, n=f"sum(weight) DIV {_SKETCH_POINTS}", quantiles=quantiles_expr
    )


def _neighbour_exprs(name: str, position: str) -> dict[str, str]:
    return {
        f"{name}_below": f"min(IF(lines_through > floor({position}), value, NULL))",
        f"{name}_above": f"min(IF(lines_through > ceil({position}), value, NULL))",
    }


def _interpolation_expr(name: str, position: str) -> str:
    lower = f"{name}_below"
    upper = f"{name}_above"
    fraction = f"(({position}) % 1)"
    return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def _bounding_ranks(probability: float, count: int) -> tuple[int, int]:
    position = probability * (count - 1)
    return math.floor(position), math.ceil(position)


def _split_bins(df: DataFrame, parent_bins: Sequence[_Bin]) -> dict[_Bin, list[_Bin]]:
    """Split each bin into its non-empty sub-bins, in ascending order, using a single scan."""
    if not parent_bins:
        return {}
    stack_rows = [
        (
            str(index),
            f"double({quote_identifier(parent_bin.column)})",
            _sub_bin_expr(parent_bin),
        )
        for index, parent_bin in enumerate(parent_bins)
    ]
    binned_df = df.selectExpr(stack(["span", "value", "bin"], stack_rows)).filter(
        "bin IS NOT NULL"
    )
    counts_df = summarise(
        binned_df, ["span", "bin"], size="count(*)", low="min(value)", high="max(value)"
    )
    histograms = defaultdict(list)
    for index, _, size, low, high in sorted(counts_df.collect()):
        parent_bin = parent_bins[index]
        sub_bins = histograms[parent_bin]
        first_rank = (
            sub_bins[-1].first_rank + sub_bins[-1].size
            if sub_bins
            else parent_bin.first_rank
        )
        sub_bins.append(_Bin(parent_bin.column, first_rank, size, low, high))
    return dict(histograms)


def _sub_bin_expr(parent_bin: _Bin) -> str:
    """Return a SQL expression for the sub-bin index: non-decreasing in the value, and null outside the parent bin."""
    value = f"double({quote_identifier(parent_bin.column)})"
    low = literal(parent_bin.low)
    high = literal(parent_bin.high)
    if math.isinf(parent_bin.low):
        magnitude = (
            f"floor((log2(abs({value})) - ({_MIN_EXPONENT})) * {_BINS_PER_DOUBLING})"
        )
        bin_index = f"IF({value} = 0, 0L, bigint(signum({value})) * {magnitude})"
    else:
        bin_index = (
            f"floor(({value} - {low}) / ({high} - {low}) * {_BINS_PER_REFINEMENT})"
        )
    return f"CASE WHEN {value} >= {low} AND {value} <= {high} THEN {bin_index} END"
