"""Aggregations for histograms, box plots and density curves."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from orderlens.functions.numeric import sample_variance
from orderlens.functions.sql import literal, quote_identifier
from orderlens.operators.frames import (
    with_columns,
    create_local_dataframe,
    melt,
    aggregate_per_column,
    project,
    summarise,
)
from orderlens.operators.joins import join_lookup
from orderlens.operators.profile import FENCE_TOLERANCE, tukey_fences
from orderlens.operators.quantiles import QUARTILES, group_quantiles
from orderlens.sources.workspace import checkpointed

# Values are binned into cells 1/64 of a bandwidth wide and replaced by the cell mean, which changes
# a kernel by less than 0.25%. Beyond nine bandwidths a kernel is below 3e-18 of its peak.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9


def histograms(df: DataFrame, values: Mapping[str, str], bins: int) -> DataFrame:
    """Count rows in equal-width bins between the min and max of each named expression, including empty bins.

    The last bin includes its upper edge. A constant value gets a range of width 1 centred on it.
    """
    min_max_exprs = {
        name: {"low": f"double(min({sql}))", "high": f"double(max({sql}))"}
        for name, sql in values.items()
    }
    bin_exprs = {name: "bigint(NULL)" for name in values}
    bin_rows = []
    for name, low, high in (
        aggregate_per_column(df, min_max_exprs).filter("low IS NOT NULL").collect()
    ):
        if low == high:
            low, high = low - 0.5, high + 0.5
        bin_index = f"floor((double({values[name]}) - {literal(low)}) * {bins} / {literal(high - low)})"
        bin_exprs[name] = f"IF({bin_index} >= {bins}, {bins - 1}, {bin_index})"
        edges = [low + i * (high - low) / bins for i in range(bins + 1)]
        bin_rows += [(name, i, edges[i], edges[i + 1], 0) for i in range(bins)]

    empty_bins_df = create_local_dataframe(
        df.sparkSession,
        "column_name string, bin bigint, bin_low double, bin_high double, lines bigint",
        bin_rows,
    )
    binned_df = with_columns(
        melt(df, bin_exprs, ["column_name", "bin"]).filter("bin IS NOT NULL"),
        lines="1L",
    )
    combined_df = binned_df.unionByName(
        empty_bins_df.coalesce(1), allowMissingColumns=True
    )
    return summarise(
        combined_df,
        ["column_name", "bin"],
        bin_low="max(bin_low)",
        bin_high="max(bin_high)",
        lines="sum(lines)",
    )


def box_statistics(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's quartiles, whiskers and outlier counts from its `value_counts`."""
    quartiles_df = checkpointed(
        project(group_quantiles(counts_df, keys, QUARTILES), *keys, *QUARTILES)
    )
    lower_fence, upper_fence = tukey_fences("q1", "q3")
    flagged_df = with_columns(
        join_lookup(counts_df, quartiles_df, keys, spread_by="value"),
        too_low=f"value < {lower_fence} - {literal(FENCE_TOLERANCE)}",
        too_high=f"value > {upper_fence} + {literal(FENCE_TOLERANCE)}",
        inside="IF(too_low OR too_high, NULL, value)",
    )
    return summarise(
        flagged_df,
        keys,
        lines="sum(lines)",
        **{name: f"min({name})" for name in QUARTILES},
        whisker_low="least(min(inside), min(q1))",
        whisker_high="greatest(max(inside), min(q3))",
        low_outliers="sum(IF(too_low, lines, 0))",
        high_outliers="sum(IF(too_high, lines, 0))",
    )


def density_curves(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    points: int,
    overhang: float,
    widen: str = "1D",
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid for each group with at least two distinct values.

    The bandwidth follows Scott's rule, multiplied by `widen`, a SQL expression over the keys. The grid
    extends `overhang` bandwidths beyond the group's min and max. Values are pre-aggregated into narrow
    cells, and each cell is exploded only to the grid points within its kernel radius.
    """
    values_df = project(
        df, *keys, value=f"double({quote_identifier(value_col)})"
    ).filter("value IS NOT NULL")
    stats_df = summarise(
        values_df,
        keys,
        lines="count(*)",
        low="min(value)",
        high="max(value)",
        bandwidth=f"({widen}) * sqrt({sample_variance('value')}) * pow(count(*), -0.2D)",
    ).filter("low < high")
    margin = f"{literal(overhang)} * bandwidth"
    grid_exprs = {
        "start": f"low - {margin}",
        "step": f"(high - low + 2 * {margin}) / {points - 1}",
    }
    curve_cols = ["lines", "bandwidth", *grid_exprs]
    grids_df = checkpointed(
        project(stats_df, *keys, "lines", "bandwidth", **grid_exprs)
    )
    joined_df = join_lookup(values_df, grids_df, keys, spread_by="value")

    passthrough_aggs = {name: f"min({name})" for name in curve_cols}
    binned_df = with_columns(
        joined_df, cell=f"floor((value - start) / bandwidth * {_CELLS_PER_BANDWIDTH})"
    )
    cells_df = summarise(
        binned_df,
        [*keys, "cell"],
        weight="count(*)",
        centre="avg(value - start)",
        **passthrough_aggs,
    )
    first_index = f"greatest(floor((centre - {_KERNEL_RADIUS} * bandwidth) / step), 0)"
    last_index = (
        f"least(ceil((centre + {_KERNEL_RADIUS} * bandwidth) / step), {points - 1})"
    )
    # Extend the cells at the group's minimum to the end of the grid, so points in a data gap still get a row.
    is_min_cell = f"cell <= {literal(overhang * _CELLS_PER_BANDWIDTH + 1)}"
    exploded_df = with_columns(
        cells_df,
        grid_index=f"explode(sequence({first_index}, IF({is_min_cell}, {points - 1}, {last_index})))",
    )
    kernel = "exp(-0.5D * pow((grid_index * step - centre) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    return summarise(
        exploded_df,
        [*keys, "grid_index"],
        x="min(start + grid_index * step)",
        density=f"sum(weight / lines * {kernel})",
        bandwidth="min(bandwidth)",
        lines="min(lines)",
    )
