"""Chi-squared, ANOVA, Levene, Kruskal-Wallis and Welch tests with their effect sizes.

Each test reduces the rows to a few statistics per label in one aggregation. Many tests share a
single pass and are identified by key columns. Undefined statistics are null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlens.functions.distributions import chi_squared_tail, f_tail, t_two_sided
from orderlens.functions.numeric import (
    mean,
    ratio_or_zero,
    sample_skewness,
    sample_variance,
)
from orderlens.functions.significance import (
    COHENS_D_THRESHOLDS,
    CRAMERS_V_THRESHOLDS,
    ETA_SQUARED_THRESHOLDS,
    effect_label,
    is_significant,
)
from orderlens.functions.sql import quote_identifier, stack
from orderlens.operators.encoding import label_counts
from orderlens.operators.frames import (
    identity_exprs,
    with_columns,
    melt,
    name_series,
    project,
    stack_series,
    summarise,
)
from orderlens.operators.joins import join_lookup
from orderlens.operators.ordering import assign_range_partitions, add_running_totals
from orderlens.operators.quantiles import group_quantiles, value_counts
from orderlens.sources.workspace import checkpointed

MIN_EXPECTED_COUNT = 5

CONTINGENCY_KEYS = ("target_name", "column_name")


def target_counts(
    df: DataFrame, columns: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Count rows (`lines`) and `positives` for each 0/1 target, column and label."""
    counts_df = label_counts(
        df,
        columns,
        targets,
        **{target: f"sum({quote_identifier(target)})" for target in targets},
    )
    return melt(
        counts_df,
        identity_exprs(targets),
        ["target_name", "positives"],
        keep=["column_name", "label", "lines"],
    )


def contingency_cells(counts_df: DataFrame) -> DataFrame:
    """Compute `observed` and `expected` counts for each label and non-empty class, from `target_counts`."""
    table_window = f"OVER (PARTITION BY {', '.join(CONTINGENCY_KEYS)})"
    totals_df = with_columns(
        counts_df,
        n=f"sum(lines) {table_window}",
        all_positives=f"sum(positives) {table_window}",
    )
    class_exprs = [
        ("0L", "lines - positives", "n - all_positives"),
        ("1L", "positives", "all_positives"),
    ]
    cells_df = totals_df.selectExpr(
        "*", stack(["class_value", "observed", "class_lines"], class_exprs)
    ).filter("class_lines > 0")
    return project(
        cells_df,
        *CONTINGENCY_KEYS,
        "label",
        "class_value",
        "observed",
        expected="double(lines) * class_lines / n",
        below_five=f"expected < {MIN_EXPECTED_COUNT}",
    )


def chi_squared_tests(cells_df: DataFrame) -> DataFrame:
    """Run Pearson's test of independence on each `contingency_cells` table, with Yates's correction if 2 x 2."""
    num_classes = "(max(class_value) - min(class_value) + 1)"
    sums_df = summarise(
        cells_df,
        CONTINGENCY_KEYS,
        n="sum(observed)",
        df=f"(count(*) DIV {num_classes} - 1) * ({num_classes} - 1)",
        plain="sum(pow(observed - expected, 2) / expected)",
        corrected="sum(pow(greatest(abs(observed - expected) - 0.5D, 0D), 2) / expected)",
        min_expected="min(expected)",
        cells="count(*)",
        cells_below_five="count_if(below_five)",
    )
    results_df = with_columns(
        with_columns(
            sums_df, chi2="CASE WHEN df = 1 THEN corrected WHEN df > 1 THEN plain END"
        ).drop("plain", "corrected"),
        p_value=chi_squared_tail("chi2", "df"),
        cramers_v="sqrt(chi2 / n)",
    )
    return with_columns(
        results_df,
        reject=is_significant("p_value"),
        effect_label=effect_label("cramers_v", CRAMERS_V_THRESHOLDS),
    )


def one_way_anova(df: DataFrame, columns: Sequence[str], measure: str) -> DataFrame:
    """Run a one-way ANOVA of the measure for each column, grouping by that column's labels."""
    value_expr = quote_identifier(measure)
    sum_of_squares = f"coalesce({sample_variance(value_expr)}, 0D) * (count(*) - 1)"
    group_stats_df = label_counts(
        df.filter(f"{value_expr} IS NOT NULL"),
        columns,
        [measure],
        level=mean(value_expr),
        squares=sum_of_squares,
    )
    # Subtract the smallest group mean so that equal means give a sum of exactly 0 and large offsets cancel.
    column_window = "OVER (PARTITION BY column_name)"
    offsets_df = with_columns(
        group_stats_df, offset=f"level - min(level) {column_window}"
    )
    centred_df = with_columns(
        offsets_df,
        effect=f"offset - sum(lines * offset) {column_window} / sum(lines) {column_window}",
    )
    sums_df = summarise(
        centred_df,
        ["column_name"],
        n="sum(lines)",
        ss_between="sum(lines * effect * effect)",
        ss_within="sum(squares)",
        df_between="count(*) - 1",
        df_within="sum(lines) - count(*)",
    )
    stats_df = with_columns(
        sums_df,
        f_statistic="try_divide(try_divide(ss_between, df_between), try_divide(ss_within, df_within))",
        eta_squared=ratio_or_zero("ss_between", "ss_between + ss_within"),
    )
    return with_columns(
        stats_df,
        p_value=f_tail("f_statistic", "df_between", "df_within"),
        effect_label=effect_label("eta_squared", ETA_SQUARED_THRESHOLDS),
    )


def levene_test(df: DataFrame, group_column: str, measure: str) -> DataFrame:
    """Run the median-centred Levene (Brown-Forsythe) test for equal variances across groups."""
    medians_df = group_quantiles(
        value_counts(df, [group_column], measure), [group_column], {"median": 0.5}
    )
    median_bounds_df = checkpointed(
        project(medians_df, group_column, "median_below", "median_above")
    )
    value_expr = quote_identifier(measure)
    # Measure from the two middle values so that their own distances to the median are exactly equal.
    distance_to_bounds = (
        f"greatest(median_below - {value_expr}, {value_expr} - median_above)"
    )
    distances_df = project(
        join_lookup(
            project(df, group_column, measure),
            median_bounds_df,
            [group_column],
            spread_by=measure,
        ),
        group_column,
        distance=f"{distance_to_bounds} + (median_above - median_below) / 2",
    )
    return project(
        one_way_anova(distances_df, [group_column], "distance"),
        "n",
        "df_between",
        "df_within",
        w_statistic="f_statistic",
        p_value="p_value",
        variances_differ=is_significant("p_value"),
    )


def kruskal_wallis(df: DataFrame, group_column: str, measure: str) -> DataFrame:
    """Return each group's mean rank with the tie-corrected Kruskal-Wallis test over all groups.

    The statistic is n - 1 times the between-group fraction of the rank variance, a form that
    already includes the tie correction.
    """
    values_df = project(
        df, group_column, value=f"double({quote_identifier(measure)})"
    ).filter("value IS NOT NULL")
    counts_df = assign_range_partitions(
        summarise(values_df, [group_column, "value"], lines="count(*)"), [], "value"
    )
    ranked_df = with_columns(
        add_running_totals(counts_df, [], "value", ["lines"]),
        centred="lines_through - (lines_tied + lines_total) / 2",
    )
    group_stats_df = summarise(
        ranked_df,
        [group_column],
        lines="sum(lines)",
        n="min(lines_total)",
        shift="sum(lines * centred) / sum(lines)",
        squares="sum(lines * centred * centred)",
    )
    global_window = "OVER (PARTITION BY n)"
    overall_stats_df = with_columns(
        group_stats_df,
        df=f"count(*) {global_window} - 1",
        explained=f"try_divide(sum(lines * shift * shift) {global_window}, sum(squares) {global_window})",
    )
    results_df = with_columns(
        with_columns(
            overall_stats_df,
            h_statistic="IF(df > 0 AND n > df + 1, (n - 1) * explained, NULL)",
        ),
        p_value=chi_squared_tail("h_statistic", "df"),
    )
    return project(
        results_df,
        group_column,
        "lines",
        mean_rank="shift + (n + 1) / 2",
        df="df",
        h_statistic="h_statistic",
        p_value="p_value",
        reject=is_significant("p_value"),
        epsilon_squared="try_divide(h_statistic - df, n - df - 1)",
    )


def welch_tests(df: DataFrame, comparisons: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute per-class moments, Welch's t-test and Cohen's d for each (measure, 0/1 target) pair."""
    row_exprs = [
        (f"bigint({quote_identifier(target)})", f"double({quote_identifier(measure)})")
        for measure, target in comparisons
    ]
    moments = {
        "mean": mean("value"),
        "var": sample_variance("value"),
        "skew": sample_skewness("value"),
    }
    values_df = stack_series(df, ["class_value", "value"], row_exprs)
    class_stats_df = summarise(
        values_df, ["series", "class_value"], n="count(value)", **moments
    )
    pivoted_df = summarise(
        class_stats_df,
        ["series"],
        **{
            f"n{class_value}": f"sum(IF(class_value = {class_value}, n, 0))"
            for class_value in (1, 0)
        },
        **{
            f"{name}{class_value}": f"max(IF(class_value = {class_value}, {name}, NULL))"
            for name in moments
            for class_value in (1, 0)
        },
    )
    squared_se1 = "try_divide(var1, n1)"
    squared_se0 = "try_divide(var0, n0)"
    pooled_std = "sqrt(try_divide((n1 - 1) * var1 + (n0 - 1) * var0, n1 + n0 - 2))"
    dof_denominator = f"try_divide(pow({squared_se1}, 2), n1 - 1) + try_divide(pow({squared_se0}, 2), n0 - 1)"
    measures, targets = zip(*comparisons)
    stats_df = with_columns(
        name_series(pivoted_df, measure_name=measures, target_name=targets),
        t_statistic=f"try_divide(mean1 - mean0, sqrt({squared_se1} + {squared_se0}))",
        df=f"try_divide(pow({squared_se1} + {squared_se0}, 2), {dof_denominator})",
    )
    results_df = with_columns(
        stats_df,
        p_value=t_two_sided("t_statistic", "df"),
        cohens_d=f"IF({pooled_std} = 0, 0D, try_divide(mean1 - mean0, {pooled_std}))",
    )
    return with_columns(
        results_df, effect_label=effect_label("cohens_d", COHENS_D_THRESHOLDS)
    )
