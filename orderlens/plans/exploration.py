"""Exploratory data analysis: the source table for each chart, and a summary of key findings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens import schema
from orderlens.functions.dates import format_timestamp, format_year_month
from orderlens.functions.sql import is_in, literal, map_lookup, stack
from orderlens.operators import charts
from orderlens.operators.encoding import FREQUENCY_WINDOW, label_counts
from orderlens.operators.frames import (
    identity_exprs,
    with_columns,
    create_local_dataframe,
    melt,
    name_series,
    project,
    stack_series,
    summarise,
    union_all,
)
from orderlens.operators.hypothesis import target_counts
from orderlens.operators.moments import correlations, to_correlation_matrix
from orderlens.operators.profile import estimate_percentiles, summary_statistics
from orderlens.operators.quantiles import QUARTILES, group_quantiles, value_counts
from orderlens.operators.sampling import uniform_sample
from orderlens.plans.lines import (
    load_analysis_lines,
    stage_cleaned,
    apply_stateless_cleaning,
)
from orderlens.schema import (
    DISCOUNT_RATE,
    LINE_KEY,
    PRICE,
    PROFIT,
    QUANTITY,
    SALES,
    TARGETS,
)
from orderlens.session import run_concurrently
from orderlens.sources.tables import ResultFolder, read_cleaned, read_table

HISTOGRAM_BINS = 40
SCATTER_POINTS = 8000
TOP_CORRELATIONS = 5
APPROX_PERCENTILES = (5, 25, 50, 75, 95)

FOCUS_MEASURES = (
    SALES,
    PROFIT,
    "order_item_discount",
    DISCOUNT_RATE,
    "scheduled_days",
    QUANTITY,
)
HISTOGRAM_COLUMNS = (*FOCUS_MEASURES, "sales_log", "benefit_signed_log")
CORRELATION_COLUMNS = (
    *FOCUS_MEASURES,
    PRICE,
    "order_item_total",
    "latitude",
    "longitude",
    *TARGETS,
)
SCATTER_COLUMNS = (LINE_KEY, "customer_segment", DISCOUNT_RATE, PROFIT)
PROFIT_GROUPS = ("shipping_mode", "market", "customer_segment")
# Maps each grouping column to the target whose rate is charted.
RATE_CHARTS = {
    "shipping_mode": "late",
    "market": "late",
    "order_region": "late",
    "customer_segment": "loss",
}
MODE_DISPLAY_ORDER = ("First Class", "Second Class", "Same Day", "Standard Class")
# Measures plotted by target class. Scheduled days have few distinct values, so their curves use a wider bandwidth.
OVERLAYS = (
    ("scheduled_days", "late"),
    (DISCOUNT_RATE, "late"),
    (DISCOUNT_RATE, "loss"),
)
SCHEDULED_DAYS_SMOOTHING = 1.2
CLASS_COMPARISONS = ((PROFIT, "late"), *OVERLAYS)
CLASS_NAMES = {"late": ("on_time", "late"), "loss": ("not_loss", "loss")}

EDA_COLUMNS = (
    LINE_KEY,
    *HISTOGRAM_COLUMNS,
    *CORRELATION_COLUMNS,
    *schema.FULLY_ENCODED_COLUMNS,
    "order_date",
)

_GROUP_KEYS = ["series", "label"]


def measure_histograms(lines: DataFrame) -> DataFrame:
    """Compute histograms of the focus measures and both log transforms."""
    return charts.histograms(lines, identity_exprs(HISTOGRAM_COLUMNS), HISTOGRAM_BINS)


def label_frequencies(lines: DataFrame) -> DataFrame:
    """Count lines per label of the low-cardinality columns, ranked by frequency for bar charts."""
    return with_columns(
        label_counts(lines, schema.FULLY_ENCODED_COLUMNS),
        share="lines / sum(lines) OVER (PARTITION BY column_name)",
        position=f"bigint(row_number() OVER ({FREQUENCY_WINDOW}))",
    )


def correlation_heatmap(lines: DataFrame) -> DataFrame:
    """Compute the pairwise correlation matrix of the measures and targets."""
    return to_correlation_matrix(correlations(lines, CORRELATION_COLUMNS))


def select_top_correlations(matrix: DataFrame) -> DataFrame:
    """Select the columns with the highest absolute correlation with each target from the correlation matrix."""
    candidates = matrix.filter(
        f"{is_in('column_a', TARGETS)} AND column_a != column_b AND r IS NOT NULL"
    )
    rank_expr = "bigint(row_number() OVER (PARTITION BY column_a ORDER BY abs(r) DESC, column_b))"
    ranked = project(
        candidates,
        target_name="column_a",
        position=rank_expr,
        column_name="column_b",
        r="r",
    )
    return ranked.filter(f"position <= {TOP_CORRELATIONS}")


def group_rates(lines: DataFrame) -> DataFrame:
    """Compute and rank the charted target's rate per label. The four known shipping modes are always included."""
    keys = ["column_name", "label", "target_name"]
    is_charted = f"target_name = {map_lookup('column_name', RATE_CHARTS)}"
    counts = target_counts(lines, list(RATE_CHARTS), TARGETS).filter(is_charted)
    known_modes = create_local_dataframe(
        lines.sparkSession,
        "column_name string, label string, target_name string, lines bigint, positives bigint, display_order bigint",
        [
            ("shipping_mode", mode, "late", 0, 0, position)
            for position, mode in enumerate(MODE_DISPLAY_ORDER, start=1)
        ],
    )
    agg_exprs = {
        "lines": "sum(lines)",
        "positives": "sum(positives)",
        "rate": "try_divide(sum(positives), sum(lines))",
    }
    rates = summarise(
        union_all([counts, known_modes]),
        keys,
        **agg_exprs,
        display_order="max(display_order)",
    )
    rank_expr = (
        "bigint(row_number() OVER (PARTITION BY column_name ORDER BY rate DESC, label))"
    )
    return project(
        rates,
        *keys,
        *agg_exprs,
        position=f"IF(lines > 0, {rank_expr}, NULL)",
        display_order="display_order",
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Aggregate volume and target rates by calendar month of `order_time`, and flag the peak months."""
    monthly_stats = summarise(
        with_columns(lines, month="trunc(date(order_time), 'month')"),
        ["month"],
        lines="count(*)",
        late_rate="avg(late)",
        loss_rate="avg(loss)",
        first_order=format_timestamp("min(order_time)"),
        last_order=format_timestamp("max(order_time)"),
    )
    metrics_sql = ", ".join(name for name in monthly_stats.columns if name != "month")
    summary = summarise(
        monthly_stats,
        months=f"collect_list(struct({format_year_month('year(month)', 'month(month)')} AS order_period, {metrics_sql}, month))",
        busiest="min_by(month, struct(-lines, month))",
        most_late="min_by(month, struct(-late_rate, month))",
    )
    exploded = summary.selectExpr("inline(months)", "busiest", "most_late")
    flagged = with_columns(
        exploded, is_busiest="month = busiest", is_most_late="month = most_late"
    )
    return flagged.drop("month", "busiest", "most_late")


def box_plots(lines: DataFrame) -> DataFrame:
    """Compute box-plot statistics for profit by group, discount rate by loss, and three measures overall."""
    plot_specs = [
        *((PROFIT, column, column) for column in PROFIT_GROUPS),
        (PROFIT, "late", "IF(late = 1, 'Late', 'On time')"),
        (DISCOUNT_RATE, "loss", "IF(loss = 1, 'Loss', 'Not loss')"),
        *((measure, "all", "'all'") for measure in schema.PRESERVED_MEASURES),
    ]
    values = stack_series(
        lines,
        ["label", "value"],
        [(label, f"double({measure})") for measure, _, label in plot_specs],
    )
    statistics = charts.box_statistics(
        value_counts(values, _GROUP_KEYS, "value"), _GROUP_KEYS
    )
    measures, group_columns, _ = zip(*plot_specs)
    return name_series(statistics, measure_name=measures, group_column=group_columns)


def violin_plots(lines: DataFrame) -> DataFrame:
    """Estimate the density of profit over each group's observed range, and add the group's quartiles."""
    profits = stack_series(
        lines, ["label"], [[column] for column in PROFIT_GROUPS], keep=[PROFIT]
    )
    densities, quartiles = run_concurrently(
        lines.sparkSession,
        lambda: charts.density_curves(
            profits, _GROUP_KEYS, PROFIT, points=100, overhang=0
        ),
        lambda: group_quantiles(
            value_counts(profits, _GROUP_KEYS, PROFIT), _GROUP_KEYS, QUARTILES
        ),
    )
    return name_series(
        densities.join(project(quartiles, *_GROUP_KEYS, *QUARTILES), _GROUP_KEYS),
        group_column=PROFIT_GROUPS,
    )


def class_overlays(lines: DataFrame) -> DataFrame:
    """Estimate per-class density curves for each measure and target in `OVERLAYS`."""
    measures, targets = zip(*OVERLAYS)
    values = stack_series(
        lines,
        ["class_value", "value"],
        [(target, f"double({name})") for name, target in OVERLAYS],
    )
    smoothing = literal(
        [
            SCHEDULED_DAYS_SMOOTHING if name == "scheduled_days" else 1.0
            for name in measures
        ]
    )
    keys = ["series", "class_value"]
    densities = charts.density_curves(
        values, keys, "value", points=200, overhang=3, widen=f"{smoothing}[series]"
    )
    return name_series(densities, measure_name=measures, target_name=targets)


def scatter_sample(lines: DataFrame) -> DataFrame:
    """Return a deterministic uniform sample of lines for the discount vs. profit scatter plot."""
    return uniform_sample(project(lines, *SCATTER_COLUMNS), SCATTER_POINTS)


def summarise_findings(
    lines: DataFrame, rates: DataFrame, trend: DataFrame
) -> DataFrame:
    """Summarise the key findings: overall rates, class means, highest and lowest group rates, and peak months."""
    agg_exprs = {
        "lines": "double(count(*))",
        "late_rate": "avg(late)",
        "loss_rate": "avg(loss)",
    }
    for measure, target in CLASS_COMPARISONS:
        for class_value, class_name in enumerate(CLASS_NAMES[target]):
            agg_exprs[f"mean_{measure}_{class_name}"] = (
                f"avg(IF({target} = {class_value}, {measure}, NULL))"
            )
    overall = melt(
        summarise(lines, **agg_exprs), identity_exprs(agg_exprs), ["finding", "figure"]
    )

    columns = ["finding", "label", "figure"]
    extremes = summarise(
        with_columns(
            rates.filter("lines > 0"), chart="concat(target_name, '_', column_name)"
        ),
        ["chart"],
        top="min_by(struct(label, rate), struct(-rate, label))",
        bottom="min(struct(rate, label))",
    )
    extreme_exprs = [
        ("'highest_' || chart", "top.label", "top.rate"),
        ("'lowest_' || chart", "bottom.label", "bottom.rate"),
    ]
    peak_months = [
        project(
            trend.filter("is_busiest"),
            finding="'busiest_month'",
            label="order_period",
            figure="double(lines)",
        ),
        project(
            trend.filter("is_most_late"),
            finding="'highest_late_month'",
            label="order_period",
            figure="late_rate",
        ),
    ]
    return union_all(
        [extremes.selectExpr(stack(columns, extreme_exprs)), *peak_months, overall]
    )


def run_exploration(
    spark: SparkSession, cleaned_path: str, output_path: str
) -> DataFrame:
    """Write all chart tables for the cleaned lines, then write and return the findings."""
    results = ResultFolder.apart_from(spark, output_path, cleaned_path)
    lines = with_columns(
        read_cleaned(spark, cleaned_path, EDA_COLUMNS),
        order_time="CAST(order_date AS TIMESTAMP_NTZ)",
    )
    table_builders = {
        "box_plots": box_plots,
        "violins": violin_plots,
        "summary_statistics": partial(summary_statistics, columns=FOCUS_MEASURES),
        "class_overlays": class_overlays,
        "histograms": measure_histograms,
        "correlation_matrix": correlation_heatmap,
        "scatter_sample": scatter_sample,
        "label_frequencies": label_frequencies,
        "group_rates": group_rates,
        "monthly_trend": monthly_trend,
    }
    tables = results.write_all(
        {name: partial(builder, lines) for name, builder in table_builders.items()}
    )
    summary_builders = {
        "top_correlations": lambda: select_top_correlations(
            tables["correlation_matrix"]
        ),
        "findings": lambda: summarise_findings(
            lines, tables["group_rates"], tables["monthly_trend"]
        ),
    }
    return results.write_all(summary_builders)["findings"]


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis and return its findings."""
    return run_exploration(spark, *stage_cleaned(spark, data_dir, EDA_COLUMNS))


def numeric_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and moments of the six focus measures."""
    return summary_statistics(
        load_analysis_lines(spark, data_dir, FOCUS_MEASURES), FOCUS_MEASURES
    )


def approx_quantile_summary(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = APPROX_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the focus measures before imputation, by market and overall."""
    lines = apply_stateless_cleaning(
        read_table(spark, data_dir), [*FOCUS_MEASURES, "market"]
    )
    return estimate_percentiles(lines, FOCUS_MEASURES, "market", percents)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each focus measure and log transform."""
    return measure_histograms(load_analysis_lines(spark, data_dir, HISTOGRAM_COLUMNS))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per label for six categorical columns."""
    return label_frequencies(
        load_analysis_lines(spark, data_dir, schema.FULLY_ENCODED_COLUMNS)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among ten measures and both targets."""
    return correlation_heatmap(
        load_analysis_lines(spark, data_dir, CORRELATION_COLUMNS)
    )


def top_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five columns most strongly correlated with each target."""
    return select_top_correlations(correlation_matrix(spark, data_dir))


def target_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate by shipping mode, market and region, and the loss rate by segment."""
    return group_rates(load_analysis_lines(spark, data_dir, [*RATE_CHARTS, *TARGETS]))


def monthly_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line volume, late rate and loss rate by month."""
    return monthly_trend(load_analysis_lines(spark, data_dir, ["order_time", *TARGETS]))


def box_stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for profit, discount, sales and quantity."""
    return box_plots(
        load_analysis_lines(
            spark,
            data_dir,
            [*schema.PRESERVED_MEASURES, DISCOUNT_RATE, *PROFIT_GROUPS, *TARGETS],
        )
    )


def profit_violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate violin-plot densities of profit by shipping mode, market and segment."""
    return violin_plots(load_analysis_lines(spark, data_dir, [PROFIT, *PROFIT_GROUPS]))


def class_density_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate densities of scheduled days and discount rate by target class."""
    return class_overlays(
        load_analysis_lines(
            spark, data_dir, ["scheduled_days", DISCOUNT_RATE, *TARGETS]
        )
    )


def discount_profit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 8,000 lines for the discount vs. profit scatter plot."""
    return scatter_sample(load_analysis_lines(spark, data_dir, SCATTER_COLUMNS))
