"""Profile a raw extract and report how cleaning would change it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens import schema
from orderlens.functions.dates import parse_timestamp
from orderlens.functions.numeric import sample_skewness
from orderlens.functions.sql import literal, map_lookup, quote_identifier, stack
from orderlens.functions.text import UNKNOWN, coalesce_unknown, strip_whitespace
from orderlens.operators import profile
from orderlens.operators.duplicates import (
    compare_columns,
    duplicate_columns,
    duplicate_rows,
)
from orderlens.operators.encoding import encoding_summary, label_counts
from orderlens.operators.frames import (
    with_columns,
    create_local_dataframe,
    aggregate_per_column,
    project,
    summarise,
    union_all,
)
from orderlens.operators.hypothesis import target_counts
from orderlens.operators.moments import correlations
from orderlens.operators.quantiles import column_medians
from orderlens.plans.cleaning import SKEW_LIMIT, TEXT_COLUMNS, drop_listed
from orderlens.plans.ingestion import LINEAGE_COLUMNS, audit_headers
from orderlens.plans.lines import impute_medians, apply_stateless_cleaning
from orderlens.schema import (
    KEPT_COLUMNS,
    LINE_KEY,
    PRESERVED_MEASURES,
    PRICE,
    PROFIT,
    QUANTITY,
    SALES,
    TARGETS,
)
from orderlens.session import run_concurrently
from orderlens.sources.tables import (
    ResultFolder,
    open_raw,
    read_stored_table,
    read_table,
    require_columns,
    table_path,
)
from orderlens.sources.workspace import new_run_folder, results_folder

HIGH_CORRELATION = 0.95
LEAKAGE_ACCURACY_THRESHOLD = 0.9

# Column pairs that are expected to be equal in every row.
IDENTITY_PAIRS = (
    (PROFIT, "order_profit_per_order"),
    ("sales_per_customer", "order_item_total"),
    (PRICE, "product_price"),
    ("customer_id", "order_customer_id"),
    ("category_id", "product_category_id"),
    ("product_card_id", "order_item_cardprod_id"),
)
DATE_PARTS = ("order_year", "order_month", "order_weekday")
# Columns that the duplicate scan never proposes to drop.
PROTECTED_COLUMNS = (
    "scheduled_days",
    PROFIT,
    "late_delivery_risk",
    PRICE,
    QUANTITY,
    SALES,
    "order_item_total",
    *DATE_PARTS,
)
POST_ORDER_COLUMNS = ("order_status", "delivery_status", "days_for_shipping_real")
LOG_COLUMN_NAMES = {
    SALES: "sales_log",
    PROFIT: "benefit_signed_log",
    QUANTITY: "quantity_log",
}

_PAIR_LABEL_EXPR = "left_column || '/' || right_column"
# Finding kind -> (source report, filter condition, subject expression, figure expression).
FINDING_RULES = {
    "fact": ("fact_checks", "verdict = 'DISCREPANCY'", "string(fact_id)", "actual"),
    "header": ("header_audit", "NOT exact_match", "file_name", "records"),
    "nulls": ("column_profile", "null_rows > 0", "column_name", "null_rows"),
    "duplicate_rows": (
        "duplicate_rows",
        "duplicate_rows > 0",
        "scope",
        "duplicate_rows",
    ),
    "unequal_pair": (
        "identity_pairs",
        "NOT identical",
        _PAIR_LABEL_EXPR,
        "differing_rows",
    ),
    "duplicate_columns": ("identical_measures", "TRUE", _PAIR_LABEL_EXPR, "NULL"),
    "collinear": ("collinear_measures", "TRUE", _PAIR_LABEL_EXPR, "r"),
    "outliers": ("outliers", "outliers > 0", "column_name", "outliers"),
    "padding": ("padded_labels", "TRUE", "column_name", "lines"),
    "other_collision": ("encoding_coverage", "other_collision", "column_name", "NULL"),
}

_LABEL_COLUMNS = [
    name
    for name in KEPT_COLUMNS
    if schema.ORDER_LINES[name] == "string" and name != "order_date"
]
_NON_MEASURE_COLUMNS = {LINE_KEY, *schema.DROP_REASONS}
_MEASURES = [
    name
    for name, dtype in schema.ORDER_LINES.items()
    if dtype != "string" and name not in _NON_MEASURE_COLUMNS
]


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return each column's position, type class, null count and exact distinct count."""
    type_classes = [profile.classify_type(dtype) for _, dtype in raw.dtypes]
    return project(
        profile.count_distinct_values(raw),
        "column_name",
        position=f"array_position({literal(raw.columns)}, column_name)",
        type_class=f"element_at({literal(type_classes)}, int(position))",
        total_rows="total_rows",
        null_rows="null_rows",
        null_pct="100D * null_rows / total_rows",
        distinct_values="distinct_values",
    )


def audit_dropped_columns(raw: DataFrame) -> DataFrame:
    """Report each dropped column's drop reason, populated row count and constant flag, without exposing its values."""
    column_stats = profile.detect_constant_columns(
        project(raw, *(name for name in schema.DROP_REASONS if name in raw.columns))
    )
    drop_group_expr = map_lookup("column_name", schema.DROP_REASONS)
    return project(
        column_stats,
        "column_name",
        drop_group=drop_group_expr,
        filled_rows="filled_rows",
        is_constant="is_constant",
    )


def count_duplicates_by_scope(raw: DataFrame) -> DataFrame:
    """Count duplicate rows in the raw data, and again after dropping identifiers and imputing nulls."""
    unimputed = apply_stateless_cleaning(
        raw, ["order_time" if name == "order_date" else name for name in KEPT_COLUMNS]
    )
    cleaned = impute_medians(unimputed, column_medians(raw, schema.OPTIONAL_MEASURES))
    scopes = {"raw": raw, "cleaned": cleaned.drop(LINE_KEY)}
    return union_all(
        duplicate_rows(df).selectExpr(f"'{scope}' AS scope", "*")
        for scope, df in scopes.items()
    )


def find_identical_measures(raw: DataFrame) -> DataFrame:
    """Return every pair of identical numeric columns and which of the two can be dropped."""
    pairs = duplicate_columns(_unimputed_measures(raw), PROTECTED_COLUMNS)
    return create_local_dataframe(
        raw.sparkSession,
        "left_column string, right_column string, dropped_column string, max_gap double",
        pairs,
    )


def find_collinear_measures(
    raw: DataFrame, limit: float = HIGH_CORRELATION
) -> DataFrame:
    """Return pairs of retained numeric columns whose absolute correlation exceeds `limit`, strongest first."""
    measures = _unimputed_measures(raw).drop(*schema.DUPLICATE_COLUMNS)
    pairs = correlations(measures, measures.columns)
    collinear_pairs = pairs.filter(
        f"left_column != right_column AND abs(r) > {literal(limit)}"
    )
    ranked = sorted(
        collinear_pairs.collect(),
        key=lambda pair: (-abs(pair.r), pair.left_column, pair.right_column),
    )
    output_schema = "left_column string, right_column string, pair_rows bigint, r double, position bigint"
    return create_local_dataframe(
        raw.sparkSession,
        output_schema,
        [(*pair, rank) for rank, pair in enumerate(ranked, start=1)],
    )


def summarise_imputation(raw: DataFrame) -> DataFrame:
    """Report the retained columns that contain nulls and the placeholder or median used to impute each."""
    (row_count, null_counts), medians = run_concurrently(
        raw.sparkSession,
        lambda: profile.count_nulls(project(raw, *KEPT_COLUMNS)),
        lambda: column_medians(raw, schema.OPTIONAL_MEASURES),
    )
    numeric_columns = [name for name in null_counts if name not in TEXT_COLUMNS]
    medians |= column_medians(
        raw, [name for name in numeric_columns if name not in medians]
    )
    return create_local_dataframe(
        raw.sparkSession,
        "column_name string, filled_rows bigint, filled_pct double, fill_text string, fill_number double",
        [
            (
                name,
                null_count,
                100 * null_count / row_count,
                None if name in numeric_columns else UNKNOWN,
                medians.get(name),
            )
            for name, null_count in null_counts.items()
        ],
    )


def measure_skew_reduction(raw: DataFrame) -> DataFrame:
    """Report skewness before and after each log transform, and whether cleaning adds the log column."""
    agg_exprs = {
        source: {
            "new_column": literal(log_column),
            "skew_before": sample_skewness(source),
            "skew_after": sample_skewness(log_column),
        }
        for source, log_column in LOG_COLUMN_NAMES.items()
    }
    skew_stats = aggregate_per_column(
        apply_stateless_cleaning(raw, [*LOG_COLUMN_NAMES, *LOG_COLUMN_NAMES.values()]),
        agg_exprs,
    )
    return with_columns(
        skew_stats.withColumnRenamed("column_name", "source_column"),
        added=f"source_column != '{QUANTITY}' OR (abs(skew_before) > {literal(SKEW_LIMIT)}) IS TRUE",
        helped="(abs(skew_after) < abs(skew_before)) IS TRUE",
    )


def find_padded_labels(raw: DataFrame) -> DataFrame:
    """Return the labels that have leading or trailing whitespace."""
    counts = label_counts(raw, _LABEL_COLUMNS)
    # Referencing the count prevents predicate pushdown below the aggregation, so each label is stripped only once.
    stripped_expr = strip_whitespace("IF(lines > 0, label, NULL)")
    return project(
        counts, "column_name", "label", stripped_label=stripped_expr, lines="lines"
    ).filter("stripped_label != label")


def encoding_coverage(raw: DataFrame) -> DataFrame:
    """Report the labels that encoding retains in each column and the share of rows they cover."""
    labels = apply_stateless_cleaning(
        raw, [*schema.FULLY_ENCODED_COLUMNS, *schema.TOP_N_ENCODED_COLUMNS]
    )
    return encoding_summary(
        labels, schema.FULLY_ENCODED_COLUMNS, schema.TOP_N_ENCODED_COLUMNS
    )


def class_balance(raw: DataFrame) -> DataFrame:
    """Return the row count, percentage and zero-profit row count for each class of each target."""
    agg_exprs, stack_rows = {"total": "count(*)"}, []
    for target in TARGETS:
        for value in (0, 1):
            count_column = f"{target}_{value}"
            zero_profit_column = f"{target}_{value}_even"
            agg_exprs |= {
                count_column: f"count_if({target} = {value})",
                zero_profit_column: f"count_if({target} = {value} AND {PROFIT} = 0)",
            }
            stack_rows.append(
                (
                    literal(target),
                    literal(value),
                    count_column,
                    f"try_divide(100D * {count_column}, total)",
                    zero_profit_column,
                )
            )
    counts = summarise(apply_stateless_cleaning(raw, [*TARGETS, PROFIT]), **agg_exprs)
    return counts.selectExpr(
        stack(
            ["target_name", "class_value", "lines", "pct", "zero_profit_lines"],
            stack_rows,
        )
    )


def detect_late_target_leakage(raw: DataFrame) -> DataFrame:
    """Flag target leakage by measuring how well each post-order column predicts late delivery on its own."""
    label_exprs = {
        name: coalesce_unknown(f"string({name})") for name in POST_ORDER_COLUMNS
    }
    counts = target_counts(
        project(
            apply_stateless_cleaning(raw, [*label_exprs, "late"]), "late", **label_exprs
        ),
        POST_ORDER_COLUMNS,
        ["late"],
    )
    window = "OVER (PARTITION BY column_name)"
    rates = project(
        counts,
        "column_name",
        "label",
        "lines",
        late_lines="positives",
        late_rate="positives / lines",
        pure="positives IN (0, lines)",
        column_accuracy=f"sum(greatest(positives, lines - positives)) {window} / sum(lines) {window}",
    )
    return with_columns(
        rates, suspect=f"column_accuracy > {literal(LEAKAGE_ACCURACY_THRESHOLD)}"
    )


def check_facts(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each stated fact with its actual value in the extract. Discrepancies are reported, not raised."""
    date_template = "double(date_format(date({}(order_time)), 'yyyyMMdd'))"
    pct_conditions = {
        "late_pct": "late_delivery_risk = 1",
        "loss_pct": f"{PROFIT} < 0",
        "zero_profit_pct": f"{PROFIT} = 0",
    }
    metrics_df = summarise(
        with_columns(raw, order_time=parse_timestamp("order_date")),
        rows="count(*)",
        **{
            name: f"try_divide(100D * count_if({condition}), count(*))"
            for name, condition in pct_conditions.items()
        },
        first_day=date_template.format("min"),
        last_day=date_template.format("max"),
        nulls=f"array({', '.join(f'count(*) - count({quote_identifier(name)})' for name in raw.columns)})",
    )
    metrics_row, duplicates_row = run_concurrently(
        raw.sparkSession, metrics_df.first, duplicate_rows(raw).first
    )
    table_metrics = metrics_row.asDict() | {
        "duplicate_rows": duplicates_row.duplicate_rows
    }
    null_count_expr = map_lookup(
        "column_name", dict(zip(raw.columns, table_metrics.pop("nulls")))
    )
    actual_expr = (
        f"CASE measure_name WHEN 'null_rows' THEN {null_count_expr} "
        f"WHEN 'null_pct' THEN try_divide(100D * {null_count_expr}, {literal(table_metrics['rows'])}) "
        f"ELSE {map_lookup('measure_name', table_metrics)} END"
    )
    comparison = project(
        facts,
        "fact_id",
        "measure_name",
        "column_name",
        "claimed",
        "slack",
        actual=f"double({actual_expr})",
    )
    return with_columns(
        comparison, verdict="IF(abs(actual - claimed) <= slack, 'PASS', 'DISCREPANCY')"
    ).drop("slack")


def list_findings(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the discrepancies and warnings in the given reports, one row per `kind` and `subject`."""
    findings = union_all(
        project(
            reports[report].filter(condition),
            kind=literal(kind),
            subject=subject_expr,
            figure=f"double({figure_expr})",
        )
        for kind, (
            report,
            condition,
            subject_expr,
            figure_expr,
        ) in FINDING_RULES.items()
        if report in reports
    )
    return summarise(findings, ["kind", "subject"], figure="sum(figure)")


def run_profiling(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    facts_path: str | None = None,
    records_path: str | None = None,
) -> DataFrame:
    """Write all profiling reports for a raw extract, then write and return the findings. Findings never fail the job.

    Stated facts and source file headers are also checked if their paths are given.
    """
    results = ResultFolder.apart_from(
        spark, output_path, *filter(None, (raw_path, facts_path, records_path))
    )
    report_builders = {
        "column_profile": profile_columns,
        "dropped_columns": audit_dropped_columns,
        "duplicate_rows": count_duplicates_by_scope,
        "identity_pairs": partial(compare_columns, pairs=IDENTITY_PAIRS),
        "identical_measures": find_identical_measures,
        "collinear_measures": find_collinear_measures,
        "null_fills": summarise_imputation,
        "skew_reduction": measure_skew_reduction,
        "outliers": partial(profile.outlier_report, columns=PRESERVED_MEASURES),
        "padded_labels": find_padded_labels,
        "encoding_coverage": encoding_coverage,
        "class_balance": class_balance,
        "late_giveaways": detect_late_target_leakage,
    }
    if facts_path:
        facts = read_stored_table(spark, facts_path, schema.TABLES["stated_facts"])
        report_builders["fact_checks"] = partial(check_facts, facts=facts)
    if records_path:
        records = read_stored_table(spark, records_path, [*LINEAGE_COLUMNS, "payload"])
        report_builders["header_audit"] = lambda _: audit_headers(records)
    with open_raw(spark, raw_path) as raw:
        require_columns(raw, schema.ORDER_LINES)
        reports = results.write_all(
            {name: partial(builder, raw) for name, builder in report_builders.items()}
        )
    return results.write("findings", list_findings(reports))


def run_column_drop(
    spark: SparkSession, raw_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Write the order lines without the columns on the drop list, and write and return the dropped-column audit."""
    results = ResultFolder.apart_from(spark, output_path, raw_path)
    with open_raw(spark, raw_path) as raw:
        trimmed, _ = drop_listed(raw, strict)
        table_builders = {
            "trimmed_lines": lambda: trimmed,
            "dropped_columns": lambda: audit_dropped_columns(raw),
        }
        return results.write_all(table_builders)["dropped_columns"]


def extract_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the extract, the stated facts and the source file headers, and return all findings."""
    raw_path, facts_path, records_path = (
        table_path(data_dir, table)
        for table in ("order_lines", "stated_facts", "extract_records")
    )
    return run_profiling(
        spark, raw_path, new_run_folder(spark, "audit"), facts_path, records_path
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type class, null count and exact distinct count of every raw column."""
    return profile_columns(read_table(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column, to detect constants and identifiers cheaply."""
    return profile.estimate_distinct_counts(read_table(spark, data_dir))


def column_drop_audit(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the order lines without the columns on the drop list, and return the dropped-column audit."""
    return run_column_drop(
        spark,
        table_path(data_dir),
        output_path or results_folder(spark, "column-drop", data_dir),
    )


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows before and after cleaning."""
    return count_duplicates_by_scope(read_table(spark, data_dir))


def identity_pair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each column pair in `IDENTITY_PAIRS` is equal in every row."""
    return compare_columns(read_table(spark, data_dir), IDENTITY_PAIRS)


def duplicate_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate numeric columns and which ones to drop."""
    return find_identical_measures(read_table(spark, data_dir))


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report highly correlated measures that could cause multicollinearity in linear models."""
    return find_collinear_measures(read_table(spark, data_dir))


def stated_fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the facts stated in the project brief against the extract."""
    return check_facts(
        read_table(spark, data_dir), read_table(spark, data_dir, "stated_facts")
    )


def null_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts in the retained columns and the values used to impute them."""
    return summarise_imputation(read_table(spark, data_dir))


def skew_transform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which log transforms are added and whether each reduces skewness."""
    return measure_skew_reduction(read_table(spark, data_dir))


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IQR outliers in sales, profit and quantity. Outliers are never removed or capped."""
    return profile.outlier_report(read_table(spark, data_dir), PRESERVED_MEASURES)


def padded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels with leading or trailing whitespace. Cleaning does not trim them."""
    return find_padded_labels(read_table(spark, data_dir))


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the levels of each encoded column and the row coverage of its retained labels."""
    return encoding_coverage(read_table(spark, data_dir))


def target_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts for the late and loss targets. Zero profit does not count as a loss."""
    return class_balance(read_table(spark, data_dir))


def outcome_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the post-order columns for leakage of the late delivery target."""
    return detect_late_target_leakage(read_table(spark, data_dir))


def _unimputed_measures(raw: DataFrame) -> DataFrame:
    """Select the measures that are not on the drop list, with nulls preserved, followed by the date parts."""
    raw_aliases = {f"raw_{name}": name for name in _MEASURES}
    return apply_stateless_cleaning(
        with_columns(raw, **raw_aliases), [*raw_aliases, *DATE_PARTS]
    ).toDF(*_MEASURES, *DATE_PARTS)
