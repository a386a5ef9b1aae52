"""Clean streaming order line changes using the rules learned from the extract."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.sql import is_in
from orderlens.functions.text import coalesce_unknown
from orderlens.operators.frames import with_columns, project
from orderlens.plans.cleaning import CleaningRules
from orderlens.schema import DISCOUNT_RATE, KEPT_COLUMNS, LINE_KEY, TARGETS
from orderlens.session import run_concurrently
from orderlens.sources.tables import select_fields, read_table
from orderlens.streaming.microbatch import append_deduplicated, prepare_replay_stream

_LEADING_COLUMNS = ("change_id", "unseen_labels")


def run_clean_stream(
    changes_df: DataFrame, rules: CleaningRules, folder: str
) -> DataFrame:
    """Append deduplicated changes to a table with the cleaned schema, and return it without indicator columns.

    A label not seen in the extract sets no indicator and is counted in `unseen_labels`. A row
    that cannot be cleaned fails the stream before its batch is committed.
    """
    known_label_exprs = [
        is_in(coalesce_unknown(vocab.source), vocab.labels)
        for vocab in rules.vocabularies
        if not vocab.grouped
    ]
    unseen_count_expr = " + ".join(
        f"bigint(NOT {is_known})" for is_known in known_label_exprs
    )

    def clean(df: DataFrame) -> DataFrame:
        return rules.apply(
            with_columns(df, unseen_labels=unseen_count_expr), carry=_LEADING_COLUMNS
        )

    table = append_deduplicated(
        project(changes_df, "change_id", *rules.kept),
        "change_id",
        clean,
        folder,
        "cleaned_changes",
    )
    return replace(
        table,
        schema=select_fields(table.schema, [*_LEADING_COLUMNS, *rules.plain_columns]),
    ).read()


def stream_clean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changes through the cleaning stream, and return the columns that cleaning modifies or adds."""
    rules, (changes_df, folder) = run_concurrently(
        spark,
        lambda: CleaningRules.learn(read_table(spark, data_dir)),
        lambda: prepare_replay_stream(
            spark, data_dir, "order_line_changes", ["change_id", *KEPT_COLUMNS]
        ),
    )
    modified_columns = (
        "order_date",
        "order_weekday",
        "customer_zipcode",
        DISCOUNT_RATE,
        "latitude",
    )
    added_columns = (
        "sales_log",
        "benefit_signed_log",
        *rules.grouped,
        "unseen_labels",
        *TARGETS,
    )
    return project(
        run_clean_stream(changes_df, rules, folder),
        "change_id",
        LINE_KEY,
        *modified_columns,
        *added_columns,
    )
