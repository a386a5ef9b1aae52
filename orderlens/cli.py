"""Command-line interface with one subcommand per job. The exit status is 0 only if the job succeeded."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens import schema
from orderlens.errors import OrderLensError
from orderlens.operators.boosting import MAX_DEPTH, MAX_ROUNDS
from orderlens.plans.backtest import run_backtest
from orderlens.plans.changes import run_upsert
from orderlens.plans.cleaning import CleaningRules, run_cleaning, run_one_hot
from orderlens.plans.csv_analyses import run_analyses
from orderlens.plans.csv_cleaning import run_csv_cleaning
from orderlens.plans.dashboard import PAGES, run_dashboard
from orderlens.plans.exploration import run_exploration
from orderlens.plans.export import run_export, run_results_export
from orderlens.plans.full_run import STAGES, run_all
from orderlens.plans.hypotheses import run_hypothesis_tests
from orderlens.plans.ingestion import run_ingestion
from orderlens.plans.late_model import run_late_model
from orderlens.plans.loss_model import run_loss_classification, run_oversampling
from orderlens.plans.model_page import run_model_page
from orderlens.plans.profiling import run_column_drop, run_profiling
from orderlens.plans.profit_regression import run_profit_regression
from orderlens.plans.scored_lines import run_scored_lines
from orderlens.plans.scorers import run_scorer_evaluation
from orderlens.plans.signal_probe import run_signal_probe
from orderlens.plans.validation import run_validation
from orderlens.session import build_session
from orderlens.sources.tables import read_raw
from orderlens.streaming.clean_changes import run_clean_stream
from orderlens.streaming.extract_gate import run_gate_stream
from orderlens.streaming.late_scoring import run_scoring_stream
from orderlens.streaming.monthly_kpis import run_kpi_stream

FILES_PER_BATCH = 1000

LOCATIONS = {
    "raw": "the raw order lines: Parquet, or a Latin-1 .csv file or a folder of them",
    "csv": "a delivered Latin-1 CSV file, or a folder of them",
    "cleaned": "the cleaned table that `clean` wrote, or the CSV files that `export` made of it",
    "scores": "Parquet files of logged scores",
    "rules": "the cleaning rules that `clean` wrote",
    "records": "Parquet files of unparsed extract records",
    "changes": "Parquet files of re-exported order lines",
    "model": "the model table that `late` wrote",
    "profit": "the output folder of `profit`",
    "loss": "the output folder of `loss`",
    "late": "the output folder of `late`",
    "results": "the output folder of any batch job",
    "output": "the folder for this job's results",
}

log = logging.getLogger("orderlens")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show the first rows of its main result."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    paths = [options.pop(name) for name in options.pop("locations")]
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        job(
            SparkSession.getActiveSession() or build_session(), *paths, **options
        ).show()
    except OrderLensError as error:
        log.error("%s", error)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderlens", description="Order-line analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable[..., DataFrame], inputs: str, help_text: str
    ) -> argparse.ArgumentParser:
        locations = [*inputs.split(), "output"]
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job, locations=locations)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=LOCATIONS[location]
            )
        return subparser

    run_parser = add_command(
        "run", run_all, "raw", "run all stages, or resume a stopped run"
    )
    run_parser.add_argument(
        "--stage",
        choices=list(STAGES),
        help="run only this stage, even if it has finished",
    )
    add_command(
        "ingest",
        run_ingestion,
        "records",
        "type delivered records and set the bad ones aside",
    )
    profile_parser = add_command(
        "profile", run_profiling, "raw", "audit a raw extract and list the findings"
    )
    profile_parser.add_argument(
        "--facts", dest="facts_path", help="Parquet files of stated facts to check"
    )
    profile_parser.add_argument(
        "--records",
        dest="records_path",
        help=f"{LOCATIONS['records']}, to check their headers",
    )
    trim_parser = add_command(
        "trim",
        run_column_drop,
        "raw",
        "write the lines without personal, key and leaking columns",
    )
    clean_parser = add_command(
        "clean", run_cleaning, "raw", "write and validate the cleaned table"
    )
    for subparser in (run_parser, trim_parser, clean_parser):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail if a column listed for removal is absent",
        )
    add_command(
        "clean-csv",
        run_csv_cleaning,
        "csv",
        "clean delivered CSV files, setting bad records aside",
    )
    add_command(
        "one-hot",
        run_one_hot,
        "raw",
        "write each line's indicators as an array, and their names",
    )
    add_command(
        "validate",
        run_validation,
        "raw cleaned",
        "check a cleaned table against its extract",
    )
    add_command(
        "export", run_export, "cleaned", "write the cleaned table as verified CSV"
    )
    add_command(
        "export-results",
        run_results_export,
        "results",
        "write a job's result tables as CSV",
    )
    add_command(
        "explore",
        run_exploration,
        "cleaned",
        "write the tables behind the exploratory charts",
    )
    add_command(
        "test",
        _run_hypothesis_tests,
        "raw cleaned",
        "run the six planned hypothesis tests",
    )
    add_command(
        "profit", run_profit_regression, "cleaned", "explain profit by least squares"
    )
    add_command(
        "loss",
        run_loss_classification,
        "cleaned",
        "train and compare the loss classifiers",
    )
    add_command(
        "oversample",
        run_oversampling,
        "raw",
        "write the loss model's train lines with even classes",
    )
    probe_parser = add_command(
        "probe",
        run_signal_probe,
        "cleaned",
        "ask how much signal the order-time columns hold",
    )
    probe_parser.add_argument(
        "--max-depth",
        type=int,
        default=MAX_DEPTH,
        help="the depth of the boosted trees",
    )
    probe_parser.add_argument(
        "--max-rounds",
        type=int,
        default=MAX_ROUNDS,
        help="the most trees of a boosted model",
    )
    add_command("late", run_late_model, "cleaned", "train the late-delivery classifier")
    add_command(
        "analyse",
        run_analyses,
        "raw cleaned",
        "validate a cleaned table and run every analysis on it",
    )
    add_command(
        "scored-lines",
        run_scored_lines,
        "cleaned late loss profit",
        "put the predictions beside their lines",
    )
    add_command(
        "backtest",
        run_backtest,
        "raw",
        "test the models on each year after training on the years before",
    )
    add_command(
        "scorers",
        run_scorer_evaluation,
        "scores raw",
        "evaluate the scorers already in use from their log",
    )
    dashboard_parser = add_command(
        "dashboard",
        run_dashboard,
        "cleaned",
        "rebuild the overview, delivery and profit pages",
    )
    dashboard_parser.add_argument(
        "--only", nargs="+", choices=list(PAGES), help="rebuild only these datasets"
    )
    add_command(
        "model-page",
        run_model_page,
        "profit loss late",
        "rebuild the model page from stored results",
    )
    add_command(
        "upsert",
        run_upsert,
        "raw changes",
        "bring the table of current lines up to date",
    )
    add_command(
        "stream-gate",
        _stream_gate,
        "records",
        "count accepted and rejected records as they arrive",
    )
    add_command(
        "stream-clean",
        _stream_clean,
        "rules changes",
        "clean arriving lines with the extract's rules",
    )
    add_command(
        "stream-kpis", _stream_kpis, "changes", "keep the monthly measures current"
    )
    add_command(
        "stream-scores",
        _stream_scores,
        "model changes",
        "score arriving lines for late delivery",
    )
    return parser


def _run_hypothesis_tests(
    spark: SparkSession, raw: str, cleaned: str, output: str
) -> DataFrame:
    return run_hypothesis_tests(
        spark, cleaned, output, expected_rows=read_raw(spark, raw).count()
    )


def _read_stream(
    spark: SparkSession, path: str, table: str = "order_line_changes"
) -> DataFrame:
    reader = spark.readStream.schema(schema.to_ddl(schema.TABLES[table]))
    return reader.option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path)


def _stream_gate(spark: SparkSession, records: str, output: str) -> DataFrame:
    return run_gate_stream(_read_stream(spark, records, "extract_records"), output)


def _stream_clean(
    spark: SparkSession, rules: str, changes: str, output: str
) -> DataFrame:
    cleaned_df = run_clean_stream(
        _read_stream(spark, changes), CleaningRules.load(spark, rules), output
    )
    return cleaned_df.select("change_id", schema.LINE_KEY, "unseen_labels")


def _stream_kpis(spark: SparkSession, changes: str, output: str) -> DataFrame:
    return run_kpi_stream(_read_stream(spark, changes), output)


def _stream_scores(
    spark: SparkSession, model: str, changes: str, output: str
) -> DataFrame:
    return run_scoring_stream(_read_stream(spark, changes), model, output)
