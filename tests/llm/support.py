"""Helpers for building small test corpora. All text here is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "1 22 !?",
    "one",
    "ÀB àb\u00a0no\u2003break \U0001f9f8\x00 İ",
    "x" * 5000,
]

# Names that could collide with the operators' temporary columns.
COLLISION_PRONE_COLUMNS = (
    "row",
    "id",
    "words",
    "draw",
    "block",
    "original",
    "_salt",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Iterable[str] = ("ka", "lo", "mi", "ren", "tu", "sha"),
) -> str:
    return " ".join(
        "".join(rng.choices(list(syllables), k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    columns: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose name collisions in operators."""
    return (
        create_local_dataframe(spark, columns, rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in COLLISION_PRONE_COLUMNS})
    )


def collect_result_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, asserting that the collision-prone columns are preserved."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in COLLISION_PRONE_COLUMNS)
    assert len(set(df.columns)) == len(df.columns)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(statement: str, folder: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(statement).to_arrow_table().to_pandas()
