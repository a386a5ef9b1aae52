"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)`. Its output is materialised as Parquet and read back as the
next stage's input, so executor loss recomputes at most part of one stage. All stages except the last
preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import passthrough_struct
from orderlens.llm.jaccard_join import drop_near_duplicates
from orderlens.llm.language_id import identify_languages, fit_language_profiles
from orderlens.llm.packing import pack_chunks
from orderlens.llm.queries import SOURCE_WEIGHTS, build_training_chunks
from orderlens.llm.source_mixing import mix_sources
from orderlens.llm.substring_dedup import remove_duplicate_spans
from orderlens.session import build_session
from orderlens.sources.tables import ResultFolder, table_path
from orderlens.sources.workspace import new_run_folder

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language_score(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no majority language."""
    scored_df = identify_languages(
        _nest_original_row(docs), fit_language_profiles(docs)
    )
    return scored_df.filter(F.col("score") > MIN_LANGUAGE_SCORE).select("original.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans of 20 or more words that occur earlier in the corpus, and drop any documents this empties."""
    nested_df = _nest_original_row(docs).withColumn(
        "original", F.col("original").withField("text", F.lit(""))
    )
    deduplicated_df = remove_duplicate_spans(nested_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    document = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("original.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return deduplicated_df.select(document.alias("document")).select("document.*")


def resample_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Upsampled copies keep their id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and assign each chunk of token `ids` a position in a training sequence."""
    return pack_chunks(build_training_chunks(docs))


STAGES = [
    ("language_id", filter_by_language_score),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", resample_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's table to `output` or the shared folder."""
    source_path = table_path(sf_dir, "documents")
    results = ResultFolder.apart_from(
        spark, output or new_run_folder(spark, "corpus"), source_path
    )
    docs = spark.read.parquet(source_path)
    for name, stage in STAGES:
        docs = results.write(name, stage(spark, docs, sf_dir))
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Nest each input row in an `original` struct so that operator outputs cannot overwrite its columns."""
    return docs.select(passthrough_struct(docs, ()).alias("original"), "doc_id", "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the table of each stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
