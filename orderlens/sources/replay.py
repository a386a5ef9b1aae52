"""Replay a stored table in arrival order, for backfills."""

import math

from pyspark.sql import DataFrame

REPLAY_BATCHES = 3


def split_by_arrival_time(
    df: DataFrame,
    num_batches: int = REPLAY_BATCHES,
    arrival_column: str = "received_at",
) -> list[DataFrame]:
    """Split the DataFrame into consecutive arrival-time intervals of equal length."""
    arrival_micros = f"unix_micros({arrival_column})"
    start, end = df.selectExpr(
        f"coalesce(min({arrival_micros}), 0)", f"coalesce(max({arrival_micros}), 0)"
    ).first()
    batch_index_expr = f"coalesce(({arrival_micros} - ({start}L)) DIV {(end - start) // num_batches + 1}L, 0)"
    return [df.filter(f"{batch_index_expr} = {index}") for index in range(num_batches)]


def replay_as_stream(
    df: DataFrame, folder: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write the rows to an unused folder in arrival order and stream them back in several micro-batches."""
    spark = df.sparkSession
    for batch_df in split_by_arrival_time(df, num_batches):
        batch_df.write.parquet(folder, mode="append")
    files_per_batch = math.ceil(
        len(spark.read.schema(df.schema).parquet(folder).inputFiles()) / num_batches
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
