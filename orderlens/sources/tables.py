"""Readers for Parquet and CSV inputs, and writers for job result tables."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from orderlens import schema
from orderlens.errors import SchemaError
from orderlens.session import cached, with_case_sensitivity, run_concurrently
from orderlens.sources.csv_files import (
    EXPORT_OPTIONS,
    read_export_header,
    read_csv,
    read_extract_files,
)
from orderlens.sources.files import (
    join_path,
    has_matching_entry,
    resolve_input_pattern,
    require_disjoint_paths,
    require_safe_overwrite,
    escape_glob,
)
from orderlens.sources.workspace import checkpointed

TableBuilders = Mapping[str, Callable[[], DataFrame]]


def table_path(data_dir: str, table: str = "order_lines") -> str:
    """Return the path of a declared table under `data_dir`."""
    return join_path(data_dir, f"{table}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table: str = "order_lines"
) -> DataFrame:
    """Read a table using the schema declared in `schema.TABLES`."""
    return spark.read.schema(schema.to_ddl(schema.TABLES[table])).parquet(
        table_path(data_dir, table)
    )


def read_stored_table(
    spark: SparkSession, path: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Read a Parquet table with its stored schema, optionally pruned to `columns`, which must all exist.

    If two column names differ only in case, the full table is read in a `with_case_sensitivity` session.
    """
    pattern = resolve_input_pattern(spark, path)
    try:
        df = spark.read.parquet(pattern)
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise SchemaError(
                f"no readable table at {path}: {error.getCondition()}"
            ) from error
        df = with_case_sensitivity(spark).read.parquet(pattern)
    if columns is None:
        return df
    require_columns(df, columns)
    return spark.read.schema(select_fields(df.schema, columns)).parquet(pattern)


def read_full_cleaned(
    spark: SparkSession, path: str, lenient: bool = False
) -> DataFrame:
    """Read all columns of a cleaned table from Parquet or exported CSV. If `lenient`, mistyped values become null."""
    if not _is_csv(spark, path):
        return read_stored_table(spark, path)
    session = with_case_sensitivity(spark)
    column_names = read_export_header(session, path)
    typed_fields = StructType.fromDDL(
        ", ".join(f"_ {schema.cleaned_type(name)}" for name in column_names)
    )
    csv_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(column_names, typed_fields)
        ]
    )
    return read_csv(session, path, csv_schema, lenient)


def read_cleaned(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    optional: Collection[str] = (),
) -> DataFrame:
    """Read `columns` and any `optional` columns present in a cleaned table. CSV is parsed once, eagerly."""
    df = read_full_cleaned(spark, path)
    require_columns(df, columns)
    read_schema = select_fields(
        df.schema, [*(name for name in optional if name in df.columns), *columns]
    )
    if _is_csv(spark, path):
        parsed_df = _drop_indicators(df, but=read_schema.names)
        selected_df = parsed_df.select(*read_schema.names)
        return (
            selected_df
            if parsed_df.storageLevel.useMemory
            else checkpointed(selected_df)
        )
    return spark.read.schema(read_schema).parquet(resolve_input_pattern(spark, path))


def shared_csv_cache(spark: SparkSession, path: str) -> AbstractContextManager:
    """Return a context in which all `read_cleaned` calls on the same CSV files share one cached parse."""
    return (
        _eagerly_cached(_drop_indicators(read_full_cleaned(spark, path)))
        if _is_csv(spark, path)
        else nullcontext()
    )


def open_full_cleaned(
    spark: SparkSession, path: str, lenient: bool = False
) -> AbstractContextManager[DataFrame]:
    """Wrap `read_full_cleaned` in a context for multiple passes, caching CSV so it is parsed only once."""
    return (_eagerly_cached if _is_csv(spark, path) else nullcontext)(
        read_full_cleaned(spark, path, lenient)
    )


def select_fields(struct: StructType, columns: Iterable[str]) -> StructType:
    """Return a schema containing only the given columns, without duplicates."""
    return StructType([struct[name] for name in dict.fromkeys(columns)])


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a raw extract from Latin-1 `.csv` files or Parquet."""
    return (
        read_extract_files(spark, path)
        if _is_csv(spark, path)
        else read_stored_table(spark, path)
    )


def open_raw(spark: SparkSession, path: str) -> AbstractContextManager[DataFrame]:
    """Wrap `read_raw` in a context for multiple passes, caching CSV so it is parsed only once."""
    return (cached if _is_csv(spark, path) else nullcontext)(read_raw(spark, path))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `SchemaError` if the DataFrame is missing any of the given columns."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise SchemaError(f"required columns are absent: {', '.join(missing_columns)}")


@dataclass(frozen=True)
class ResultFolder:
    """A job's output folder, with one Parquet table per result. Rerunning the job overwrites each table."""

    spark: SparkSession
    root: str

    @classmethod
    def apart_from(
        cls, spark: SparkSession, root: str, *input_paths: str
    ) -> "ResultFolder":
        """Return a result folder after checking that it does not overlap any input path."""
        for input_path in input_paths:
            require_disjoint_paths(spark, input_path, root)
        return cls(spark, root)

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self.path(name)))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result and read it back. Local DataFrames are coalesced to avoid one small file per core."""
        self._replacing(name, df.coalesce(1) if df.isLocal() else df).parquet(
            self.path(name)
        )
        return self.spark.read.schema(df.schema).parquet(escape_glob(self.path(name)))

    def write_partitioned(self, name: str, df: DataFrame, column: str) -> None:
        """Write a result partitioned by `column` in a single pass."""
        writer = self._replacing(name, df, [column]).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.path(name), partitionBy=column)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result as UTF-8 CSV with a header and LF line endings, and read it back."""
        self._replacing(name, df).options(**EXPORT_OPTIONS).csv(self.path(name))
        return read_csv(self.spark, self.path(name), df.schema)

    def write_all(
        self, builders: TableBuilders, only: Collection[str] | None = None
    ) -> dict[str, DataFrame]:
        """Build and write independent results concurrently, restricted to the names in `only` if given."""
        table_names = list(builders if only is None else only)

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return dict(
            zip(
                table_names,
                run_concurrently(
                    self.spark,
                    *(partial(build_and_write, name) for name in table_names),
                ),
            )
        )

    def _replacing(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        require_safe_overwrite(self.spark, self.path(name), partition_by)
        return df.write.mode("overwrite")


@contextmanager
def _eagerly_cached(table: DataFrame) -> Iterator[DataFrame]:
    """Materialize the cache up front, since concurrent jobs would each populate it on their own executors."""
    with cached(table):
        table.count()
        yield table


def _drop_indicators(table: DataFrame, but: Collection[str] = ()) -> DataFrame:
    return table.drop(
        *(
            name
            for name in table.columns
            if schema.indicator_group(name) and name not in but
        )
    )


def _is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a `.csv` file, or a folder with CSV files in it or its direct subfolders."""
    if str(path).lower().endswith(".csv"):
        return True
    return not has_matching_entry(spark, path, "*.parquet") and has_matching_entry(
        spark, path, "{*,*/*}.{csv,CSV}"
    )
