"""The sales tables of one data folder, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill import schema as S
from starmill.sources import paths


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds a table's files: the folder to watch and, for a
    table kept as a single file, the name to watch for."""
    file = f"{name}.parquet"
    if file in paths.child_files(spark, folder):
        return folder, file
    return table_path(folder, name), None


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def landing(spark: SparkSession, folder: str) -> DataFrame:
    """The typed landing history, columns in landing order."""
    return load(spark, folder, "sales_landing").select(*S.LANDING_COLUMNS)


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "sales_file_lines")


def named_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the files that are fetched by name."""
    return load(spark, folder, "named_file_lines")


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all bronze batch folders, each with its ``batch_folder`` and
    the ``run_id`` of the extract that wrote it."""
    return load(spark, folder, "bronze_sales")


def watermark(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "load_watermark")


def dimension(spark: SparkSession, folder: str, spec: S.DimensionSpec) -> DataFrame:
    """A dimension's rows; none if it has not been created yet."""
    if not paths.exists(spark, table_path(folder, spec.name)):
        return spark.createDataFrame([], spec.schema)
    return load(spark, folder, spec.name).select(*spec.columns)


def fact(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "factsales").select(*S.FACT_COLUMNS)
