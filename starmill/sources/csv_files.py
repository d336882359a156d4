"""Real CSV files: writing a table of lines out as files, and reading files back
as such a table, so that both go through the same parser."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.operators.csv_lines import parse_lines, texts
from starmill.session import ensure_checkpoint_dir


def write_lines_as_files(lines: DataFrame, root: str, line_sep: str = "\r\n") -> str:
    """Write each ``file_name``'s lines, in ``line_no`` order, as one text
    file with ``line_sep`` line ends, under ``root/file_name=<name>/``."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode("errorifexists").option("lineSep", line_sep)
     .partitionBy("file_name").text(root))
    return root


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None,
               file_name: str | Column | None = None) -> DataFrame:
    """``file_name, line_no, line`` of the text files at ``path``.

    Files are named by ``file_name`` or, without it, by the folders
    ``file_name=<name>`` they lie in. By default a line ends with ``\\n``,
    ``\\r\\n`` or ``\\r``. Large files are read in several blocks at once: the
    scan is done once and kept in the checkpoint folder, its lines are counted
    per block, and a line's number is its place in the block after all lines of
    the blocks before.
    """
    ensure_checkpoint_dir(spark)
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    if file_name is None:
        rows, name = reader.schema("value string, file_name string").text(path), F.col("file_name")
    else:
        rows, name = reader.text(path), F.lit(file_name)
    lines = rows.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")).checkpoint()
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumn("above", F.coalesce(F.sum("n").over(before), F.lit(0))))
    return (lines.join(blocks, ["file_name", "block"])
            .select("file_name", (F.col("above") + F.col("at") - F.col("first") + 1).alias("line_no"), "line"))


def read_csv(spark: SparkSession, path: str, columns: Sequence[str], line_sep: str | None = None,
             file_name: str | None = None) -> DataFrame:
    """``file_name`` and the named columns of the CSV files at ``path``.

    Line 1 of each file is its header, and columns are found by their name in
    it, so one scan reads files of any number of layouts. Inside double quotes
    a backslash makes the next character literal. Values are exact text; an
    empty field, or a column that a file lacks, is NULL. See
    :func:`read_lines` for the other arguments.
    """
    parsed = parse_lines(read_lines(spark, path, line_sep, file_name))
    return texts(parsed, columns, keep=["file_name"])
