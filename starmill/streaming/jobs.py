"""Streaming jobs over the landing table and the incoming file lines.

Every job keeps its progress in a checkpoint folder and writes through
idempotent sinks, so stopping and restarting it neither loses nor repeats
rows. ``trigger(availableNow=True)`` processes what has arrived and stops,
which suits scheduled runs; a long-running deployment can use a
processing-time trigger with the same code.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmill import schema as S
from starmill.operators.csv_lines import PLACE, conform, parse_lines
from starmill.operators.dimension import latest_rows
from starmill.operators.transforms import filter_range
from starmill.operators.watermark import bookmark_value
from starmill.plans import extract as X
from starmill.plans.loads import seeded_star
from starmill.plans.silver import build_silver
from starmill.plans.star import Star, for_each_dimension, load_dimension, load_fact
from starmill.session import run_dir
from starmill.sources import paths, sales
from starmill.streaming.sinks import EpochTable, batch_partition

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def file_stream(spark: SparkSession, schema: T.StructType, directory: str,
                file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """New Parquet files in ``directory`` (optionally only names matching
    ``file_glob``) as a stream of rows."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(directory)


def landing_stream(spark: SparkSession, directory: str, file_glob: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """The landing table's Parquet files as a stream of rows."""
    return file_stream(spark, S.LANDING_SCHEMA, directory, file_glob, max_files)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def stream_to_bronze(spark: SparkSession, landing_dir: str, bookmark: str | None,
                     bronze_path: str, checkpoint: str, file_glob: str | None = None,
                     max_files: int | None = None) -> None:
    """Deliver landing rows above ``bookmark`` to a bronze Parquet folder.
    The file sink records each committed micro-batch in its own log, so a
    restart resumes after the last one and delivers every row exactly once."""
    rows = filter_range(landing_stream(spark, landing_dir, file_glob, max_files), "Date_ID",
                        bookmark, None)
    _run(rows.writeStream.format("parquet").option("path", bronze_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))


def units_by_year_branch_stream(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Year", "BranchName").agg(
        F.sum("Units_Sold").cast("long").alias("total_units_sold"))


def dealer_running_totals_stream(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Dealer_ID").agg(
        F.count(F.lit(1)).alias("rows_seen"), F.sum("Units_Sold").cast("long").alias("units"),
        F.sum("Revenue").cast("long").alias("revenue"), F.max("Date_ID").alias("last_date_id"))


def maintain_aggregate(spark: SparkSession, aggregate: DataFrame, out_root: str,
                       checkpoint: str) -> EpochTable:
    """Keep a streaming aggregate current: its state lives in the checkpoint
    and each micro-batch writes the complete result as a new epoch."""
    table = EpochTable(spark, out_root)
    _run(aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: table.write(df, batch_id)))
    return table


def land_file_stream(spark: SparkSession, lines_dir: str, landing_root: str,
                     quarantine_root: str, processed_root: str, checkpoint: str,
                     file_glob: str | None = None, max_files: int | None = None) -> None:
    """Land incoming files as they arrive, each file exactly once.

    A file arrives whole, in one micro-batch. Files already recorded as landed
    by an earlier batch are skipped; if one comes again with lines that it did
    not have, the job stops with an error rather than lose them. Good rows go to
    the landing table and bad lines to the quarantine, both under the batch's
    own folder, and only then are the batch's lines recorded. A replayed batch
    overwrites its own folders, so a restart never lands a file twice.
    """
    def per_batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        earlier = [d for d in paths.child_dirs(s, processed_root)
                   if d.startswith("batch_id=") and int(d.split("=", 1)[1]) < batch_id]
        if earlier:
            done = (s.read.schema("file_name string, line_no int, batch_id long").parquet(processed_root)
                    .where(F.col("batch_id") < batch_id).select("file_name", "line_no"))
            files = done.select("file_name").distinct()
            again = df.join(files, "file_name", "left_semi").where("line_no IS NOT NULL")
            grown = again.join(done, ["file_name", "line_no"], "left_anti").select("file_name").first()
            if grown is not None:
                raise ValueError(f"file {grown[0]} was landed before and has new lines")
            df = df.join(files, "file_name", "left_anti")
        conformed = conform(parse_lines(df), keep=[*PLACE, "line"])
        conformed = conformed.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line")))
        staged = f"{batch_partition(f'{quarantine_root}/_staged', batch_id)}/{uuid.uuid4().hex}"
        conformed.write.mode("errorifexists").parquet(staged)
        c = s.read.parquet(staged)
        c.where(F.col("error").isNull()).select(*S.LANDING_COLUMNS).write.mode("overwrite").parquet(
            batch_partition(landing_root, batch_id))
        c.where(F.col("error").isNotNull()).select("file_name", "line_no", F.col("error").alias("reason"), "line").write.mode(
            "overwrite").parquet(batch_partition(f"{quarantine_root}/lines", batch_id))
        df.select("file_name", "line_no").write.mode("overwrite").parquet(
            batch_partition(processed_root, batch_id))

    lines = file_stream(spark, LINES_SCHEMA, lines_dir, file_glob, max_files)
    _run(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch))


# Folders that a micro-batch's dates are dealt into.
DATE_FOLDERS = 16


def _load_members(star: Star, new: DataFrame, spec: S.DimensionSpec, state_root: str, batch_id: int) -> None:
    """Load a dimension from one micro-batch's rows. Where the latest name counts,
    each member's latest one so far and its date are kept from batch to batch,
    since the new rows may be older than what came before."""
    if spec.attribute is None or spec.attribute_rule != "latest":
        load_dimension(star, new, spec)
        return
    state = EpochTable(star.spark, f"{state_root}/{spec.name}")
    rows, earlier = new.select(spec.business_key, "Date_ID", spec.attribute), state.read(before=batch_id)
    state.write(latest_rows(rows if earlier is None else earlier.unionByName(rows), spec), batch_id)
    ids = rows.select(spec.business_key).distinct()
    load_dimension(star, state.read(before=batch_id + 1).join(ids, spec.business_key, "left_semi"), spec)


def star_load_stream(spark: SparkSession, landing_dir: str, star: Star, checkpoint: str,
                     file_glob: str | None = None, max_files: int | None = None) -> None:
    """Keep the star current over the landing stream.

    The bookmark at the stream's first start is its lower bound for good, kept
    beside the checkpoint, so rows that arrive out of order are loaded too. Each
    micro-batch stores its silver rows by date, updates the members it has rows
    of, and rebuilds the fact rows of the dates it touched from all rows stored
    for them, since a merge replaces measures. So its cost follows the new rows
    and their dates, not all that has been received. Any split of the rows into
    micro-batches gives the same star, and replaying a batch changes nothing.
    """
    bound, received, members = (f"{checkpoint}-{n}" for n in ("lower-bound", "received", "members"))
    if not paths.exists(spark, bound):
        paths.publish_text(spark, bound, json.dumps(star.bookmark()))
    lower = json.loads(paths.read_text(spark, bound))
    schema = T.StructType([*S.SILVER_SCHEMA.fields, T.StructField("batch_id", T.LongType()),
                           T.StructField("days", T.LongType())])
    days = F.pmod(F.xxhash64("Date_ID"), F.lit(DATE_FOLDERS))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        own = batch_partition(received, batch_id)
        silver = build_silver(filter_range(df, "Date_ID", lower, None)).withColumn("days", days)
        (silver.hint("rebalance", "days").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("days").parquet(own))
        new = df.sparkSession.read.schema(schema).parquet(own)
        dates = new.select("days", "Date_ID").distinct().checkpoint()
        top = dates.agg(F.max("Date_ID")).first()[0]
        if top is None:
            return
        for_each_dimension(lambda spec: _load_members(star, new, spec, members, batch_id))
        stored = df.sparkSession.read.schema(schema).parquet(received).where(F.col("batch_id") <= batch_id)
        # Only folders with one of the dates are read.
        touched = [r["days"] for r in dates.select("days").distinct().collect()]
        load_fact(star, stored.where(F.col("days").isin(touched)).join(dates, ["days", "Date_ID"], "left_semi"))
        X.advance_watermark(star.gold, top)

    _run(landing_stream(spark, landing_dir, file_glob, max_files).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(per_batch))


def _bookmark(spark: SparkSession, folder: str) -> str | None:
    return bookmark_value(sales.watermark(spark, folder))


def stream_landing_to_bronze_from(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``folder``'s landing table to bronze, restart once, return bronze."""
    root = run_dir(spark, "stream-bronze")
    lower = _bookmark(spark, folder)
    for _ in range(2):
        where, name = sales.stream_location(spark, folder, "sales_landing")
        stream_to_bronze(spark, where, lower, f"{root}/bronze", f"{root}/_checkpoint", file_glob=name)
    return spark.read.schema(S.LANDING_SCHEMA).parquet(f"{root}/bronze")


def _aggregate_from(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    root = run_dir(spark, name)
    for _ in range(2):
        rows = landing_stream(spark, *sales.stream_location(spark, folder, "sales_landing"))
        table = maintain_aggregate(spark, build(rows), f"{root}/out", f"{root}/_checkpoint")
    return table.read()


def stream_units_by_year_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    """The units-by-year-and-branch report kept current over the landing stream (restarted once)."""
    return _aggregate_from(spark, folder, "stream-units", units_by_year_branch_stream)


def stream_dealer_units_running_from(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows, units, revenue and last Date_ID per dealer over the landing stream (restarted once)."""
    return _aggregate_from(spark, folder, "stream-dealers", dealer_running_totals_stream)


def stream_file_lines_to_landing_from(spark: SparkSession, folder: str) -> DataFrame:
    """Land ``folder``'s incoming files through the stream, restart once,
    return the landed rows."""
    root = run_dir(spark, "stream-files")
    for _ in range(2):
        where, name = sales.stream_location(spark, folder, "sales_file_lines")
        land_file_stream(spark, where, f"{root}/landing", f"{root}/quarantine",
                         f"{root}/processed", f"{root}/_checkpoint", file_glob=name)
    return spark.read.parquet(f"{root}/landing").select(*S.LANDING_COLUMNS)


def stream_star_load_from(spark: SparkSession, folder: str) -> DataFrame:
    """Run the star load per micro-batch of ``folder``'s landing stream; the final fact."""
    star = seeded_star(spark, folder, "stream-star")
    where, name = sales.stream_location(spark, folder, "sales_landing")
    star_load_stream(spark, where, star, f"{star.root}/_checkpoint", file_glob=name)
    return star.fact.read()


STREAM_LANDING_TO_BRONZE_SQL = """
SELECT * FROM sales_landing
WHERE Date_ID IS NOT NULL AND ((SELECT max(last_load) FROM load_watermark) IS NULL
      OR Date_ID > (SELECT max(last_load) FROM load_watermark))
"""

STREAM_UNITS_BY_YEAR_BRANCH_SQL = """
SELECT Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS total_units_sold
FROM sales_landing GROUP BY Year, BranchName
"""

STREAM_DEALER_UNITS_RUNNING_SQL = """
SELECT Dealer_ID, count(*) AS rows_seen, CAST(sum(Units_Sold) AS BIGINT) AS units,
       CAST(sum(Revenue) AS BIGINT) AS revenue, max(Date_ID) AS last_date_id
FROM sales_landing GROUP BY Dealer_ID
"""
