"""Incremental extraction of landing rows past the bookmark into bronze."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from starmill import schema as S
from starmill.operators import watermark as W
from starmill.operators.transforms import filter_range
from starmill.session import run_dir
from starmill.sources import sales
from starmill.sources.files import write_bronze
from starmill.sources.tables import TableStore

BOOKMARK_TABLE = "load_watermark"


@dataclass(frozen=True)
class Extract:
    """Outcome of one extract: its bounds and the bronze folder (None when
    the batch was empty and nothing was written)."""

    lower: str | None
    upper: str | None
    path: str | None


def batch_folder_name(lower: str | None) -> str:
    return "_start" if lower is None else quote(lower, safe="")


def read_watermark(state: TableStore) -> str | None:
    """The stored bookmark: greatest non-NULL ``last_load``, or None."""
    stored = state.read(BOOKMARK_TABLE, S.WATERMARK_SCHEMA)
    return None if stored is None else W.bookmark_value(stored)


def advance_watermark(state: TableStore, value: str | None, old: str | None = None,
                     old_known: bool = False) -> str | None:
    """Store ``value`` as the bookmark unless that would move it backwards.
    The new state is always one row, written as a new version: readers see the old
    row or the new one, never both or neither. Pass ``old`` with
    ``old_known=True`` when the caller has just read the current value."""
    if not old_known:
        old = read_watermark(state)
    new = W.next_state_value(old, value)
    state.write(BOOKMARK_TABLE, W.state_frame(state.spark, new).coalesce(1))
    return new


def extract_increment(spark: SparkSession, landing: DataFrame, state: TableStore,
                      bronze_root: str, upper: str | None = None, advance: bool = True,
                      after_write: Callable[[str], None] | None = None,
                      upper_is_present: bool = False) -> Extract:
    """Copy the rows with ``bookmark < Date_ID <= upper`` to a bronze folder
    named after the lower bound, then move the bookmark to the batch's
    greatest ``Date_ID``.

    The upper bound defaults to the greatest ``Date_ID`` in ``landing``,
    captured once at the start so rows arriving mid-copy wait for the next run.
    ``upper_is_present`` says that ``upper`` is a ``Date_ID`` of a row above
    the bookmark, so it is the batch's greatest value and needs no scan.
    Both bounds reach the scan as literals. An empty batch writes nothing. The
    bookmark moves only after the write has committed, so a failure in between
    repeats the same batch on retry, and overwriting the same folder leaves
    each row in bronze once.
    """
    lower = read_watermark(state)
    if upper is None:
        top = W.capture(landing)
    elif upper_is_present:
        top = upper
    else:
        top = W.capture(filter_range(landing, "Date_ID", lower, upper))
    if top is None or (lower is not None and top.encode() <= lower.encode()):
        return Extract(lower, top, None)
    batch = filter_range(landing, "Date_ID", lower, top)
    path = write_bronze(batch, bronze_root, batch_folder_name(lower))
    if after_write is not None:
        after_write(path)
    if advance:
        advance_watermark(state, top, lower, old_known=True)
    return Extract(lower, top, path)


def read_bronze(spark: SparkSession, extract: Extract) -> DataFrame:
    if extract.path is None:
        return spark.createDataFrame([], S.LANDING_SCHEMA)
    return spark.read.schema(S.LANDING_SCHEMA).parquet(extract.path)


def seeded_state(spark: SparkSession, folder: str, root: str) -> TableStore:
    """A bookmark store under ``root`` starting from ``folder``'s bookmark table."""
    state = TableStore(spark, f"{root}/gold")
    state.adopt(BOOKMARK_TABLE, sales.table_path(folder, BOOKMARK_TABLE))
    return state


def extract_sales_increment_from(spark: SparkSession, folder: str) -> DataFrame:
    """Run one extract against ``folder``'s landing table and bookmark; return the batch."""
    root = run_dir(spark, "extract")
    state = seeded_state(spark, folder, root)
    ext = extract_increment(spark, sales.landing(spark, folder), state, f"{root}/bronze")
    return read_bronze(spark, ext)


class _Interrupted(RuntimeError):
    pass


def resume_extract_after_failure_from(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery drill: the first extract stops after writing bronze and before
    moving the bookmark; the rerun completes; a third run finds nothing new.
    Returns what bronze holds for the batch's lower bound."""
    root = run_dir(spark, "resume-extract")
    state = seeded_state(spark, folder, root)
    landing = sales.landing(spark, folder)

    def stop(_path: str) -> None:
        raise _Interrupted("stopped before the bookmark update")

    try:
        extract_increment(spark, landing, state, f"{root}/bronze", after_write=stop)
    except _Interrupted:
        pass
    done = extract_increment(spark, landing, state, f"{root}/bronze")
    again = extract_increment(spark, landing, state, f"{root}/bronze")
    if again.path is not None:
        raise RuntimeError("a repeated extract found new rows")
    return read_bronze(spark, done)


def high_watermark_from(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table's greatest Date_ID: the upper bound the next extract captures."""
    return W.high_watermark(sales.landing(spark, folder))


def advance_watermark_from(spark: SparkSession, folder: str) -> DataFrame:
    """Store the landing table's greatest Date_ID as the bookmark; return the new state."""
    root = run_dir(spark, "advance-watermark")
    state = seeded_state(spark, folder, root)
    advance_watermark(state, W.capture(sales.landing(spark, folder)))
    return state.read(BOOKMARK_TABLE, S.WATERMARK_SCHEMA)


FILTER_LOW, FILTER_HIGH = "DT02000", "DT02200"


def filter_date_range_from(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows with ``'DT02000' < Date_ID <= 'DT02200'``."""
    return filter_range(sales.landing(spark, folder), "Date_ID", FILTER_LOW, FILTER_HIGH)


def batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows above the folder's bookmark (the batch the next load takes)."""
    lower = W.bookmark_value(sales.watermark(spark, folder))
    return filter_range(sales.landing(spark, folder), "Date_ID", lower, None)


HIGH_WATERMARK_SQL = "SELECT max(Date_ID) AS max_date FROM sales_landing"

FILTER_DATE_RANGE_SQL = """
SELECT * FROM sales_landing WHERE Date_ID > 'DT02000' AND Date_ID <= 'DT02200'
"""

EXTRACT_SALES_INCREMENT_SQL = """
SELECT * FROM sales_landing
WHERE ((SELECT max(last_load) FROM load_watermark) IS NULL
       OR Date_ID > (SELECT max(last_load) FROM load_watermark))
  AND Date_ID <= (SELECT max(Date_ID) FROM sales_landing)
"""

RESUME_EXTRACT_AFTER_FAILURE_SQL = EXTRACT_SALES_INCREMENT_SQL

ADVANCE_WATERMARK_SQL = """
SELECT CASE WHEN o IS NULL THEN c WHEN c IS NULL THEN o WHEN o >= c THEN o ELSE c END AS last_load
FROM (SELECT (SELECT max(last_load) FROM load_watermark) AS o,
             (SELECT max(Date_ID) FROM sales_landing) AS c)
"""
