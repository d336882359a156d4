"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from starmill.session import run_dir

# Rows that a Python task takes apart, and hands back, at once. A row may hold a
# long text or its token ids, so few are in memory as Python objects.
ROWS_AT_ONCE = 500


class Remembered(dict):
    """Results of ``compute``, kept for keys in use.

    When ``most`` results are held they become the older half, and the half
    before is forgotten; a key that is asked for again moves up. So frequent
    keys stay and memory is bounded by twice ``most`` short results. Results of
    keys longer than 64 are not kept.
    """

    def __init__(self, compute: Callable, most: int):
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def _parts(rows):
    """An Arrow batch or array in slices of few rows."""
    return (rows.slice(at, ROWS_AT_ONCE) for at in range(0, len(rows), ROWS_AT_ONCE))


def map_rows(df: DataFrame, make: Callable[[], Callable[[dict], Iterable[tuple]]], ddl: str) -> DataFrame:
    """Turn Arrow batches of ``df`` into rows of schema ``ddl``.

    ``make`` runs once per task and returns a function from a part of a batch,
    as a dict of Python lists, to the tuples of its output.
    """
    schema = T.StructType.fromDDL(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        step = make()
        for batch in batches:
            made = chain.from_iterable(step(part.to_pydict()) for part in _parts(batch))
            while rows := list(islice(made, ROWS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)
        pa.default_memory_pool().release_unused()  # the worker lives on

    return df.mapInArrow(run, schema)


def text_function(make: Callable[[], Callable[[str | None], dict]], ddl: str) -> Callable[..., Column]:
    """A function from a text column to a struct column of fields ``ddl``.

    ``make`` runs once per task and returns the function applied to each text.
    Spark evaluates the result once, however often its fields are used.
    """
    schema = T.StructType.fromDDL(ddl)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind, step = to_arrow_type(schema), make()
        for texts in batches:
            yield pa.array([step(t) for part in _parts(texts) for t in part.to_pylist()], kind)
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, schema).asNondeterministic()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def keep_where(df: DataFrame, value: Column, test: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``df`` for which ``test`` of the struct ``value`` is true, with
    the columns of ``df`` whatever their names."""
    name = unused_name(df, "_value")
    return df.withColumn(name, value).where(test(F.col(name))).drop(name)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back, so later
    steps neither repeat its work nor depend on the executors that did it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """A staged list of files (``path``), dealt out to as many tasks as it has
    rows. The number is given because adaptive execution would otherwise judge
    the work by the size of the list and put all files into one task."""
    return files.repartitionByRange(max(1, files.count()), "path")


def is_held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that classifiers never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
