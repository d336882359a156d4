"""Gold tables without a transactional table format.

Parquet tables cannot be merged into in place, and overwriting a path from a
plan that reads it destroys the data. A :class:`TableStore` therefore keeps
each table as a series of complete versions, ``<root>/<table>/v000001`` and so
on. A new version is written next to the old one; it becomes current when its
Spark write commits (``_SUCCESS``), so readers see the old version or the new
one, never a mix. Old versions are kept as history.

The fact table is large and mostly unchanged by a load, so it is stored once,
partitioned by a coarse bucket of its date key, and a merge rewrites only the
buckets it touches (see :mod:`starmill.operators.merge`).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmill.sources import paths


class TableStore:
    """Versioned Parquet tables under one root folder (a layer such as gold)."""

    def __init__(self, spark: SparkSession, root: str, catalog_schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_schema = catalog_schema

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        out = []
        base = self.table_dir(name)
        for d in paths.child_dirs(self.spark, base):
            if d.startswith("v") and d[1:].isdigit():
                if paths.is_committed(self.spark, f"{base}/{d}"):
                    out.append(int(d[1:]))
        for f in paths.child_files(self.spark, base):
            if f.startswith("v") and f.endswith(".ref") and f[1:-4].isdigit():
                out.append(int(f[1:-4]))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        if not v:
            return None
        ref = f"{self.table_dir(name)}/v{v[-1]:06d}.ref"
        if paths.exists(self.spark, ref):
            return paths.read_text(self.spark, ref).strip()
        return f"{self.table_dir(name)}/v{v[-1]:06d}"

    def adopt(self, name: str, path: str) -> None:
        """Make existing Parquet data at ``path`` the next version of ``name``
        without copying it (for starting a store from tables kept elsewhere).
        The data is only read, never changed."""
        v = self.versions(name)
        paths.write_text(self.spark, f"{self.table_dir(name)}/v{(v[-1] if v else 0) + 1:06d}.ref", path)
        self._register(name, path)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        p = self.current_path(name)
        if p is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(p)

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        df = self.read(name, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``name`` and return its path."""
        all_dirs = paths.child_dirs(self.spark, self.table_dir(name))
        taken = [int(d[1:]) for d in all_dirs if d.startswith("v") and d[1:].isdigit()]
        taken += self.versions(name)
        nxt = (max(taken) if taken else 0) + 1
        path = f"{self.table_dir(name)}/v{nxt:06d}"
        df.write.mode("errorifexists").parquet(path)
        self._register(name, path)
        return path

    def _register(self, name: str, path: str) -> None:
        """Let the table of this name in the catalog's schema, if there is one,
        show ``path``. Unless its columns changed, that is one step."""
        if not self.catalog_schema:
            return
        full = f"{self.catalog_schema}.{name}"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.catalog_schema}")
        schema = self.spark.read.parquet(path).schema
        if self.spark.catalog.tableExists(full):
            if self.spark.table(full).schema.simpleString() == schema.simpleString():
                self.spark.sql(f"ALTER TABLE {full} SET LOCATION {_text(path)}")
                self.spark.catalog.refreshTable(full)
                return
            self.spark.sql(f"DROP TABLE {full}")  # the registration only: its files lie at a location of their own
        self.spark.sql(f"CREATE TABLE {full} ({_columns(schema)}) USING parquet LOCATION {_text(path)}")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def publish_folders(spark: SparkSession, name: str, schema: T.StructType, partition: str,
                    folders: dict[str, str]) -> None:
    """Let the catalog's ``name`` (``schema.table``) show the files of
    ``folders``, given by ``<partition>=<value>``.

    The folders become the partitions of a new external table, and then the
    view ``name`` is pointed at it, so a query sees all old folders or all new
    ones. The table before stays for queries that are still running; the
    registrations before that are dropped. No file is touched.
    """
    database, table = name.split(".")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {database}")
    earlier = sorted(r["tableName"] for r in spark.sql(f"SHOW TABLES IN {database} LIKE '{table}_at_*'").collect())
    new = f"{database}.{table}_at_{time.time_ns():020d}"
    somewhere = next(iter(folders.values()), f"/{table}")
    spark.sql(f"CREATE TABLE {new} ({_columns(schema)}, `{partition}` bigint) USING parquet "
              f"PARTITIONED BY (`{partition}`) LOCATION {_text(somewhere)}")
    if folders:
        value = lambda bucket: "null" if bucket.endswith("__HIVE_DEFAULT_PARTITION__") else bucket.partition("=")[2]
        spark.sql(f"ALTER TABLE {new} ADD " + " ".join(
            f"PARTITION (`{partition}` = {value(b)}) LOCATION {_text(path)}" for b, path in folders.items()))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(f'`{c}`' for c in schema.names)} FROM {new}")
    for old in earlier[:-1]:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{old}")
