"""Warehouse tables as versioned Parquet folders, with a record of every load."""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_SCHEMA = ("table_name string, version string, loaded_at timestamp_ntz, high_water_mark string, "
               "part string, action string, row_count long")


class TableStore:
    """Versions of tables under ``root``.

    Every write makes a new folder, so a version never changes while a reader,
    or the plan that produced its rows, still uses an older one.  ``loads()``
    tells what each load did: one row per action and, where a load has parts
    (the extracts of a dimension, the facts of the rejects), per part.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        """Store intermediate rows and return them as stored."""
        path = os.path.join(self.root, table, f"version={uuid.uuid4().hex}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_once(self, build: Callable[[], DataFrame], table: str, source: str) -> str:
        """The folder of rows that ``build`` gives for one state of the sources, written on first use."""
        found = self.kept(table, source)
        if found is None:
            found = os.path.join(self.root, table, f"source={source}", uuid.uuid4().hex)
            build().write.option("compression", "zstd").parquet(found)
        return found

    def kept(self, table: str, source: str) -> str | None:
        """The folder that ``keep_once`` wrote for this state of the sources, or None."""
        files, done = self._file_system(os.path.join(self.root, table, f"source={source}", "*", "_SUCCESS"))
        found = files.globStatus(done)
        return found[0].getPath().getParent().toString() if found else None

    def load(self, df: DataFrame, table: str, mark: _dt.date | None = None,
             counts: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Store a load as the newest version of ``table`` and record it.

        The stored rows carry the version as ``dw_run_id``; the returned ones
        have the columns of ``df``.  The record comes last and has a folder of
        its own, so loads can run side by side and an interrupted one is never
        taken for the newest.  ``counts`` maps the stored rows to (part,
        action, row_count); by default all rows count as loaded.
        """
        version = uuid.uuid4().hex
        path = os.path.join(self.root, table, f"version={version}")
        df.withColumn("dw_run_id", F.lit(version)).write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.record(table, version, mark, (counts or self.loaded)(stored))
        return stored

    @staticmethod
    def loaded(stored: DataFrame) -> DataFrame:
        """What a load did that only added rows."""
        return stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(None).cast("string").alias("part"), F.lit("loaded").alias("action"), "row_count")

    def record(self, table: str, version: str, mark: _dt.date | None, done: DataFrame) -> None:
        """Record what a load did: ``done`` has the columns part, action and row_count."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        (done.select(F.lit(table).alias("table_name"), F.lit(version).alias("version"),
                     F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("loaded_at"),
                     F.lit(mark.isoformat() if mark else None).cast("string").alias("high_water_mark"),
                     F.col("part").cast("string"), "action", "row_count")
         .write.parquet(os.path.join(self.root, "_loads", version)))

    def _file_system(self, path: str):
        """Hadoop's file system and path object for ``path``, wherever the store lies."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def exists(self, path: str) -> bool:
        files, place = self._file_system(path)
        return files.exists(place)

    def delete_own(self, path: str) -> None:
        """Delete a folder that the caller wrote itself in this run."""
        files, place = self._file_system(path)
        files.delete(place, True)

    def loads(self) -> DataFrame:
        """What every recorded load did."""
        return (self.spark.read.schema(LOAD_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(os.path.join(self.root, "_loads")))

    def newest(self, table: str) -> tuple[DataFrame, _dt.date | None]:
        """The newest version of ``table`` and the mark up to which it holds changes."""
        last = (self.loads().where(F.col("table_name") == table)
                .orderBy(F.desc("loaded_at")).select("version", "high_water_mark").first())
        if last is None:
            raise LookupError(f"no load of {table} is recorded under {self.root}")
        rows = self.spark.read.parquet(os.path.join(self.root, table, f"version={last.version}"))
        text = last.high_water_mark
        if text is None:
            return rows.drop("dw_run_id"), None
        kind = _dt.datetime if "T" in text else _dt.date
        return rows.drop("dw_run_id"), kind.fromisoformat(text)
