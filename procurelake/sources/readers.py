"""Reading the operational extracts with their fixed schemas."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.sources.schemas import SOURCE_TABLES, SourceTable


class SchemaMismatchError(ValueError):
    """A source file's columns or types differ from the declared table schema."""


def _compatible(expected, actual) -> bool:
    return expected.simpleString() == actual.simpleString()


# Files already checked against their declared schema in this process (extracts are
# immutable once delivered, so one footer read per file is enough).
_checked_paths: set[str] = set()


def read_source(spark: SparkSession, base_dir: str, table: str | SourceTable,
                strict: bool = True) -> DataFrame:
    """Read one source table from ``{base_dir}/{name}.parquet`` with its declared schema.

    With ``strict`` the file schema (from the Parquet footer; no data is read)
    must carry every declared column with the declared type, otherwise
    :class:`SchemaMismatchError` is raised.  The returned frame always has
    exactly the declared columns in declared order, so later projections
    prune the scan down to what a job uses.
    """
    src = SOURCE_TABLES[table] if isinstance(table, str) else table
    path = os.path.join(base_dir, f"{src.name}.parquet")
    if strict and path not in _checked_paths:
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        problems = []
        for field in src.schema.fields:
            got = found.get(field.name)
            if got is None:
                problems.append(f"missing column {field.name}")
            elif not _compatible(field.dataType, got):
                problems.append(
                    f"{field.name}: expected {field.dataType.simpleString()}, "
                    f"found {got.simpleString()}")
        if problems:
            raise SchemaMismatchError(f"{src.name} at {path}: " + "; ".join(problems))
        _checked_paths.add(path)
    return spark.read.schema(src.schema).parquet(path).select(*src.columns)


def distinct_rows(df: DataFrame, table: str | SourceTable, by: str | None = None) -> DataFrame:
    """Count exact repeats once.

    Tables whose first column is unique need no work.  For the others the
    promised repeat key is enough to find copies, so the shuffle hashes a few
    key columns instead of whole rows.  ``by`` names the column of the join
    that follows: copies share its value too, so one shuffle serves both.
    """
    src = SOURCE_TABLES[table] if isinstance(table, str) else table
    if src.repeat_key is None:
        return df
    if by is not None:
        return df.repartition(by).dropDuplicates(list(dict.fromkeys([by, *src.repeat_key])))
    return df.dropDuplicates(list(src.repeat_key))


def latest_extract_date(df: DataFrame):
    """The greatest ``extract_date`` of a stacked master table (a single scalar)."""
    return df.agg(F.max("extract_date")).first()[0]


def latest_extract(df: DataFrame, table: str | SourceTable | None = None) -> DataFrame:
    """Rows of the newest extract, exact repeats once.

    The date is fetched as one scalar and applied as a literal so the filter
    reaches the Parquet scan (row-group statistics, partition pruning when the
    extracts are stored partitioned by date).
    """
    latest = latest_extract_date(df)
    out = df.where(F.col("extract_date") == F.lit(latest)) if latest is not None else df.limit(0)
    return distinct_rows(out, table) if table is not None else out


class Sources:
    """Lazy access to the source tables of one extract folder.

    ``raw(name)`` is the table as delivered; ``clean(name)`` counts exact
    repeats once; ``latest(name)`` is a master table's newest extract.
    """

    def __init__(self, spark: SparkSession, base_dir: str, strict: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.strict = strict
        self._raw: dict[str, DataFrame] = {}
        self._latest: dict[str, DataFrame] = {}

    def names(self) -> list[str]:
        """Names of the tables in the folder, declared or not."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(os.path.join(self.base_dir, "*.parquet")))
        name = F.regexp_extract("path", r"/([^/]+)\.parquet(/|$)", 1)
        return sorted(r["name"] for r in files.select(name.alias("name")).distinct().collect())

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = (
                read_source(self.spark, self.base_dir, name, self.strict) if name in SOURCE_TABLES
                else self.spark.read.parquet(os.path.join(self.base_dir, f"{name}.parquet")))
        return self._raw[name]

    def clean(self, name: str) -> DataFrame:
        return distinct_rows(self.raw(name), name)

    def latest(self, name: str) -> DataFrame:
        if name not in self._latest:
            self._latest[name] = latest_extract(self.raw(name), name)
        return self._latest[name]


def source_version(spark: SparkSession, base_dir: str) -> str:
    """A short text that changes when any Parquet file of the folder does.

    Paths, sizes and times of change are read, not the files' contents.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(base_dir))
    n, total = files.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{n} {total}".encode()).hexdigest()[:12]
