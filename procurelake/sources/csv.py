"""Header CSV extracts read with declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelake.sources.schemas import SOURCE_TABLES, SourceTable

# Text layout of delivered CSV extracts.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    # Leading and trailing spaces are data.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_extract(spark: SparkSession, path: str, table: str | SourceTable) -> DataFrame:
    """Read a header CSV extract with the table's declared types, never inferred ones.

    Empty fields are NULL.  Quoted fields may hold commas, doubled quotes and
    line breaks, so each file is parsed whole by one task (many files still
    read in parallel).  A field that does not parse to its column's type
    fails the load instead of turning into NULL.
    """
    src = SOURCE_TABLES[table] if isinstance(table, str) else table
    return (spark.read.schema(src.schema).options(**CSV_OPTIONS)
            .option("mode", "FAILFAST").option("enforceSchema", "false")
            .csv(path))


def write_csv_extract(df: DataFrame, path: str) -> str:
    """Write ``df`` in the same layout that :func:`read_csv_extract` reads."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)
    return path
