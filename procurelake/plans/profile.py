"""Column profile of every source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.sources.readers import Sources
from procurelake.sources.schemas import EXTRACT_TABLES


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values per column, plus repeated rows.

    One aggregation computes every count: Spark expands the rows once per
    distinct aggregate (each column, and the whole row as a struct, which is
    never NULL so rows with NULL fields still count) and combines them
    map-side.  The single result row is turned into one row per column.
    """
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)],
        *[F.count_distinct(F.col(c)).alias(f"_nd_{i}") for i, c in enumerate(cols)],
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("_distinct"),
    )
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col("_rows") - F.col(f"_nn_{i}")).alias("null_count"),
                 F.col(f"_nd_{i}").cast("long").alias("distinct_count"))
        for i, c in enumerate(cols)]))
    return one.select(
        F.lit(table_name).alias("table_name"), per_column.alias("p"),
        F.col("_rows").cast("long").alias("row_count"),
        (F.col("_rows") - F.col("_distinct")).cast("long").alias("repeated_rows"),
    ).select("table_name", "p.column_name", "row_count",
             F.col("p.null_count").cast("long").alias("null_count"),
             "p.distinct_count", "repeated_rows")


def source_profile(s: Sources) -> DataFrame:
    """Profile of all twelve source tables, each read with its fixed schema."""
    out = None
    for name in EXTRACT_TABLES:
        part = profile_table(s.raw(name), name)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# The same result in plain SQL over the source tables (used by the tests).
# ---------------------------------------------------------------------------
def _profile_sql() -> str:
    parts = []
    for name, src in EXTRACT_TABLES.items():
        repeated = f"((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))"
        for c in src.columns:
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
                f"{repeated} AS repeated_rows FROM {name}")
    return "\nUNION ALL\n".join(parts)


SOURCE_PROFILE_SQL = _profile_sql()
