"""Generic data-quality checks.

Every check returns a DataFrame of violations (empty means the check passes)
and runs as ordinary filters, aggregates, windows and anti-joins, so it
scales with the table it reads.  NULL handling follows SQL: a comparison
that is unknown is not a violation unless a check says otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions.columns import ntz_lit
from procurelake.operators.keys import beside


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _groups(group_by: list[str] | None) -> list[str]:
    return list(group_by or [])


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with ``n_records``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside ``values`` as ``bad_value`` with ``n_records``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(F.col(column).alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def not_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Each forbidden value that occurs, once, as ``bad_value``."""
    return (df.where(F.col(column).isin(*values))
            .select(F.col(column).alias("bad_value")).distinct())


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                  child_where: Column | None = None,
                  parent_where: Column | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field``.

    Optional conditions filter each side first.  Repeated child rows are each
    reported.  Implemented as an anti-join, so the parent side is shuffled
    (or broadcast when small) once, never collected.
    """
    c = child if child_where is None else child.where(child_where)
    p = parent if parent_where is None else parent.where(parent_where)
    keys = p.select(F.col(field).alias("_rel_key")).where(F.col("_rel_key").isNotNull()).distinct()
    c = c.where(F.col(column).isNotNull())
    return c.join(keys, c[column] == keys["_rel_key"], "left_anti")


def unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key tuples occurring on more than one row; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Rows outside either optional bound; NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return df.where(F.coalesce(bad, F.lit(False)))


def expression_is_true(df: DataFrame, expression: str | Column) -> DataFrame:
    """Rows where ``expression`` is false (NULL passes)."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~F.coalesce(e, F.lit(True)))


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after trimming, optionally); NULL passes."""
    c = F.col(column)
    if trim_whitespace:
        c = F.trim(c)
    return df.where(c == "")


def at_least_one(df: DataFrame, column: str, group_by: list[str] | None = None) -> DataFrame:
    """Groups (or the whole table) with no non-NULL value, with their row count.

    Ungrouped, an empty table fails too.
    """
    g = _groups(group_by)
    return (df.groupBy(*g).agg(F.count(column).alias("_n"), F.count(F.lit(1)).alias("n_records"))
            .where(F.col("_n") == 0).drop("_n"))


def not_constant(df: DataFrame, column: str, group_by: list[str] | None = None) -> DataFrame:
    """Groups holding exactly one distinct non-NULL value, with that value."""
    g = _groups(group_by)
    agg = df.groupBy(*g).agg(F.count_distinct(column).alias("_nd"), F.max(column).alias(column))
    return agg.where(F.col("_nd") == 1).drop("_nd")


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: list[str] | None = None) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    g = _groups(group_by)
    agg = df.groupBy(*g).agg(
        (F.count(column).cast("double") / F.count(F.lit(1))).alias("proportion"),
        F.count(F.lit(1)).alias("n_records"))
    return agg.where((F.col("proportion") < at_least) | (F.col("proportion") > at_most))


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str,
                              partition_by: list[str] | None = None, gaps: str = "allowed",
                              zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that are improper or overlap (or touch/leave gaps) with the next one.

    Adds ``failed_test``: 'lower_below_upper' when lower is not below upper
    (or not at most upper when zero-length ranges are allowed; NULL fails),
    'upper_before_next' when the next range in the partition (ordered by
    lower, then upper) does not start after (gaps 'required'), exactly at
    (gaps 'not_allowed') or at/after (gaps 'allowed') this upper bound.  The
    last range of a partition skips the second test.  Without a partition
    the ranges of the whole table follow each other.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError(f"gaps must be allowed, not_allowed or required, not {gaps!r}")
    g = _groups(partition_by)
    lo, up = F.col(lower), F.col(upper)
    proper = (lo <= up) if zero_length_range_allowed else (lo < up)
    if gaps == "required":
        follows = up < F.col("_next_lower")
    elif gaps == "not_allowed":
        follows = up == F.col("_next_lower")
    else:
        follows = up <= F.col("_next_lower")
    marked = (df.withColumn("_next_lower", F.lead(lower).over(Window.partitionBy(*g).orderBy(lo, up))) if g
              else beside(df, "_next_lower", lower, [lo, up], step=1))
    first = marked.where(~F.coalesce(proper, F.lit(False))).withColumn(
        "failed_test", F.lit("lower_below_upper"))
    second = marked.where(F.col("_next_lower").isNotNull() & ~F.coalesce(follows, F.lit(False)))
    second = second.withColumn("failed_test", F.lit("upper_before_next"))
    return first.unionByName(second).drop("_next_lower")


def sequential_values(df: DataFrame, column: str, interval=1,
                      group_by: list[str] | None = None, datepart: str | None = None,
                      order_by: list[str] | None = None) -> DataFrame:
    """Rows whose value is not the previous row's value plus ``interval``.

    Adds ``previous_<column>``.  With ``datepart`` ('day', 'hour', ...) the
    step is a time interval.  The first row of each group passes.
    """
    g = _groups(group_by)
    order, prev_name = order_by or [column], f"previous_{column}"
    marked = (df.withColumn(prev_name, F.lag(column).over(Window.partitionBy(*g).orderBy(*order))) if g
              else beside(df, prev_name, column, order))
    if datepart:
        expected = F.timestamp_add(datepart, F.lit(interval), F.col(prev_name))
        ok = F.col(column) == expected
    else:
        ok = F.col(column) == F.col(prev_name) + F.lit(interval)
    return marked.where(F.col(prev_name).isNotNull() & ~F.coalesce(ok, F.lit(False)))


def _counts(df: DataFrame, group_by: list[str], name: str) -> DataFrame:
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))


def _both_counts(a: DataFrame, b: DataFrame, name_a: str, name_b: str) -> DataFrame:
    """One row with the row counts of ``a`` and ``b``, from a single union pass."""
    ones = (a.select(F.lit(1).alias("_a"), F.lit(0).alias("_b"))
            .unionByName(b.select(F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    return ones.agg(F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias(name_a),
                    F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias(name_b))


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Row counts of both tables per group and their absolute difference.

    Groups found on one side only (or with a NULL key) keep their counts but
    count as 0 failures.
    """
    g = _groups(group_by)
    if not g:
        return _both_counts(a, b, "count_a", "count_b").withColumn(
            "failures", F.abs(F.col("count_a") - F.col("count_b")).cast("long"))
    j = _counts(a, g, "count_a").join(_counts(b, g, "count_b"), g, "full")
    return j.withColumn("failures", F.coalesce(F.abs(F.col("count_a") - F.col("count_b")),
                                               F.lit(0)).cast("long"))


def fewer_rows_than(model: DataFrame, compare: DataFrame,
                    group_by: list[str] | None = None) -> DataFrame:
    """Fails unless ``model`` has strictly fewer rows than ``compare`` (per group).

    failures: the excess when larger, 1 when equal, else 0.
    """
    g = _groups(group_by)

    def failures(cm: Column, cc: Column) -> Column:
        return (F.when(cm > cc, cm - cc).when(cm == cc, F.lit(1)).otherwise(F.lit(0))).cast("long")

    if not g:
        return _both_counts(model, compare, "count_model", "count_compare").withColumn(
            "failures", failures(F.col("count_model"), F.col("count_compare")))
    j = _counts(model, g, "count_model").join(_counts(compare, g, "count_compare"), g, "full")
    return j.withColumn("failures", F.coalesce(
        failures(F.col("count_model"), F.col("count_compare")), F.lit(0)).cast("long"))


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str,
                         value_name: str | None = None) -> DataFrame:
    """(value, count) pairs found on one side only, tagged a_minus_b / b_minus_a."""
    name = value_name or column
    ca = (a.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(name))
          .agg(F.count(F.lit(1)).alias("n_records")))
    cb = (b.where(F.col(field).isNotNull()).groupBy(F.col(field).alias(name))
          .agg(F.count(F.lit(1)).alias("n_records")))
    return (ca.subtract(cb).withColumn("side", F.lit("a_minus_b"))
            .unionByName(cb.subtract(ca).withColumn("side", F.lit("b_minus_a")))
            .select("side", name, "n_records"))


def equality(a: DataFrame, b: DataFrame, compare_columns: list[str] | None = None,
             exclude_columns: list[str] | None = None, precision: int | None = None) -> DataFrame:
    """Distinct-row set difference both ways, tagged in ``which_diff``.

    Compares ``compare_columns`` (or all columns except ``exclude_columns``;
    giving both is an error).  With ``precision``, numeric columns are
    rounded first.  Each table is read and shuffled once, after equal rows of
    a partition have been merged.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        if sorted(c.lower() for c in a.columns) != sorted(c.lower() for c in b.columns):
            raise ValueError("the two tables have different columns")
        ex = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in a.columns if c.lower() not in ex]

    def prep(df: DataFrame) -> DataFrame:
        out = []
        types = dict(df.dtypes)
        for c in cols:
            numeric = types[c].startswith(("decimal", "double", "float"))
            out.append(F.round(c, precision).alias(c) if precision is not None and numeric
                       else F.col(c))
        return df.select(*out)

    sides = (prep(a).withColumn("which_diff", F.lit("a_minus_b"))
             .union(prep(b).withColumn("which_diff", F.lit("b_minus_a"))))
    return (sides.groupBy(*cols).agg(F.min("which_diff").alias("which_diff"), F.max("which_diff").alias("_last"))
            .where(F.col("which_diff") == F.col("_last")).select("which_diff", *cols))


def recency(df: DataFrame, field: str, datepart: str, interval: int, now: _dt.datetime,
            group_by: list[str] | None = None, ignore_time_component: bool = False) -> DataFrame:
    """Groups whose latest ``field`` is older than ``now - interval datepart``.

    An empty table passes.  ``now`` is an argument so a check is repeatable.
    """
    g = _groups(group_by)
    threshold = F.timestamp_add(datepart, F.lit(-interval), ntz_lit(now))
    latest = F.max(F.col(field))
    if ignore_time_component:
        latest = F.max(F.to_date(field))
        threshold = F.to_date(threshold)
    agg = df.groupBy(*g).agg(latest.alias("latest")).withColumn("threshold", threshold)
    return agg.where(F.col("latest") < F.col("threshold"))
