"""Incremental loads on plain Parquet: changes after a mark, upserts, group replacement.

Parquet has no MERGE, and a plan cannot overwrite the folder it reads, so a
merge produces a new DataFrame that the caller writes to a new folder
(:class:`procurelake.sources.sinks.TableStore`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions.columns import ntz_lit


class DuplicateKeyError(ValueError):
    """A delta holds a merge key more than once."""


def after_mark(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly after ``mark``; a NULL mark (empty target) keeps everything.

    The mark is applied as a literal so the filter reaches the Parquet scan.
    """
    return df if mark is None else df.where(F.col(column) > ntz_lit(mark))


def up_to_mark(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows at or before ``mark``; a NULL mark keeps nothing."""
    return df.limit(0) if mark is None else df.where(F.col(column) <= ntz_lit(mark))


def assert_unique_keys(delta: DataFrame, keys: list[str]) -> None:
    """Fail when a key occurs twice in ``delta`` (the check reads one offending key)."""
    dup = (delta.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).limit(1).collect())
    if dup:
        shown = {k: dup[0][k] for k in keys}
        raise DuplicateKeyError(f"merge key occurs more than once in the delta: {shown}")


def merge_upsert(target: DataFrame, delta: DataFrame, keys: list[str],
                 check_unique: bool = True) -> DataFrame:
    """Delta rows replace target rows with the same key; new keys are added.

    Nothing is deleted.  The anti-join and the union keep the target's other
    rows as they are; both sides shuffle on the key once.
    """
    if check_unique:
        assert_unique_keys(delta, keys)
    kept = target.join(delta.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(delta.select(*target.columns))


def replace_groups(target: DataFrame, recomputed: DataFrame, groups: DataFrame) -> DataFrame:
    """``recomputed`` replaces all target rows of ``groups`` (its only column is the key).

    A group without recomputed rows loses its rows.
    """
    kept = target.join(groups, groups.columns, "left_anti").select(*target.columns)
    return kept.unionByName(recomputed.select(*target.columns))
