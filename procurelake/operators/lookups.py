"""Joins against small reference tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup may hold and still be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` as is.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap however
    large the table is; above the bound the join falls back to a shuffle join
    chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def prefilter(df: DataFrame, few: DataFrame, key: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` without the rows whose ``key`` is not in ``few``, before anything is shuffled.

    All of ``df`` when ``few`` holds more than ``max_rows`` rows, so a join
    on ``key`` must still follow.
    """
    keys = few.select(key)
    return df.join(F.broadcast(keys), key, "left_semi") if keys.limit(max_rows + 1).count() <= max_rows else df


def dimension_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, bk: str, sk: str,
                     alias: str | None = None, current_only: bool = True) -> DataFrame:
    """Attach ``sk`` of the dimension row whose ``bk`` equals ``fact_key``; -1 when none."""
    d = dim.where(F.col("is_current")) if current_only else dim
    out_name = alias or sk
    d = d.select(F.col(bk).alias("_lk_bk"), F.col(sk).alias(out_name))
    return (fact.join(d, fact[fact_key] == d["_lk_bk"], "left").drop("_lk_bk")
            .withColumn(out_name, F.coalesce(F.col(out_name), F.lit(-1).cast("long"))))


def left_join_nulls_apart(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key``, where rows with a NULL key are not shuffled.

    They match nothing, so they get their NULLs beside the join.  For a
    ``left`` with many such rows that is cheap to read twice.
    """
    none = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema if f.name != key]
    return (left.where(F.col(key).isNotNull()).join(right, key, "left")
            .unionByName(left.where(F.col(key).isNull()).select("*", *none)))


def left_join_spread_nulls(left: DataFrame, right: DataFrame, key: str,
                           right_key: str | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left.key = right.right_key, NULL keys spread out.

    A NULL key never matches, but a hash join still sends every NULL-keyed
    row to one partition; when most rows of a large table carry no parent
    (direct orders without a requisition, say) that partition holds them all.
    Here NULL keys are replaced by a spread of stand-in values (negative
    numbers or tagged text) taken from a hash of the row, and a residual
    ``left.key IS NOT NULL`` keeps them from matching anything, so the result
    is exactly the plain left join.  ``right``'s key column is dropped.
    """
    rk = right_key or key
    ltype = dict(left.dtypes)[key]
    spread = F.xxhash64(*[F.col(c) for c in left.columns])
    if ltype in ("bigint", "int", "smallint"):
        stand_in = (-(F.abs(spread % F.lit(30000))) - F.lit(1)).cast(ltype)
    elif ltype == "string":
        stand_in = F.concat(F.lit("\u0000"), spread.cast("string"))
    else:
        return left.join(right.withColumnRenamed(rk, key), key, "left")
    lk = "_spread_key"
    # A flag instead of the key itself, which is then not shuffled twice.
    salted = left.withColumns({lk: F.coalesce(F.col(key), stand_in), "_has_key": F.col(key).isNotNull()})
    r = right.withColumnRenamed(rk, "_spread_right_key")
    cond = (salted[lk] == r["_spread_right_key"]) & salted["_has_key"]
    return salted.join(r, cond, "left").drop(lk, "_has_key", "_spread_right_key")
