"""Dense, repeatable integer keys for large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def assign_dense_keys(df: DataFrame, key_col: str, order_by: list[str | Column],
                      start: int | Column = 1) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in the total order ``order_by``.

    A window ``row_number()`` without ``partitionBy`` pulls every row into one
    task.  Instead the rows are range-partitioned and sorted on the order
    columns, pinned with a reliable checkpoint (so partition boundaries and
    row positions cannot change if a task is re-run), and each row's key is
    its position inside its partition plus the row count of all earlier
    partitions.  Only the per-partition counts (one row per partition) are
    combined globally, and that small table is broadcast back.

    ``order_by`` must be a total order (unique per row) for the keys to be
    repeatable.  ``start`` may be a literal or a scalar column expression.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    pinned = ordered.checkpoint(eager=True)

    mid = F.monotonically_increasing_id()
    positioned = pinned.withColumn("_pl_mid", mid).withColumns({
        "_pl_part": F.shiftright(F.col("_pl_mid"), _PARTITION_SHIFT),
        "_pl_pos": F.col("_pl_mid") - F.shiftleft(
            F.shiftright(F.col("_pl_mid"), _PARTITION_SHIFT), _PARTITION_SHIFT),
    })
    counts = positioned.groupBy("_pl_part").agg(F.count(F.lit(1)).alias("_pl_n"))
    # One row per partition: a global window here is over a bounded table.
    offsets = counts.withColumn(
        "_pl_off",
        F.coalesce(F.sum("_pl_n").over(
            Window.orderBy("_pl_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)),
    ).select("_pl_part", "_pl_off")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (positioned.join(F.broadcast(offsets), "_pl_part")
            .withColumn(key_col, (start_col + F.col("_pl_off") + F.col("_pl_pos")).cast("long"))
            .drop("_pl_mid", "_pl_part", "_pl_pos", "_pl_off"))


def beside(df: DataFrame, name: str, column: str, order_by: list[str | Column], step: int = -1,
           stretch: int = 1_000_000) -> DataFrame:
    """``df`` with ``column`` of the row before (``step`` -1) or after (1) in the order of the whole table.

    A window over a whole table runs in one task.  Here the numbered rows are
    taken in stretches, and the last (or first) row of each stretch is also
    given to its neighbour.  Rows that tie keep one fixed order.
    """
    place, edge = F.col("_place"), (stretch - 1 if step < 0 else 0)
    rows = assign_dense_keys(df, "_place", order_by, start=0)
    own = rows.withColumns({"_stretch": F.floor(place / stretch), "_guest": F.lit(False)})
    guests = rows.where(place % stretch == edge).withColumns(
        {"_stretch": F.floor(place / stretch) - step, "_guest": F.lit(True)})
    return (own.unionByName(guests)
            .withColumn(name, F.lag(column, -step).over(Window.partitionBy("_stretch").orderBy("_place")))
            .where(~F.col("_guest")).drop("_place", "_stretch", "_guest"))
