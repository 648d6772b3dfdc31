"""Audit of a built warehouse: keys, current versions, unknown members, orphans.

Parquet enforces no primary or foreign key, so the audit checks them:

* ``unique``: rows whose key value occurs more than once;
* ``one_current``: business keys with more than one current version;
* ``sentinel``: fact rows holding the unknown member (-1, or 0 for dates);
* ``orphan``: other fact key values missing from the referenced table.

Each fact is read once for its sentinel counts and once for its orphans:
its surrogate-key columns are unpivoted into (column, referenced table,
value) rows and anti-joined against one union of every dimension's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_KEYS = {
    "dim_date": ("date_sk", None),
    "dim_vendor_scd2": ("vendor_sk", "vendor_bk"),
    "dim_product_scd2": ("product_sk", "product_bk"),
    "dim_employee_scd2": ("employee_sk", "employee_bk"),
}

FACT_KEYS = {
    "fact_requisition": ["requisition_line_bk"],
    "fact_purchase_order": ["po_bk", "po_line_number"],
    "fact_inventory_receipt": ["gr_line_id"],
    "fact_ap_invoice": ["invoice_bk", "invoice_line_number"],
}


def referenced_table(column: str) -> str:
    """The table a fact's ``*_sk`` column points to."""
    if column.endswith("date_sk") or column == "expected_delivery_sk":
        return "dim_date"
    if column == "location_sk":
        return "warehouse_locations"
    if "employee" in column:
        return "dim_employee_scd2"
    if "vendor" in column:
        return "dim_vendor_scd2"
    if column == "product_sk":
        return "dim_product_scd2"
    raise ValueError(f"no referenced table known for {column}")


def _sentinel(column: str) -> int:
    return 0 if referenced_table(column) == "dim_date" else -1


def _row(table: str, check: str, column: str, failures) -> DataFrame:
    return failures.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                           F.lit(column).alias("column_name"),
                           F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))


def _unique(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
           .agg(F.sum("_n").alias("failures")))
    return _row(table, "unique", ",".join(keys), dup)


def _one_current(table: str, df: DataFrame, bk: str) -> DataFrame:
    multi = (df.where(F.col("is_current")).groupBy(bk).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1).agg(F.count(F.lit(1)).alias("failures")))
    return _row(table, "one_current", bk, multi)


def warehouse_audit(tables: dict[str, DataFrame], locations: DataFrame) -> DataFrame:
    """One row per (table, check, column) with failures and pass/warn/error status."""
    parts: list[DataFrame] = []
    key_sets = []
    for table, (sk, bk) in DIMENSION_KEYS.items():
        df = tables[table]
        parts.append(_unique(table, df, [sk]))
        if bk is not None:
            parts.append(_one_current(table, df, bk))
        key_sets.append(df.select(F.lit(table).alias("_ref"), F.col(sk).cast("long").alias("_v")))
    key_sets.append(locations.select(F.lit("warehouse_locations").alias("_ref"),
                                     F.col("location_sk").cast("long").alias("_v")))
    all_keys = key_sets[0]
    for k in key_sets[1:]:
        all_keys = all_keys.unionByName(k)
    all_keys = all_keys.distinct().withColumn("_known", F.lit(True))

    for table, keys in FACT_KEYS.items():
        df = tables[table]
        parts.append(_unique(table, df, keys))
        sk_cols = [c for c in df.columns if c.endswith("_sk")]
        sentinels = df.agg(*[F.count_if(F.col(c) == _sentinel(c)).alias(c) for c in sk_cols])
        per_col = sentinels.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("_col"), F.col(c).cast("long").alias("failures"))
            for c in sk_cols])).alias("x")).select("x.*")
        parts.append(per_col.select(F.lit(table).alias("table_name"),
                                    F.lit("sentinel").alias("check_name"),
                                    F.col("_col").alias("column_name"), "failures"))
        values = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("_col"), F.lit(referenced_table(c)).alias("_ref"),
                     F.lit(_sentinel(c)).cast("long").alias("_s"),
                     F.col(c).cast("long").alias("_v")) for c in sk_cols])).alias("x")
        ).select("x.*").where(F.col("_v").isNotNull() & (F.col("_v") != F.col("_s")))
        # Few locations and days hold most rows, so rows are counted per value first.  An anti
        # join to keys that seem few would be moved before the count, and may shuffle every row.
        orphans = (values.groupBy("_col", "_ref", "_v").agg(F.count(F.lit(1)).alias("_n"))
                   .join(all_keys, ["_ref", "_v"], "left").where(F.col("_known").isNull())
                   .groupBy("_col").agg(F.sum("_n").alias("failures")))
        names = df.sparkSession.createDataFrame([(c,) for c in sk_cols], "_col string")
        counted = names.join(orphans, "_col", "left")
        parts.append(counted.select(F.lit(table).alias("table_name"),
                                    F.lit("orphan").alias("check_name"),
                                    F.col("_col").alias("column_name"),
                                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("failures") == 0, "pass")
              .when(F.col("check_name") == "sentinel", "warn").otherwise("error"))
    return out.withColumn("status", status)
