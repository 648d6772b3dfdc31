"""Nightly warehouse build: calendar, dimensions, then facts, resumable per run.

Every step writes its table under ``{root}/run_id={run_id}/{table}`` and then
a small completion record under ``_steps``.  A restarted run with the same
run id skips steps that have a record, re-does an interrupted step from
scratch (its half-written folder is overwritten), and reuses the load time
stored when the run first started, so a resumed run ends with the same
tables and counts as an uninterrupted one.  Facts read the dimension tables
as written, never re-derived ones.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelake.plans import reports
from procurelake.plans.lifecycle import lifecycle
from procurelake.plans.warehouse import Warehouse, default_load_ts
from procurelake.sources.readers import Sources

# Steps in dependency order: (table, kind).
STEPS = [
    ("dim_date", "dimension"),
    ("dim_vendor_scd2", "dimension"),
    ("dim_product_scd2", "dimension"),
    ("dim_employee_scd2", "dimension"),
    ("fact_requisition", "fact"),
    ("fact_purchase_order", "fact"),
    ("fact_inventory_receipt", "fact"),
    ("fact_ap_invoice", "fact"),
]

_WAREHOUSE_ATTR = {
    "dim_date": "dim_date", "dim_vendor_scd2": "dim_vendor", "dim_product_scd2": "dim_product",
    "dim_employee_scd2": "dim_employee", "fact_requisition": "fact_requisition",
    "fact_purchase_order": "fact_purchase_order",
    "fact_inventory_receipt": "fact_inventory_receipt", "fact_ap_invoice": "fact_ap_invoice",
}


class WarehouseBuild:
    """One run of the nightly build into ``root`` under ``run_id``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, run_id: str,
                 load_ts: _dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.run_dir = os.path.join(root, f"run_id={run_id}")
        self.run_id = run_id
        self.load_ts = self._run_load_ts(load_ts)

    # ---- records -------------------------------------------------------------
    def _read_json(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.json(path)
        except AnalysisException:
            return None

    def _run_load_ts(self, load_ts):
        path = os.path.join(self.run_dir, "_run")
        found = self._read_json(path)
        if found is not None:
            return _dt.datetime.fromisoformat(found.first()["load_ts"])
        ts = load_ts or default_load_ts()
        (self.spark.createDataFrame([(self.run_id, ts.isoformat())], "run_id string, load_ts string")
         .coalesce(1).write.mode("overwrite").json(path))
        return ts

    def table_path(self, table: str) -> str:
        return os.path.join(self.run_dir, table)

    def _step_record(self, table: str) -> str:
        return os.path.join(self.run_dir, "_steps", table)

    def finished(self, table: str) -> int | None:
        """Row count recorded by a finished step, None when the step has not finished."""
        rec = self._read_json(self._step_record(table))
        return None if rec is None else int(rec.first()["row_count"])

    # ---- steps -----------------------------------------------------------------
    def _warehouse(self, upto: str) -> Warehouse:
        """A warehouse whose already written tables are read back from storage."""
        wh = Warehouse(Sources(self.spark, self.source_dir), self.load_ts, self.run_id)
        for table, _ in STEPS:
            if table == upto:
                break
            wh.__dict__[_WAREHOUSE_ATTR[table]] = self.spark.read.parquet(self.table_path(table))
        return wh

    def run_step(self, table: str, kind: str) -> int:
        done = self.finished(table)
        if done is not None:
            return done
        df = getattr(self._warehouse(table), _WAREHOUSE_ATTR[table])
        if kind == "fact":
            df = df.withColumn("dw_run_id", F.lit(self.run_id))
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.table_path(table))
        count = self.spark.read.parquet(self.table_path(table)).count()
        (self.spark.createDataFrame([(table, count)], "table_name string, row_count long")
         .coalesce(1).write.mode("overwrite").json(self._step_record(table)))
        return count

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run (or resume) every step; ``stop_after`` ends the run early, as a stop would."""
        counts = []
        for table, kind in STEPS:
            counts.append((table, self.run_step(table, kind)))
            if table == stop_after:
                break
        return self.spark.createDataFrame(counts, T.StructType([
            T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]))

    def built_warehouse(self) -> Warehouse:
        """The finished warehouse, every table read from storage."""
        return self._warehouse(upto="")

    def publish_views(self) -> list[str]:
        """Temporary views of the written tables and of the report views over them."""
        wh = self.built_warehouse()
        names = []
        for table, _ in STEPS:
            self.spark.read.parquet(self.table_path(table)).createOrReplaceTempView(table)
            names.append(table)
        for fn in (reports.delivery_variance, reports.requisition_to_pos, reports.price_variance,
                   reports.vendor_scorecard):
            fn(wh)
            names.append(fn.__name__)
        reports.publish(lifecycle(wh), "lifecycle")
        names.append("lifecycle")
        return names


def warehouse_build(spark: SparkSession, source_dir: str, root: str, run_id: str,
                    load_ts: _dt.datetime | None = None) -> DataFrame:
    """Build (or resume) the warehouse and publish its views; returns rows per table."""
    build = WarehouseBuild(spark, source_dir, root, run_id, load_ts)
    counts = build.run()
    build.publish_views()
    return counts


def _build_counts_sql() -> str:
    from procurelake.plans.dimensions import DIM_EMPLOYEE_SQL, DIM_PRODUCT_SQL, DIM_VENDOR_SQL
    from procurelake.plans.facts import (
        FACT_AP_INVOICE_SQL,
        FACT_INVENTORY_RECEIPT_SQL,
        FACT_PURCHASE_ORDER_SQL,
        FACT_REQUISITION_SQL,
    )
    tables = {
        "dim_date": "SELECT * FROM generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY)",
        "dim_vendor_scd2": DIM_VENDOR_SQL, "dim_product_scd2": DIM_PRODUCT_SQL,
        "dim_employee_scd2": DIM_EMPLOYEE_SQL, "fact_requisition": FACT_REQUISITION_SQL,
        "fact_purchase_order": FACT_PURCHASE_ORDER_SQL,
        "fact_inventory_receipt": FACT_INVENTORY_RECEIPT_SQL, "fact_ap_invoice": FACT_AP_INVOICE_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
        for name, sql in tables.items())


WAREHOUSE_BUILD_COUNTS_SQL = _build_counts_sql()
