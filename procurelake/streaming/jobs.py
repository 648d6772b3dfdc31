"""Streaming jobs over receipt and invoice change feeds.

Sources are file streams with fixed schemas (new Parquet files landing in a
folder, or matching a glob).  Every job checkpoints its progress and state
under ``checkpoint_dir`` and writes through :class:`UpsertLog`, so a job
stopped at any point resumes from its last committed batch without losing
or double-counting rows.  ``run_available`` processes everything present
and stops, as a scheduled run would.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.plans.analytics import receipt_orders
from procurelake.sources.readers import Sources
from procurelake.sources.schemas import GOODS_RECEIPT_LINES, GOODS_RECEIPTS, INVOICES
from procurelake.streaming.sinks import UpsertLog

POSTED = "Posted"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A file stream of Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream_df: DataFrame, sink: UpsertLog, checkpoint: str, output_mode: str,
         transform=None) -> None:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        sink.write_batch(out, batch_id)

    q = (stream_df.writeStream.outputMode(output_mode).foreachBatch(each_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------------------
RECEIPT_TOTALS_SCHEMA = ("po_line_id bigint, posted_qty decimal(20,3), line_count bigint, "
                         "last_receipt_date date")


def receipt_stream_totals(spark: SparkSession, lines_path: str, receipts: DataFrame,
                          sink_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Posted quantity, line count and last receipt date per PO line, kept up to date.

    Receipt lines stream in; receipt headers are a lookup.  A repeated
    ``gr_line_id`` is dropped by the stream's de-duplication state, and the
    per-line totals live in the aggregation state, so each batch emits only
    the PO lines it changed.  The result does not depend on arrival order or
    batch boundaries.
    """
    posted = (receipts.where(F.col("gr_status") == POSTED)
              .select("gr_id", "receipt_date"))
    lines = read_stream(spark, lines_path, GOODS_RECEIPT_LINES.schema, max_files_per_trigger)
    counted = (lines.select("gr_line_id", "gr_id", "po_line_id", "quantity_received")
               .dropDuplicates(["gr_line_id"])
               .join(posted, "gr_id"))
    totals = counted.groupBy("po_line_id").agg(
        F.sum("quantity_received").cast("decimal(20,3)").alias("posted_qty"),
        F.count(F.lit(1)).alias("line_count"),
        F.max("receipt_date").alias("last_receipt_date"))
    sink = UpsertLog(sink_dir, ["po_line_id"])
    _run(totals, sink, checkpoint_dir, "update")
    return sink.read(spark, RECEIPT_TOTALS_SCHEMA)


INVOICE_STATUS_SCHEMA = ("internal_invoice_ref string, invoice_id bigint, vendor_id bigint, "
                         "invoice_status string, match_status string, updated_at timestamp_ntz")


def invoice_status_stream_upsert(spark: SparkSession, invoices_path: str, sink_dir: str,
                                 checkpoint_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest state per invoice reference: greatest updated_at, then greatest invoice id.

    Every batch appends its rows to the upsert log; the table view keeps the
    newest state per key by the invoice's own update time, so an older state
    arriving late never replaces a newer one.
    """
    inv = read_stream(spark, invoices_path, INVOICES.schema, max_files_per_trigger).select(
        "internal_invoice_ref", "invoice_id", "vendor_id", "invoice_status", "match_status",
        "updated_at")
    sink = UpsertLog(sink_dir, ["internal_invoice_ref"],
                     [F.col("updated_at").desc(), F.col("invoice_id").desc()])
    _run(inv, sink, checkpoint_dir, "append")
    return sink.read(spark, INVOICE_STATUS_SCHEMA)


WEEKLY_LATE_SCHEMA = "vendor_id bigint, week_start date, receipts bigint, late_receipts bigint"


def weekly_late_deliveries_stream(spark: SparkSession, receipts_path: str, orders: DataFrame,
                                  sink_dir: str, checkpoint_dir: str,
                                  allowed_lateness: _dt.timedelta | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipts and late receipts per vendor and Monday-to-Sunday receipt week.

    Receipt headers stream in and join their order (``orders``: gr_id ->
    vendor_id, expected_delivery) as a lookup.  Counts are tumbling weekly
    windows of the receipt date, keyed by the week's Monday.  State is one
    row per (vendor, week); with ``allowed_lateness`` a watermark on the week
    lets Spark drop the state of weeks that can no longer change, without it
    every week stays open, so no late receipt is ever dropped.
    """
    gr = read_stream(spark, receipts_path, GOODS_RECEIPTS.schema, max_files_per_trigger)
    # The Monday of the receipt's week, computed on dates so no time zone enters.
    monday = F.date_sub("receipt_date", (F.dayofweek("receipt_date") + 5) % 7)
    posted = (gr.where(F.col("gr_status") == POSTED).select("gr_id", "receipt_date")
              .join(orders.select("gr_id", "vendor_id", "expected_delivery"), "gr_id")
              .withColumn("week_time", monday.cast("timestamp")))
    if allowed_lateness is not None:
        secs = int(allowed_lateness.total_seconds())
        posted = posted.withWatermark("week_time", f"{secs} seconds")
    # Grouping on the week's start time lets the watermark close whole weeks.
    counts = posted.groupBy("vendor_id", "week_time").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.col("receipt_date") > F.col("expected_delivery")).alias("late_receipts"))
    shaped = counts.select("vendor_id", F.to_date("week_time").alias("week_start"),
                           "receipts", "late_receipts")
    sink = UpsertLog(sink_dir, ["vendor_id", "week_start"])
    _run(shaped, sink, checkpoint_dir, "update")
    return sink.read(spark, WEEKLY_LATE_SCHEMA)


def stream_folders(root: str, job: str) -> tuple[str, str]:
    """Sink and checkpoint folders of ``job`` under ``root``."""
    return os.path.join(root, job, "sink"), os.path.join(root, job, "checkpoint")


def landing_glob(base_dir: str, table: str) -> str:
    """Files of ``table`` landing in ``base_dir``: ``{table}*.parquet``."""
    return os.path.join(base_dir, f"{table}*.parquet")


def receipt_orders_lookup(s: Sources) -> DataFrame:
    """gr_id -> vendor_id, expected_delivery of the order found through its lines."""
    return receipt_orders(s).select("gr_id", "vendor_id", "expected_delivery")
