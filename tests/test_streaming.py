"""Streaming jobs: the final table equals the batch answer, whatever the batching."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from procurelake.plans.analytics import posted_receipt_orders
from procurelake.sources.readers import Sources
from procurelake.streaming import jobs
from tests.conftest import data_root


def _dir(folder):
    return os.path.join(data_root(), folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land_in_pieces(df, pieces: int, seed: int) -> str:
    """Write ``df`` as ``pieces`` files in a shuffled order into a new landing folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shuffled = df.withColumn("_piece", (F.rand(seed) * pieces).cast("int"))
    for i in range(pieces):
        (shuffled.where(F.col("_piece") == i).drop("_piece").coalesce(1)
         .write.parquet(os.path.join(folder, f"part{i:03d}")))
    return os.path.join(folder, "part*")


def _folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return os.path.join(root, "sink"), os.path.join(root, "checkpoint")


def expected_receipt_totals(s: Sources):
    gr = s.raw("goods_receipts").where(F.col("gr_status") == "Posted")
    lines = s.raw("goods_receipt_lines").dropDuplicates(["gr_line_id"])
    return (lines.join(gr, "gr_id").groupBy("po_line_id").agg(
        F.sum("quantity_received").cast("decimal(20,3)").alias("posted_qty"),
        F.count(F.lit(1)).alias("line_count"), F.max("receipt_date").alias("last_receipt_date")))


@pytest.mark.parametrize("pieces,seed", [(1, 0), (5, 1), (9, 2)])
def test_receipt_totals_do_not_depend_on_batching(spark, pieces, seed):
    s = Sources(spark, _dir("odd"))
    landing = _land_in_pieces(s.raw("goods_receipt_lines"), pieces, seed)
    sink, ckpt = _folders()
    got = jobs.receipt_stream_totals(spark, landing, s.raw("goods_receipts"), sink, ckpt,
                                     max_files_per_trigger=2)
    assert _rows(got) == _rows(expected_receipt_totals(s))


def test_receipt_totals_resume_without_double_counting(spark):
    s = Sources(spark, _dir("odd"))
    lines = s.raw("goods_receipt_lines")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(os.path.join(folder, "part000"))
    sink, ckpt = _folders()
    landing = os.path.join(folder, "part*")
    jobs.receipt_stream_totals(spark, landing, s.raw("goods_receipts"), sink, ckpt)
    # A second run after more files landed resumes from the checkpoint.
    second.coalesce(1).write.parquet(os.path.join(folder, "part001"))
    got = jobs.receipt_stream_totals(spark, landing, s.raw("goods_receipts"), sink, ckpt)
    assert _rows(got) == _rows(expected_receipt_totals(s))
    # Running again with nothing new changes nothing.
    again = jobs.receipt_stream_totals(spark, landing, s.raw("goods_receipts"), sink, ckpt)
    assert _rows(again) == _rows(got)


def test_invoice_status_keeps_the_newest_state(spark):
    s = Sources(spark, _dir("sf0.01"))
    inv = s.raw("invoices")
    # Older made-up states of real invoices arrive after the newer ones.
    stale = inv.withColumn("updated_at", F.col("updated_at") - F.expr("INTERVAL 30 DAYS")) \
        .withColumn("invoice_status", F.lit("Pending"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inv.coalesce(1).write.parquet(os.path.join(folder, "part000"))
    stale.coalesce(1).write.parquet(os.path.join(folder, "part001"))
    sink, ckpt = _folders()
    got = jobs.invoice_status_stream_upsert(spark, os.path.join(folder, "part*"), sink, ckpt,
                                            max_files_per_trigger=1)
    w = Window.partitionBy("internal_invoice_ref").orderBy(F.col("updated_at").desc(),
                                                           F.col("invoice_id").desc())
    want = (inv.withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .select("internal_invoice_ref", "invoice_id", "vendor_id", "invoice_status",
                    "match_status", "updated_at"))
    assert _rows(got) == _rows(want)


def test_weekly_late_deliveries_match_batch_counts(spark):
    s = Sources(spark, _dir("sf0.01"))
    landing = _land_in_pieces(s.raw("goods_receipts"), 4, 5)
    sink, ckpt = _folders()
    got = jobs.weekly_late_deliveries_stream(spark, landing, jobs.receipt_orders_lookup(s),
                                             sink, ckpt, max_files_per_trigger=1)
    r = posted_receipt_orders(s)
    want = (r.withColumn("week_start", F.date_sub("receipt_date", (F.dayofweek("receipt_date") + 5) % 7))
            .groupBy("vendor_id", "week_start").agg(
                F.count(F.lit(1)).alias("receipts"),
                F.count_if(F.col("receipt_date") > F.col("expected_delivery")).alias("late_receipts")))
    assert _rows(got) == _rows(want)
    assert all(r.week_start.weekday() == 0 for r in got.select("week_start").collect())
