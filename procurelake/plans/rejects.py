"""Quarantine of the source lines that the fact loads drop.

Each fact load inner-joins its required parents; a line missing any of them
never reaches the fact.  This job follows the same joins as left joins,
records which parent is missing first, and keeps every line that fails, so
fact rows plus rejects always add up to the distinct source lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.plans.facts import POSTED


def _exists(df: DataFrame, id_col: str, flag: str, *carry: str) -> DataFrame:
    """A parent lookup: its id, an existence flag and the columns carried on."""
    return df.select(F.col(id_col), *carry, F.lit(True).alias(flag)).dropDuplicates([id_col])


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first failing check (a check fails when its flag is not true)."""
    out = None
    for reason, ok in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def requisition_rejects(wh) -> DataFrame:
    s = wh.sources
    rl = s.clean("requisition_lines").select("requisition_line_id", "requisition_id", "item_id")
    req = _exists(s.clean("requisitions"), "requisition_id", "_has_header", "requested_by_id")
    emp = _exists(wh.employee_keys, "employee_id", "_has_requester").withColumnRenamed(
        "employee_id", "requested_by_id")
    items = _exists(wh.item_keys, "item_id", "_has_item")
    j = (rl.join(req, "requisition_id", "left").join(emp, "requested_by_id", "left")
         .join(items, "item_id", "left"))
    reason = _first_failure([("no_header", F.col("_has_header")),
                             ("no_requester", F.col("_has_requester")),
                             ("no_item", F.col("_has_item"))])
    return j.select(F.lit("requisition").alias("fact_name"),
                    F.col("requisition_line_id").cast("string").alias("source_key"),
                    reason.alias("reason"))


def purchase_order_rejects(wh) -> DataFrame:
    s = wh.sources
    pol = s.clean("purchase_order_lines").select("po_line_id", "po_id", "item_id")
    po = _exists(s.clean("purchase_orders"), "po_id", "_has_header", "vendor_id", "ordered_by_id")
    vendors = _exists(wh.vendor_keys, "vendor_id", "_has_vendor")
    items = _exists(wh.item_keys, "item_id", "_has_item")
    buyers = _exists(wh.employee_keys, "employee_id", "_has_buyer").withColumnRenamed(
        "employee_id", "ordered_by_id")
    j = (pol.join(po, "po_id", "left").join(vendors, "vendor_id", "left")
         .join(items, "item_id", "left").join(buyers, "ordered_by_id", "left"))
    reason = _first_failure([("no_header", F.col("_has_header")),
                             ("no_vendor", F.col("_has_vendor")),
                             ("no_item", F.col("_has_item")),
                             ("no_buyer", F.col("_has_buyer"))])
    return j.select(F.lit("purchase_order").alias("fact_name"),
                    F.col("po_line_id").cast("string").alias("source_key"), reason.alias("reason"))


def receipt_rejects(wh) -> DataFrame:
    s = wh.sources
    grl = s.clean("goods_receipt_lines").select("gr_line_id", "gr_id", "po_line_id")
    gr = _exists(s.clean("goods_receipts"), "gr_id", "_has_header", "gr_status", "received_by_id")
    pol = _exists(s.clean("purchase_order_lines"), "po_line_id", "_has_po_line", "po_id", "item_id")
    po = _exists(s.clean("purchase_orders"), "po_id", "_has_po", "vendor_id")
    vendors = _exists(wh.vendor_keys, "vendor_id", "_has_vendor")
    items = _exists(wh.item_keys, "item_id", "_has_item")
    recv = _exists(wh.employee_keys, "employee_id", "_has_receiver").withColumnRenamed(
        "employee_id", "received_by_id")
    j = (grl.join(gr, "gr_id", "left").join(pol, "po_line_id", "left").join(po, "po_id", "left")
         .join(vendors, "vendor_id", "left").join(items, "item_id", "left")
         .join(recv, "received_by_id", "left"))
    reason = _first_failure([("no_header", F.col("_has_header")),
                             ("not_posted", F.col("gr_status") == POSTED),
                             ("no_po_line", F.col("_has_po_line")),
                             ("no_po", F.col("_has_po")),
                             ("no_vendor", F.col("_has_vendor")),
                             ("no_item", F.col("_has_item")),
                             ("no_receiver", F.col("_has_receiver"))])
    return j.select(F.lit("receipt").alias("fact_name"),
                    F.col("gr_line_id").cast("string").alias("source_key"), reason.alias("reason"))


def invoice_rejects(wh) -> DataFrame:
    s = wh.sources
    il = s.clean("invoice_lines").select("invoice_id", "line_number", "po_line_id", "item_id")
    inv = _exists(s.clean("invoices"), "invoice_id", "_has_header", "vendor_id")
    pol = _exists(s.clean("purchase_order_lines"), "po_line_id", "_has_po_line", "po_id")
    po = _exists(s.clean("purchase_orders"), "po_id", "_has_po")
    vendors = _exists(wh.vendor_keys, "vendor_id", "_has_vendor")
    items = _exists(wh.item_keys, "item_id", "_has_item")
    j = (il.join(inv, "invoice_id", "left").join(pol, "po_line_id", "left")
         .join(po, "po_id", "left").join(vendors, "vendor_id", "left")
         .join(items, "item_id", "left"))
    reason = _first_failure([("no_header", F.col("_has_header")),
                             ("no_po_line", F.col("_has_po_line")),
                             ("no_po", F.col("_has_po")),
                             ("no_vendor", F.col("_has_vendor")),
                             ("no_item", F.col("_has_item"))])
    key = F.concat_ws("-", F.col("invoice_id").cast("string"), F.col("line_number").cast("string"))
    return j.select(F.lit("invoice").alias("fact_name"), key.alias("source_key"),
                    reason.alias("reason"))


def fact_load_rejects(wh) -> DataFrame:
    """Every dropped source line of the four fact loads with its first failing check.

    A warehouse with a table store quarantines them as a table of its own.
    """
    parts = [requisition_rejects(wh), purchase_order_rejects(wh), receipt_rejects(wh),
             invoice_rejects(wh)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return wh.load(out.where(F.col("reason").isNotNull()), "fact_load_rejects", counts=reject_counts)


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected lines per fact (part) and reason (action)."""
    return rejects.groupBy(F.col("fact_name").alias("part"), F.col("reason").alias("action")).agg(
        F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------------------
# The same result in plain SQL over the source tables (used by the tests).
# ---------------------------------------------------------------------------
def _rejects_sql() -> str:
    latest = "(SELECT DISTINCT {id} FROM {t} WHERE extract_date = (SELECT max(extract_date) FROM {t}))"
    v = latest.format(id="vendor_id", t="vendor_master")
    i = latest.format(id="item_id", t="item_master")
    e = latest.format(id="employee_id", t="employees")
    return f"""
WITH v AS {v}, i AS {i}, e AS {e},
grl AS (SELECT DISTINCT * FROM goods_receipt_lines),
il AS (SELECT DISTINCT * FROM invoice_lines),
req AS (
  SELECT 'requisition' AS fact_name, CAST(l.requisition_line_id AS VARCHAR) AS source_key,
         CASE WHEN r.requisition_id IS NULL THEN 'no_header'
              WHEN r.requested_by_id NOT IN (SELECT employee_id FROM e) OR r.requested_by_id IS NULL
                THEN 'no_requester'
              WHEN l.item_id NOT IN (SELECT item_id FROM i) OR l.item_id IS NULL THEN 'no_item' END
           AS reason
  FROM requisition_lines l LEFT JOIN requisitions r ON r.requisition_id = l.requisition_id),
po AS (
  SELECT 'purchase_order', CAST(l.po_line_id AS VARCHAR),
         CASE WHEN o.po_id IS NULL THEN 'no_header'
              WHEN o.vendor_id IS NULL OR o.vendor_id NOT IN (SELECT vendor_id FROM v) THEN 'no_vendor'
              WHEN l.item_id IS NULL OR l.item_id NOT IN (SELECT item_id FROM i) THEN 'no_item'
              WHEN o.ordered_by_id IS NULL OR o.ordered_by_id NOT IN (SELECT employee_id FROM e)
                THEN 'no_buyer' END
  FROM purchase_order_lines l LEFT JOIN purchase_orders o ON o.po_id = l.po_id),
gr AS (
  SELECT 'receipt', CAST(l.gr_line_id AS VARCHAR),
         CASE WHEN g.gr_id IS NULL THEN 'no_header'
              WHEN g.gr_status IS DISTINCT FROM 'Posted' THEN 'not_posted'
              WHEN p.po_line_id IS NULL THEN 'no_po_line'
              WHEN o.po_id IS NULL THEN 'no_po'
              WHEN o.vendor_id IS NULL OR o.vendor_id NOT IN (SELECT vendor_id FROM v) THEN 'no_vendor'
              WHEN p.item_id IS NULL OR p.item_id NOT IN (SELECT item_id FROM i) THEN 'no_item'
              WHEN g.received_by_id IS NULL OR g.received_by_id NOT IN (SELECT employee_id FROM e)
                THEN 'no_receiver' END
  FROM grl l LEFT JOIN goods_receipts g ON g.gr_id = l.gr_id
  LEFT JOIN purchase_order_lines p ON p.po_line_id = l.po_line_id
  LEFT JOIN purchase_orders o ON o.po_id = p.po_id),
inv AS (
  SELECT 'invoice', CAST(l.invoice_id AS VARCHAR) || '-' || CAST(l.line_number AS VARCHAR),
         CASE WHEN h.invoice_id IS NULL THEN 'no_header'
              WHEN p.po_line_id IS NULL THEN 'no_po_line'
              WHEN o.po_id IS NULL THEN 'no_po'
              WHEN h.vendor_id IS NULL OR h.vendor_id NOT IN (SELECT vendor_id FROM v) THEN 'no_vendor'
              WHEN l.item_id IS NULL OR l.item_id NOT IN (SELECT item_id FROM i) THEN 'no_item' END
  FROM il l LEFT JOIN invoices h ON h.invoice_id = l.invoice_id
  LEFT JOIN purchase_order_lines p ON p.po_line_id = l.po_line_id
  LEFT JOIN purchase_orders o ON o.po_id = p.po_id)
SELECT * FROM (SELECT * FROM req UNION ALL SELECT * FROM po UNION ALL SELECT * FROM gr
               UNION ALL SELECT * FROM inv)
WHERE reason IS NOT NULL
"""


FACT_LOAD_REJECTS_SQL = _rejects_sql()
